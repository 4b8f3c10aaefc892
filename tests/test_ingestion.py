"""Ingestion tests on real files, including restarts and failures. Bad records are synthetic."""

import json
import logging
import threading
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from eventweir.loads.backfill import backfill
from eventweir.plans.ingestion import live_progress_metrics
from eventweir.reports import runs
from eventweir.schema import DELIVERED_EVENT_SCHEMA
from eventweir.sinks.events import (
    dead_letter_folder,
    event_lake,
    event_table,
    quarantine_folder,
)
from eventweir.sources.csv_records import HEADER
from eventweir.sources.files import SOURCE_FILE_SCHEMA
from eventweir.sources.landing import ARRIVAL_ORDER, LandingZone
from eventweir.streaming.discovery import FileLedger, ledger_folder
from eventweir.streaming.drills import FailingSink
from eventweir.streaming.ingest import Sinks, start_ingestion
from eventweir.streaming.lifecycle import Checkpoint, start_stream, supervise
from eventweir.streaming.progress import ProgressLog
from tests.helpers import (
    arrow,
    at,
    csv_line,
    event,
    run_reference_sql,
    read_all_files,
    write_landing_text,
    write_landing_parquet,
    rows_of,
    settings,
    read_table_rows,
    uid,
)


@dataclass
class Job:
    """An ingestion job with table, quarantine, lake and dead-letter sinks under ``root``."""

    spark: SparkSession
    root: Path

    def __post_init__(self) -> None:
        self.input = self.root / "input"
        self.input.mkdir()
        self.landing = LandingZone(str(self.input))
        self.checkpoint = Checkpoint(f"{self.root}/checkpoint")
        self.sinks = Sinks(
            event_table(self.spark, f"{self.root}/table"),
            quarantine_folder(
                self.spark, f"{self.root}/quarantine", SOURCE_FILE_SCHEMA
            ),
            event_lake(self.spark, f"{self.root}/lake"),
            dead_letter_folder(self.spark, f"{self.root}/dead_letters"),
        )

    def start(self, validate_first: bool = False, **sink_overrides):
        records_df = self.landing.watch(
            self.spark, dead_letters=True, tallies="ledger" in sink_overrides
        )
        sinks = replace(self.sinks, **sink_overrides)
        return start_ingestion(
            records_df,
            ARRIVAL_ORDER,
            sinks,
            self.checkpoint,
            validate_first=validate_first,
        )

    def run(self, **options) -> None:
        supervise(self.start(**options))

    def stored(self) -> list[tuple]:
        return rows_of(self.sinks.table.read(), "event_id", "user_id")

    def quarantined(self) -> list[tuple]:
        return rows_of(self.sinks.quarantine.read(), "event_id", "reasons")

    def dead_letters(self) -> list[tuple]:
        return rows_of(self.sinks.dead_letters.read(), "problem", "raw_line")


@pytest.fixture
def job(spark, tmp_path) -> Job:
    return Job(spark, tmp_path)


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_first_occurrence_of_each_event_is_either_stored_or_quarantined(
    job, files_per_batch
):
    malformed_line = csv_line(2, user_id="guest")
    write_landing_text(
        job.input,
        9,
        csv_line(1, user_id=5),
        csv_line(1),
        malformed_line,
        csv_line(0, event_id=""),
    )
    write_landing_text(
        job.input,
        10,
        "",
        csv_line(1, event_id=uid(1).upper()),
        csv_line(2),
        malformed_line,
    )
    write_landing_text(job.input, 11, csv_line(3), csv_line(0, event_id="", user_id=""))
    job.landing = replace(job.landing, files_per_batch=files_per_batch)
    started_at = datetime.now(UTC)
    job.run()

    assert job.stored() == [(uid(1), 5), (uid(3), 1)]
    assert job.quarantined() == [(None, "null_event_id"), (uid(2), "missing_user_id")]
    assert job.dead_letters() == [("bad_user_id", malformed_line)] * 2
    ingestion_times = rows_of(job.sinks.table.read(), "event_id", "ingestion_timestamp")
    assert all(
        started_at <= ingested_at <= datetime.now(UTC)
        for _, ingested_at in ingestion_times
    )
    assert (
        rows_of(job.sinks.lake.read(), "event_id", "ingestion_timestamp")
        == ingestion_times
    )


def test_deduplication_keeps_first_line_when_file_is_split_across_tasks(spark, job):
    write_landing_text(
        job.input, 1, *(csv_line(i % 50, user_id=i) for i in range(1000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        job.run()
    assert job.stored() == [(uid(i), i) for i in range(50)]


def test_validate_first_accepts_corrected_record(job):
    write_landing_text(job.input, 1, csv_line(1, user_id=""), csv_line(1, user_id=""))
    job.run(validate_first=True)
    write_landing_text(job.input, 2, csv_line(1, user_id=2), csv_line(1, user_id=3))
    job.run(validate_first=True)
    assert job.stored() == [(uid(1), 2)]
    assert job.quarantined() == [(uid(1), "missing_user_id")] * 2


def test_restart_restores_deduplication_state(spark, job, caplog):
    caplog.set_level(logging.INFO, "eventweir")
    write_landing_text(job.input, 1, csv_line(1))
    job.checkpoint = replace(job.checkpoint, trigger_interval="100 milliseconds")
    query, stop_event = job.start(), threading.Event()
    supervise(
        query,
        stop=stop_event,
        on_poll=lambda: query.status["isDataAvailable"] and stop_event.set(),
    )
    assert not spark.streams.active
    files_before = read_all_files(job.root / "table")

    write_landing_text(job.input, 2, csv_line(1, user_id=2))
    job.checkpoint = replace(job.checkpoint, trigger_interval=None)
    job.run()
    assert job.stored() == [(uid(1), 1)]
    assert read_all_files(job.root / "table") == files_before
    assert not list((job.root / "quarantine").glob("load_id=*"))
    assert [r.getMessage() for r in caplog.records if r.name.endswith("ingest")] == [
        "Batch 0: storing 1 rows",
        "Batch 0: stored",
        "Batch 0: nothing to quarantine",
        "Batch 1: nothing to store",
        "Batch 1: nothing to quarantine",
    ]


@pytest.mark.parametrize("sink", ["lake", "quarantine", "dead_letters"])
def test_restart_after_sink_failure_does_not_duplicate_rows(job, sink):
    write_landing_text(job.input, 1, csv_line(1), csv_line(2, user_id="guest"))
    with pytest.raises(StreamingQueryException, match="unreachable"):
        job.run(**{sink: FailingSink(getattr(job.sinks, sink))})
    stored_before = rows_of(job.sinks.table.read())
    job.run()
    assert len(stored_before) == 1
    assert rows_of(job.sinks.table.read()) == stored_before
    assert rows_of(job.sinks.lake.read().drop("event_date")) == stored_before
    assert len(job.quarantined()) == len(job.dead_letters()) == 1


@pytest.mark.parametrize("after_writing", [False, True])
def test_restart_after_table_failure_does_not_lose_or_duplicate_rows(
    job, after_writing
):
    write_landing_text(job.input, 1, csv_line(1), csv_line(2, user_id=""))
    with pytest.raises(StreamingQueryException, match="unreachable"):
        job.run(table=FailingSink(job.sinks.table, after_writing))
    assert (len(job.stored()), job.quarantined()) == (after_writing, [])
    job.run()
    assert (job.stored(), job.quarantined()) == (
        [(uid(1), 1)],
        [(uid(2), "missing_user_id")],
    )


def test_batch_replay_after_maintenance_does_not_duplicate_rows_or_ledger_entries(
    spark, job
):
    ledger = FileLedger(ledger_folder(spark, f"{job.root}/ledger"), job.landing)
    first_file = write_landing_text(
        job.input, 1, csv_line(1), csv_line(2, user_id="guest"), "", csv_line(1)
    )
    job.run(ledger=ledger)
    second_file = write_landing_text(
        job.input / "a b%", 2, csv_line(3), csv_line(4, user_id="guest")
    )
    with pytest.raises(StreamingQueryException, match="unreachable"):
        job.run(
            ledger=replace(
                ledger, entries=FailingSink(ledger.entries, after_writing=True)
            )
        )
    job.sinks.compact()
    job.sinks.expire(timedelta(0))
    job.run(ledger=ledger)

    assert job.stored() == rows_of(job.sinks.lake.read(), "event_id", "user_id")
    assert len(job.stored()) == len(job.quarantined()) == len(job.dead_letters()) == 2
    for sink in ("table", "lake", "quarantine", "dead_letters"):
        assert len(list((job.root / sink).rglob("part-*"))) == 1
    ledger_columns = ("batch_no", "n_records", "n_stored", "size_bytes", "available_at")
    assert rows_of(ledger.entries.read(), *ledger_columns) == [
        (0, 3, 1, first_file.stat().st_size, at(1)),
        (1, 2, 1, second_file.stat().st_size, at(2)),
    ]


def test_stream_reads_each_line_once_and_matches_backfill(spark, job):
    truncated_line = "an id\x1fwith a separator,7"
    for file_number, first_line in enumerate(["", "   ", "\ufeff"]):
        write_landing_text(
            job.input,
            file_number,
            first_line,
            csv_line(file_number),
            csv_line(10 + file_number),
            header=None,
        )
    write_landing_text(job.input, 3, truncated_line)
    query = job.start()
    supervise(query)
    outcomes_df = backfill(
        spark, str(job.input), f"{job.root}/other", f"{job.root}/other-quarantine"
    )

    assert job.stored() == [(uid(i), 1) for i in (0, 1, 2, 10, 11, 12)]
    assert rows_of(outcomes_df.filter("fate = 'stored'"), "event_id") == [
        row[:1] for row in job.stored()
    ]
    assert job.dead_letters() == [("too_few_cells", truncated_line)]
    assert [progress.numInputRows for progress in query.recentProgress] == [11]
    _, pre_shuffle_plan = query._jsq.explainInternal(False).split("Exchange ")
    assert "partial_min" in pre_shuffle_plan


def test_new_checkpoint_reprocesses_input_into_same_table(job):
    write_landing_text(job.input, 1, csv_line(1), csv_line(2, user_id=""))
    job.run()
    write_landing_text(job.input, 2, csv_line(3))
    job.checkpoint = Checkpoint(f"{job.root}/new-checkpoint")
    job.run()
    assert job.stored() == [(uid(1), 1), (uid(3), 1)]
    assert job.quarantined() == [(uid(2), "missing_user_id")] * 2


def test_strict_header_fails_on_reordered_columns(job):
    job.landing = replace(job.landing, strict_header=True)
    write_landing_text(job.input, 1, csv_line(1))
    job.run()
    reordered_header = HEADER.replace("user_id,product_id", "product_id,user_id")
    write_landing_text(job.input, 2, csv_line(2), header=reordered_header)
    progress = ProgressLog(job.spark, f"{job.root}/progress")
    with pytest.raises(StreamingQueryException, match="events_2"):
        job.run(progress=progress)
    assert job.stored() == [(uid(1), 1)]
    assert rows_of(progress.read(), "batch_id", "sink", "status") == [
        (1, "input", "failed")
    ]


def test_malformed_json_lines_go_only_to_dead_letters(job):
    line = json.dumps(event(1), default=str)
    write_landing_text(
        job.input, 1, line[:-5], line, "", '{"event_id": "a"}', header=None
    )
    job.landing = replace(job.landing, file_format="json")
    job.run()
    assert job.stored() == [(uid(1), 1)]
    assert [event_id for event_id, _ in job.quarantined()] == ["a"]
    assert job.dead_letters() == [("broken_json", line[:-5])]


def test_parquet_ingestion_casts_prices_to_decimal(job):
    def make_purchase(event_number: int, price: float) -> dict:
        return event(event_number, event_type="purchase", price=price)

    write_landing_parquet(
        job.input,
        1,
        arrow([make_purchase(1, 1.005), make_purchase(1, 2)], DELIVERED_EVENT_SCHEMA),
    )
    write_landing_parquet(
        job.input / "late",
        2,
        arrow([make_purchase(1, 3), make_purchase(2, 1e9)], DELIVERED_EVENT_SCHEMA),
    )
    job.landing = replace(job.landing, file_format="parquet")
    job.run()
    assert rows_of(job.sinks.table.read(), "event_id", "price") == [
        (uid(1), Decimal("1.01"))
    ]
    assert job.quarantined() == [(uid(2), "missing_price")]


def test_supervise_stops_all_queries_when_one_fails(spark, job):
    def fail(_) -> None:
        raise OSError("disk full")

    write_landing_text(job.input, 1, csv_line(1))
    records_df = job.landing.watch(spark)
    interval_checkpoint = Checkpoint(job.checkpoint.path, "1 second")
    healthy_query = start_stream(
        records_df, lambda _: None, interval_checkpoint.child("healthy")
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        supervise(
            healthy_query,
            start_stream(records_df, fail, interval_checkpoint.child("failing")),
        )
    assert not spark.streams.active


def test_run_reports_detect_outage_from_progress_log(spark, job):
    progress = ProgressLog(spark, f"{job.root}/progress")
    job.sinks = replace(job.sinks, lake=None, progress=progress)
    write_landing_text(
        job.input, 1, csv_line(1), csv_line(1), csv_line(2), csv_line(3, user_id="")
    )
    with pytest.raises(StreamingQueryException):
        job.run(quarantine=FailingSink(job.sinks.quarantine))
    query = job.start()
    supervise(query, on_poll=lambda: progress.record_batches(query))

    assert rows_of(
        progress.read(), "sink", "status", "n_rows", "replayed", "writer_rows"
    ) == [
        ("quarantine", "failed", 1, False, None),
        ("quarantine", "ok", 1, False, 1),
        ("table", "ok", 2, False, 2),
        ("table", "ok", 2, True, None),
    ]
    writer_metrics_df = progress.read().dropna(subset="writer_no")
    for start, end, seconds in rows_of(
        writer_metrics_df, "start_ts", "end_ts", "writer_seconds"
    ):
        assert 0 <= seconds <= (end - start).total_seconds()
    assert set(rows_of(progress.read(), "n_input_rows", "n_distinct_ids")) == {(5, 3)}
    assert rows_of(runs.outages(progress.attempts()), "sink", "n_attempts") == [
        ("quarantine", 1)
    ]
    assert rows_of(runs.performance(progress.attempts()), "n_batches", "n_records") == [
        (1, 2)
    ]
    pct_by_phase = dict(rows_of(progress.phase_shares(), "phase", "share_pct"))
    assert pct_by_phase["process"] > 0 and sum(pct_by_phase.values()) == pytest.approx(
        100
    )


def test_writer_metrics_match_sink_row_counts(spark, awkward):
    metrics_df = live_progress_metrics(spark, str(awkward))
    expected_counts = run_reference_sql(awkward, "recover_from_sink_outage").to_pydict()
    assert rows_of(metrics_df.groupBy("sink").sum("writer_rows")) == [
        ("quarantine", sum(expected_counts["n_quarantined"])),
        ("table", sum(expected_counts["n_stored"])),
    ]
    n_delivered = len(read_table_rows(awkward, "event_feed", "delivery_id"))
    input_counts_by_batch = dict(rows_of(metrics_df, "batch_id", "n_input_rows"))
    assert (
        list(input_counts_by_batch) == [0, 1, 2]
        and sum(input_counts_by_batch.values()) == n_delivered
    )


def test_empty_feed_records_no_writes(spark, empty):
    assert (
        rows_of(live_progress_metrics(spark, str(empty)), "n_input_rows", "sink") == []
    )
