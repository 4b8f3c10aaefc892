"""Test that plans replaying an archive behave like a long-running stream. Invalid rows are synthetic."""

from datetime import UTC, datetime

import pytest

from eventweir.plans import ingestion, live, recovery
from eventweir.sources.csv_records import HEADER
from eventweir.sources.replay import Replay
from tests.helpers import at, csv_line, event, rows_of, uid, write_tables

CSV_FILES = {
    3: [HEADER, csv_line(1), csv_line(1), "", csv_line(2, user_id="", product_id="")],
    5: [HEADER],
    8: [
        "",
        csv_line(2),
        csv_line(3, user_id="", event_type="x" * 30),
        csv_line(4),
        csv_line(5),
    ],
}
CSV_LINES = [
    (n, no, line) for n, lines in CSV_FILES.items() for no, line in enumerate(lines, 1)
]


@pytest.fixture
def batches(monkeypatch):
    """Return a callable listing progress reports for the first replayed query's non-empty micro-batches."""
    queries, original_play = [], Replay.play

    def spy(self, *started_queries, **kwargs) -> None:
        queries.extend(started_queries)
        original_play(self, *started_queries, **kwargs)

    monkeypatch.setattr(Replay, "play", spy)
    return lambda: [
        progress for progress in queries[0].recentProgress if progress.numInputRows
    ]


def test_bounded_deduplication_evicts_state(spark, shop, batches):
    live.stream_dedupe_bounded(spark, str(shop))
    assert len(batches()) == 3
    assert batches()[-1].stateOperators[0].numRowsRemoved > 0


def test_sliding_windows_evict_state(spark, shop, batches):
    live.stream_sliding_product_activity(spark, str(shop))
    assert len(batches()) == 3
    assert all(state.numRowsRemoved > 0 for state in batches()[-1].stateOperators)


@pytest.mark.parametrize("users", [[1] * 6, [None] * 6, [1, None] * 3], ids=str)
def test_simulated_sink_outage_causes_one_restart_for_any_feed(
    spark, tmp_path, caplog, users
):
    feed = [
        event(i, user_id=user, delivery_id=i, batch_id=7, arrived_at=at(0))
        for i, user in enumerate(users)
    ]
    counts_df = recovery.recover_from_sink_outage(
        spark, str(write_tables(tmp_path, event_feed=feed))
    )
    assert rows_of(counts_df, "n_stored", "n_quarantined") == [
        (users.count(1), users.count(None))
    ]
    assert caplog.text.count("Job failed") == 1


def test_ingestion_latency_is_measured_from_job_ledger(spark, tmp_path, batches):
    started_at = datetime.now(UTC).replace(microsecond=0)
    folder = write_tables(tmp_path, csv_lines=CSV_LINES)
    latency_df = ingestion.measure_ingestion_latency(spark, str(folder))
    sizes = [sum(len(line) + 1 for line in lines) for lines in CSV_FILES.values()]
    assert rows_of(
        latency_df, "file_id", "batch_no", "n_records", "n_stored", "size_bytes"
    ) == [
        (3, 0, 3, 1, sizes[0]),
        (5, 1, 0, 0, sizes[1]),
        (8, 2, 4, 2, sizes[2]),
    ]
    for available_at, committed_at, latency_seconds in rows_of(
        latency_df, "available_at", "committed_at", "latency_seconds"
    ):
        assert started_at <= available_at < committed_at <= datetime.now(UTC)
        assert latency_seconds == pytest.approx(
            (committed_at - available_at).total_seconds()
        )
    assert sum(progress.numInputRows for progress in batches()) == len(CSV_LINES)


def test_quarantined_rows_are_counted_by_reason(spark, tmp_path):
    folder = write_tables(tmp_path, csv_lines=CSV_LINES)
    reason_counts = rows_of(ingestion.inspect_job_quarantine(spark, str(folder)))
    assert [(*row[:3], row[3] < row[4]) for row in reason_counts] == [
        ("missing_user_id", 2, 2, True),
        ("null_product_id", 1, 1, False),
        ("unknown_event_type", 1, 1, False),
    ]


@pytest.mark.parametrize(
    "plan", [ingestion.measure_ingestion_latency, ingestion.inspect_job_quarantine]
)
def test_report_is_empty_without_input_files(spark, empty, plan):
    assert rows_of(plan(spark, str(empty))) == []


def test_parquet_ingestion_deduplicates_by_file_arrival_time_not_delivery_id(
    spark, tmp_path
):
    # Of the first three delivery batches with event 1, batch 1 completes last; batches 2 and 3 tie.
    arrivals = [
        (1, 0),
        (3, 5),
        (2, 5),
        (2, 1),
        (1, 9),
        *((n, 20) for n in range(4, 10)),
    ]
    feed = [
        event(1, user_id=i, delivery_id=i, batch_id=batch_id, arrived_at=at(minute))
        for i, (batch_id, minute) in enumerate(arrivals)
    ]
    stored_df = ingestion.ingest_parquet_files(
        spark, str(write_tables(tmp_path, event_feed=feed))
    )
    assert rows_of(stored_df, "event_id", "user_id") == [(uid(1), 2)]
