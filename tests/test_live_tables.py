"""Live tables produce the same results regardless of micro-batching, restarts and replays."""

from collections import defaultdict
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from eventweir.plans.live import stream_dedupe_bounded
from eventweir.schema import STORED_EVENT_SCHEMA
from eventweir.sinks.events import event_lake
from eventweir.sinks.folders import AppendFolder
from eventweir.sinks.keyed_table import KeyedTable
from eventweir.sources.files import stream_parquet
from eventweir.sources.landing import LandingZone
from eventweir.sources.tables import SCHEMAS, read_table, with_decimal_prices
from eventweir.streaming import (
    attribution,
    corrections,
    features,
    monitoring,
    sessions,
    windows,
)
from eventweir.streaming.dedupe import deduplicate_within_watermark
from eventweir.streaming.discovery import FileLedger, ledger_folder, start_file_ledger
from eventweir.streaming.following import stream_dataset
from eventweir.streaming.lifecycle import Checkpoint, append_to, start_stream, supervise
from tests.helpers import (
    arrow,
    assert_same_rows,
    at,
    event,
    run_reference_sql,
    create_df,
    write_landing_text,
    write_landing_parquet,
    rows_of,
    read_table_rows,
    uid,
)

# Reference SQL plan name -> (source table, output table factory, stream start function).
JOBS = {
    "stream_user_sessions": (
        "stored_events",
        sessions.session_table,
        sessions.start_sessions,
    ),
    "stream_user_features": (
        "stored_events",
        features.user_feature_table,
        features.start_user_features,
    ),
    "stream_trending_products": (
        "stored_events",
        windows.leaderboard_table,
        windows.start_leaderboard,
    ),
    "stream_purchase_attribution": (
        "stored_events",
        attribution.attribution_table,
        attribution.start_attribution,
    ),
    "stream_upsert_newest_wins": (
        "staged_events",
        corrections.newest_wins_table,
        corrections.start_corrections,
    ),
    "stream_failure_alerts": (
        "batch_attempts",
        monitoring.alert_table,
        monitoring.start_failure_alerts,
    ),
    "batch_validation_stats": (
        "event_feed",
        monitoring.validation_stats_table,
        monitoring.start_validation_stats,
    ),
    "stream_tumbling_metrics": (
        "event_feed",
        windows.shop_metrics_table,
        windows.start_shop_metrics,
    ),
}


@pytest.fixture
def checkpoint(tmp_path) -> Checkpoint:
    return Checkpoint(f"{tmp_path}/checkpoint")


def stream_in_three_batches(
    spark, data_dir: Path, table_name: str, landing_dir: Path, order: str | None = None
):
    """Stream a table in three micro-batches, sorted by ``order`` or randomly ordered if unset."""
    rows = pq.read_table(data_dir / f"{table_name}.parquet")
    shuffled_rows = rows.take(np.random.default_rng(0).permutation(len(rows)))
    rows = rows.sort_by(order) if order else shuffled_rows
    for file_number, row_indices in enumerate(np.array_split(np.arange(len(rows)), 3)):
        write_landing_parquet(landing_dir, file_number, rows.take(row_indices))
    stream_df = stream_parquet(
        spark, str(landing_dir), SCHEMAS[table_name], files_per_batch=1
    )
    return with_decimal_prices(stream_df) if table_name == "event_feed" else stream_df


def test_sliding_windows_evict_state_and_route_late_rows_to_side_output(
    spark, shop, tmp_path, checkpoint
):
    feed_df = stream_in_three_batches(
        spark, shop, "event_feed", tmp_path / "input", "arrived_at"
    )
    activity_table = windows.product_activity_table(spark, f"{tmp_path}/table")
    late_rows_sink = AppendFolder(spark, f"{tmp_path}/aside", feed_df.schema)
    activity_query, late_rows_query = windows.start_product_activity(
        feed_df, activity_table, late_rows_sink, checkpoint
    )
    supervise(activity_query, late_rows_query)

    assert_same_rows(
        activity_table.read(),
        run_reference_sql(shop, "stream_sliding_product_activity"),
    )
    assert all(
        state.numRowsRemoved > 0 for state in activity_query.lastProgress.stateOperators
    )
    deliveries = read_table_rows(
        shop, "event_feed", "delivery_id", "arrived_at", "event_timestamp"
    )
    assert rows_of(late_rows_sink.read(), "delivery_id") == [
        (delivery_id,)
        for delivery_id, arrived_at, event_time in deliveries
        if event_time is None or abs(arrived_at - event_time) > timedelta(minutes=10)
    ]


def test_late_event_merges_two_sessions(spark, tmp_path, checkpoint):
    table = sessions.session_table(spark, f"{tmp_path}/table")

    def run_batch(file_number: int, *minutes: int) -> list[tuple]:
        write_landing_parquet(
            tmp_path / "input",
            file_number,
            arrow(list(map(event, minutes)), STORED_EVENT_SCHEMA),
        )
        stream_df = stream_parquet(spark, f"{tmp_path}/input", STORED_EVENT_SCHEMA)
        supervise(sessions.start_sessions(stream_df, table, checkpoint))
        return rows_of(table.read(), "first_event", "last_event", "n_events")

    assert run_batch(1, 0, 60, 91) == [
        (at(0), at(0), 1),
        (at(60), at(60), 1),
        (at(91), at(91), 1),
    ]
    assert run_batch(2, 30) == [(at(0), at(60), 3), (at(91), at(91), 1)]


def test_late_view_updates_purchase_attribution(spark, tmp_path, checkpoint):
    table = attribution.attribution_table(spark, f"{tmp_path}/table")

    def run_batch(file_number: int, *events: dict) -> list[tuple]:
        write_landing_parquet(
            tmp_path / "input", file_number, arrow(list(events), STORED_EVENT_SCHEMA)
        )
        stream_df = stream_parquet(spark, f"{tmp_path}/input", STORED_EVENT_SCHEMA)
        supervise(attribution.start_attribution(stream_df, table, checkpoint))
        return rows_of(table.read(), "view_id", "seconds_to_purchase")

    # Purchase at ten past the hour so the earlier views fall in a different history partition.
    purchase_minute = 70
    assert run_batch(
        1, event(purchase_minute, event_type="purchase"), event(purchase_minute - 31)
    ) == [(None, None)]
    assert run_batch(2, event(purchase_minute - 30), event(purchase_minute + 1)) == [
        (uid(purchase_minute - 30), 1800.0)
    ]
    assert run_batch(3, event(purchase_minute - 35)) == [
        (uid(purchase_minute - 30), 1800.0)
    ]


def test_bounded_deduplication_keeps_every_id_and_drops_duplicates_within_one_hour(
    spark, folder
):
    output_rows = rows_of(stream_dedupe_bounded(spark, str(folder)))
    input_rows = read_table_rows(
        folder, "event_feed", "delivery_id", "event_id", "arrived_at"
    )
    assert set(output_rows) <= set(input_rows)
    arrivals_by_id = defaultdict(list)
    for _, event_id, arrived_at in output_rows:
        arrivals_by_id[event_id].append(arrived_at)
    assert set(arrivals_by_id) == {event_id for _, event_id, _ in input_rows} - {None}
    gaps = [
        b - a for times in arrivals_by_id.values() for a, b in pairwise(sorted(times))
    ]
    assert all(gap >= timedelta(hours=1) for gap in gaps)


def test_bounded_deduplication_evicts_ids_as_watermark_advances(
    spark, tmp_path, checkpoint
):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    arrivals = [
        ("z", epoch),
        ("a", at(0)),
        ("a", at(59)),
        ("b", at(300)),
        ("b", at(301)),
    ]
    schema = SCHEMAS["event_feed"]
    for delivery_id, (event_id, arrived_at) in enumerate([*arrivals, ("a", at(302))]):
        row = {
            "delivery_id": delivery_id,
            "event_id": event_id,
            "arrived_at": arrived_at,
        }
        write_landing_parquet(tmp_path / "input", delivery_id, arrow([row], schema))
    feed_df = stream_parquet(spark, f"{tmp_path}/input", schema, files_per_batch=1)
    output = AppendFolder(spark, f"{tmp_path}/output", schema)
    deduplicated_df = deduplicate_within_watermark(
        feed_df, ["event_id"], "arrived_at", "1 hour"
    )
    supervise(start_stream(deduplicated_df, append_to(output), checkpoint, "append"))
    assert rows_of(output.read(), "delivery_id") == [(0,), (1,), (3,), (5,)]


def test_ledger_records_each_file_once_oldest_first(spark, tmp_path, checkpoint):
    landing = LandingZone(f"{tmp_path}/input", files_per_batch=2)
    ledger = FileLedger(ledger_folder(spark, f"{tmp_path}/ledger"), landing)

    def run_ledger() -> list[tuple]:
        supervise(start_file_ledger(ledger, checkpoint))
        return rows_of(ledger.entries.read(), "file_name", "n_records", "batch_no")

    for file_number, lines in {3: ["a"], 1: ["a", " ", "a"], 2: []}.items():
        write_landing_text(tmp_path / "input", file_number, *lines)
    expected = [("events_1.txt", 2, 0), ("events_2.txt", 0, 0), ("events_3.txt", 1, 1)]
    assert run_ledger() == expected
    assert run_ledger() == expected
    write_landing_text(
        tmp_path / "input", -100_000, "a file that is months older than the others"
    )
    assert run_ledger() == [("events_-100000.txt", 1, 2), *expected]


def test_ledger_records_empty_files_across_many_micro_batches(
    spark, tmp_path, checkpoint
):
    # The checkpoint's file source log is compacted every ten micro-batches.
    for file_number in range(11):
        write_landing_text(tmp_path / "input", file_number, header=None)
    landing = LandingZone(f"{tmp_path}/input", files_per_batch=1)
    ledger = FileLedger(ledger_folder(spark, f"{tmp_path}/ledger"), landing)
    supervise(start_file_ledger(ledger, checkpoint))
    assert rows_of(
        ledger.entries.read(), "batch_no", "file_name", "n_records", "size_bytes"
    ) == [(file_number, f"events_{file_number}.txt", 0, 0) for file_number in range(11)]


def test_attribution_rejects_period_mismatch_with_checkpoint(
    spark, tmp_path, checkpoint
):
    table = attribution.attribution_table(spark, f"{tmp_path}/table")
    (tmp_path / "input").mkdir()
    stream_df = stream_parquet(spark, f"{tmp_path}/input", STORED_EVENT_SCHEMA)
    supervise(attribution.start_attribution(stream_df, table, checkpoint))
    with pytest.raises(ValueError, match="period of 1:00:00"):
        attribution.start_attribution(
            stream_df, table, checkpoint, period=timedelta(days=1)
        )


@pytest.mark.parametrize(
    ("name", "sink"),
    [
        ("stream_user_sessions", KeyedTable),
        ("stream_trending_products", KeyedTable),
        ("stream_tumbling_metrics", KeyedTable),
        ("stream_purchase_attribution", AppendFolder),
    ],
)
def test_very_late_event_reads_only_affected_periods(
    spark, tmp_path, checkpoint, monkeypatch, name, sink
):
    source, open_table, start_query = JOBS[name]
    table = open_table(spark, f"{tmp_path}/table")
    minutes_per_day = 24 * 60

    def run_batch(file_number: int, minutes: list[int]) -> None:
        rows = [event(minute, delivery_id=minute) for minute in minutes]
        write_landing_parquet(
            tmp_path / "input", file_number, arrow(rows, SCHEMAS[source])
        )
        stream_df = stream_parquet(spark, f"{tmp_path}/input", SCHEMAS[source])
        supervise(start_query(with_decimal_prices(stream_df), table, checkpoint))

    run_batch(1, [day * minutes_per_day for day in range(20)])
    original_read, row_counts = sink.read, []

    def read_and_count(self, *args):
        row_counts.append((df := original_read(self, *args)).count())
        return df

    monkeypatch.setattr(sink, "read", read_and_count)
    run_batch(2, [1, 19 * minutes_per_day + 1])
    assert row_counts == [2]


def test_lake_stream_reads_each_row_once_across_compactions(
    spark, tmp_path, checkpoint
):
    lake = event_lake(spark, f"{tmp_path}/lake")
    output = AppendFolder(spark, f"{tmp_path}/output", STORED_EVENT_SCHEMA)

    def append_and_compact(*event_numbers: int) -> None:
        for event_number in event_numbers:
            lake.append(
                create_df(
                    spark, [event(event_number, event_date=at(0).date())], lake.schema
                )
            )
        lake.compact()

    for event_numbers in [(0, 1), (2, 3)]:
        append_and_compact(*event_numbers)
        supervise(
            start_stream(
                stream_dataset(lake, checkpoint), append_to(output), checkpoint
            )
        )
    assert rows_of(output.read(), "event_id") == [(uid(i),) for i in range(4)]
