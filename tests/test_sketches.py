"""Test that sketch estimates stay within their stated error bounds of exact results computed in Python."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from eventweir.plans import analytics, quality
from eventweir.reports import sketches
from eventweir.schema import STORED_EVENT_SCHEMA
from tests.helpers import (
    START,
    event,
    read_all_files,
    create_df,
    rows_of,
    read_table_rows,
)


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, data_root):
    """Return each dataset folder, including the largest because sketches are exact on small inputs."""
    is_large = request.param == "large"
    return data_root / "sf0.1" if is_large else request.getfixturevalue(request.param)


def test_active_users(spark, folder):
    visits = defaultdict(list)
    for event_time, user_id in read_table_rows(
        folder, "stored_events", "event_timestamp", "user_id"
    ):
        visits[event_time.date()].append(user_id)
    actual = rows_of(analytics.approx_active_users(spark, str(folder)))
    assert [row[:2] for row in actual] == [
        (day, len(users)) for day, users in visits.items()
    ]
    for day, _, users_1d, users_7d in actual:
        weekly_users = {
            user
            for days_ago in range(7)
            for user in visits[day - timedelta(days=days_ago)]
        }
        assert users_1d == pytest.approx(len(set(visits[day])), rel=0.05, abs=2)
        assert users_7d == pytest.approx(len(weekly_users), rel=0.05, abs=2)


def test_incremental_loads_merge_into_daily_sketch(spark, tmp_path):
    sketch_table = sketches.user_sketch_table(spark, str(tmp_path))
    for load_id, users in [("a", [1, 2, 2]), ("b", [2, 3]), ("b", [2, 3])]:
        events = create_df(
            spark, [event(0, user_id=user) for user in users], STORED_EVENT_SCHEMA
        )
        sketches.add_to_user_sketches(sketch_table, events, load_id)
    assert rows_of(sketches.estimate_active_users(sketch_table.read())) == [
        (START.date(), 5, 3, 3)
    ]


def test_delay_percentiles(spark, folder):
    delays = defaultdict(list)
    for arrived_at, event_time in read_table_rows(
        folder, "event_feed", "arrived_at", "event_timestamp"
    ):
        if event_time:
            hour = arrived_at.replace(minute=0, second=0, microsecond=0)
            delays[hour].append((arrived_at - event_time).total_seconds())
    actual = rows_of(quality.approx_delay_percentiles(spark, str(folder)))
    assert [row[:2] for row in actual] == [
        (hour, len(values)) for hour, values in delays.items()
    ]
    for hour, n_rows, *estimates in actual:
        for quantile, estimate in zip([0.5, 0.95, 0.99], estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * n_rows))
            allowed = sorted(delays[hour])[
                min_rank - 1 : math.ceil((quantile + 0.005) * n_rows)
            ]
            assert any(
                math.isclose(estimate, value, rel_tol=1e-12) for value in allowed
            )


def test_delay_percentiles_for_high_volume_hour(spark):
    n_rows = 300_000
    deliveries = spark.range(n_rows, numPartitions=16).select(
        F.timestamp_seconds(F.lit(n_rows)).alias("arrived_at"),
        F.timestamp_seconds("id").alias("event_timestamp"),
    )
    [(_, _, *estimates)] = rows_of(sketches.estimate_delay_percentiles(deliveries))
    assert estimates == pytest.approx(
        [q * n_rows for q in (0.5, 0.95, 0.99)], abs=0.005 * n_rows
    )


def test_hot_keys(spark, folder):
    actual = rows_of(quality.approx_hot_keys(spark, str(folder)))
    for column in ("user_id", "product_id"):
        counts = Counter(
            key for (key,) in read_table_rows(folder, "event_feed", column)
        )
        del counts[None]
        total = counts.total()
        reported = {row[1]: row[2:] for row in actual if row[0] == column}
        assert {key for key, n in counts.items() if n >= 0.01 * total} <= set(reported)
        for key, (n_estimate, n_total) in reported.items():
            assert counts[key] >= 0.005 * total and n_total == total
            assert n_estimate == pytest.approx(counts[key], abs=0.005 * total)


def test_hot_keys_at_threshold_are_detected_among_rare_keys(spark):
    row_id = F.col("id")
    key = F.when(row_id % 100 < 40, row_id % 100).when(row_id % 100 < 99, row_id + 100)
    df = spark.range(500_000, numPartitions=16).select(
        F.coalesce(key, -row_id).alias("key")
    )
    assert rows_of(sketches.find_hot_keys(df, ["key"]), "key_value") == [
        (n,) for n in range(40)
    ]


def test_bloom_filter_has_no_false_negatives(spark, folder):
    stored_ids = {
        event_id for (event_id,) in read_table_rows(folder, "stored_events", "event_id")
    }
    delivered_ids = {
        event_id for (event_id,) in read_table_rows(folder, "event_feed", "event_id")
    } - {None}
    actual = rows_of(quality.approx_known_key_filter(spark, str(folder)))
    assert [event_id for event_id, _ in actual] == sorted(delivered_ids)
    positive_ids = {event_id for event_id, maybe_stored in actual if maybe_stored}
    assert delivered_ids & stored_ids <= positive_ids
    assert len(positive_ids - stored_ids) <= max(
        10, 0.02 * len(delivered_ids - stored_ids)
    )


def test_bloom_filter_is_much_smaller_than_raw_ids(spark, tmp_path):
    n_ids, id_length = 100_000, 32
    ids_df = spark.range(n_ids).select(
        F.md5(F.col("id").cast("string")).alias("event_id")
    )
    sketches.write_bloom_filter(
        sketches.bloom_filter_folder(spark, str(tmp_path)), ids_df
    )
    assert sum(map(len, read_all_files(tmp_path).values())) < n_ids * id_length / 8
