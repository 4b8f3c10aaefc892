"""Test the physical plan properties that let jobs scale to large, skewed inputs."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from eventweir.operators.dedupe import first_per_key
from eventweir.operators.joins import lookup_join
from eventweir.operators.ordered import RunningAggregate, with_running_aggregates
from eventweir.operators.summaries import top_per_key
from eventweir.reports import table
from eventweir.schema import STORED_EVENT_SCHEMA
from eventweir.sinks.events import event_table
from eventweir.sinks.folders import AppendFolder
from eventweir.sources.files import stream_parquet
from eventweir.streaming.corrections import newest_wins_table
from eventweir.streaming.dedupe import start_deduplicated_stream, deduplicate_map_side
from eventweir.streaming.lifecycle import Checkpoint, supervise
from tests.helpers import (
    arrow,
    at,
    event,
    executed_plan,
    create_df,
    write_landing_parquet,
    rows_of,
    settings,
    uid,
)

N_ROWS = 90_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where key 0 has a third of the rows, with Spark set to plan it as a large input."""
    large_input_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    }
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    with settings(spark, large_input_conf):
        yield spark.range(N_ROWS, numPartitions=16).withColumn("key", key)


def largest_task_share(df) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_total_distributes_hot_key_across_tasks(skewed, keys):
    assert (
        largest_task_share(
            with_running_aggregates(
                skewed, keys, ["id"], {"sum": RunningAggregate(F.sum, "id")}
            )
        )
        < 0.12
    )


def test_lookup_join_distributes_hot_key_across_tasks(skewed):
    assert (
        largest_task_share(lookup_join(skewed, skewed.groupBy("key").count(), ["key"]))
        < 0.12
    )


def test_deduplication_partially_aggregates_before_single_shuffle(skewed):
    final_plan = executed_plan(first_per_key(skewed, ["key"], ["id"])).split(
        "Initial Plan"
    )[0]
    _, pre_shuffle_plan = final_plan.split("Exchange ")
    assert "partial_min_by" in pre_shuffle_plan


def test_top_per_key_applies_limit_before_shuffle(skewed):
    plan = executed_plan(top_per_key(skewed, ["key"], ["id"], 10))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_map_side_deduplication_reduces_duplicates_and_preserves_all_keys(skewed):
    keys = [key for (key,) in rows_of(deduplicate_map_side(skewed, ["key"]), "key")]
    assert len(set(keys)) == 2 * N_ROWS // 3 + 1
    assert keys.count(0) <= 16


def test_snapshot_scan_uses_predicate_pushdown_and_column_pruning_after_upsert(
    spark, tmp_path
):
    events = event_table(spark, str(tmp_path))
    events.create_if_absent(create_df(spark, [event(1), event(2)], STORED_EVENT_SCHEMA))
    events.upsert(
        create_df(spark, [event(2, event_timestamp=at(99))], STORED_EVENT_SCHEMA)
    )
    filtered_df = table.filter_by_time_range(events.read(), at(0), at(5)).select(
        "event_timestamp"
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        scan = next(
            line
            for line in executed_plan(filtered_df).splitlines()
            if "/snapshots/" in line
        )
    assert "LessThan(event_timestamp" in scan
    assert "ReadSchema: struct<event_id:string,event_timestamp:timestamp>" in scan
    assert rows_of(filtered_df) == [(at(1),)]


def test_newest_wins_table_pushes_filter_to_snapshot_without_sort_or_shuffle(
    spark, tmp_path
):
    events = newest_wins_table(spark, str(tmp_path))
    events.create_if_absent(
        create_df(spark, [event(1), event(2), event(3, user_id=2)], STORED_EVENT_SCHEMA)
    )
    events.upsert(create_df(spark, [event(2, user_id=2, stage_id=1)], events.schema))
    filtered_df = table.filter_by_user(events.read(), 1)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan_above_scan, scan = (
            executed_plan(filtered_df).split("LeftAnti")[1].split("FileScan")[:2]
        )
    assert "/snapshots/" in scan and "EqualTo(user_id,1)" in scan
    assert "Sort" not in plan_above_scan and "Exchange" not in plan_above_scan
    assert rows_of(filtered_df, "event_id") == [(uid(1),)]


def test_lookups_skip_data_before_and_after_compaction(spark, tmp_path):
    def count_scanned_rows(df) -> int:
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        scans = execution.executedPlan().collectLeaves()
        metrics = (
            scans.apply(n).metrics().apply("numOutputRows") for n in range(scans.size())
        )
        return sum(metric.value() for metric in metrics)

    n_rows, minutes_per_day = 400_000, 24 * 60
    df = spark.range(n_rows).selectExpr(
        "string(id) AS event_id",
        "id % 997 AS user_id",
        "IF(id % 5 = 0, 'purchase', 'view') AS event_type",
        f"timestamp_seconds({int(at(0).timestamp())} + id % 4 * 86400) AS event_timestamp",
    )
    events = event_table(spark, str(tmp_path))
    large_input_conf = {
        "spark.sql.adaptive.enabled": False,
        "parquet.page.row.count.limit": 1000,
    }
    with settings(spark, large_input_conf):
        events.create_if_absent(df)
        events.upsert(
            create_df(spark, [event(1, event_id="5", user_id=500)], STORED_EVENT_SCHEMA)
        )
        for _ in range(2):
            assert (
                count_scanned_rows(table.filter_by_user(events.read(), 500))
                < 0.05 * n_rows
            )
            assert (
                count_scanned_rows(
                    table.filter_by_event_type(events.read(), "purchase")
                )
                < 0.22 * n_rows
            )
            assert (
                count_scanned_rows(
                    table.filter_by_time_range(
                        events.read(), at(0), at(minutes_per_day)
                    )
                )
                < 0.27 * n_rows
            )
            events.compact()


def test_task_retries_do_not_lose_or_duplicate_rows(spark, tmp_path):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def write_batch(batch) -> None:
        df = batch.rows.mapInArrow(fail_at_end_of_first_attempt, STORED_EVENT_SCHEMA)
        output.append(df, batch.load_id)

    for file_no, first_id in enumerate([0, 30]):
        events = [event(n, user_id=file_no) for n in range(first_id, first_id + 50)]
        write_landing_parquet(
            tmp_path / "input", file_no, arrow(events, STORED_EVENT_SCHEMA)
        )
    stream = stream_parquet(
        spark, f"{tmp_path}/input", STORED_EVENT_SCHEMA, files_per_batch=1
    )
    flaky_stream = stream.mapInArrow(fail_at_end_of_first_attempt, STORED_EVENT_SCHEMA)
    output = AppendFolder(spark, f"{tmp_path}/output", STORED_EVENT_SCHEMA)
    checkpoint = Checkpoint(f"{tmp_path}/checkpoint")
    supervise(
        start_deduplicated_stream(
            flaky_stream, ["event_id"], ["user_id"], write_batch, checkpoint
        )
    )
    actual = rows_of(output.read(), "event_timestamp", "user_id")
    assert actual == [(at(n), 0 if n < 50 else 1) for n in range(80)]
