"""Test that replays and table maintenance avoid unnecessary shuffles and writes."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventweir import scratch
from eventweir.plans.inputs import replay_table, create_stream_workspace
from eventweir.sinks.folders import AppendFolder
from eventweir.sinks.keyed_table import KeyedTable
from tests.helpers import event, executed_plan, rows_of, settings, write_tables


@pytest.fixture
def rows_given_to(monkeypatch):
    """Return a helper that spies on a method and captures its input DataFrames in a list."""

    def capture_inputs(cls: type, method_name: str) -> list:
        captured_dfs = []
        original_method = getattr(cls, method_name)

        def spy(self, df, *args):
            captured_dfs.append(df)
            return original_method(self, df, *args)

        monkeypatch.setattr(cls, method_name, spy)
        return captured_dfs

    return capture_inputs


def test_compaction_merges_only_keys_with_multiple_versions(
    spark, tmp_path, rows_given_to
):
    def create_batch(start: int, end: int, value: int):
        return spark.range(start, end).selectExpr("string(id) key", f"{value} value")

    table = KeyedTable(spark, str(tmp_path), create_batch(0, 0, 0).schema, ["key"])
    table.create_if_absent(create_batch(0, 5000, 0))
    table.upsert(create_batch(4990, 9000, 1))
    table.upsert(
        create_batch(8990, 12_000, 2), delete_when=F.col("key").isin("8995", "9500")
    )
    rows_before = rows_of(table.read())
    merge_inputs = rows_given_to(KeyedTable, "_winners")
    table.compact()
    assert [df.count() for df in merge_inputs] == [30]
    assert rows_of(table.read()) == rows_before and len(rows_before) == 11_998
    assert len(table.read().inputFiles()) == 1


def test_partitions_are_compacted_in_parallel_without_shuffle(
    spark, tmp_path, rows_given_to
):
    df = spark.range(300).withColumn("day", F.col("id") % 3)
    folder = AppendFolder(spark, str(tmp_path), df.schema, partition_by="day")
    folder.append(df)
    folder.append(df)
    written_dfs = rows_given_to(AppendFolder, "write_parts")
    folder.compact()
    assert "Exchange" not in executed_plan(written_dfs[0])
    assert written_dfs[0].rdd.getNumPartitions() == len(folder.read().inputFiles()) == 3
    assert rows_of(folder.read()) == rows_of(df.union(df))


def test_random_uuids_compress_well_below_text_size(spark, tmp_path):
    ids_df = spark.range(20_000, numPartitions=1).selectExpr("uuid() event_id")
    AppendFolder(spark, str(tmp_path), ids_df.schema).append(ids_df)
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 24 * 20_000
    )


def test_replay_writes_each_row_once_and_delivers_in_order(
    spark, tmp_path, monkeypatch
):
    feed = [event(i, delivery_id=i * 7 % 30) for i in range(30)]
    data_dir = write_tables(tmp_path / "data", event_feed=feed)
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.some.other.folder")
    with settings(spark, {scratch.SHARED_FOLDER_SETTING: str(shared_dir)}):
        workspace, _ = create_stream_workspace(spark, "test")
        _, replay = replay_table(
            spark, str(data_dir), workspace, "event_feed", "delivery_id"
        )
        replay.play()
    assert (
        sum(pq.read_metadata(path).num_rows for path in shared_dir.rglob("*.parquet"))
        == 30
    )
    for delivery_no in range(3):
        delivered_df = spark.read.parquet(f"{replay.folder}/delivery-{delivery_no:06d}")
        assert rows_of(delivered_df, "delivery_id") == [
            (10 * delivery_no + n,) for n in range(10)
        ]
