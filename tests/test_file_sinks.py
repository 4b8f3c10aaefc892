"""Round-trip, idempotency and atomicity tests for append folders and keyed tables."""

import random
import time
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from eventweir import filesystem, scratch
from eventweir.schema import build_schema
from eventweir.sinks import manifest
from eventweir.sinks.events import quarantine_folder
from eventweir.sinks.folders import AppendFolder
from eventweir.sinks.keyed_table import KeyedTable
from eventweir.sinks.manifest import (
    ManifestStore,
    Part,
    batch_load_id,
    select_parts_to_compact,
)
from eventweir.sinks.totals import upsert_totals
from tests.helpers import assert_same_rows, event, read_all_files, create_df, rows_of

KEY_VALUE_SCHEMA = build_schema(key=StringType(), value=LongType())


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])


@pytest.fixture
def pairs(spark):
    return lambda **values: create_df(spark, list(values.items()), KEY_VALUE_SCHEMA)


def test_upserts_and_deletes_match_dict_semantics_across_compactions(table, pairs):
    table = replace(table, merge_every=3, cluster_by=["value"])
    rng, expected = random.Random(11), {"a": 0, "z": None}
    table.create_if_absent(pairs(**expected))
    for _ in range(8):
        changes = {key: rng.choice([None, -1, 1, 2]) for key in rng.sample("abcdef", 3)}
        table.upsert(pairs(**changes), delete_when=F.col("value") == -1)
        expected = {
            key: value for key, value in (expected | changes).items() if value != -1
        }
        assert rows_of(table.read()) == sorted(expected.items())
    folder_types = [Path(folder).parent.name for folder in table.obsolete_folders()]
    assert sorted(folder_types) == ["changes"] * (6 + 2) + ["snapshots"] * 2


def test_compacts_small_loads_without_rewriting_snapshot(spark, table, pairs):
    table = replace(table, merge_every=3)
    table.create_if_absent(
        spark.range(20_000).selectExpr("md5(string(id)) key", "id value")
    )
    snapshot_files = table.read().inputFiles()
    for i in range(40):
        table.upsert(pairs(**{f"k{i % 7}": i}), delete_when=F.col("value") == 34)
        # Allow three parts per size tier; tier sizes grow in powers of three.
        assert len(ManifestStore(spark, table.path).latest().parts) <= 1 + 3 * 3
    assert {path for path in table.read().inputFiles() if "/snapshots/" in path} == set(
        snapshot_files
    )
    expected = [(f"k{i % 7}", i) for i in (35, 36, 37, 38, 39, 33)]
    assert rows_of(table.read().filter("key LIKE 'k%'")) == expected


def test_compaction_bounds_part_count_and_write_amplification():
    parts, n_rewritten = [], 0
    for i in range(20_000):
        if to_compact := select_parts_to_compact(parts, 16):
            n_rewritten += (n_loads := sum(part.n_loads for part in to_compact))
            parts = [
                *(part for part in parts if part not in to_compact),
                Part(f"m{i}", 0, n_loads),
            ]
        parts.append(Part(str(i), 0))
        assert len(parts) <= 4 * 16
    assert n_rewritten <= 3 * 20_000


def test_table_persists_definition_and_rejects_mismatch(spark, table, pairs):
    precedence_table = replace(table, precedence=["value"], cluster_by=["value"])
    precedence_table.create_if_absent(pairs(a=5))
    precedence_table.upsert(pairs(a=3))
    with pytest.raises(ValueError, match="another precedence"):
        table.compact()
    reopened = KeyedTable.open(spark, table.path)
    reopened.compact()
    assert reopened == precedence_table and rows_of(reopened.read()) == [("a", 5)]


def test_expire_removes_only_current_run_parts_past_retention(
    table, pairs, monkeypatch
):
    table.create_if_absent(pairs(a=1))
    (previous_run_snapshot,) = Path(table.path).glob("snapshots/*")
    monkeypatch.delitem(manifest._owned_active_parts, table.path)
    table.upsert(pairs(a=2))
    table.compact()
    table.expire(timedelta(hours=1))
    assert len(table.obsolete_folders()) == 2
    table.expire(timedelta(0))
    assert table.obsolete_folders() == [str(previous_run_snapshot)]
    assert rows_of(table.read()) == [("a", 2)]


def test_failed_compaction_does_not_lose_or_duplicate_rows(
    spark, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(manifest, "_MANIFESTS_PER_FOLDER", 2)
    folder = AppendFolder(spark, str(tmp_path), KEY_VALUE_SCHEMA, partition_by="value")
    folder.append(pairs(a=1, b=2))
    folder.append(pairs(c=1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ManifestStore, "commit", lambda *_: 1 / 0)
        folder.compact()
    for _ in range(2):
        folder.expire(timedelta(0))
        assert rows_of(folder.read()) == [("a", 1), ("b", 2), ("c", 1)]
        folder.compact()
    assert len(folder.read().inputFiles()) == 2


def test_folder_compacts_small_loads_and_preserves_columns_from_all_writers(
    spark, pairs, tmp_path
):
    wide_folder = AppendFolder(spark, str(tmp_path), KEY_VALUE_SCHEMA, merge_every=2)
    narrow_folder = replace(wide_folder, schema=build_schema(key=StringType()))
    wide_folder.append(pairs(a=1))
    narrow_folder.append(pairs(b=2))
    narrow_folder.append(pairs(c=3))
    assert len(wide_folder.read().inputFiles()) == 2
    reopened = AppendFolder.open(spark, wide_folder.path)
    assert rows_of(reopened.read()) == [("a", 1), ("b", None), ("c", None)]
    with pytest.raises(ValueError, match="another dataset"):
        replace(wide_folder, schema=build_schema(value=LongType())).append(pairs(d=4))


def test_writer_duration_excludes_upstream_wait(spark, tmp_path):
    def delay_batches(batches):
        time.sleep(2)
        yield from batches

    df = (
        spark.range(10, numPartitions=1)
        .mapInArrow(delay_batches, "id long")
        .repartition(2)
    )
    write_result = AppendFolder(spark, str(tmp_path), df.schema).append(df)
    writer_metrics = rows_of(write_result.writers())
    assert [row[:2] for row in writer_metrics] == [(0, 5), (1, 5)]
    assert all(0 <= seconds < 2 for _, _, seconds in writer_metrics)


def test_create_if_absent_skips_existing_table(table, pairs):
    assert rows_of(table.read()) == []
    table.upsert(pairs(a=1))
    table.create_if_absent(pairs(b=2))
    assert rows_of(table.read()) == [("a", 1)]


def test_empty_upsert_writes_nothing(table, pairs, tmp_path):
    table.upsert(pairs(a=1))
    files_before = read_all_files(tmp_path)
    table.upsert(pairs(a=2).repartition(4).filter("value < 0"))
    assert read_all_files(tmp_path) == files_before


def test_failed_upsert_leaves_table_unchanged(table, pairs, tmp_path):
    table.create_if_absent(pairs(a=1, b=2))
    files_before = read_all_files(tmp_path)
    fails_on_b = F.when(F.col("key") == "b", F.raise_error("disk full")).otherwise(7)
    with pytest.raises(Exception, match="disk full"):
        table.upsert(
            pairs(a=0, b=0, c=0).repartition(3).withColumn("value", fails_on_b)
        )
    assert files_before.items() <= read_all_files(tmp_path).items()
    assert rows_of(table.read()) == [("a", 1), ("b", 2)]


def test_reader_is_isolated_from_later_writes(table, pairs):
    table.upsert(pairs(a=1))
    snapshot_df = table.read()
    table.upsert(pairs(a=2))
    table.compact()
    assert (rows_of(snapshot_df), rows_of(table.read())) == ([("a", 1)], [("a", 2)])


def test_upserts_with_precedence_are_order_independent(table, pairs):
    table = replace(table, precedence=["value"])
    table.create_if_absent(pairs(a=5, b=1))
    table.upsert(pairs(a=3, b=4))
    table.upsert(pairs(b=2))
    assert rows_of(table.read()) == [("a", 5), ("b", 4)]


def test_upsert_totals_is_idempotent_across_compaction(table, pairs):
    upsert_totals(table, pairs(a=1, b=1), "run-11")
    upsert_totals(table, pairs(a=10), "run-1")
    upsert_totals(table, pairs(a=10), "run-1")
    table.compact()
    upsert_totals(table, pairs(a=10), "run-1")
    assert rows_of(table.read()) == [("a", 11), ("b", 1)]


def test_load_ids_persist_across_repeated_compactions(spark, table, pairs):
    load_ids = [
        "by-hand",
        *(batch_load_id("stream", batch_id) for batch_id in range(3)),
    ]
    for load_id in load_ids * 2:
        upsert_totals(table, pairs(a=1), load_id)
        table.compact()
    assert rows_of(table.read()) == [("a", 4)]
    assert ManifestStore(spark, table.path).latest().marks == {
        "by-hand": 0,
        "stream": 2,
    }


def test_replay_completes_partially_published_load(spark, pairs, tmp_path, monkeypatch):
    folder = AppendFolder(spark, str(tmp_path), KEY_VALUE_SCHEMA, partition_by="value")
    original_publish = filesystem.publish

    def fail_on_second_partition(session, staging_path: str, target_path: str) -> None:
        if "value=2" in target_path:
            raise OSError("connection lost")
        original_publish(session, staging_path, target_path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "publish", fail_on_second_partition)
        folder.append(pairs(a=1, b=2), "first")
    assert rows_of(folder.read()) == folder.obsolete_folders() == []
    folder.append(pairs(a=1, b=2), "first")
    folder.append(pairs(c=2), "second")
    assert rows_of(folder.read()) == [("a", 1), ("b", 2), ("c", 2)]
    assert rows_of(folder.read(lambda value: value == "2")) == [("b", 2), ("c", 2)]


def test_csv_quarantine_round_trips_edge_case_strings_and_timestamps(spark, tmp_path):
    # Synthetic IDs that a misconfigured CSV dialect would corrupt.
    event_ids = [
        None,
        "",
        " ",
        " a ",
        '"',
        'a,"b"',
        "a\nb",
        "a\r\nb",
        "\\",
        "\\N",
        "#",
        "🛒",
    ]
    event_ids += ["a\rb", "\r", "\0a", "\t", "\ufeff", "x" * 100_000]
    timestamps = [
        None,
        datetime(1500, 1, 1, tzinfo=UTC),
        datetime(9999, 1, 1, 0, 0, 0, 1, tzinfo=UTC),
    ]
    quarantine = quarantine_folder(spark, str(tmp_path))
    rows = [
        event(0, event_id=event_id, event_timestamp=ts)
        for event_id in event_ids
        for ts in timestamps
    ]
    rejected_df = create_df(spark, rows, quarantine.schema)
    quarantine.append(rejected_df, "load")
    assert_same_rows(quarantine.read(), rejected_df)


def test_scratch_dir_is_created_under_shared_folder(spark):
    shared_folder = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    assert Path(scratch.create_scratch_dir(spark, "test")).parent == Path(shared_folder)


def test_scratch_dir_requires_shared_folder_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.some.unset.folder")
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.create_scratch_dir(spark, "test")
