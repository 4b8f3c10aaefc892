"""Test that per-file overhead stays low with many small landing files. File contents are synthetic."""

from pathlib import Path

from pyspark import TaskContext

from eventweir import filesystem
from eventweir.session import parallelism
from eventweir.sources.landing import LandingZone
from eventweir.sources.replay import write_text_files
from eventweir.sources.tables import FILE_LINE_SCHEMA
from eventweir.sources.text_files import write_partitioned_text
from eventweir.streaming.lifecycle import Checkpoint, start_stream, supervise
from tests.helpers import (
    csv_line,
    read_all_files,
    create_df,
    write_landing_text,
    rows_of,
    settings,
    uid,
)

SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}


def read_part_files(folder: Path) -> list[tuple[str, bytes]]:
    return sorted(
        (path.parent.name, path.read_bytes()) for path in folder.glob("*/part-*")
    )


def test_mounted_disk_output_matches_remote_output_without_sidecar_files(
    spark, tmp_path, monkeypatch
):
    lines = {1: "é,🛒", 2: "", 5: ' "a"\r', 6: None, 7: "b"}
    rows = [(file_id, *line) for file_id in range(-2, 20) for line in lines.items()]
    with settings(spark, SMALL_BATCHES):
        write_text_files(
            create_df(spark, rows, FILE_LINE_SCHEMA), f"file://{tmp_path}/mounted"
        )
    monkeypatch.setattr(filesystem, "mounted_path", lambda *_: None)
    write_text_files(create_df(spark, rows, FILE_LINE_SCHEMA), f"{tmp_path}/remote")
    assert read_part_files(tmp_path / "mounted") == read_part_files(tmp_path / "remote")
    assert len(read_all_files(tmp_path / "mounted")) == 22


def test_task_retry_does_not_duplicate_lines(spark, tmp_path):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    lines_df = spark.range(600, numPartitions=1).selectExpr(
        "string(id DIV 200) n", "'a' line"
    )
    flaky_df = lines_df.mapInArrow(fail_at_end_of_first_attempt, lines_df.schema)
    with settings(spark, SMALL_BATCHES):
        write_partitioned_text(flaky_df, "n", "line", f"{tmp_path}/files")
    assert read_part_files(tmp_path / "files") == [
        (f"n={n}", b"a\n" * 200) for n in range(3)
    ]
    assert spark.read.text(f"{tmp_path}/files").count() == 600


def test_micro_batch_of_many_small_files_has_few_partitions(spark, tmp_path):
    def record_batch(batch) -> None:
        batches.append(
            (
                batch.rows.rdd.getNumPartitions(),
                rows_of(batch.rows, "event_id", "place"),
            )
        )

    for file_no in range(100):
        write_landing_text(tmp_path / "landing", file_no, csv_line(file_no))
    batches = []
    stream = LandingZone(f"{tmp_path}/landing").watch(spark)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        supervise(
            start_stream(stream, record_batch, Checkpoint(f"{tmp_path}/checkpoint"))
        )
    assert batches == [
        (2 * parallelism(spark), [(uid(file_no), 1) for file_no in range(100)])
    ]
