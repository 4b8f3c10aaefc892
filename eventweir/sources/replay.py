"""Replay archived input into a running stream, preserving its original order and line contents.

The archive is split into at least three deliveries, each at most about the size of a micro-batch.
They are published to a landing folder one at a time, each with a single rename and only after the
stream has processed the previous one. This guarantees record order on any file system.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import count, islice
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventweir import filesystem
from eventweir.scratch import create_scratch_dir
from eventweir.session import (
    EVENT_WRITE_DEFAULTS,
    WRITE_DEFAULTS,
    defaults_within,
    parallelism,
)
from eventweir.sources.files import CONTINUED, get_batch_bytes
from eventweir.sources.tables import table_path
from eventweir.sources.text_files import write_partitioned_text

ALL_FILES = 2**31 - 1
MIN_DELIVERIES = 3
LINES_PER_PART = 1 << 16

Writer = Callable[[DataFrame, str], None]
Delivery = TypeVar("Delivery")


class Replay:
    """A queue of pending ``deliveries`` that ``write_fn`` writes as files for the landing ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deliveries: Iterable[Delivery],
        write_fn: Callable[[Delivery, str], None],
    ) -> None:
        filesystem.make_folder(spark, folder)
        self.folder = folder
        self._spark = spark
        self._write = write_fn
        self._pending = enumerate(deliveries)

    def play(
        self,
        *queries: StreamingQuery,
        n_deliveries: int | None = None,
        on_caught_up: Callable[[], None] = lambda: None,
    ) -> None:
        """Feed the next ``n_deliveries`` (default: all) to the running ``queries``, then stop them.

        If a query fails, its exception is raised and a later call resumes from that point.
        """

        def process_available() -> None:
            for query in queries:
                query.processAllAvailable()
            on_caught_up()

        try:
            process_available()
            for index, delivery in islice(self._pending, n_deliveries):
                with filesystem.staging_folder(
                    self._spark, self.folder
                ) as staging_path:
                    self._write(delivery, staging_path)
                    filesystem.publish(
                        self._spark, staging_path, f"{self.folder}/delivery-{index:06d}"
                    )
                process_available()
        finally:
            for query in queries:
                query.stop()


def get_delivery_count(spark: SparkSession, data_dir: str, table_name: str) -> int:
    """Return the number of deliveries to split the table into."""
    size_bytes = filesystem.size_in_bytes(spark, table_path(data_dir, table_name))
    return max(MIN_DELIVERIES, math.ceil(size_bytes / get_batch_bytes(spark)))


def replay_rows(df: DataFrame, range_filters: Sequence[Column], folder: str) -> Replay:
    """Build a Parquet replay of ``df`` with one delivery for each of the disjoint ``range_filters``.

    All deliveries are staged in a single pass without a shuffle, then moved into place one by one.
    """
    spark = df.sparkSession
    staging_dir = f"{create_scratch_dir(spark, 'deliveries')}/rows"
    if range_filters:
        delivery_index = F.coalesce(
            *(F.when(condition, index) for index, condition in enumerate(range_filters))
        )
        with defaults_within(spark, EVENT_WRITE_DEFAULTS):
            df.withColumn("delivery", delivery_index).write.partitionBy(
                "delivery"
            ).parquet(staging_dir)
    paths = (f"{staging_dir}/delivery={index}" for index in range(len(range_filters)))
    existing_paths = [path for path in paths if filesystem.exists(spark, path)]
    return Replay(spark, folder, existing_paths, partial(filesystem.publish, spark))


def write_text_files(lines: DataFrame, folder: str) -> None:
    """Reconstruct the original numbered text files from archived ``lines``.

    Each file is split into parts of ``LINES_PER_PART`` lines, so no task writes an entire large
    file. Lines missing from the archive are left blank to preserve line numbering.
    """
    line_no = F.col("line_no")
    part_offset = F.floor((line_no - 1) / LINES_PER_PART) * LINES_PER_PART
    parts_df = lines.select(
        F.concat_ws(CONTINUED, "file_id", part_offset).alias("file_id"),
        (line_no - part_offset).cast("int").alias("line_no"),
        "line",
    ).repartition(parallelism(lines.sparkSession), "file_id")
    prev_line_no = F.lag(line_no, 1, 0).over(
        Window.partitionBy("file_id").orderBy(line_no)
    )
    n_missing = line_no - prev_line_no - 1
    padded_df = parts_df.withColumn(
        "line", F.concat(F.repeat(F.lit("\n"), n_missing), "line")
    )
    sorted_df = padded_df.sortWithinPartitions("file_id", "line_no").select(
        "file_id", "line"
    )
    write_partitioned_text(sorted_df, "file_id", "line", folder)


def mtime_ordered_parquet_writer(file_no_col: str, row_no_col: str) -> Writer:
    """Return a Parquet writer that orders files across deliveries by modification time alone.

    Each value of ``file_no_col`` produces a file sorted by ``row_no_col``; neither column is stored
    in the file. A value whose rows span several tasks produces consecutive files.
    """
    mtimes = count(1)

    def write_delivery(df: DataFrame, folder: str) -> None:
        spark = df.sparkSession
        partitioned_df = df.repartitionByRange(
            parallelism(spark), file_no_col, row_no_col
        )
        with defaults_within(spark, WRITE_DEFAULTS):
            sorted_df = partitioned_df.sortWithinPartitions(
                file_no_col, row_no_col
            ).drop(row_no_col)
            sorted_df.write.partitionBy(file_no_col).parquet(folder)
        for path in sorted(
            filesystem.glob_paths(spark, folder, "*/part-*"),
            key=_parse_file_and_task_numbers,
        ):
            filesystem.set_modification_time(spark, path, next(mtimes))

    return write_delivery


def _parse_file_and_task_numbers(path: str) -> tuple[int, int]:
    """Parse the file and task numbers from a path ending in ``=FILE/part-TASK-...``."""
    file_no, file_name = path.rpartition("=")[2].split("/")
    return int(file_no), int(file_name.split("-")[1])
