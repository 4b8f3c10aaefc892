"""Read text files as lines with source file and position metadata.

Files are read by input split, so large files are distributed across many tasks. Each row has the
``SPLIT_SCHEMA`` columns of its split and the full text in ``line``, without the line terminator.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from eventweir.operators.joins import lookup_join
from eventweir.schema import build_schema
from eventweir.scratch import materialize
from eventweir.session import parallelism
from eventweir.sources.files import (
    SOURCE_FILE_SCHEMA,
    SPLIT_SCHEMA,
    configure_file_listing,
    file_stream_reader,
    source_split_columns,
)

LINE_ORIGIN_SCHEMA = build_schema(SOURCE_FILE_SCHEMA, line_no=IntegerType())

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
# Greater than one to mitigate skew, because the first tasks get the largest files.
_TASKS_PER_PARTITION = 2


def stream_lines(
    spark: SparkSession, directory: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of existing and new files in ``directory``, each with its ``file_size``."""
    text_df = (
        file_stream_reader(spark, files_per_batch)
        .options(**_TEXT_OPTIONS)
        .text(directory)
    )
    lines_df = text_df.select(*_line_with_origin(directory), "_metadata.file_size")
    # Spark counts every file as at least 4 MB, so small files would otherwise yield many tiny tasks.
    return lines_df.coalesce(_TASKS_PER_PARTITION * parallelism(spark))


def with_split_positions(df: DataFrame, count_condition: Column) -> DataFrame:
    """Add ``place``, each row's zero-based position in its input split, to the file scan ``df``.

    The first row of each chunk (consecutive rows of a split in one Arrow batch) also gets
    ``n_counted``, the number of rows in the chunk that match ``count_condition``. Arrow is used
    because Spark's built-in row numbering is not supported on streams.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def assign_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_split, next_position = None, 0
        for batch in batches:
            splits = batch["_split"].to_numpy()
            is_chunk_start = np.append(True, splits[1:] != splits[:-1])
            chunk_ids = np.cumsum(is_chunk_start) - 1
            chunk_starts = np.flatnonzero(is_chunk_start)
            positions = np.arange(len(batch)) - chunk_starts[chunk_ids]
            positions[chunk_ids == 0] += next_position if splits[0] == last_split else 0
            last_split = splits[-1]
            next_position = positions[-1] + 1
            counts = np.add.reduceat(batch["_counted"].to_numpy(), chunk_starts)[
                chunk_ids
            ]
            indexed_batch = batch.drop_columns(["_split", "_counted"]).append_column(
                "place", positions
            )
            yield indexed_batch.append_column(
                "n_counted", pa.array(counts, mask=~is_chunk_start)
            )

    temp_columns = {
        "_split": F.xxhash64(*SPLIT_SCHEMA.names),
        "_counted": count_condition.cast("long"),
    }
    schema = build_schema(df.schema, place=LongType(), n_counted=LongType())
    return df.withColumns(temp_columns).mapInArrow(assign_positions, schema)


def read_splits(spark: SparkSession, directory: str) -> DataFrame:
    """Batch-read all lines in ``directory``, with consecutive ``place`` values in each split."""
    configure_file_listing(spark)
    lines_df = (
        spark.read.options(**_TEXT_OPTIONS)
        .text(directory)
        .select(*_line_with_origin(directory))
    )
    return lines_df.withColumn("place", F.monotonically_increasing_id())


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``line_no``, the one-based line number within each file.

    ``df`` must have one row per line from ``read_splits``. It is materialized once to keep the
    positions stable, and only one row per split is shuffled to compute the splits' line offsets.
    """
    lines_df = materialize(df, "lines")
    cumulative_window = Window.partitionBy(
        *SOURCE_FILE_SCHEMA.names, "lines_before"
    ).orderBy("split_start")
    offsets_df = (
        lines_df.groupBy(*SPLIT_SCHEMA.names)
        .agg(F.count("*").alias("n_lines"), F.max("place").alias("last_place"))
        .withColumn(
            "by", F.sum("n_lines").over(cumulative_window) - F.col("last_place")
        )
        .select(*SPLIT_SCHEMA.names, "by")
    )
    joined_df = lookup_join(
        lines_df, materialize(offsets_df, "split-offsets"), SPLIT_SCHEMA.names
    )
    line_no = (F.col("lines_before") + F.col("place") + F.col("by")).cast("int")
    temp_columns = ("lines_before", "split_start", "place", "by")
    return joined_df.withColumn("line_no", line_no).drop(*temp_columns)


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Batch-read all lines in ``directory``, with the ``LINE_ORIGIN_SCHEMA`` columns."""
    return with_line_numbers(read_splits(spark, directory)).select(
        *LINE_ORIGIN_SCHEMA.names, "line"
    )


def get_line_key_columns(lines_df: DataFrame) -> list[str]:
    """Return the key columns that identify a line in ``lines_df``, most significant first."""
    return [name for name in LINE_ORIGIN_SCHEMA.names if name in lines_df.columns]


def get_file_key_columns(lines_df: DataFrame) -> list[str]:
    """Return the key columns that identify a file in ``lines_df`` and define its arrival order."""
    return [name for name in SOURCE_FILE_SCHEMA.names if name in lines_df.columns]


def _line_with_origin(directory: str) -> list[Column]:
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    return [*source_split_columns(directory), line.alias("line")]
