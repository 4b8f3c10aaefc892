"""Streaming file discovery and source file metadata for each row.

A producer that numbers its files names each file, or its directory, ``file_id=N``. It may deliver
a large text file in parts written in parallel: ``file_id=N.after-L`` continues file N after
line L.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, StringType, StructType

from eventweir.schema import build_schema
from eventweir.session import parallelism, set_defaults

BATCH_BYTES_SETTING = "spark.eventweir.batchBytes"
SOURCE_FILE_SCHEMA = build_schema(file_id=LongType(), file_name=StringType())
SPLIT_SCHEMA = build_schema(
    SOURCE_FILE_SCHEMA, lines_before=LongType(), split_start=LongType()
)
NUMBERED, CONTINUED = "file_id=", ".after-"

_BATCH_BYTES_PER_TASK = 64 * 1024 * 1024
_DISCOVERY_OPTIONS = {
    # By default, Spark silently skips files more than a week older than the newest one.
    "maxFileAge": "36500d",
    # With an interval trigger, the cached listing would cap a micro-batch at 10,000 files.
    "maxCachedFiles": "0",
}


def source_file(landing_dir: str) -> list[Column]:
    """Derive the ``SOURCE_FILE_SCHEMA`` columns from ``_metadata`` for files in ``landing_dir``.

    ``file_id`` defines the arrival order: the file's number if it has one, otherwise its
    modification time in microseconds. ``file_name`` is the path relative to the landing directory
    and breaks ties. All parts of a file share both values.
    """
    file_number = F.substring_index(_file_label(), ".", 1).try_cast("long")
    file_id = F.coalesce(file_number, F.unix_micros("_metadata.file_modification_time"))
    root = f"/{posixpath.basename(landing_dir.rstrip('/'))}/"
    relative_path = F.substring_index("_metadata.file_path", root, -1)
    logical_path = F.when(
        _line_offset().isNotNull(), F.substring_index(relative_path, CONTINUED, 1)
    )
    return [
        file_id.alias("file_id"),
        F.coalesce(logical_path, relative_path).alias("file_name"),
    ]


def source_split_columns(landing_dir: str) -> list[Column]:
    """Return the ``SPLIT_SCHEMA`` columns: source file, part line offset and split byte offset."""
    return [
        *source_file(landing_dir),
        F.zeroifnull(_line_offset()).alias("lines_before"),
        F.col("_metadata.file_block_start").alias("split_start"),
    ]


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size in input bytes. The default scales with cluster parallelism."""
    configured = spark.conf.get(BATCH_BYTES_SETTING, None)
    return int(configured) if configured else parallelism(spark) * _BATCH_BYTES_PER_TASK


def configure_file_listing(spark: SparkSession) -> None:
    """Configure file listing to handle many paths per task instead of Spark's default of one."""
    prefix = "spark.sql.sources.parallelPartitionDiscovery"
    set_defaults(
        spark,
        {
            f"{prefix}.parallelism": str(parallelism(spark)),
            f"{prefix}.threshold": "512",
        },
    )


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that reads each file once, oldest first, in bounded micro-batches.

    If ``files_per_batch`` is not set, the limit comes from ``get_batch_bytes``, so a backlog of any
    size is processed in batches that fit the cluster.
    """
    configure_file_listing(spark)
    reader = spark.readStream.options(**_DISCOVERY_OPTIONS)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", get_batch_bytes(spark))


def stream_parquet(
    spark: SparkSession,
    directory: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files under ``directory``, recursively."""
    reader = file_stream_reader(spark, files_per_batch).schema(schema)
    return reader.parquet(directory, recursiveFileLookup=True)


def _file_label() -> Column:
    path = F.col("_metadata.file_path")
    label = F.substring_index(F.substring_index(path, f"/{NUMBERED}", -1), "/", 1)
    return F.when(path.contains(f"/{NUMBERED}"), label)


def _line_offset() -> Column:
    offset = F.substring_index(F.substring_index(_file_label(), CONTINUED, -1), ".", 1)
    return F.when(_file_label().contains(CONTINUED), offset.try_cast("long"))
