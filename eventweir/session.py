"""Spark session configuration.

Results are independent of the session time zone and ANSI mode, so any session can be used. The
library's defaults only affect performance and memory usage, and never override user settings.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Unlike INT96, this encoding has min/max statistics, so time filters skip row groups.
WRITE_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Most of an event's bytes are the hex digits of its id, which Snappy cannot compress.
EVENT_WRITE_DEFAULTS = WRITE_DEFAULTS | {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column adds overhead to each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches reuse the same generated classes, which overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
_SESSION_DEFAULTS = WRITE_DEFAULTS | {"spark.sql.session.timeZone": "UTC"}


def build_session(
    app_name: str = "eventweir",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session that defaults to UTC. ``settings`` override the defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_STARTUP_CONFIG | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, _SESSION_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply ``defaults`` to config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def defaults_within(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply ``defaults`` to unset config keys for the duration of a ``with`` block."""
    applied_keys = set_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def parallelism(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, falling back to the number of cores."""
    configured = spark.conf.get(SHUFFLE_PARTITIONS, None)
    if configured:
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    # A cluster that is still adding executors underreports cores, so use Spark's default as a floor.
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
