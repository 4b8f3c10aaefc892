"""Helpers for progress reports, which have one row per attempt to write a micro-batch to a sink.

Reports may be duplicated, and a batch may be retried or even written twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.times import seconds_between

TABLE_SINK = "table"
QUARANTINE_SINK = "quarantine"
BATCH_KEY = ("run_id", "batch_id")


def is_successful() -> Column:
    """Return whether an attempt or task succeeded."""
    return F.col("status") == "ok"


def duration_seconds() -> Column:
    """Return the duration of an attempt or task in seconds, or null if it has no end time."""
    return seconds_between("start_ts", "end_ts")


def deduplicate_attempts(attempts: DataFrame, *columns: str) -> DataFrame:
    """Select ``attempt_id`` and ``columns``, dropping duplicate reports of an attempt."""
    return attempts.select("attempt_id", *columns).distinct()


def filter_table_writes(attempts: DataFrame) -> DataFrame:
    """Return the write attempts for the table sink."""
    return attempts.filter(F.col("sink") == TABLE_SINK)


def first_commit_time(sink: str) -> Column:
    """Return an aggregate expression for the time a batch was first committed to ``sink``."""
    return F.min(F.when(is_successful() & (F.col("sink") == sink), F.col("end_ts")))
