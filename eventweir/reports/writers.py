"""Reports on parallel batch writes. A task is a single try at writing one slice of an attempt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions.measures import total
from eventweir.operators.joins import lookup_join
from eventweir.reports.attempts import (
    BATCH_KEY,
    duration_seconds,
    deduplicate_attempts,
    is_successful,
)


def summarize_write_tasks(tasks: DataFrame, attempts: DataFrame) -> DataFrame:
    """Aggregate tasks, failures, retries, rows, durations and slowest-task counts by run and slice."""
    timed_tasks = tasks.withColumn(
        "seconds", F.when(is_successful(), duration_seconds())
    )
    max_durations = timed_tasks.groupBy("attempt_id").agg(
        F.max("seconds").alias("longest")
    )
    attempt_lookup = deduplicate_attempts(attempts, "run_id").join(
        max_durations, "attempt_id"
    )
    return (
        lookup_join(timed_tasks, attempt_lookup, ["attempt_id"], "inner")
        .groupBy("run_id", "slice_no")
        .agg(
            F.count("*").alias("n_tasks"),
            F.count_if(~is_successful()).alias("n_failed"),
            F.count_if(F.col("try_no") > 0).alias("n_retries"),
            total(F.when(is_successful(), F.col("n_rows"))).alias("rows_written"),
            F.avg("seconds").alias("avg_seconds"),
            F.max("seconds").alias("max_seconds"),
            F.count_if(F.col("seconds") == F.col("longest")).alias("n_slowest"),
        )
    )


def find_partial_commits(tasks: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return failed attempts with committed slices, flagging those that a later retry repaired."""
    slices = tasks.groupBy("attempt_id", "slice_no").agg(
        F.bool_or(is_successful()).alias("committed"),
        F.min_by("n_rows", F.when(is_successful(), F.col("task_id"))).alias("n_rows"),
    )
    commit_stats = (
        slices.groupBy("attempt_id")
        .agg(
            F.count("*").alias("n_slices"),
            F.count_if("committed").alias("n_committed"),
            total("n_rows").alias("rows_committed"),
        )
        .filter(F.col("n_committed") > 0)
    )

    join_keys = [*BATCH_KEY, "sink"]
    failures = deduplicate_attempts(
        attempts.filter(~is_successful()), *join_keys, "start_ts"
    )
    successes = (
        attempts.filter(is_successful())
        .groupBy(*join_keys)
        .agg(F.max("start_ts").alias("last_ok"))
    )
    is_repaired = (F.col("last_ok") > F.col("start_ts")).eqNullSafe(True)
    return lookup_join(
        failures.join(commit_stats, "attempt_id"), successes, join_keys
    ).select(
        "attempt_id",
        *BATCH_KEY,
        *commit_stats.columns[1:],
        is_repaired.alias("repaired")
    )
