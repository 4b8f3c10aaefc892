"""Ingestion latency and backlog metrics, from each run's landing files and progress reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.measures import duration_stats
from eventweir.functions.times import seconds_between
from eventweir.operators.joins import lookup_join
from eventweir.operators.ordered import RunningAggregate, with_running_aggregates
from eventweir.reports.attempts import (
    BATCH_KEY,
    TABLE_SINK,
    deduplicate_attempts,
    first_commit_time,
    filter_table_writes,
)
from eventweir.scratch import materialize


def with_commit_times(files: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add ``committed_at``: the first table commit time of the file's batch, or null if none."""
    batches = filter_table_writes(attempts).groupBy(*BATCH_KEY)
    return lookup_join(
        files,
        batches.agg(first_commit_time(TABLE_SINK).alias("committed_at")),
        BATCH_KEY,
    )


def compute_end_to_end_latency(files: DataFrame, attempts: DataFrame) -> DataFrame:
    """Summarise the latency from file availability to commit for each run."""
    return (
        with_commit_times(files, attempts)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_files"),
            F.count("committed_at").alias("n_committed"),
            *duration_stats(seconds_between("available_at", "committed_at")),
        )
    )


def file_latencies(ledger: DataFrame) -> DataFrame:
    """Add the landing-to-commit latency to each entry in an ingestion's file ledger."""
    return ledger.withColumn(
        "latency_seconds", seconds_between("available_at", "committed_at")
    )


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """Return one row with the ledger's file count and minimum, mean and maximum latency."""
    stats = duration_stats(F.col("latency_seconds"))
    return file_latencies(ledger).agg(F.count("*").alias("n_files"), *stats)


def compute_backlog(files: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the pending file count, bytes and oldest arrival at the start of each table write.

    A sweep line in reverse time order over each run avoids a range join between writes and files.
    A file enters the backlog at its commit time (or the start of the sweep if uncommitted) and
    exits at ``available_at``. The oldest file seen so far exits last, so the running minimum of
    ``available_at`` is correct whenever the backlog is non-empty.
    """

    def build_sweep_key(timestamp_col: str) -> Column:
        return (-F.unix_micros(timestamp_col)).alias("sweep")

    def build_delta(timestamp_col: str, sign: int) -> Column:
        bytes_delta = sign * F.col("size_bytes")
        return F.struct(
            build_sweep_key(timestamp_col),
            F.lit(sign).alias("files"),
            bytes_delta.alias("bytes"),
        )

    was_pending = F.col("committed_at").isNull() | (
        F.col("committed_at") > F.col("available_at")
    )
    delta_rows = F.inline(
        F.array(build_delta("committed_at", 1), build_delta("available_at", -1))
    )
    deltas = (
        with_commit_times(files, attempts)
        .filter(was_pending)
        .select("run_id", "file_id", "available_at", delta_rows)
    )
    writes = deduplicate_attempts(filter_table_writes(attempts), "run_id", "start_ts")
    write_starts = writes.select("run_id", "attempt_id", build_sweep_key("start_ts"))

    # Writes have a null file_id, so they sort before file deltas with the same timestamp.
    running_backlog = with_running_aggregates(
        materialize(
            deltas.unionByName(write_starts, allowMissingColumns=True), "sweep"
        ),
        ["run_id"],
        ["sweep", "file_id", "attempt_id"],
        {
            "n_waiting": RunningAggregate(F.sum, F.coalesce("files", F.lit(0))),
            "bytes_waiting": RunningAggregate(F.sum, F.coalesce("bytes", F.lit(0))),
            "oldest": RunningAggregate(F.min, "available_at"),
        },
    )
    oldest_pending = F.when(F.col("n_waiting") > 0, F.col("oldest"))
    return running_backlog.dropna(subset="attempt_id").select(
        "attempt_id",
        "run_id",
        "n_waiting",
        "bytes_waiting",
        oldest_pending.alias("oldest_available"),
    )
