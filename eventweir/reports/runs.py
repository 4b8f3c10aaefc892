"""Ingestion performance and reliability metrics, computed from progress reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.measures import duration_stats, percent, total
from eventweir.functions.times import seconds_between
from eventweir.operators.dedupe import first_per_key
from eventweir.operators.joins import lookup_join
from eventweir.operators.ordered import RunningAggregate, with_running_aggregates
from eventweir.operators.summaries import with_share
from eventweir.reports.attempts import (
    BATCH_KEY,
    QUARANTINE_SINK,
    TABLE_SINK,
    duration_seconds,
    deduplicate_attempts,
    first_commit_time,
    is_successful,
    filter_table_writes,
)
from eventweir.scratch import materialize


def performance(attempts: DataFrame) -> DataFrame:
    """Summarise table writes per run: batches, success rate, records, throughput and durations.

    A batch's row count and duration come from its commit, the first successful attempt.
    """
    writes = deduplicate_attempts(
        filter_table_writes(attempts),
        *BATCH_KEY,
        "status",
        "n_rows",
        "start_ts",
        "end_ts",
    )
    commit_order = F.when(is_successful(), F.col("attempt_id"))
    batches = writes.groupBy(*BATCH_KEY).agg(
        F.count("*").alias("n_attempts"),
        F.bool_or(is_successful()).alias("committed"),
        F.min_by("n_rows", commit_order).alias("n_rows"),
        F.min_by(duration_seconds(), commit_order).alias("seconds"),
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
    )
    runtime = seconds_between(F.min("start_ts"), F.max("end_ts"))
    records_per_second = F.try_divide(total("n_rows"), F.when(runtime > 0, runtime))
    return batches.groupBy("run_id").agg(
        F.sum("n_attempts").alias("n_attempts"),
        F.count("*").alias("n_batches"),
        F.count_if("committed").alias("n_committed"),
        percent(F.count_if("committed"), F.count("*")).alias("success_pct"),
        total("n_rows").alias("n_records"),
        F.avg("n_rows").alias("avg_records"),
        runtime.alias("runtime_seconds"),
        records_per_second.alias("records_per_second"),
        (60 * records_per_second).alias("records_per_minute"),
        *duration_stats("seconds"),
    )


def compute_batch_shares(attempts: DataFrame) -> DataFrame:
    """Return each committed batch's size, duration, share of its run's rows and cumulative rows."""
    successful_writes = filter_table_writes(attempts).filter(is_successful())
    write_metrics = successful_writes.select(
        *BATCH_KEY,
        "attempt_id",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        duration_seconds().alias("batch_seconds"),
    )
    commits = first_per_key(write_metrics, BATCH_KEY, ["attempt_id"]).drop("attempt_id")
    shares = materialize(with_share(commits, ["run_id"], "n_rows"), "commits")
    return with_running_aggregates(
        shares,
        ["run_id"],
        ["batch_id"],
        {"rows_so_far": RunningAggregate(F.sum, "n_rows")},
    )


def phase_shares(attempts: DataFrame) -> DataFrame:
    """Return each phase's total duration and share across successful writes, per run and sink."""
    phase_totals = (
        deduplicate_attempts(
            attempts.filter(is_successful()), "run_id", "sink", "phases"
        )
        .select("run_id", "sink", F.inline("phases"))
        .dropna(subset="millis")
        .groupBy("run_id", "sink", F.coalesce("phase", F.lit("unknown")).alias("phase"))
        .agg(F.sum("millis").alias("total_millis"))
    )
    return with_share(phase_totals, ["run_id", "sink"], "total_millis")


def compute_sink_drift(attempts: DataFrame) -> DataFrame:
    """Return each batch's table and quarantine commit times and the lag between them."""
    in_table = F.col("table_done").isNotNull()
    in_quarantine = F.col("quarantine_done").isNotNull()
    written_to = (
        F.when(in_table & in_quarantine, "both")
        .when(in_table, TABLE_SINK)
        .when(in_quarantine, QUARANTINE_SINK)
        .otherwise("neither")
    )
    batches = attempts.groupBy(*BATCH_KEY).agg(
        first_commit_time(TABLE_SINK).alias("table_done"),
        first_commit_time(QUARANTINE_SINK).alias("quarantine_done"),
    )
    drift = seconds_between("table_done", "quarantine_done")
    return batches.withColumns({"drift_seconds": drift, "written_to": written_to})


def count_batch_writes(attempts: DataFrame) -> DataFrame:
    """Count the batches written once, more than once or never, per run and sink.

    A run's expected batch ids range from 0 to the highest id reported by any of its sinks.
    ``n_never_tried`` counts those with no reported attempt for the sink. The table and quarantine
    sinks are included even if they have no attempts.
    """
    batches = (
        deduplicate_attempts(attempts, *BATCH_KEY, "sink", "status")
        .groupBy(*BATCH_KEY, "sink")
        .agg(F.count_if(is_successful()).alias("n_writes"))
    )
    audited_sinks = F.array_distinct(
        F.array("sink", F.lit(TABLE_SINK), F.lit(QUARANTINE_SINK))
    )
    n_writes = F.when(F.col("audited") == F.col("sink"), F.col("n_writes"))
    sink_counts = (
        batches.withColumn("audited", F.explode(audited_sinks))
        .groupBy("run_id", "audited")
        .agg(
            F.count_if(n_writes == 1).alias("n_written_once"),
            F.count_if(n_writes > 1).alias("n_written_again"),
            F.count_if(n_writes == 0).alias("n_never_written"),
            F.count(n_writes).alias("n_tried"),
            F.least(F.min("batch_id"), F.lit(0)).alias("first"),
            F.max("batch_id").alias("last"),
        )
    )
    run_window = Window.partitionBy("run_id")
    n_expected = F.max("last").over(run_window) - F.min("first").over(run_window) + 1
    audit = sink_counts.withColumn("n_never_tried", n_expected - F.col("n_tried"))
    return audit.withColumnRenamed("audited", "sink").drop("n_tried", "first", "last")


def outages(attempts: DataFrame) -> DataFrame:
    """Group consecutive failed writes into outages per run and sink, with the time to recovery."""
    partition_by = ["run_id", "sink"]
    order_by = ["start_ts", "attempt_id"]
    deduplicated = materialize(
        deduplicate_attempts(attempts, *partition_by, "start_ts", "end_ts", "status"),
        "attempts",
    )
    # Gaps and islands: an outage's failures and the success that ends it share a prior success count.
    n_prior_successes = RunningAggregate(
        F.sum, F.when(is_successful(), 1), exclusive=True
    )
    attempt_groups = (
        with_running_aggregates(
            deduplicated, partition_by, order_by, {"episode": n_prior_successes}
        )
        .groupBy(*partition_by, "episode")
        .agg(
            F.min(F.struct(*order_by)).alias("first"),
            F.count_if(~is_successful()).alias("n_attempts"),
            F.max(F.when(is_successful(), F.col("end_ts"))).alias("recovered_at"),
        )
    )
    return attempt_groups.filter(F.col("n_attempts") > 0).select(
        F.col("first.attempt_id").alias("first_attempt_id"),
        *partition_by,
        F.col("first.start_ts").alias("began_at"),
        "n_attempts",
        "recovered_at",
        seconds_between("first.start_ts", "recovered_at").alias("outage_seconds"),
    )


def fit_duration_model(attempts: DataFrame) -> DataFrame:
    """Fit a least-squares regression of write duration on row count per sink, with R-squared."""
    has_row_count_variance = F.min("n_rows") < F.max("n_rows")
    has_duration_variance = F.min("seconds") < F.max("seconds")
    r_squared = F.try_divide(
        F.pow(F.covar_pop("seconds", "n_rows"), 2),
        F.var_pop("seconds") * F.var_pop("n_rows"),
    )
    return (
        _get_write_durations(attempts)
        .groupBy("sink")
        .agg(
            F.count("*").alias("n_attempts"),
            F.when(has_row_count_variance, F.regr_intercept("seconds", "n_rows")).alias(
                "fixed_seconds"
            ),
            F.when(has_row_count_variance, F.regr_slope("seconds", "n_rows")).alias(
                "seconds_per_row"
            ),
            F.when(has_row_count_variance & has_duration_variance, r_squared).alias(
                "r_squared"
            ),
        )
    )


def find_slow_writes(attempts: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return writes exceeding ``factor`` times the duration predicted by ``fit_duration_model``."""
    expected_seconds = F.col("fixed_seconds") + F.col("n_rows") * F.col(
        "seconds_per_row"
    )
    return (
        lookup_join(
            _get_write_durations(attempts),
            fit_duration_model(attempts),
            ["sink"],
            "inner",
        )
        .filter((expected_seconds > 0) & (F.col("seconds") > factor * expected_seconds))
        .withColumn("expected_seconds", expected_seconds)
        .select(
            "attempt_id", *BATCH_KEY, "sink", "n_rows", "seconds", "expected_seconds"
        )
    )


def _get_write_durations(attempts: DataFrame) -> DataFrame:
    return (
        deduplicate_attempts(
            attempts.filter(is_successful()),
            *BATCH_KEY,
            "sink",
            "n_rows",
            "start_ts",
            "end_ts",
        )
        .withColumn("seconds", duration_seconds())
        .dropna(subset=["n_rows", "seconds"])
    )
