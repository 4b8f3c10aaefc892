"""Operational reports on past job runs, built from their progress reports, file lists and logs."""

from pyspark.sql import DataFrame, SparkSession

from eventweir.reports import latency, logs, runs, writers
from eventweir.sources.tables import read_table


def run_performance_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report batch and record counts, throughput, batch durations and success rate per run."""
    return runs.performance(_read_batch_attempts(spark, sf_dir))


def batch_size_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each micro-batch's size, processing time and share of its run's records."""
    return runs.compute_batch_shares(_read_batch_attempts(spark, sf_dir))


def phase_time_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of batch time spent in each phase."""
    return runs.phase_shares(_read_batch_attempts(spark, sf_dir))


def sink_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare when each micro-batch was written to the table and to the quarantine."""
    return runs.compute_sink_drift(_read_batch_attempts(spark, sf_dir))


def exactly_once_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the micro-batches written exactly once, more than once or never, per run and sink."""
    return runs.count_batch_writes(_read_batch_attempts(spark, sf_dir))


def outage_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group consecutive failed writes into outages and report the time to recovery."""
    return runs.outages(_read_batch_attempts(spark, sf_dir))


def batch_duration_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the fixed overhead and per-row cost of a micro-batch for each sink."""
    return runs.fit_duration_model(_read_batch_attempts(spark, sf_dir))


def slow_batch_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find writes that took more than twice the duration predicted for their size."""
    return runs.find_slow_writes(_read_batch_attempts(spark, sf_dir))


def end_to_end_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the latency from file availability to commit for each run."""
    return latency.compute_end_to_end_latency(
        read_table(spark, sf_dir, "source_files"), _read_batch_attempts(spark, sf_dir)
    )


def file_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the backlog, in files and bytes, at the start of each table write."""
    return latency.compute_backlog(
        read_table(spark, sf_dir, "source_files"), _read_batch_attempts(spark, sf_dir)
    )


def write_task_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report rows, duration, failures, retries and stragglers per partition of the table write."""
    tasks = read_table(spark, sf_dir, "write_tasks")
    return writers.summarize_write_tasks(tasks, _read_batch_attempts(spark, sf_dir))


def partial_commit_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find failed batches that partially committed, and report whether a retry completed them."""
    tasks = read_table(spark, sf_dir, "write_tasks")
    return writers.find_partial_commits(tasks, _read_batch_attempts(spark, sf_dir))


def parse_log_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the logs into one row per entry, including its stack trace."""
    return logs.entries(read_table(spark, sf_dir, "log_lines"))


def failure_cause_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count logged errors and affected runs by root-cause exception."""
    return logs.failure_causes(read_table(spark, sf_dir, "log_lines"))


def batch_metrics_from_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each micro-batch's row counts and write time from the job's log."""
    return logs.batch_metrics(read_table(spark, sf_dir, "log_lines"))


def shutdown_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how each job execution terminated, with its startup and shutdown durations."""
    return logs.job_lives(read_table(spark, sf_dir, "log_lines"))


def missed_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find files that were written but never ingested, or ingested with no record of a write."""
    files = read_table(spark, sf_dir, "source_files")
    return logs.find_missed_files(read_table(spark, sf_dir, "log_lines"), files)


def _read_batch_attempts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "batch_attempts")
