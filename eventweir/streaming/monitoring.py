"""Streaming metrics for input data quality and job health."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from eventweir.functions.measures import percent
from eventweir.functions.times import time_bucket_start
from eventweir.operators.validation import BUSINESS_RULES, Rule, passes_rules
from eventweir.reports.attempts import is_successful
from eventweir.schema import EVENT_KEY, build_schema
from eventweir.sinks.keyed_table import KeyedTable
from eventweir.sinks.totals import upsert_totals
from eventweir.streaming.dedupe import keep_first_arrivals, deduplicate_map_side
from eventweir.streaming.lifecycle import (
    Checkpoint,
    MicroBatch,
    start_stream,
    upsert_into,
)


def validation_stats_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of read, duplicate, valid and invalid row counts per delivery batch."""
    columns = ["batch_id", "n_read", "n_duplicate", "n_valid", "n_invalid"]
    schema = build_schema(**dict.fromkeys(columns, LongType()))
    return KeyedTable(spark, path, schema, ["batch_id"], cluster_by=["batch_id"])


def start_validation_stats(
    deliveries: DataFrame,
    stats: KeyedTable,
    checkpoint: Checkpoint,
    rules: Sequence[Rule] = BUSINESS_RULES,
) -> StreamingQuery:
    """Start a stream that updates ``stats``, counting validity only for each event id's first row."""
    deduplicated = keep_first_arrivals(
        deliveries.select(
            *EVENT_KEY, "delivery_id", "batch_id", passes_rules(rules).alias("is_valid")
        ),
        EVENT_KEY,
        "delivery_id",
    )
    # Every delivery appears once with a null is_valid. First arrivals appear again with it set.
    stats_input = deduplicated.select("batch_id", "is_valid").unionByName(
        deliveries.select("batch_id"), allowMissingColumns=True
    )

    def update_stats(batch: MicroBatch) -> None:
        is_valid = F.col("is_valid")
        n_read = F.count_if(is_valid.isNull())
        increments = batch.rows.groupBy("batch_id").agg(
            n_read.alias("n_read"),
            (n_read - F.count(is_valid)).alias("n_duplicate"),
            F.count_if(is_valid).alias("n_valid"),
            F.count_if(~is_valid).alias("n_invalid"),
        )
        with batch.computed(increments) as materialized:
            upsert_totals(stats, materialized, batch.load_id)

    return start_stream(stats_input, update_stats, checkpoint)


def alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the alert table, with one row per run, sink and time window that had a failed write."""
    key_schema = build_schema(
        run_id=LongType(), sink=StringType(), window_start=TimestampType()
    )
    schema = build_schema(
        key_schema,
        n_attempts=LongType(),
        n_failed=LongType(),
        success_pct=DoubleType(),
        first_failure=TimestampType(),
    )
    return KeyedTable(spark, path, schema, key_schema.names)


def start_failure_alerts(
    attempts: DataFrame,
    alerts: KeyedTable,
    checkpoint: Checkpoint,
    window: timedelta = timedelta(minutes=5),
) -> StreamingQuery:
    """Start a stream that updates ``alerts`` from possibly late or duplicate progress reports."""
    reports = attempts.select("attempt_id", "run_id", "sink", "start_ts", "status")
    window_stats = (
        deduplicate_map_side(reports, ["attempt_id"])
        .dropDuplicates(["attempt_id"])
        .groupBy(
            "run_id",
            "sink",
            time_bucket_start("start_ts", window).alias("window_start"),
        )
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if(~is_successful()).alias("n_failed"),
            F.min(F.when(~is_successful(), F.col("start_ts"))).alias("first_failure"),
        )
        .withColumn(
            "success_pct",
            percent(F.col("n_attempts") - F.col("n_failed"), "n_attempts"),
        )
    )
    return start_stream(
        window_stats.filter(F.col("n_failed") > 0), upsert_into(alerts), checkpoint
    )
