"""Data quality checks and queries for the event table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.measures import (
    duration_stats,
    is_purchase,
    is_view,
    type_counts,
)
from eventweir.functions.times import micros_between, utc_date
from eventweir.functions.values import ascii_lower, is_uuid
from eventweir.operators.ordered import RunningAggregate, with_running_aggregates
from eventweir.operators.quantiles import exact_percentile
from eventweir.schema import STORED_FIELDS
from eventweir.scratch import materialize


def verify(events: DataFrame) -> DataFrame:
    """Return a single row of table statistics and data quality violation counts."""
    # Count distinct ids in a separate subquery so that only the ids are shuffled.
    n_ids = events.agg(F.count_distinct(ascii_lower("event_id"))).scalar()
    audit = events.agg(
        F.count("*").alias("n_rows"),
        F.count_if(~is_uuid("event_id")).alias("n_bad_ids"),
        *type_counts(),
        F.count_if(~is_view() & ~is_purchase()).alias("n_other_types"),
        F.count_if(is_purchase() & F.col("price").isNull()).alias("n_unpriced"),
        F.count_if(F.col("ingestion_timestamp").isNull()).alias("n_unstamped"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
        F.max("ingestion_timestamp").alias("last_ingestion"),
    )
    return audit.select("n_rows", n_ids.alias("n_ids"), *audit.columns[1:])


def type_distribution(events: DataFrame) -> DataFrame:
    """Return each event type's count and percentage, rounded half up to two decimal places."""
    counts = events.groupBy("event_type").agg(F.count("*").alias("n_events"))
    n_total = events.agg(F.count("*")).scalar()
    # Use integer arithmetic because floating-point error can round an exact half either way.
    basis_points = F.call_function(
        "div", 20_000 * F.col("n_events") + n_total, 2 * n_total
    )
    return counts.withColumn("percentage", basis_points / 100)


def latest(events: DataFrame, size: int = 10) -> DataFrame:
    """Return the last ``size`` ingested events, ranked in ``place``; ties go to the lowest id."""
    ingestion_ts = F.col("ingestion_timestamp")
    sort_key = F.struct(
        ingestion_ts.isNull().alias("unstamped"),
        (-F.unix_micros(ingestion_ts)).alias("age"),
        *STORED_FIELDS,
    )
    latest_events = events.orderBy(ingestion_ts.desc_nulls_last(), "event_id").limit(
        size
    )
    ranked = latest_events.select(
        F.posexplode(F.sort_array(F.collect_list(sort_key))).alias("i", "row")
    )
    return ranked.select(
        (F.col("i") + 1).alias("place"), *(f"row.{name}" for name in STORED_FIELDS)
    )


def growth(events: DataFrame) -> DataFrame:
    """Return the rows added and the cumulative row count at each ingestion timestamp.

    Rows with a null ingestion timestamp are included in every cumulative count.
    """
    batches = events.groupBy("ingestion_timestamp").agg(F.count("*").alias("n_rows"))
    running_totals = with_running_aggregates(
        materialize(batches, "batches"),
        [],
        ["ingestion_timestamp"],
        {"n_total": RunningAggregate(F.sum, "n_rows")},
    )
    return running_totals.dropna(subset="ingestion_timestamp")


def filter_by_time_range(
    events: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return events with an event time from ``start`` (inclusive) to ``end`` (exclusive)."""
    event_ts = F.col("event_timestamp")
    return events.filter((event_ts >= start) & (event_ts < end))


def filter_by_event_type(events: DataFrame, event_type: str) -> DataFrame:
    """Return events whose type exactly matches ``event_type``."""
    return events.filter(F.col("event_type") == event_type)


def filter_by_user(events: DataFrame, user_id: int | Column) -> DataFrame:
    """Return all events for ``user_id``."""
    return events.filter(F.col("user_id") == user_id)


def last_active_user(events: DataFrame) -> Column:
    """Return a scalar subquery for the latest event's user id; ties go to the lowest user id."""
    latest_first = events.orderBy(F.desc("event_timestamp"), "user_id")
    return latest_first.limit(1).select("user_id").scalar()


def ingestion_delays(events: DataFrame) -> DataFrame:
    """Return ingestion latency statistics per ingestion date, including the exact p95."""
    delays = events.filter(F.col("ingestion_timestamp").isNotNull()).select(
        utc_date("ingestion_timestamp").alias("ingestion_date"),
        micros_between("event_timestamp", "ingestion_timestamp").alias("micros"),
    )
    daily_stats = delays.groupBy("ingestion_date").agg(
        F.count("*").alias("n_events"),
        F.count_if(F.col("micros") < 0).alias("n_negative"),
        *duration_stats(F.col("micros") / 1e6),
    )
    daily_p95 = exact_percentile(delays, ["ingestion_date"], "micros", 95).select(
        "ingestion_date", (F.col("percentile") / 1e6).alias("p95_seconds")
    )
    return daily_stats.join(daily_p95, "ingestion_date")
