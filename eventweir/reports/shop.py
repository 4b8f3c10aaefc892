"""Aggregate tables for the shop dashboard.

Distinct user counts pre-aggregate by user to avoid skew. This distributes a hot date or product key
across all tasks and reduces a hot user key to one row per task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.measures import (
    is_purchase,
    is_view,
    sum_money,
    revenue,
    type_counts,
)
from eventweir.functions.times import utc_date
from eventweir.operators.summaries import with_rolling_aggregates


def daily_summary(events: DataFrame) -> DataFrame:
    """Return views, purchases, users, buyers, revenue and rolling 7-day revenue per UTC day."""
    daily_user_totals = events.groupBy(
        utc_date("event_timestamp").alias("event_date"), "user_id"
    ).agg(*type_counts(), revenue().alias("revenue"))
    daily_totals = daily_user_totals.groupBy("event_date").agg(
        F.sum("n_views").alias("n_views"),
        F.sum("n_purchases").alias("n_purchases"),
        F.count("*").alias("n_users"),
        F.count_if(F.col("n_purchases") > 0).alias("n_buyers"),
        sum_money("revenue").alias("revenue"),
    )
    return with_rolling_aggregates(
        daily_totals, "event_date", 7, revenue_7d=sum_money("revenue")
    )


def product_funnel(events: DataFrame) -> DataFrame:
    """Return viewers, buyers, view-to-purchase conversions and revenue per product."""
    event_time = F.col("event_timestamp")
    product_users = events.groupBy("product_id", "user_id").agg(
        F.min(F.when(is_view(), event_time)).alias("first_view"),
        F.max(F.when(is_purchase(), event_time)).alias("last_purchase"),
        revenue().alias("revenue"),
    )
    n_viewers = F.count("first_view")
    n_converted = F.count_if(F.col("last_purchase") >= F.col("first_view"))
    return product_users.groupBy("product_id").agg(
        n_viewers.alias("n_viewers"),
        F.count("last_purchase").alias("n_buyers"),
        n_converted.alias("n_converted"),
        F.try_divide(n_converted, n_viewers).alias("conversion_rate"),
        sum_money("revenue").alias("revenue"),
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts by first active week. Weeks start on Monday UTC."""
    visits = events.select(
        "user_id", F.trunc(utc_date("event_timestamp"), "week").alias("week")
    )
    # In both windows, each partition holds at most one row per calendar week.
    cohort_week = F.min("week").over(Window.partitionBy("user_id"))
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_week"))
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        visits.distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("n_active"))
        .withColumn("retention", F.col("n_active") / cohort_size)
    )
