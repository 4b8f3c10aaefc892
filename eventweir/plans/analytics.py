"""Queries, dashboards and models over the stored events."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.models import browsing, propensity, recommend, segments
from eventweir.reports import shop, sketches, table
from eventweir.schema import PURCHASE
from eventweir.scratch import create_scratch_dir
from eventweir.sources.tables import read_table

PERIOD_START = datetime(2025, 2, 10, 18, tzinfo=UTC)
PERIOD_END = datetime(2025, 2, 12, 6, tzinfo=UTC)
MODEL_CUTOFF = datetime(2025, 2, 24, tzinfo=UTC)


def verify_event_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the stored rows and audit them against the table's rules."""
    return table.verify(_read_stored_events(spark, sf_dir))


def event_type_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events by type, with each type's percentage of the total."""
    return table.type_distribution(_read_stored_events(spark, sf_dir))


def latest_events(spark: SparkSession, sf_dir: str, limit: int = 10) -> DataFrame:
    """Return the ``limit`` most recently ingested events."""
    return table.latest(_read_stored_events(spark, sf_dir), limit)


def table_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the growth in the table's row count per micro-batch."""
    return table.growth(_read_stored_events(spark, sf_dir))


def lookup_time_range(
    spark: SparkSession,
    sf_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Return the events in the given time range."""
    return table.filter_by_time_range(_read_stored_events(spark, sf_dir), start, end)


def lookup_event_type(
    spark: SparkSession, sf_dir: str, event_type: str = PURCHASE
) -> DataFrame:
    """Return the events of the given type."""
    return table.filter_by_event_type(_read_stored_events(spark, sf_dir), event_type)


def lookup_user(
    spark: SparkSession, sf_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return the events for ``user_id``, defaulting to the most recently active user."""
    events = _read_stored_events(spark, sf_dir)
    return table.filter_by_user(
        events, table.last_active_user(events) if user_id is None else user_id
    )


def ingestion_delay_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily ingestion delay statistics."""
    return table.ingestion_delays(_read_stored_events(spark, sf_dir))


def daily_shop_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate views, purchases, users, buyers and revenue per day, with a seven-day trend."""
    return shop.daily_summary(_read_stored_events(spark, sf_dir))


def product_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the view-to-purchase funnel and revenue for each product."""
    return shop.product_funnel(_read_stored_events(spark, sf_dir))


def weekly_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute weekly cohort retention, grouping users by the week they were first seen."""
    return shop.weekly_retention(_read_stored_events(spark, sf_dir))


def approx_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and seven-day active users from one persisted sketch per day."""
    sketch_table = sketches.user_sketch_table(
        spark, create_scratch_dir(spark, "user-sketches")
    )
    sketches.add_to_user_sketches(
        sketch_table, _read_stored_events(spark, sf_dir), load_id=None
    )
    return sketches.estimate_active_users(sketch_table.read())


def product_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank products based on how users navigate between them."""
    return browsing.rank_products(_read_stored_events(spark, sf_dir))


def product_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster products that users browse together."""
    return browsing.cluster_products(_read_stored_events(spark, sf_dir))


def purchase_propensity(
    spark: SparkSession, sf_dir: str, cutoff: datetime = MODEL_CUTOFF
) -> DataFrame:
    """Predict each user's purchase probability for the week from ``cutoff``, with actual labels."""
    events = _read_stored_events(spark, sf_dir)
    return propensity.with_purchase_labels(
        propensity.predict_purchase_propensity(events, cutoff), events, cutoff
    )


def recommend_products(
    spark: SparkSession, sf_dir: str, cutoff: datetime = MODEL_CUTOFF
) -> DataFrame:
    """Recommend ten new products to each user, training on the events before ``cutoff``."""
    return recommend.recommend(
        _read_stored_events(spark, sf_dir).filter(F.col("event_timestamp") < cutoff)
    )


def user_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group users into five segments by activity, spend and recency."""
    return segments.segment_users(_read_stored_events(spark, sf_dir))


def _read_stored_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "stored_events")
