"""A feature table with one current row per user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, TimestampType

from eventweir.functions.measures import is_purchase, revenue, type_counts
from eventweir.schema import MONEY_TOTAL_TYPE, build_schema
from eventweir.sinks.keyed_table import KeyedTable
from eventweir.streaming.lifecycle import Checkpoint, start_stream, upsert_into


def user_feature_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table with one row per user: event counts, spend, and first and last activity."""
    schema = build_schema(
        user_id=LongType(),
        n_views=LongType(),
        n_purchases=LongType(),
        spend=MONEY_TOTAL_TYPE,
        first_seen=TimestampType(),
        last_seen=TimestampType(),
        last_purchase=TimestampType(),
        last_product_id=LongType(),
    )
    return KeyedTable(spark, path, schema, ["user_id"])


def start_user_features(
    events: DataFrame, features: KeyedTable, checkpoint: Checkpoint
) -> StreamingQuery:
    """Upsert features for the users updated in each micro-batch. Events may arrive out of order."""
    features_df = events.groupBy("user_id").agg(
        *type_counts(),
        revenue().alias("spend"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
        F.max(F.when(is_purchase(), F.col("event_timestamp"))).alias("last_purchase"),
        F.max(F.struct("event_timestamp", "product_id"))["product_id"].alias(
            "last_product_id"
        ),
    )
    return start_stream(features_df, upsert_into(features), checkpoint)
