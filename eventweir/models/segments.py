"""User segmentation by activity, spend and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions.measures import is_purchase, sum_money, type_counts
from eventweir.functions.times import utc_date
from eventweir.scratch import materialize

FEATURE_COLUMNS = ("n_views", "n_purchases", "spend", "idle_days")


def build_segmentation_features(events: DataFrame) -> DataFrame:
    """Compute each user's views, purchases, spend and idle days as of the latest event overall."""
    purchase_amount = F.when(is_purchase() & (F.col("price") > 0), F.col("price"))
    last_day = utc_date(F.max("event_timestamp"))
    users = events.groupBy("user_id").agg(
        *type_counts(),
        sum_money(purchase_amount).alias("spend"),
        last_day.alias("last_day")
    )
    idle_days = F.datediff(events.agg(last_day).scalar(), "last_day")
    return users.withColumn("idle_days", idle_days).select("user_id", *FEATURE_COLUMNS)


def segment_users(events: DataFrame, n_segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each user's features and ``segment``, using k-means on standardized log features.

    The log transform prevents a few very heavy users from forming their own clusters.
    """
    users = materialize(build_segmentation_features(events), "traits")
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))
    log_features = F.array(
        *(F.log1p(F.col(name).cast("double")) for name in FEATURE_COLUMNS)
    )
    features_df = users.withColumn("logarithms", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
    features_df = scaler.fit(features_df).transform(features_df)
    k_means = KMeans(
        k=n_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return (
        k_means.fit(features_df)
        .transform(features_df)
        .select(*users.columns, "segment")
    )
