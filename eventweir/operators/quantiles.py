"""Exact quantiles without sorting or collecting an entire group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.operators.joins import lookup_join
from eventweir.operators.ordered import RunningAggregate, with_running_aggregates
from eventweir.scratch import materialize

# Log-scale buckets are about 1.5% wide, so fewer than 6,000 cover all 64-bit values.
_BUCKETS_PER_LOG_UNIT = 64


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value_column: str, percent: int
) -> DataFrame:
    """Return the nearest-rank ``percentile`` of ``value_column`` at ``percent`` for each key.

    A coarse histogram locates the bucket containing the target rank, and only the distinct values
    in that bucket are sorted.
    """
    magnitude = F.floor(F.log1p(F.abs(value_column)) * _BUCKETS_PER_LOG_UNIT)
    bucketed = df.dropna(subset=value_column).select(
        *keys,
        value_column,
        F.when(F.col(value_column) < 0, -magnitude)
        .otherwise(magnitude)
        .alias("_bucket")
    )

    key_window = Window.partitionBy(*keys)
    target_rank = F.call_function(
        "div", F.sum("count").over(key_window) * percent + 99, F.lit(100)
    )
    preceding_count = F.sum("count").over(key_window.orderBy("_bucket")) - F.col(
        "count"
    )
    target_buckets = (
        bucketed.groupBy(*keys, "_bucket")
        .count()
        .withColumn("_rank_in_bucket", target_rank - preceding_count)
        .filter(F.col("_rank_in_bucket").between(1, F.col("count")))
        .drop("count")
    )

    candidates = (
        lookup_join(
            bucketed,
            materialize(target_buckets, "buckets"),
            [*keys, "_bucket"],
            "inner",
        )
        .groupBy(*keys, "_rank_in_bucket", value_column)
        .count()
    )
    candidates = materialize(candidates, "values")
    ranked = with_running_aggregates(
        candidates, keys, [value_column], {"_rank": RunningAggregate(F.sum, "count")}
    )
    at_or_above_target = ranked.filter(F.col("_rank") >= F.col("_rank_in_bucket"))
    return at_or_above_target.groupBy(*keys).agg(
        F.min(value_column).alias("percentile")
    )
