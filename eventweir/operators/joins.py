"""Joins that let adaptive query execution (AQE) split skewed partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup``, which has one row per key.

    AQE splits a skewed partition only if both sides come directly from a shuffle. A lookup table
    just grouped by the join keys does not: Spark reuses its partitioning and the hot key stays in
    one task. Null-safe equality hashes differently, so it restores that shuffle, and it also lets
    null keys match each other.
    """
    aliases = {key: f"_fact_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def with_match_flag(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean ``flag`` marking rows with a match in ``lookup``, which has one row per key."""
    joined = lookup_join(df, lookup.select(*keys, F.lit(True).alias(flag)), keys)
    return joined.withColumn(flag, F.col(flag).isNotNull())
