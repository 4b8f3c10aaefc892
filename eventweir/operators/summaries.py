"""Percent-of-total, top-N and rolling window operators for pre-aggregated data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions import ColumnOrName
from eventweir.functions.measures import percent
from eventweir.operators.joins import lookup_join


def with_share(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``share_pct``: the row's ``value_col`` as a percentage of the total for its key."""
    totals = df.groupBy(*keys).agg(F.sum(value_col).alias("_total"))
    joined = lookup_join(df, totals, keys).withColumn(
        "share_pct", percent(value_col, "_total")
    )
    return joined.drop("_total")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, with a 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so a hot key is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def with_rolling_aggregates(
    daily: DataFrame, date_col: str, n_days: int, **aggregates: Column
) -> DataFrame:
    """Add ``aggregates`` over a window of ``n_days`` calendar days ending on each row's date."""
    non_date_fields = F.struct(*(name for name in daily.columns if name != date_col))
    windows = (
        daily.withColumn("_ahead", F.explode(F.lit(list(range(n_days)))))
        .groupBy(F.date_add(date_col, "_ahead").alias(date_col))
        .agg(
            F.first(
                F.when(F.col("_ahead") == 0, non_date_fields), ignorenulls=True
            ).alias("_last_day"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    return windows.dropna(subset="_last_day").select(
        date_col, "_last_day.*", *aggregates
    )
