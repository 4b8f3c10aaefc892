"""Deduplication by key.

These use aggregates rather than windows: partial aggregation runs before the shuffle, so a key with
millions of duplicates reaches its reducer as one row per task. Null keys are grouped together.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions import ColumnOrName


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order``, plus ``aggregates`` computed over all its rows."""
    return _deduplicate_by_key(df, keys, order, F.min_by, aggregates)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: Column
) -> DataFrame:
    """Return each key's last row by ``order``, plus ``aggregates`` computed over all its rows."""
    return _deduplicate_by_key(df, keys, order, F.max_by, aggregates)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    select_row: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    non_key_fields = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        select_row(non_key_fields, F.struct(*order)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return deduplicated.select(*keys, "_row.*", *aggregates).select(
        *df.columns, *aggregates
    )
