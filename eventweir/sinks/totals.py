"""Incremental aggregation into keyed tables that hold running totals across all loads."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.operators.ranges import in_covering_ranges
from eventweir.sinks.keyed_table import KeyedTable


def upsert_totals(
    table: KeyedTable,
    increments_df: DataFrame,
    load_id: str | None,
    combine: Mapping[str, Callable[[str], Column]] | None = None,
    delete_when: Column | None = None,
) -> None:
    """Merge ``increments_df`` (one row per key) into ``table``, at most once per ``load_id``.

    Columns are summed unless ``combine`` maps them to another aggregate function. Only rows whose
    keys appear in ``increments_df`` are rewritten. If the table's first clustering column is a key,
    only the ranges of that column that cover ``increments_df`` are read.
    """
    keys = list(table.keys)
    range_filters = (
        in_covering_ranges(increments_df, name)
        for name in table.cluster_by[:1]
        if name in keys
    )
    existing_df = table.read(next(range_filters, None)).join(
        increments_df, keys, "left_semi"
    )
    measures = [name for name in table.schema.names if name not in keys]
    updated_df = (
        existing_df.unionByName(increments_df)
        .groupBy(*keys)
        .agg(*((combine or {}).get(name, F.sum)(name).alias(name) for name in measures))
    )
    table.upsert(updated_df, load_id, delete_when)
