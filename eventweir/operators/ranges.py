"""Range predicates on integer, date or timestamp columns that push down to the file scan.

Range bounds are integers: the values themselves, or days or microseconds since the epoch.
"""

from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.times import HOUR, micros

# Maps each type to (encode as integer, decode from integer, bucket width in encoded units).
_RANGE_CODECS: dict[
    str, tuple[Callable[[str], Column], Callable[[Column], Column], int]
] = {
    "timestamp": (F.unix_micros, F.timestamp_micros, micros(HOUR)),
    "date": (F.unix_date, F.date_from_unix_date, 1),
    "bigint": (F.col, lambda x: x, 1),
}


def covering_ranges(
    df: DataFrame, column_name: str, max_ranges: int = 16
) -> list[tuple[int, int]]:
    """Return up to ``max_ranges`` closed ranges that cover all values and skip the widest gaps.

    A few very late events get their own range instead of widening the main one. Only one row per
    bucket (hour, day or integer) is sorted.
    """
    encode, _, bucket_width = _get_range_codec(df, column_name)
    window = Window.partitionBy(F.isnull("low")).orderBy("low")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap = F.col("low").cast("double") - F.col("before")
    starts = (
        df.dropna(subset=column_name)
        .groupBy(F.floor(encode(column_name) / bucket_width))
        .agg(
            F.min(encode(column_name)).alias("low"),
            F.max(encode(column_name)).alias("high"),
        )
        .select(
            "low",
            F.lag("high").over(window).alias("before"),
            F.max("high").over(full_window),
        )
        .filter(gap.isNull() | (gap > bucket_width))
        .orderBy(gap.desc_nulls_first())
        .take(max_ranges)
    )
    starts.sort()
    ends = [start.before for start in starts[1:]] + [
        max_value for _, _, max_value in starts[:1]
    ]
    return [(start.low, end) for start, end in zip(starts, ends)]


def any_of(conditions: list[Column]) -> Column:
    """Combine ``conditions`` with OR. An empty list evaluates to false."""
    return reduce(or_, conditions, F.lit(False))


def in_covering_ranges(df: DataFrame, column_name: str) -> Column:
    """Build a predicate for whether ``column_name`` is within the ``covering_ranges`` of ``df``."""
    _, decode, _ = _get_range_codec(df, column_name)
    ranges = covering_ranges(df, column_name)
    return any_of(
        [
            F.col(column_name).between(decode(F.lit(low)), decode(F.lit(high)))
            for low, high in ranges
        ]
    )


def balanced_range_predicates(
    df: DataFrame, column_name: str, n_ranges: int
) -> list[Column]:
    """Build predicates for consecutive ranges with similar row counts. Nulls go in the first range.

    Equal values share a range, so there may be fewer than ``n_ranges``. No range is empty.
    """
    encode, decode, _ = _get_range_codec(df, column_name)
    probabilities = [i / n_ranges for i in range(1, n_ranges + 1)]
    n_rows, quantiles = df.agg(
        F.count("*"), F.percentile_approx(encode(column_name), probabilities)
    ).first()
    split_points = sorted(set(quantiles or []))[:-1]
    upper_filters = [
        F.col(column_name).isNull() | (F.col(column_name) <= decode(F.lit(end)))
        for end in split_points
    ]
    cumulative_filters = [F.lit(False), *upper_filters, F.lit(True)] if n_rows else []
    return [~previous & current for previous, current in pairwise(cumulative_filters)]


def _get_range_codec(df: DataFrame, column_name: str):
    return _RANGE_CODECS[df.schema[column_name].dataType.simpleString()]
