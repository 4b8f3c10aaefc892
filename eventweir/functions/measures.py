"""Business metric definitions shared by all reports and streams."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventweir.functions import ColumnOrName, column
from eventweir.schema import MONEY_TOTAL_TYPE, PURCHASE, VIEW


def is_view() -> Column:
    """Return whether the event is a product view."""
    return F.col("event_type") == VIEW


def is_purchase() -> Column:
    """Return whether the event is a purchase."""
    return F.col("event_type") == PURCHASE


def type_counts() -> list[Column]:
    """Return the ``n_views`` and ``n_purchases`` aggregate expressions."""
    return [
        F.count_if(is_view()).alias("n_views"),
        F.count_if(is_purchase()).alias("n_purchases"),
    ]


def total(values: ColumnOrName) -> Column:
    """Sum ``values``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))


def sum_money(amounts: ColumnOrName) -> Column:
    """Sum ``amounts`` as ``MONEY_TOTAL_TYPE``, returning 0 for empty or all-null input."""
    return total(amounts).cast(MONEY_TOTAL_TYPE)


def revenue() -> Column:
    """Sum the prices of purchase events. Prices on other event types are not revenue."""
    return sum_money(F.when(is_purchase(), F.col("price")))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return F.try_divide(column(numerator) * 100.0, denominator)


def duration_stats(seconds: ColumnOrName) -> list[Column]:
    """Return the ``min_seconds``, ``avg_seconds`` and ``max_seconds`` aggregate expressions."""
    return [
        F.min(seconds).alias("min_seconds"),
        F.avg(seconds).alias("avg_seconds"),
        F.max(seconds).alias("max_seconds"),
    ]
