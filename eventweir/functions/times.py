"""UTC date and timestamp arithmetic, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventweir.functions import ColumnOrName

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(instant: ColumnOrName, offset: timedelta) -> Column:
    """Shift ``instant`` by exactly ``offset``, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(instant) + micros(offset))


def time_bucket_index(instant: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` that contains ``instant``."""
    epoch_micros = F.unix_micros(instant)
    width_micros = F.lit(micros(width))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, width_micros), width_micros
    )


def time_bucket_start(instant: ColumnOrName, width: timedelta) -> Column:
    """Round ``instant`` down to a multiple of ``width``."""
    return F.timestamp_micros(time_bucket_index(instant, width) * micros(width))


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of ``instant``."""
    return F.date_from_unix_date(time_bucket_index(instant, DAY).cast("int"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / 1e6
