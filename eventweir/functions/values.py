"""Safe parsing of untrusted values. Unparseable input becomes null and never raises an error."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventweir.functions import ColumnOrName, column
from eventweir.schema import MONEY_TYPE

# Formats accepted from producers. Spark's casts are more lenient ("12d", "2025", " 7 "), so each
# string is matched against a pattern before casting.
UUID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)
_HAS_UPPERCASE_PATTERN = r"\A[^A-Z]*+[A-Z]"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def is_blank(text: ColumnOrName) -> Column:
    """Return whether ``text`` is empty or contains only spaces."""
    return F.ltrim(text) == ""


def is_uuid(text: ColumnOrName) -> Column:
    """Return whether ``text`` exactly matches the 8-4-4-4-12 hex UUID format, ignoring case."""
    return column(text).rlike(UUID_PATTERN)


def canonical_id(text: ColumnOrName) -> Column:
    """Lowercase UUIDs, since either case identifies the same event. Other strings are unchanged."""
    return _lowercase_if(
        column(text).rlike(_HAS_UPPERCASE_PATTERN) & is_uuid(text), text
    )


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return _lowercase_if(column(text).rlike(_HAS_UPPERCASE_PATTERN), text)


def as_money(number: ColumnOrName) -> Column:
    """Round a double to cents, half away from zero; null on NaN, infinity or overflow."""
    return column(number).try_cast(MONEY_TYPE)


def cast_to_schema(schema: StructType) -> list[Column]:
    """Cast each column in ``schema`` to its declared type, returning null where the cast fails."""
    return [
        F.col(field.name).try_cast(field.dataType).alias(field.name) for field in schema
    ]


def read_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed string of digits as a 32-bit integer."""
    return F.when(column(text).rlike(_INTEGER_PATTERN), column(text).try_cast("int"))


def read_number(text: ColumnOrName) -> Column:
    """Trim spaces and parse a decimal number with optional sign and exponent as a double."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_NUMBER_PATTERN), trimmed.try_cast("double"))


def read_time(text: ColumnOrName) -> Column:
    """Trim spaces and parse an ISO date or timestamp, assuming UTC unless it has an offset."""
    trimmed = F.trim(text)
    with_timezone = (
        F.when(
            trimmed.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"),
            F.concat(trimmed, F.lit("Z")),
        )
        .when(
            trimmed.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"),
            trimmed,
        )
        .when(
            trimmed.rlike(rf"\A{_DATE_PATTERN}\z"),
            F.concat(trimmed, F.lit(" 00:00:00Z")),
        )
    )
    return with_timezone.try_cast("timestamp_ltz")


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order; empty if none is true."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def _lowercase_if(condition: Column, text: ColumnOrName) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(condition, lowercased).otherwise(column(text))
