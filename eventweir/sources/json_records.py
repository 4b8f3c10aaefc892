"""Parse JSON lines into typed events.

Spark's JSON parser is lenient in two ways that matter here. First, ``"7"`` and ``7`` are
indistinguishable when read as strings, so every JSON string, including keys, is prefixed with a
marker before parsing. Second, content after the first value on a line is ignored, so the line is
wrapped in an array where a sentinel element must follow it. The sentinel's key has no marker, so
no input line can spoof it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    MapType,
    StringType,
    StructType,
)

from eventweir.functions.values import (
    cast_to_schema,
    is_blank,
    read_integer,
    read_number,
    read_time,
)
from eventweir.schema import EVENT_SCHEMA, EVENT_FIELDS, build_schema

# Event fields added by newer producers. The channel is nested in the "context" object.
ADDED_FIELDS_SCHEMA = build_schema(
    currency=StringType(), quantity=IntegerType(), channel=StringType()
)

_STRING_MARKER = "~"
_JSON_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_END_SENTINEL = "closing"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_json(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank line with ``parse_json_fields``."""
    return parse_json_fields(lines_df.filter(~is_blank("line")))


def parse_json_fields(lines_df: DataFrame) -> DataFrame:
    """Append the event columns, the ``ADDED_FIELDS_SCHEMA`` columns and ``broken``.

    Unless a line is exactly one JSON object, it is flagged as ``broken`` and its fields are null.
    Fields are matched by name, duplicate keys keep the last value, and type mismatches yield null.
    """
    raw_schema = _build_string_schema(*EVENT_FIELDS, "currency", "quantity", "context")

    def get_field(name: str) -> Column:
        return F.col("_object")[_STRING_MARKER + name]

    context = F.when(get_field("context").startswith("{"), get_field("context"))
    parsed_fields = {
        "event_id": _extract_string(get_field("event_id")),
        "user_id": read_integer(get_field("user_id")),
        "product_id": read_integer(get_field("product_id")),
        "event_type": _extract_string(get_field("event_type")),
        "price": read_number(get_field("price")),
        "event_timestamp": read_time(_extract_string(get_field("event_timestamp"))),
        "currency": _extract_string(get_field("currency")),
        "quantity": read_integer(get_field("quantity")),
        "channel": _extract_string(
            F.from_json(context, _build_string_schema("channel"))[
                _STRING_MARKER + "channel"
            ]
        ),
        "broken": F.col("_object").isNull(),
    }
    parsed_df = _with_parsed_object(
        lines_df, raw_schema.add(_END_SENTINEL, StringType())
    ).withColumns(parsed_fields)
    return parsed_df.select(
        *lines_df.columns,
        *cast_to_schema(build_schema(EVENT_SCHEMA, ADDED_FIELDS_SCHEMA)),
        "broken",
    )


def explode_json_fields(lines_df: DataFrame) -> DataFrame:
    """Explode each line into one row per top-level field, with ``member_name`` and ``json_kind``."""
    parsed_df = _with_parsed_object(lines_df, MapType(StringType(), StringType()))
    entries = F.map_entries("_object")
    keys = F.map_keys("_object")

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) == F.size(keys) - index

    deduped_entries = F.when(
        F.size(F.array_distinct(keys)) == F.size(keys), entries
    ).otherwise(F.filter(entries, is_last_occurrence))
    return parsed_df.select(*lines_df.columns, F.inline(deduped_entries)).select(
        *lines_df.columns,
        _extract_string(F.col("key")).alias("member_name"),
        _infer_json_type(F.col("value")).alias("json_kind"),
    )


def _with_parsed_object(lines_df: DataFrame, object_type: DataType) -> DataFrame:
    """Add ``_object``: the parsed line with marker-prefixed strings, or null if it is malformed."""
    marked_line = F.regexp_replace(
        "line", _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"'
    )
    document = F.concat(
        F.lit('{"items":['), marked_line, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    schema = build_schema(items=ArrayType(object_type), unreadable=StringType())
    # Use a generator so the JSON is parsed once, however many downstream filters reference it.
    parsed_df = lines_df.select(
        *lines_df.columns,
        F.explode(F.array(F.from_json(document, schema, _STRICT_JSON_OPTIONS))).alias(
            "_parsed"
        ),
    )
    items = F.col("_parsed.items")
    is_valid = (
        F.col("_parsed.unreadable").isNull()
        & F.get(items, 1)[_END_SENTINEL].isNotNull()
    )
    return parsed_df.select(
        *lines_df.columns, F.when(is_valid, F.get(items, 0)).alias("_object")
    )


def _build_string_schema(*names: str) -> StructType:
    return build_schema(**{_STRING_MARKER + name: StringType() for name in names})


def _extract_string(value: Column) -> Column:
    return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))


def _infer_json_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
