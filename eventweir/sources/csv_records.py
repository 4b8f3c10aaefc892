"""Parse CSV lines into typed events.

Fields map to ``EVENT_SCHEMA`` by position. An empty, missing or unparseable field becomes null
without affecting the other fields, so a malformed line cannot fail a job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.values import (
    cast_to_schema,
    is_blank,
    read_integer,
    read_number,
    read_time,
)
from eventweir.schema import EVENT_SCHEMA, EVENT_FIELDS

HEADER = ",".join(EVENT_FIELDS)

_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
# Maps each non-string field to its parser and the error code reported if parsing fails.
_FIELD_PARSERS = {
    "user_id": (read_integer, "bad_user_id"),
    "product_id": (read_integer, "bad_product_id"),
    "price": (read_number, "bad_price"),
    "event_timestamp": (read_time, "bad_timestamp"),
}


def is_data_line() -> Column:
    """Return a predicate on numbered lines that excludes the header (line 1) and blank lines."""
    return (F.col("line_no") != 1) & ~is_blank("line")


def parse_csv(lines_df: DataFrame, header: bool = True) -> DataFrame:
    """Parse each non-blank data line with ``parse_csv_fields``.

    If ``header`` is true, the first line of each file is skipped regardless of its content.
    """
    return parse_csv_fields(
        lines_df.filter(is_data_line() if header else ~is_blank("line"))
    )


def parse_csv_fields(lines_df: DataFrame) -> DataFrame:
    """Append the parsed event columns, ``n_cells`` and ``problem`` to ``lines_df``.

    ``problem`` holds the line's first field-count or parse error, and is null for a well-formed
    line.
    """
    raw_fields = {name: F.col(f"_{name}") for name in EVENT_FIELDS}
    tokenized_df = lines_df.withColumn("_cells", _cells(F.col("line"))).select(
        *lines_df.columns,
        F.size("_cells").alias("n_cells"),
        *(
            F.nullif(F.get("_cells", index), F.lit("")).alias(f"_{name}")
            for index, name in enumerate(EVENT_FIELDS)
        ),
    )
    parsed_fields = raw_fields | {
        name: parser(raw_fields[name]) for name, (parser, _) in _FIELD_PARSERS.items()
    }
    parse_error = F.coalesce(
        F.when(F.col("n_cells") < len(EVENT_FIELDS), "too_few_cells"),
        F.when(F.col("n_cells") > len(EVENT_FIELDS), "too_many_cells"),
        *(
            F.when(raw_fields[name].isNotNull() & F.col(name).isNull(), error_code)
            for name, (_, error_code) in _FIELD_PARSERS.items()
        ),
    )
    # Validate before casting: a price that only overflows the money type is not a parse error.
    validated_df = tokenized_df.withColumns(parsed_fields).withColumn(
        "problem", parse_error
    )
    return validated_df.select(
        *lines_df.columns, *cast_to_schema(EVENT_SCHEMA), "n_cells", "problem"
    )


def _cells(line: Column) -> Column:
    """Split a line on commas. A fully double-quoted field may contain commas and doubled quotes."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unescaped
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )
