"""Schemas and readers for the Parquet tables in a data folder, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from eventweir.functions.values import as_money
from eventweir.schema import DELIVERED_EVENT_SCHEMA, STORED_EVENT_SCHEMA, build_schema

DELIVERY_SCHEMA = build_schema(
    delivery_id=LongType(), batch_id=LongType(), arrived_at=TimestampType()
)
_TEXT_LINE_SCHEMA = build_schema(line_no=IntegerType(), line=StringType())
FILE_LINE_SCHEMA = build_schema(build_schema(file_id=LongType()), _TEXT_LINE_SCHEMA)
_EXECUTION_METRICS_SCHEMA = build_schema(
    n_rows=LongType(),
    start_ts=TimestampType(),
    end_ts=TimestampType(),
    status=StringType(),
)

SCHEMAS = {
    "event_feed": build_schema(DELIVERY_SCHEMA, DELIVERED_EVENT_SCHEMA),
    "csv_lines": FILE_LINE_SCHEMA,
    "json_lines": FILE_LINE_SCHEMA,
    "bad_records": build_schema(FILE_LINE_SCHEMA, written_at=TimestampType()),
    "stored_events": STORED_EVENT_SCHEMA,
    "staged_events": build_schema(
        build_schema(stage_id=LongType(), batch_id=LongType()), STORED_EVENT_SCHEMA
    ),
    "batch_attempts": build_schema(
        build_schema(
            attempt_id=LongType(),
            run_id=LongType(),
            sink=StringType(),
            batch_id=LongType(),
        ),
        _EXECUTION_METRICS_SCHEMA,
        phases=ArrayType(build_schema(phase=StringType(), millis=LongType())),
    ),
    "write_tasks": build_schema(
        build_schema(
            task_id=LongType(),
            attempt_id=LongType(),
            slice_no=IntegerType(),
            try_no=IntegerType(),
        ),
        _EXECUTION_METRICS_SCHEMA,
    ),
    "source_files": build_schema(
        file_id=LongType(),
        run_id=LongType(),
        file_name=StringType(),
        size_bytes=LongType(),
        available_at=TimestampType(),
        batch_id=LongType(),
    ),
    "log_lines": build_schema(
        build_schema(run_id=LongType(), component=StringType()), _TEXT_LINE_SCHEMA
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path, which may be a single file or a folder of files."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def with_decimal_prices(df: DataFrame) -> DataFrame:
    """Convert the floating-point prices sent by producers to the decimal money type."""
    return df.withColumn("price", as_money("price"))
