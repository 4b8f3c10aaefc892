"""Helpers for building small test inputs and comparing results."""

import math
import os
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventweir.plans import sql
from eventweir.schema import EVENT_FIELDS
from eventweir.sources.csv_records import HEADER
from eventweir.sources.tables import SCHEMAS

START = datetime(2025, 3, 3, tzinfo=UTC)


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after ``START``."""
    return START + timedelta(minutes=minutes)


def uid(number: int) -> str:
    """Return a deterministic UUID that contains letters and sorts by ``number``."""
    return str(uuid.UUID(int=(0xABCDEF << 104) + number))


def event(number: int, **changes) -> dict:
    """Build a valid stored event, overriding fields with ``changes``."""
    row = {
        "event_id": uid(number),
        "user_id": 1,
        "product_id": 1,
        "event_type": "view",
        "price": None,
        "event_timestamp": at(number),
        "ingestion_timestamp": None,
    } | changes
    if isinstance(row["price"], str):
        row["price"] = Decimal(row["price"])
    return row


def csv_line(number: int, **overrides) -> str:
    """Format ``event(number)`` as a CSV record, replacing raw field values with ``overrides``."""
    row = event(number) | overrides
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in EVENT_FIELDS
    )


def write_landing_text(
    folder: Path, number: int, *lines: str, header: str | None = HEADER
) -> Path:
    """Write a text file to a landing directory. A lower ``number`` gives an earlier mtime."""
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"events_{number}.txt"
    path.write_text(
        "".join(f"{line}\n" for line in ([header] if header else []) + [*lines])
    )
    return _set_mtime(path, number)


def write_landing_parquet(folder: Path, number: int, table: pa.Table) -> Path:
    """Write a Parquet file to a landing directory. A lower ``number`` gives an earlier mtime."""
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"events_{number}.parquet"
    pq.write_table(table, path)
    return _set_mtime(path, number)


def read_all_files(folder: Path) -> dict[str, bytes]:
    """Return the contents of all files under ``folder`` by path, including hidden files."""
    return {
        str(path): path.read_bytes() for path in folder.rglob("*") if path.is_file()
    }


def arrow(rows: list, schema: StructType) -> pa.Table:
    """Create an Arrow table from a list of dicts or tuples."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from a list of dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow(rows, schema), schema)


def write_tables(folder: Path, **tables: list) -> Path:
    """Write ``tables`` to a data directory as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(arrow(tables.get(name, []), schema), folder / f"{name}.parquet")
    return folder


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
    return connection


def run_reference_sql(folder: Path, plan_name: str) -> pa.Table:
    """Run the SQL statement for ``plan_name`` in DuckDB and return the result."""
    return connect_duckdb(folder).sql(sql.statement(plan_name)).to_arrow_table()


def read_table_rows(folder: Path, table_name: str, *columns: str) -> list[tuple]:
    """Read ``columns`` from a table in ``folder`` without using Spark."""
    return rows_of(pq.read_table(folder / f"{table_name}.parquet"), *columns)


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect ``result`` as sorted tuples, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    rows = zip(
        *([_to_utc(value) for value in column.to_pylist()] for column in table.columns)
    )
    return sorted(rows, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and float rounding error."""
    assert actual.schema.names == expected.schema.names
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Temporarily override the Spark session configuration within a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def executed_plan(result: DataFrame) -> str:
    """Execute ``result`` and return its final physical plan."""
    result.collect()
    return result._jdf.queryExecution().executedPlan().toString()


def _set_mtime(path: Path, number: int) -> Path:
    os.utime(path, (at(number).timestamp(),) * 2)
    return path


def _to_utc(value):
    if not isinstance(value, datetime):
        return value
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def _sort_key(row: tuple) -> list:
    return [
        (0, 0) if v is None else (1, round(v, 6) if isinstance(v, float) else v)
        for v in row
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted
