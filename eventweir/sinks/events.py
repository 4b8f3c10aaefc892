"""Standard event sinks: keyed table, quarantine, dead-letter folder and data lake."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType, TimestampType

from eventweir.schema import EVENT_SCHEMA, EVENT_KEY, STORED_EVENT_SCHEMA, build_schema
from eventweir.sinks.database import DatabaseSettings, DatabaseTable
from eventweir.sinks.folders import CSV, AppendFolder
from eventweir.sinks.keyed_table import KeyedTable
from eventweir.sinks.receipt import WriteResult
from eventweir.sources.files import SOURCE_FILE_SCHEMA

# This sort order enables Parquet data skipping by type, day and user: rows are contiguous by type,
# by day within each type, and by user within each type and day.
CLUSTERING_KEYS = ("event_type", "unix_seconds(event_timestamp) DIV 86400", "user_id")
_REJECTION_SCHEMA = build_schema(
    rejected_by=StringType(), reasons=StringType(), written_at=TimestampType()
)


class Quarantine(AppendFolder):
    """An append-only dataset of rejected events with their write timestamps."""

    def append(self, df: DataFrame, load_id: str | None = None) -> WriteResult:
        """Append ``df``, setting ``written_at`` to the current time if the column is missing."""
        audit_columns = (
            {} if "written_at" in df.columns else {"written_at": F.current_timestamp()}
        )
        return super().append(df.withColumns(audit_columns), load_id)


def event_table(spark: SparkSession, path: str, *lineage: StructType) -> KeyedTable:
    """Return a table keyed by event id and clustered by ``CLUSTERING_KEYS``, with ``lineage`` columns."""
    schema = build_schema(STORED_EVENT_SCHEMA, *lineage)
    return KeyedTable(spark, path, schema, EVENT_KEY, cluster_by=CLUSTERING_KEYS)


def open_event_table(
    spark: SparkSession, location: str | DatabaseSettings
) -> KeyedTable | DatabaseTable:
    """Return the table for validated events at ``location``, either a path or a database."""
    if isinstance(location, DatabaseSettings):
        return DatabaseTable(spark, location, strict=True)
    return event_table(spark, location)


def event_table_for_stream(
    spark: SparkSession, location: str | DatabaseSettings
) -> AbstractContextManager[KeyedTable | DatabaseTable]:
    """Open the event table for a single stream, which must stop before the ``with`` block exits."""
    table = open_event_table(spark, location)
    return (
        table.for_stream() if isinstance(table, DatabaseTable) else nullcontext(table)
    )


def quarantine_folder(
    spark: SparkSession, path: str, *lineage: StructType
) -> Quarantine:
    """Return a CSV sink of rejected events, rejection details and ``lineage`` for manual correction.

    The event fields come first, so the files can be reingested like any landing file.
    """
    return Quarantine(
        spark, path, build_schema(EVENT_SCHEMA, _REJECTION_SCHEMA, *lineage), CSV
    )


def dead_letter_folder(spark: SparkSession, path: str) -> AppendFolder:
    """Return a sink for raw malformed lines, with their source file and error description."""
    schema = build_schema(
        SOURCE_FILE_SCHEMA, problem=StringType(), raw_line=StringType()
    )
    return AppendFolder(spark, path, schema)


def event_lake(spark: SparkSession, path: str) -> AppendFolder:
    """Return a Parquet sink for all accepted events, partitioned by UTC event date."""
    schema = build_schema(STORED_EVENT_SCHEMA, event_date=DateType())
    return AppendFolder(spark, path, schema, partition_by="event_date")
