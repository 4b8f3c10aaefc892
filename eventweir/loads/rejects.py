"""Dead-letter storage, replay and compaction of rejected input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from eventweir.functions.times import utc_date
from eventweir.functions.values import is_blank
from eventweir.operators.dedupe import first_per_key, last_per_key
from eventweir.operators.joins import with_match_flag
from eventweir.operators.validation import (
    BUSINESS_RULES,
    Rule,
    is_accepted,
    with_canonical_ids,
    with_rejection_reasons,
)
from eventweir.schema import EVENT_FIELDS, EVENT_KEY, build_schema
from eventweir.scratch import materialize
from eventweir.sinks.database import DatabaseTable
from eventweir.sinks.events import quarantine_folder
from eventweir.sinks.folders import AppendFolder, SnapshotFolder
from eventweir.sinks.keyed_table import KeyedTable
from eventweir.sources.csv_records import parse_csv
from eventweir.sources.lines import get_line_key_columns
from eventweir.sources.tables import FILE_LINE_SCHEMA


def dead_letter_sink(lines: DataFrame, path: str) -> AppendFolder:
    """Write each malformed CSV line to ``path`` verbatim, with its origin and parse error.

    The quarantine stores typed rows, where unparseable fields have already become null.
    """
    origin_columns = get_line_key_columns(lines)
    malformed = (
        parse_csv(lines)
        .dropna(subset="problem")
        .select(*origin_columns, "n_cells", "problem", F.col("line").alias("raw_line"))
    )
    sink = AppendFolder(lines.sparkSession, path, malformed.schema)
    sink.append_missing(malformed, origin_columns)
    return sink


def replay_quarantined(
    lines: DataFrame,
    table: KeyedTable | DatabaseTable,
    still_rejected_dir: str,
    rules: Sequence[Rule] = BUSINESS_RULES,
    header: bool = False,
) -> DataFrame:
    """Revalidate quarantined ``lines``, upsert valid records and write the rest to a new folder.

    The last valid record per event is kept, since it is the latest correction. Returns each
    record with its ``outcome``: ``inserted``, ``updated``, ``superseded`` or ``rejected``.
    """
    origin_columns = get_line_key_columns(lines)
    parsed = parse_csv(lines.select(*origin_columns, "line"), header).drop(
        "n_cells", "problem"
    )
    records = materialize(
        with_rejection_reasons(with_canonical_ids(parsed), rules), "records"
    )
    accepted = records.filter(is_accepted()).select(*origin_columns, *EVENT_FIELDS)

    table.create_if_absent()
    latest = last_per_key(accepted, EVENT_KEY, origin_columns)
    upserts = materialize(
        with_match_flag(latest, table.read(), EVENT_KEY, "was_stored"), "winners"
    )
    table.upsert(upserts.withColumn("ingestion_timestamp", F.current_timestamp()))
    lineage_schema = lines.select(*origin_columns, "line").schema
    quarantine = quarantine_folder(
        lines.sparkSession, still_rejected_dir, lineage_schema
    )
    quarantine.append_missing(records.filter(~is_accepted()), origin_columns)

    outcome = (
        F.when(~is_accepted(), "rejected")
        .when(F.col("was_stored").isNull(), "superseded")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    flagged = records.join(
        upserts.select(*origin_columns, "was_stored"), origin_columns, "left"
    )
    return flagged.select(*origin_columns, *EVENT_FIELDS, outcome.alias("outcome"))


def compacted_folder(spark: SparkSession, path: str) -> SnapshotFolder:
    """Return the folder of distinct quarantined lines, partitioned by first write date."""
    schema = build_schema(
        FILE_LINE_SCHEMA, written_date=DateType(), n_copies=LongType()
    )
    return SnapshotFolder(spark, path, schema, partition_by="written_date")


def compact(lines: DataFrame, target: SnapshotFolder) -> None:
    """Compact quarantined ``lines`` into a few files per day, keeping each line's earliest copy."""
    deduplicated = first_per_key(
        lines.filter(~is_blank("line")),
        ["line"],
        ["written_at", *get_line_key_columns(lines)],
        n_copies=F.count("*"),
    )
    # Rebalancing coalesces small date partitions and splits large ones across several tasks.
    with_date = deduplicated.withColumn("written_date", utc_date("written_at"))
    target.replace(with_date.hint("rebalance", "written_date"))
