"""Batch backfill from a directory of CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.values import is_blank
from eventweir.operators.dedupe import first_per_key
from eventweir.operators.joins import with_match_flag
from eventweir.operators.validation import (
    BUSINESS_RULES,
    Rule,
    is_accepted,
    with_canonical_ids,
    with_rejection_reasons,
)
from eventweir.schema import EVENT_FIELDS, EVENT_KEY
from eventweir.scratch import materialize
from eventweir.sinks.database import DatabaseSettings
from eventweir.sinks.events import open_event_table, quarantine_folder
from eventweir.sources.csv_records import parse_csv_fields
from eventweir.sources.lines import LINE_ORIGIN_SCHEMA, with_line_numbers, read_splits


def backfill(
    spark: SparkSession,
    input_dir: str,
    table: str | DatabaseSettings,
    quarantine_dir: str,
    rules: Sequence[Rule] = BUSINESS_RULES,
) -> DataFrame:
    """Upsert the first valid record for each event id and quarantine all invalid records.

    Unlike the streaming job, this validates before deduplicating, so an invalid first record cannot
    mask a later valid one. Returns each record's origin, ``event_id`` and ``fate``: ``stored``,
    ``duplicate`` or ``rejected``.
    """
    origin_columns = LINE_ORIGIN_SCHEMA.names
    parsed = parse_csv_fields(read_splits(spark, input_dir)).withColumn(
        "has_text", ~is_blank("line")
    )
    # Line numbering materializes its input, so pass it the validated rows rather than the raw text.
    validated = with_rejection_reasons(
        with_canonical_ids(parsed.drop("line", "n_cells", "problem")), rules
    )
    records = with_line_numbers(validated).filter(
        F.col("has_text") & (F.col("line_no") > 1)
    )
    accepted = records.filter(is_accepted()).select(*origin_columns, *EVENT_FIELDS)
    deduplicated = materialize(
        first_per_key(accepted, EVENT_KEY, origin_columns), "winners"
    )

    target = open_event_table(spark, table)
    target.create_if_absent()
    target.upsert(deduplicated.withColumn("ingestion_timestamp", F.current_timestamp()))
    quarantine = quarantine_folder(spark, quarantine_dir, LINE_ORIGIN_SCHEMA)
    quarantine.append_missing(records.filter(~is_accepted()), origin_columns)

    outcome = (
        F.when(F.col("won"), "stored")
        .when(is_accepted(), "duplicate")
        .otherwise("rejected")
    )
    flagged = with_match_flag(records, deduplicated, origin_columns, "won")
    return flagged.select(*origin_columns, "event_id", outcome.alias("fate"))
