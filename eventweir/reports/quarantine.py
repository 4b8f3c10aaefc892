"""Quarantine reports. Input ``records`` are typed and include ``file_id`` and ``written_at``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions.times import utc_date
from eventweir.operators.validation import (
    BUSINESS_RULES,
    Rule,
    reasons,
    with_canonical_ids,
)


def reason_counts(
    records: DataFrame, rules: Sequence[Rule] = BUSINESS_RULES
) -> DataFrame:
    """Count records and files per day and failed rule. Records that now pass are ``now_valid``."""
    current_reasons = F.coalesce(
        F.nullif(reasons(rules), F.lit("")), F.lit("now_valid")
    )
    return (
        records.select(
            "file_id",
            utc_date("written_at").alias("written_date"),
            F.explode(F.split(current_reasons, ",")).alias("reason"),
        )
        .groupBy("written_date", "reason")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("file_id").alias("n_files"),
        )
    )


def recorded_reasons(records: DataFrame) -> DataFrame:
    """Return record and file counts and the write time range per recorded rejection reason."""
    file_id = (
        F.col("file_id") if "file_id" in records.columns else F.lit(None).cast("long")
    )
    return (
        records.withColumn("reason", F.explode(F.split("reasons", ",")))
        .groupBy("reason")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct(file_id).alias("n_files"),
            F.min("written_at").alias("first_written"),
            F.max("written_at").alias("last_written"),
        )
    )


def find_sink_overlap(records: DataFrame, target: DataFrame) -> DataFrame:
    """Return events in both quarantine and ``target``, flagging those stored after quarantine."""
    quarantined = (
        with_canonical_ids(records)
        .groupBy("event_id")
        .agg(
            F.count("*").alias("n_quarantined"),
            F.min("written_at").alias("first_quarantined"),
        )
    )
    overlap = quarantined.join(
        target.select("event_id", "ingestion_timestamp"), "event_id"
    )
    stored_later = F.col("ingestion_timestamp") > F.col("first_quarantined")
    return overlap.withColumn("stored_later", stored_later)
