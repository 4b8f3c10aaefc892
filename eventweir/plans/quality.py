"""Data quality audits for the landing files, the feed and the quarantine."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.operators.validation import BUSINESS_RULES, Rule, with_validity
from eventweir.plans.inputs import read_feed, read_quarantined
from eventweir.reports import duplicates, feed, files, quarantine, sketches
from eventweir.schema import EVENT_FIELDS
from eventweir.scratch import create_scratch_dir
from eventweir.sources.csv_records import parse_csv
from eventweir.sources.tables import read_table


def read_csv_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse every CSV record into a typed row, flagging malformed lines."""
    records = parse_csv(read_table(spark, sf_dir, "csv_lines"))
    is_malformed = F.col("problem").isNotNull()
    return records.select(
        "file_id", "line_no", *EVENT_FIELDS, is_malformed.alias("malformed")
    )


def csv_header_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each CSV file's header against the schema."""
    return files.header_verdicts(read_table(spark, sf_dir, "csv_lines"))


def file_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records per CSV file that are malformed, invalid or violate table constraints."""
    return files.record_quality(read_table(spark, sf_dir, "csv_lines"))


def resent_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find CSV files that were resent under a new name."""
    return files.resent_files(read_table(spark, sf_dir, "csv_lines"))


def json_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the fields and value types observed in the JSON input and when each first appeared."""
    return files.schema_drift(read_table(spark, sf_dir, "json_lines"))


def validate_events(
    spark: SparkSession, sf_dir: str, rules: Sequence[Rule] = BUSINESS_RULES
) -> DataFrame:
    """Flag each delivery as valid or invalid and list the rules it violates, in a single scan."""
    validated = with_validity(read_feed(spark, sf_dir), rules)
    return validated.select("delivery_id", "price", "is_valid", "reasons")


def table_constraint_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find deliveries that pass the business rules but violate a table constraint."""
    return feed.find_constraint_violations(read_feed(spark, sf_dir))


def feed_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null, blank and distinct values for each event field, by arrival date."""
    return feed.profile_columns(read_feed(spark, sf_dir))


def integrity_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count deliveries by their outcome when the feed is loaded into the stored events."""
    stored_events = read_table(spark, sf_dir, "stored_events")
    return feed.count_load_outcomes(read_feed(spark, sf_dir), stored_events)


def reconcile_feed_with_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the feed's valid events with the stored events, by day."""
    return feed.reconcile(
        read_feed(spark, sf_dir), read_table(spark, sf_dir, "stored_events")
    )


def watermark_loss_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the deliveries that each candidate watermark delay would drop."""
    return feed.count_watermark_drops(read_feed(spark, sf_dir))


def dedupe_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the feed by event id, keeping the record with the earliest event time."""
    return duplicates.deduplicate_by_event_time(read_feed(spark, sf_dir))


def duplicate_key_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate event ids in the feed and report whether their records match."""
    return duplicates.find_duplicate_ids(read_feed(spark, sf_dir))


def unseen_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find delivered events that are in neither the table nor the quarantine."""
    stored_events = read_table(spark, sf_dir, "stored_events")
    return duplicates.unseen(
        read_feed(spark, sf_dir), stored_events, read_quarantined(spark, sf_dir)
    )


def shadowed_valid_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find valid events that deduplication drops because an invalid duplicate arrived first."""
    return duplicates.find_shadowed_events(read_feed(spark, sf_dir))


def quarantine_reason_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count quarantined records by day and violated rule."""
    return quarantine.reason_counts(read_quarantined(spark, sf_dir))


def sink_overlap_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find events that are in both the table and the quarantine."""
    stored_events = read_table(spark, sf_dir, "stored_events")
    return quarantine.find_sink_overlap(read_quarantined(spark, sf_dir), stored_events)


def approx_delay_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of delivery delay per hour."""
    return sketches.estimate_delay_percentiles(read_feed(spark, sf_dir))


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find users and products that account for at least 1% of the feed."""
    return sketches.find_hot_keys(read_feed(spark, sf_dir))


def approx_known_key_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the delivered ids against a persisted Bloom filter of the stored ids."""
    bloom_filter = sketches.bloom_filter_folder(
        spark, create_scratch_dir(spark, "key-filter")
    )
    sketches.write_bloom_filter(
        bloom_filter, read_table(spark, sf_dir, "stored_events")
    )
    return sketches.probe_bloom_filter(bloom_filter.read(), read_feed(spark, sf_dir))
