"""Ingestion jobs that run on archived input replayed as files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.measures import revenue
from eventweir.functions.times import utc_date
from eventweir.loads.backfill import backfill
from eventweir.operators.joins import lookup_join
from eventweir.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    split_in_order,
)
from eventweir.plans.inputs import (
    replay_feed,
    replay_files,
    write_range_partitioned_copy,
    create_stream_workspace,
)
from eventweir.reports import latency
from eventweir.reports.quarantine import recorded_reasons
from eventweir.schema import EVENT_FIELDS
from eventweir.scratch import materialize, create_scratch_dir
from eventweir.sinks.events import event_lake, event_table, quarantine_folder
from eventweir.sinks.folders import AppendFolder
from eventweir.sources.landing import LandingZone
from eventweir.sources.replay import (
    ALL_FILES,
    Replay,
    mtime_ordered_parquet_writer,
    get_delivery_count,
    write_text_files,
)
from eventweir.sources.tables import DELIVERY_SCHEMA, read_table
from eventweir.streaming.discovery import FileLedger, ledger_folder, start_file_ledger
from eventweir.streaming.ingest import Sinks, ingest_folder, start_ingestion
from eventweir.streaming.lifecycle import Checkpoint, supervise
from eventweir.streaming.progress import ProgressLog

log = logging.getLogger(__name__)


def ingest_csv_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the CSV files into a copy of the stored events; return each row's upsert outcome."""
    work_dir, checkpoint = create_stream_workspace(spark, "csv-ingestion")
    return _ingest_into_stored_events(
        spark,
        sf_dir,
        work_dir,
        checkpoint,
        *replay_files(spark, sf_dir, work_dir, "csv"),
    )


def ingest_parquet_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the main ingestion job on Parquet files that contain only the event fields.

    File modification time determines which duplicate arrived first. Each delivery batch of the
    feed lands as one file once its last row has arrived.
    """
    work_dir, checkpoint = create_stream_workspace(spark, "parquet-ingestion")
    feed = read_table(spark, sf_dir, "event_feed")
    batch_end_times = materialize(
        feed.groupBy("batch_id").agg(F.max("arrived_at").alias("at")), "batches"
    )
    file_numbers = with_running_aggregates(
        batch_end_times,
        [],
        ["at", "batch_id"],
        {"file_no": RunningAggregate(F.sum, F.lit(1))},
    )
    numbered = lookup_join(feed, file_numbers, ["batch_id"]).select(
        "file_no", "delivery_id", *EVENT_FIELDS
    )
    partitioned = write_range_partitioned_copy(numbered, "file_no", "delivery_id")
    deliveries = split_in_order(
        partitioned, "file_no", get_delivery_count(spark, sf_dir, "event_feed")
    )
    replay = Replay(
        spark,
        f"{work_dir}/landing",
        deliveries,
        mtime_ordered_parquet_writer("file_no", "delivery_id"),
    )
    landing = LandingZone(replay.folder, "parquet", ALL_FILES)
    return _ingest_into_stored_events(
        spark, sf_dir, work_dir, checkpoint, landing, replay
    )


def quarantine_csv_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the CSV files and return the quarantined events."""
    work_dir, checkpoint = create_stream_workspace(spark, "csv-quarantine")
    _run_ingestion(
        spark, work_dir, checkpoint, *replay_files(spark, sf_dir, work_dir, "csv")
    )
    quarantine = AppendFolder.open(spark, f"{work_dir}/quarantine")
    return quarantine.read().select(*EVENT_FIELDS, "file_id", "rejected_by")


def inspect_job_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the CSV files, compact the resulting quarantine, and count its records by reason."""
    work_dir, checkpoint = create_stream_workspace(spark, "quarantine-inspection")
    _run_ingestion(
        spark, work_dir, checkpoint, *replay_files(spark, sf_dir, work_dir, "csv")
    )
    quarantine = AppendFolder.open(spark, f"{work_dir}/quarantine")
    quarantine.compact()
    # An overlong event type also violates unknown_event_type, so count it only under that reason.
    return recorded_reasons(quarantine.read()).filter(
        F.col("reason") != "long_event_type"
    )


def measure_ingestion_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the CSV files and compute each file's commit latency from the job's ledger."""
    work_dir, checkpoint = create_stream_workspace(spark, "latency")
    landing, replay = replay_files(spark, sf_dir, work_dir, "csv")
    _run_ingestion(
        spark, work_dir, checkpoint, landing, replay, ledger_dir=f"{work_dir}/ledger"
    )
    entries = ledger_folder(spark, f"{work_dir}/ledger").read()
    log.info("Latency of the run: %s", latency.ledger_summary(entries).first().asDict())
    return latency.file_latencies(entries).drop("file_name")


def ingest_json_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the JSON files into an empty table and return it."""
    work_dir, checkpoint = create_stream_workspace(spark, "json-ingestion")
    landing, replay = replay_files(spark, sf_dir, work_dir, "json")
    _run_ingestion(
        spark,
        work_dir,
        checkpoint,
        landing,
        replay,
        dead_letter_dir=f"{work_dir}/dead_letters",
    )
    return event_table(spark, f"{work_dir}/table").read().select(*EVENT_FIELDS)


def ingest_to_table_and_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the feed into a copy of the stored events and into a lake; compare the two by day."""
    work_dir, checkpoint = create_stream_workspace(spark, "table-and-lake")
    sinks = Sinks(
        event_table(spark, f"{work_dir}/table"),
        quarantine_folder(spark, f"{work_dir}/quarantine", DELIVERY_SCHEMA),
        event_lake(spark, f"{work_dir}/lake"),
    )
    sinks.table.create_if_absent(read_table(spark, sf_dir, "stored_events"))
    feed, replay = replay_feed(spark, sf_dir, work_dir)
    replay.play(start_ingestion(feed, ["delivery_id"], sinks, checkpoint))

    table_df = sinks.table.read().select(
        utc_date("event_timestamp").alias("event_date")
    )
    lake_df = sinks.lake.read().select(
        "event_date", "event_type", "price", F.lit(1).alias("lake")
    )
    return (
        table_df.unionByName(lake_df, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            F.count_if(F.col("lake").isNull()).alias("n_table"),
            F.count("lake").alias("n_lake"),
            revenue().alias("lake_revenue"),
        )
    )


def ingest_validate_first_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the feed into an empty table and return it, keeping each id's first valid record."""
    work_dir, checkpoint = create_stream_workspace(spark, "validate-first")
    sinks = Sinks(
        event_table(spark, f"{work_dir}/table", DELIVERY_SCHEMA),
        quarantine_folder(spark, f"{work_dir}/quarantine", DELIVERY_SCHEMA),
    )
    feed, replay = replay_feed(spark, sf_dir, work_dir)
    replay.play(
        start_ingestion(feed, ["delivery_id"], sinks, checkpoint, validate_first=True)
    )
    return sinks.table.read().select("delivery_id", *EVENT_FIELDS)


def live_progress_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the feed and return the progress metrics for each micro-batch, write and writer."""
    work_dir, checkpoint = create_stream_workspace(spark, "progress")
    progress = ProgressLog(spark, f"{work_dir}/progress")
    sinks = Sinks(
        event_table(spark, f"{work_dir}/table"),
        quarantine_folder(spark, f"{work_dir}/quarantine", DELIVERY_SCHEMA),
        progress=progress,
    )
    feed, replay = replay_feed(spark, sf_dir, work_dir)
    query = start_ingestion(feed, ["delivery_id"], sinks, checkpoint)
    replay.play(query, on_caught_up=lambda: progress.record_batches(query))
    return progress.read()


def discover_new_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the CSV files in three deliveries and list the micro-batch that read each file.

    The query is then restarted from the same checkpoint and finds no new files.
    """
    work_dir, checkpoint = create_stream_workspace(spark, "discovery")
    landing, replay = replay_files(spark, sf_dir, work_dir, "csv", n_deliveries=3)
    ledger = FileLedger(ledger_folder(spark, f"{work_dir}/ledger"), landing)
    replay.play(start_file_ledger(ledger, checkpoint))
    supervise(start_file_ledger(ledger, Checkpoint(checkpoint.path)))
    return ledger.entries.read().select("file_id", "n_records", "batch_no")


def backfill_validate_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the CSV files in one batch run and return each record's load outcome."""
    work_dir = create_scratch_dir(spark, "backfill")
    write_text_files(read_table(spark, sf_dir, "csv_lines"), f"{work_dir}/landing")
    outcomes = backfill(
        spark, f"{work_dir}/landing", f"{work_dir}/table", f"{work_dir}/quarantine"
    )
    return outcomes.select("file_id", "line_no", "event_id", "fate")


def _run_ingestion(
    spark: SparkSession,
    work_dir: str,
    checkpoint: Checkpoint,
    landing: LandingZone,
    replay: Replay,
    **output_dirs: str,
) -> None:
    table_dir = f"{work_dir}/table"
    quarantine_dir = f"{work_dir}/quarantine"
    replay.play(
        ingest_folder(
            spark, landing, table_dir, quarantine_dir, checkpoint, **output_dirs
        )
    )


def _ingest_into_stored_events(
    spark: SparkSession,
    sf_dir: str,
    work_dir: str,
    checkpoint: Checkpoint,
    landing: LandingZone,
    replay: Replay,
) -> DataFrame:
    stored_events = read_table(spark, sf_dir, "stored_events")
    table = event_table(spark, f"{work_dir}/table")
    table.create_if_absent(stored_events)
    _run_ingestion(spark, work_dir, checkpoint, landing, replay)

    baseline = stored_events.select(
        "event_id", F.struct("ingestion_timestamp").alias("before")
    )
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == F.struct("ingestion_timestamp"), "kept")
        .otherwise("updated")
    )
    joined = table.read().join(baseline, "event_id", "left")
    return joined.select(*EVENT_FIELDS, outcome.alias("outcome"))
