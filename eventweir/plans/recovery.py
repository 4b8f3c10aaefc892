"""Recovery drills for the ingestion job: restart, maintenance, sink outage and checkpoint loss."""

import logging
import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from eventweir import messages
from eventweir.functions.measures import revenue
from eventweir.operators.ordered import split_in_order
from eventweir.operators.ranges import balanced_range_predicates
from eventweir.plans.inputs import (
    replay_feed,
    write_range_partitioned_copy,
    create_stream_workspace,
)
from eventweir.schema import EVENT_FIELDS, build_schema
from eventweir.scratch import create_scratch_dir
from eventweir.sinks.events import event_lake, event_table, quarantine_folder
from eventweir.sources.landing import ARRIVAL_ORDER, LandingZone
from eventweir.sources.replay import (
    ALL_FILES,
    Replay,
    get_delivery_count,
    write_text_files,
)
from eventweir.sources.tables import DELIVERY_SCHEMA, read_table
from eventweir.streaming.drills import FailingSink
from eventweir.streaming.ingest import Sinks, start_ingestion

log = logging.getLogger(__name__)

CHECKPOINT_LOST_AT = datetime(2025, 3, 7, tzinfo=UTC)
RELOAD_FROM = datetime(2025, 3, 5, tzinfo=UTC)


def restart_from_checkpoint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest half of the CSV files, stop gracefully, and resume from the checkpoint for the rest.

    Returns all rows from both sinks, tagged with the run that wrote them.
    """
    work_dir, checkpoint = create_stream_workspace(spark, "restart")
    sinks = _create_sinks(
        spark, work_dir, build_schema(file_id=LongType(), run_no=IntegerType())
    )
    landing = LandingZone(f"{work_dir}/landing", "csv", ALL_FILES)
    lines = write_range_partitioned_copy(
        read_table(spark, sf_dir, "csv_lines"), "file_id", "line_no"
    )
    deliveries_per_run = math.ceil(get_delivery_count(spark, sf_dir, "csv_lines") / 2)
    for run_no, run_lines in enumerate(split_in_order(lines, "file_id", 2), start=1):
        deliveries = map(
            run_lines.where,
            balanced_range_predicates(run_lines, "file_id", deliveries_per_run),
        )
        replay = Replay(
            spark, f"{landing.folder}/run-{run_no}", deliveries, write_text_files
        )
        records = landing.watch(spark).withColumn("run_no", F.lit(run_no))
        replay.play(start_ingestion(records, ARRIVAL_ORDER, sinks, checkpoint))
    sink_rows = _union_sink_rows(
        sinks, ["table", "quarantine"], ["event_id", "file_id", "run_no"]
    )
    return sink_rows.select("event_id", "file_id", "sink", "run_no")


def maintain_sinks(
    spark: SparkSession, sf_dir: str, retention: timedelta = timedelta(0)
) -> DataFrame:
    """Stream the feed, compacting and expiring every sink's files halfway and again at the end.

    Returns all rows from the table, the lake and the quarantine.
    """
    work_dir, checkpoint = create_stream_workspace(spark, "upkeep")
    sinks = replace(
        _create_sinks(spark, work_dir), lake=event_lake(spark, f"{work_dir}/lake")
    )
    sinks.table.create_if_absent(read_table(spark, sf_dir, "stored_events"))
    feed, replay = replay_feed(spark, sf_dir, work_dir)
    records = feed.select("delivery_id", *EVENT_FIELDS)
    for n_deliveries in (
        math.ceil(get_delivery_count(spark, sf_dir, "event_feed") / 2),
        None,
    ):
        query = start_ingestion(records, ["delivery_id"], sinks, checkpoint)
        replay.play(query, n_deliveries=n_deliveries)
        sinks.compact()
        sinks.expire(retention)
    return _union_sink_rows(sinks, ["table", "lake", "quarantine"], EVENT_FIELDS)


def recover_from_sink_outage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate an outage right after the first micro-batch is written to one sink, then restart.

    Returns the final stored count, quarantined count and revenue for each delivery batch.
    """
    work_dir, checkpoint = create_stream_workspace(spark, "outage")
    sinks = _create_sinks(spark, work_dir, DELIVERY_SCHEMA)
    feed, replay = replay_feed(spark, sf_dir, work_dir)

    failing_sinks = [
        FailingSink(sink, after_writing=True)
        for sink in (sinks.table, sinks.quarantine)
    ]
    try:
        replay.play(
            start_ingestion(feed, ["delivery_id"], Sinks(*failing_sinks), checkpoint)
        )
    except StreamingQueryException:
        if not any(sink.has_failed for sink in failing_sinks):
            raise
        log.error("%s: a sink is unreachable; restarting", messages.JOB_FAILED)
        replay.play(start_ingestion(feed, ["delivery_id"], sinks, checkpoint))
    else:
        if not read_table(spark, sf_dir, "event_feed").isEmpty():
            raise RuntimeError("the drill ended without its outage")

    stored_events = sinks.table.read().select("batch_id", "event_type", "price")
    quarantined_events = sinks.quarantine.read().select("batch_id", "rejected_by")
    return (
        stored_events.unionByName(quarantined_events, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            F.count_if(F.col("rejected_by").isNull()).alias("n_stored"),
            F.count("rejected_by").alias("n_quarantined"),
            revenue().alias("revenue"),
        )
    )


def reload_after_checkpoint_loss(
    spark: SparkSession,
    sf_dir: str,
    lost_at: datetime = CHECKPOINT_LOST_AT,
    reload_from: datetime = RELOAD_FROM,
) -> DataFrame:
    """Ingest the feed until ``lost_at``, then reprocess from ``reload_from`` with a new checkpoint.

    Returns the table, with the delivery and the run that last wrote each event.
    """
    lineage_schema = build_schema(delivery_id=LongType(), run_no=IntegerType())
    sinks = _create_sinks(spark, create_scratch_dir(spark, "reload"), lineage_schema)
    arrival_filters = [
        F.col("arrived_at") < lost_at,
        F.col("arrived_at") >= reload_from,
    ]
    for run_no, arrival_filter in enumerate(arrival_filters, start=1):
        work_dir, checkpoint = create_stream_workspace(spark, "reload-run")
        feed, replay = replay_feed(spark, sf_dir, work_dir)
        records = feed.filter(arrival_filter).withColumn("run_no", F.lit(run_no))
        replay.play(start_ingestion(records, ["delivery_id"], sinks, checkpoint))
    return sinks.table.read().select(*EVENT_FIELDS, "delivery_id", "run_no")


def _create_sinks(
    spark: SparkSession, work_dir: str, *lineage_schemas: StructType
) -> Sinks:
    return Sinks(
        event_table(spark, f"{work_dir}/table", *lineage_schemas),
        quarantine_folder(spark, f"{work_dir}/quarantine", *lineage_schemas),
    )


def _union_sink_rows(
    sinks: Sinks, names: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    sink_dfs = (
        getattr(sinks, n).read().select(F.lit(n).alias("sink"), *columns) for n in names
    )
    return reduce(DataFrame.unionByName, sink_dfs)
