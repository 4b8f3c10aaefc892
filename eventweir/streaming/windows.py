"""Shop metrics aggregated over event-time windows.

Each job updates a keyed table incrementally, so the latest windows are visible before they
close and no sentinel or final flush is needed.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, TimestampType

from eventweir.functions.measures import is_purchase, is_view, sum_money, type_counts
from eventweir.functions.times import (
    HOUR,
    micros,
    micros_between,
    shift_timestamp,
    time_bucket_start,
)
from eventweir.operators.ranges import in_covering_ranges
from eventweir.operators.summaries import top_per_key
from eventweir.operators.validation import BUSINESS_RULES, Rule, passes_rules
from eventweir.schema import EVENT_KEY, MONEY_TOTAL_TYPE, build_schema
from eventweir.sinks.folders import AppendFolder
from eventweir.sinks.keyed_table import KeyedTable
from eventweir.sinks.totals import upsert_totals
from eventweir.streaming.dedupe import keep_first_arrivals, deduplicate_map_side
from eventweir.streaming.lifecycle import (
    Checkpoint,
    MicroBatch,
    append_to,
    start_stream,
    upsert_into,
)

_TYPE_COUNTS_SCHEMA = build_schema(n_views=LongType(), n_purchases=LongType())
_BEFORE_THE_EPOCH = timedelta(days=366 * 1970)


def shop_metrics_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of event, view and purchase counts and revenue per window."""
    window_schema = build_schema(window_start=TimestampType(), n_events=LongType())
    schema = build_schema(window_schema, _TYPE_COUNTS_SCHEMA, revenue=MONEY_TOTAL_TYPE)
    return KeyedTable(
        spark, path, schema, ["window_start"], cluster_by=["window_start"]
    )


def start_shop_metrics(
    deliveries: DataFrame,
    metrics: KeyedTable,
    checkpoint: Checkpoint,
    window: timedelta = timedelta(minutes=5),
    rules: Sequence[Rule] = BUSINESS_RULES,
) -> StreamingQuery:
    """Aggregate each event id's first delivery, if valid, by window with no limit on lateness."""
    facts = deliveries.select(
        *EVENT_KEY,
        "delivery_id",
        F.when(passes_rules(rules), time_bucket_start("event_timestamp", window)).alias(
            "window_start"
        ),
        F.when(is_view() | is_purchase(), is_purchase()).alias("is_purchase"),
        F.when(is_purchase(), F.col("price")).alias("paid"),
    )
    valid_events = keep_first_arrivals(facts, EVENT_KEY, "delivery_id").dropna(
        subset="window_start"
    )

    def update_metrics(batch: MicroBatch) -> None:
        increments = batch.rows.groupBy("window_start").agg(
            F.count("*").alias("n_events"),
            F.count_if(~F.col("is_purchase")).alias("n_views"),
            F.count_if("is_purchase").alias("n_purchases"),
            sum_money("paid").alias("revenue"),
        )
        with batch.computed(increments) as materialized:
            upsert_totals(metrics, materialized, batch.load_id)

    return start_stream(valid_events.drop(*EVENT_KEY), update_metrics, checkpoint)


def product_activity_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of view and purchase counts per sliding window and product."""
    key_schema = build_schema(window_start=TimestampType(), product_id=LongType())
    return KeyedTable(
        spark, path, build_schema(key_schema, _TYPE_COUNTS_SCHEMA), key_schema.names
    )


def start_product_activity(
    deliveries: DataFrame,
    activity: KeyedTable,
    side_output: AppendFolder,
    checkpoint: Checkpoint,
    window: timedelta = HOUR,
    slide: timedelta = timedelta(minutes=15),
    tolerance: timedelta = timedelta(minutes=10),
) -> list[StreamingQuery]:
    """Count views and purchases per product in sliding windows, with bounded state.

    ``deliveries`` must be ordered by ``arrived_at``. A row is on time if its event time is within
    ``tolerance`` of its arrival time; all others go to ``side_output``. Comparing with arrival time
    keeps the result independent of micro-batch boundaries, and prevents a single far-future
    timestamp from advancing the watermark past all other events.
    """
    drift = F.abs(micros_between("event_timestamp", "arrived_at"))
    is_on_time = (drift <= micros(tolerance)).eqNullSafe(True)
    dedup_keys = ["event_id", "product_id", "event_type", "event_timestamp"]
    # On-time rows can be out of order by up to twice the tolerance (an early row, then a late one).
    watermark_delay = 2 * tolerance + timedelta(seconds=1)
    events = (
        deliveries.filter(is_on_time & (is_view() | is_purchase()))
        .select(*dedup_keys)
        .dropna()
    )
    # The watermark starts at the epoch, so shift time forward by whole slides to keep pre-epoch rows.
    time_offset = _BEFORE_THE_EPOCH // slide * slide
    counts = (
        deduplicate_map_side(events, dedup_keys)
        .withColumn("event_timestamp", shift_timestamp("event_timestamp", time_offset))
        .withWatermark("event_timestamp", _format_interval(watermark_delay))
        .dropDuplicates(dedup_keys)
        .groupBy(
            F.window(
                "event_timestamp", _format_interval(window), _format_interval(slide)
            ),
            "product_id",
        )
        .agg(*type_counts())
        .withColumn("window_start", shift_timestamp("window.start", -time_offset))
    )
    return [
        start_stream(counts, upsert_into(activity), checkpoint.child("counts")),
        start_stream(
            deliveries.filter(~is_on_time),
            append_to(side_output),
            checkpoint.child("aside"),
        ),
    ]


def leaderboard_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the leaderboard table, with a product and its view count per hour and rank."""
    key_schema = build_schema(hour_start=TimestampType(), place=IntegerType())
    schema = build_schema(key_schema, product_id=LongType(), n_views=LongType())
    return KeyedTable(spark, path, schema, key_schema.names, cluster_by=["hour_start"])


def start_leaderboard(
    events: DataFrame, board: KeyedTable, checkpoint: Checkpoint, size: int = 10
) -> StreamingQuery:
    """Maintain each hour's top ``size`` products by views in ``board``, breaking ties by lowest id."""
    view_counts = (
        events.filter(is_view())
        .groupBy(
            time_bucket_start("event_timestamp", HOUR).alias("hour_start"), "product_id"
        )
        .agg(F.count("*").alias("n_views"))
    )

    def update_leaderboard(batch: MicroBatch) -> None:
        # Counts only increase, so the new top N must come from the stored top N or this batch's.
        with batch.computed(
            _get_top_products_per_hour(batch.rows, size)
        ) as batch_top_n:
            hour_filter = in_covering_ranges(batch_top_n, "hour_start")
            stored_top_n = board.read(hour_filter).join(
                batch_top_n, "hour_start", "left_semi"
            )
            candidates = (
                stored_top_n.unionByName(batch_top_n)
                .groupBy("hour_start", "product_id")
                .agg(F.max("n_views").alias("n_views"))
            )
            board.upsert(_get_top_products_per_hour(candidates, size), batch.load_id)

    return start_stream(view_counts, update_leaderboard, checkpoint)


def _format_interval(duration: timedelta) -> str:
    return f"{micros(duration)} microseconds"


def _get_top_products_per_hour(view_counts: DataFrame, size: int) -> DataFrame:
    return top_per_key(
        view_counts, ["hour_start"], [F.desc("n_views"), "product_id"], size
    )
