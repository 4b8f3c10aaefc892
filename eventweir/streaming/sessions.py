"""Streaming sessionization of browsing events that may arrive out of order.

Spark's built-in session windows emit a session only after the watermark closes it, and drop late
events. This module uses the session table as its state, so open sessions are visible immediately
and a late event can still extend a session or merge two.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, TimestampType

from eventweir.functions.measures import is_purchase, sum_money, revenue
from eventweir.functions.times import micros, micros_between, time_bucket_index
from eventweir.operators.ranges import any_of, covering_ranges
from eventweir.schema import MONEY_TOTAL_TYPE, build_schema
from eventweir.sinks.keyed_table import KeyedTable
from eventweir.streaming.lifecycle import Checkpoint, MicroBatch, start_stream


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the session table, with one row per session keyed by user and first event time."""
    key_schema = build_schema(user_id=LongType(), first_event=TimestampType())
    schema = build_schema(
        key_schema,
        last_event=TimestampType(),
        n_events=LongType(),
        n_purchases=LongType(),
        revenue=MONEY_TOTAL_TYPE,
    )
    return KeyedTable(spark, path, schema, key_schema.names, cluster_by=["last_event"])


def start_sessions(
    events: DataFrame,
    sessions: KeyedTable,
    checkpoint: Checkpoint,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Start a stream that updates ``sessions``. Inactivity longer than ``gap`` ends a session."""

    def merge_sessions(batch: MicroBatch) -> None:
        with batch.computed(
            _preaggregate_by_time_bucket(batch.rows, gap)
        ) as new_segments:
            existing = sessions.read(_is_merge_candidate(new_segments, gap)).join(
                new_segments, "user_id", "left_semi"
            )
            segments = existing.withColumn("is_new", F.lit(False)).unionByName(
                new_segments
            )
            changes = _get_session_changes(_with_session_start(segments, gap))
            sessions.upsert(changes, batch.load_id, delete_when=F.col("absorbed"))

    session_events = events.select("user_id", "event_timestamp", "event_type", "price")
    return start_stream(session_events, merge_sessions, checkpoint)


def _preaggregate_by_time_bucket(events: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate events into one session segment per user and time bucket of length ``gap``.

    A user's events in one bucket always share a session. Pre-aggregating limits skew, since even
    the most active user has at most one row per bucket downstream.
    """
    return (
        events.groupBy(
            "user_id", time_bucket_index("event_timestamp", gap).alias("slot")
        )
        .agg(
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
            F.count("*").alias("n_events"),
            F.count_if(is_purchase()).alias("n_purchases"),
            revenue().alias("revenue"),
            F.lit(True).alias("is_new"),
        )
        .drop("slot")
    )


def _is_merge_candidate(new_segments: DataFrame, gap: timedelta) -> Column:
    """Build a predicate for sessions near the time ranges covered by ``new_segments``.

    A session's start is part of its key and its end only increases, so a matching session still
    matches after an update.
    """

    def timestamp_literal(epoch_micros: int) -> Column:
        return F.timestamp_micros(F.lit(epoch_micros))

    # A segment spans less than one gap and can merge with a session up to one gap after its end.
    range_predicates = [
        (F.col("last_event") >= timestamp_literal(range_start - micros(gap)))
        & (F.col("first_event") <= timestamp_literal(range_end + 2 * micros(gap)))
        for range_start, range_end in covering_ranges(new_segments, "first_event")
    ]
    return any_of(range_predicates)


def _with_session_start(segments: DataFrame, gap: timedelta) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("first_event", "is_new")
    max_previous_end = F.max("last_event").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = (
        micros_between(max_previous_end, "first_event") <= micros(gap)
    ).eqNullSafe(True)
    return segments.withColumn(
        "opens_at", F.when(~continues_session, F.col("first_event"))
    ).withColumn(
        "session_start",
        F.max("opens_at").over(user_window.rowsBetween(Window.unboundedPreceding, 0)),
    )


def _get_session_changes(segments: DataFrame) -> DataFrame:
    """Return upserts for sessions with new events and ``absorbed`` tombstones for those merged in."""
    key_changed = ~F.col("is_new") & (F.col("first_event") != F.col("session_start"))
    # A stored session whose key changes emits a row for the new key and a tombstone for the old one.
    delete_flags = F.when(key_changed, F.lit([False, True])).otherwise(F.lit([False]))
    key_time = F.when(F.col("absorbed"), F.col("first_event")).otherwise(
        F.col("session_start")
    )
    return (
        segments.withColumn("absorbed", F.explode(delete_flags))
        .groupBy("user_id", "absorbed", key_time.alias("first_event"))
        .agg(
            F.max("last_event").alias("last_event"),
            F.sum("n_events").alias("n_events"),
            F.sum("n_purchases").alias("n_purchases"),
            sum_money("revenue").alias("revenue"),
            F.bool_or("is_new").alias("gained"),
        )
        .filter(F.col("gained") | F.col("absorbed"))
    )
