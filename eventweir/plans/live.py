"""Streaming jobs that keep a table up to date. Each runs until its input is drained."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from eventweir.functions.times import DAY
from eventweir.plans.inputs import replay_feed, replay_table, create_stream_workspace
from eventweir.schema import EVENT_FIELDS, EVENT_KEY
from eventweir.sinks.folders import AppendFolder
from eventweir.sources.replay import Replay
from eventweir.sources.tables import read_table
from eventweir.streaming import (
    attribution,
    corrections,
    features,
    monitoring,
    sessions,
    windows,
)
from eventweir.streaming.dedupe import (
    deduplicate_within_watermark,
    start_deduplicated_stream,
)
from eventweir.streaming.lifecycle import append_to, start_stream


def stream_dedupe_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the feed by event id, keeping the first delivery. State never expires."""
    work_dir, checkpoint = create_stream_workspace(spark, "dedupe")
    feed, replay = replay_feed(spark, sf_dir, work_dir)
    feed = feed.select("delivery_id", *EVENT_FIELDS)
    sink = AppendFolder(spark, f"{work_dir}/output", feed.schema)
    replay.play(
        start_deduplicated_stream(
            feed, EVENT_KEY, ["delivery_id"], append_to(sink), checkpoint
        )
    )
    return sink.read()


def stream_dedupe_bounded(
    spark: SparkSession, sf_dir: str, watermark_delay: str = "1 hour"
) -> DataFrame:
    """Deduplicate the feed by event id, retaining state for at least ``watermark_delay``."""
    work_dir, checkpoint = create_stream_workspace(spark, "bounded-dedupe")
    feed, replay = replay_feed(spark, sf_dir, work_dir, "arrived_at")
    events_with_id = feed.dropna(subset="event_id").select(
        "delivery_id", "event_id", "arrived_at"
    )
    sink = AppendFolder(spark, f"{work_dir}/output", events_with_id.schema)
    deduplicated = deduplicate_within_watermark(
        events_with_id, EVENT_KEY, "arrived_at", watermark_delay
    )
    replay.play(
        start_stream(deduplicated, append_to(sink), checkpoint, output_mode="append")
    )
    return sink.read()


def stream_upsert_newest_wins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the staged stream into a copy of the stored events; the latest event time wins."""
    work_dir, checkpoint = create_stream_workspace(spark, "corrections")
    table = corrections.newest_wins_table(spark, f"{work_dir}/table")
    table.create_if_absent(read_table(spark, sf_dir, "stored_events"))
    staged_events, replay = replay_table(
        spark, sf_dir, work_dir, "staged_events", "stage_id"
    )
    replay.play(corrections.start_corrections(staged_events, table, checkpoint))
    return table.read()


def batch_validation_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count input, duplicate, valid and invalid rows for each delivery batch."""
    work_dir, checkpoint = create_stream_workspace(spark, "validation-stats")
    stats = monitoring.validation_stats_table(spark, f"{work_dir}/stats")
    feed, replay = replay_feed(spark, sf_dir, work_dir)
    replay.play(monitoring.start_validation_stats(feed, stats, checkpoint))
    return stats.read()


def stream_failure_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit one alert per run, sink and five-minute window that has a failed write."""
    work_dir, checkpoint = create_stream_workspace(spark, "alerts")
    alerts = monitoring.alert_table(spark, f"{work_dir}/alerts")
    attempts, replay = replay_table(spark, sf_dir, work_dir, "batch_attempts", "end_ts")
    replay.play(monitoring.start_failure_alerts(attempts, alerts, checkpoint))
    return alerts.read()


def stream_tumbling_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count deduplicated, valid events and sum their revenue in five-minute tumbling windows."""
    work_dir, checkpoint = create_stream_workspace(spark, "shop-metrics")
    metrics = windows.shop_metrics_table(spark, f"{work_dir}/metrics")
    feed, replay = replay_feed(spark, sf_dir, work_dir)
    replay.play(windows.start_shop_metrics(feed, metrics, checkpoint))
    return metrics.read()


def stream_sliding_product_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count views and purchases per product in one-hour windows that slide every 15 minutes."""
    work_dir, checkpoint = create_stream_workspace(spark, "product-activity")
    feed, replay = replay_feed(spark, sf_dir, work_dir, "arrived_at")
    activity = windows.product_activity_table(spark, f"{work_dir}/activity")
    side_output = AppendFolder(spark, f"{work_dir}/not_on_time", feed.schema)
    replay.play(
        *windows.start_product_activity(feed, activity, side_output, checkpoint)
    )
    return activity.read()


def stream_trending_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most viewed products per hour."""
    work_dir, checkpoint = create_stream_workspace(spark, "leaderboard")
    leaderboard = windows.leaderboard_table(spark, f"{work_dir}/leaderboard")
    events, replay = _replay_stored_events(spark, sf_dir, work_dir)
    replay.play(windows.start_leaderboard(events, leaderboard, checkpoint))
    return leaderboard.read()


def stream_user_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity gap."""
    work_dir, checkpoint = create_stream_workspace(spark, "sessions")
    table = sessions.session_table(spark, f"{work_dir}/sessions")
    events, replay = _replay_stored_events(spark, sf_dir, work_dir)
    replay.play(sessions.start_sessions(events, table, checkpoint))
    return table.read()


def stream_user_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a feature table with one up-to-date row per user."""
    work_dir, checkpoint = create_stream_workspace(spark, "user-features")
    table = features.user_feature_table(spark, f"{work_dir}/features")
    events, replay = _replay_stored_events(spark, sf_dir, work_dir)
    replay.play(features.start_user_features(events, table, checkpoint))
    return table.read()


def stream_purchase_attribution(
    spark: SparkSession, sf_dir: str, period: timedelta = DAY
) -> DataFrame:
    """Attribute each purchase to a preceding view within a 30-minute lookback window."""
    work_dir, checkpoint = create_stream_workspace(spark, "attribution")
    table = attribution.attribution_table(spark, f"{work_dir}/attributions")
    events, replay = _replay_stored_events(spark, sf_dir, work_dir)
    replay.play(attribution.start_attribution(events, table, checkpoint, period=period))
    return table.read()


def _replay_stored_events(
    spark: SparkSession, sf_dir: str, work_dir: str
) -> tuple[DataFrame, Replay]:
    """Replay the stored events in ingestion order, preserving late arrivals."""
    return replay_table(spark, sf_dir, work_dir, "stored_events", "ingestion_timestamp")
