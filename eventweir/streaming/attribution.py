"""Last-touch attribution of purchases to views, for events that may arrive out of order.

Joining views to purchases would pair every view with every nearby purchase. Instead, both are
ordered on a single timeline per user and product, and the latest view is forward-filled.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from eventweir.functions.measures import is_purchase, is_view
from eventweir.functions.times import HOUR, micros, micros_between, time_bucket_index
from eventweir.operators.joins import lookup_join
from eventweir.operators.ordered import RunningAggregate, with_running_aggregates
from eventweir.operators.ranges import covering_ranges
from eventweir.schema import build_schema
from eventweir.sinks.folders import AppendFolder
from eventweir.sinks.keyed_table import KeyedTable
from eventweir.streaming.lifecycle import Checkpoint, MicroBatch, start_stream

_USER_PRODUCT_KEY = ["user_id", "product_id"]
_STEP_SCHEMA = build_schema(
    event_id=StringType(),
    user_id=LongType(),
    product_id=LongType(),
    event_timestamp=TimestampType(),
    is_purchase=BooleanType(),
)


def attribution_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table with one row per purchase, with its attributed view and time to purchase, if any."""
    schema = build_schema(
        purchase_id=StringType(),
        user_id=LongType(),
        product_id=LongType(),
        view_id=StringType(),
        seconds_to_purchase=DoubleType(),
    )
    return KeyedTable(spark, path, schema, ["purchase_id"])


def attribute_purchases(steps_df: DataFrame, lookback: timedelta) -> DataFrame:
    """Attribute each purchase in ``steps_df`` to the latest view at most ``lookback`` before it.

    A view with the same timestamp as the purchase qualifies. Ties go to the highest event id.
    """
    view = F.when(~F.col("is_purchase"), F.struct("event_timestamp", "event_id"))
    order = ["event_timestamp", "is_purchase", "event_id"]
    purchases_df = with_running_aggregates(
        steps_df, _USER_PRODUCT_KEY, order, {"view": RunningAggregate(F.max, view)}
    ).filter("is_purchase")
    elapsed_micros = micros_between("view.event_timestamp", "event_timestamp")
    within_lookback = elapsed_micros <= micros(lookback)
    return purchases_df.withColumns(
        {
            "purchase_id": F.col("event_id"),
            "view_id": F.when(within_lookback, F.col("view.event_id")),
            "seconds_to_purchase": F.when(within_lookback, elapsed_micros / 1e6),
        }
    ).drop("view")


def start_attribution(
    events: DataFrame,
    attributions: KeyedTable,
    checkpoint: Checkpoint,
    lookback: timedelta = timedelta(minutes=30),
    period: timedelta = HOUR,
) -> StreamingQuery:
    """Keep ``attributions`` up to date, updating a purchase's row when its view arrives late.

    Past funnel steps (views and purchases) are stored with the checkpoint, partitioned by
    ``period`` of event time. The checkpoint persists ``period`` and rejects a different value. Each
    micro-batch reads only the relevant partitions and recomputes only the purchases it can affect.
    """
    spark = attributions.spark
    stored_period = checkpoint.remembered(spark, "period", lambda: micros(period))
    if stored_period != micros(period):
        raise ValueError(
            f"the checkpoint has a period of {timedelta(microseconds=stored_period)}"
        )
    schema = build_schema(_STEP_SCHEMA, batch_no=LongType(), period=LongType())
    history = AppendFolder(
        spark, f"{checkpoint.path}/steps", schema, partition_by="period"
    )
    period_margin = math.ceil(2 * lookback / period)

    def update_attributions(batch: MicroBatch) -> None:
        history_cols = {
            "batch_no": F.lit(batch.number),
            "period": time_bucket_index("event_timestamp", period),
        }
        with batch.computed(batch.rows.withColumns(history_cols)) as batch_df:
            period_ranges = [
                range(lo - period_margin, hi + period_margin + 1)
                for lo, hi in covering_ranges(batch_df, "period")
            ]
            history_df = history.read(
                lambda period_index: any(
                    int(period_index) in periods for periods in period_ranges
                )
            )
            past_df = history_df.filter(F.col("batch_no") < batch.number)
            new_df = batch_df.select(*_STEP_SCHEMA.names, F.lit(True).alias("affected"))
            with batch.computed(
                _find_nearby_past_steps(new_df, past_df, lookback)
            ) as nearby_df:
                purchases_df = attribute_purchases(
                    new_df.unionByName(nearby_df), lookback
                )
                attributions.upsert(purchases_df.filter("affected"), batch.load_id)
            history.append(batch_df.hint("rebalance", "period"), batch.load_id)
        # The history has no other readers, so compacted folders can be deleted immediately.
        history.expire(timedelta(0))

    steps_df = events.filter(is_view() | is_purchase()).withColumn(
        "is_purchase", is_purchase()
    )
    return start_stream(
        steps_df.select(*_STEP_SCHEMA.names),
        update_attributions,
        checkpoint.child("stream"),
    )


def _find_nearby_past_steps(
    new_df: DataFrame, past_df: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return past steps close in time to a new step, flagging those to recompute as ``affected``.

    With time buckets of width ``lookback``, a new step can affect purchases in its own bucket and
    the next. Recomputing those also requires the views from the preceding bucket.
    """
    time_bucket = time_bucket_index("event_timestamp", lookback)
    required_buckets_df = (
        new_df.select(
            *_USER_PRODUCT_KEY,
            time_bucket.alias("slot"),
            F.explode(F.lit([-1, 0, 1])).alias("offset"),
        )
        .groupBy(*_USER_PRODUCT_KEY, (F.col("slot") + F.col("offset")).alias("slot"))
        .agg((F.max("offset") >= 0).alias("affected"))
    )
    nearby_df = lookup_join(
        past_df.withColumn("slot", time_bucket),
        required_buckets_df,
        [*_USER_PRODUCT_KEY, "slot"],
        "inner",
    )
    return nearby_df.select(*_STEP_SCHEMA.names, "affected")
