"""Streaming deduplication. Seen keys are kept in the state store and survive restarts.

``dropDuplicates`` alone would keep an arbitrary duplicate from a micro-batch and send all rows of a
hot key to one task. Aggregates are deterministic and combine duplicates before the shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventweir.streaming.lifecycle import BatchHandler, Checkpoint, start_stream


def start_deduplicated_stream(
    stream_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    handler: BatchHandler,
    checkpoint: Checkpoint,
    is_exempt: Column | None = None,
) -> StreamingQuery:
    """Start a query that passes each key's first row to ``handler`` in the micro-batch it arrives in.

    The first row is the lowest by ``order`` in the earliest micro-batch. Keys never expire, and null
    keys compare equal. Rows matching ``is_exempt`` must be unique by ``order``; they always pass
    through and do not mark their key as seen.

    This takes one scan and one shuffle, with partial aggregation leaving one row per key and task.
    The trade-off is that the state stores each first row in full, not just its key.
    """
    exempt_keys = (
        []
        if is_exempt is None
        else [F.when(is_exempt, F.struct(*order)).alias("_alone")]
    )
    value_cols = [name for name in stream_df.columns if name not in (*keys, *order)]
    first_rows_df = _aggregate_and_flag_new_keys(
        stream_df,
        [*keys, *exempt_keys],
        F.min(F.struct(*order, *value_cols)).alias("_first"),
    )
    # A later duplicate may change the row in state, which is harmless as only new keys are emitted.
    new_rows_df = first_rows_df.filter("_is_new").select(*keys, "_first.*")
    return start_stream(new_rows_df.select(*stream_df.columns), handler, checkpoint)


def keep_first_arrivals(
    stream_df: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Emit the row with the lowest ``order`` once per key. Requires the update output mode.

    Unlike ``start_deduplicated_stream``, this avoids a sort for rows of a few numeric columns. The
    ``order`` column must be unique and non-null, and is omitted from the output.
    """
    value_cols = [name for name in stream_df.columns if name not in (*keys, order)]
    first_rows_df = _aggregate_and_flag_new_keys(
        stream_df, keys, *(F.min_by(name, order).alias(name) for name in value_cols)
    )
    return first_rows_df.filter("_is_new").drop("_is_new")


def deduplicate_within_watermark(
    stream_df: DataFrame, keys: Sequence[str], arrival_col: str, watermark_delay: str
) -> DataFrame:
    """Keep an arbitrary row per key, retaining each key in state for at least ``watermark_delay``.

    The watermark is based on ``arrival_col``, which never decreases, so no rows are dropped as
    late. State is bounded by the traffic received in twice the delay.
    """
    # The watermark starts at the epoch, so rows from an unset clock would be late immediately.
    watermark_time = F.greatest(arrival_col, F.timestamp_seconds(F.lit(1)))
    return (
        deduplicate_map_side(stream_df, keys)
        .withColumn("_clock", watermark_time)
        .withWatermark("_clock", watermark_delay)
        .dropDuplicatesWithinWatermark(list(keys))
        .drop("_clock")
    )


def deduplicate_map_side(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key in each Arrow batch, without state or a shuffle.

    Spark's streaming deduplication has no map-side step, so a burst of duplicates would all be
    shuffled to one task. Applying this first reduces the burst to one row in several thousand.
    """
    key_cols = list(keys)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                batch.select(key_cols).append_column("_row", np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def _aggregate_and_flag_new_keys(
    stream_df: DataFrame, keys: Sequence[str | Column], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys``, setting ``_is_new`` for keys not seen in any earlier micro-batch."""
    # In a streaming query, current_timestamp() is the micro-batch timestamp, even on replay.
    is_new = F.min("_batch_time") == F.max("_batch_time")
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*keys).agg(*aggregates, is_new.alias("_is_new"))
