"""Stream corrections into the event table without letting stale records overwrite newer ones."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from eventweir.operators.dedupe import last_per_key
from eventweir.schema import build_schema
from eventweir.sinks.events import event_table
from eventweir.sinks.keyed_table import KeyedTable
from eventweir.streaming.lifecycle import Checkpoint, MicroBatch, start_stream


def newest_wins_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return an event table that resolves conflicts by latest event time, then highest ``stage_id``.

    A row that was never staged has a null ``stage_id`` and loses ties. The result is independent
    of write order, so corrections are idempotent and may arrive out of order.
    """
    table = event_table(spark, path, build_schema(stage_id=LongType()))
    return replace(table, precedence=["event_timestamp", "stage_id"])


def start_corrections(
    staged: DataFrame, table: KeyedTable, checkpoint: Checkpoint
) -> StreamingQuery:
    """Upsert each micro-batch of ``staged`` into ``table``, which must define a precedence."""

    def upsert_batch(batch: MicroBatch) -> None:
        table.upsert(
            last_per_key(batch.rows, table.keys, table.precedence), batch.load_id
        )

    return start_stream(staged.select(*table.schema.names), upsert_batch, checkpoint)
