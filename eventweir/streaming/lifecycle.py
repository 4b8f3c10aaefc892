"""Start, monitor and stop streaming queries."""

import json
import logging
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventweir import filesystem, messages
from eventweir.scratch import write_and_reopen
from eventweir.session import (
    EVENT_WRITE_DEFAULTS,
    SHUFFLE_PARTITIONS,
    defaults_within,
    parallelism,
)
from eventweir.sinks.folders import AppendFolder
from eventweir.sinks.keyed_table import KeyedTable
from eventweir.sinks.manifest import batch_load_id

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.1
# A query copies the session config on startup, so a concurrent start must not reset it meanwhile.
_STREAM_START_LOCK = threading.Lock()

_STATE_STORE_DEFAULTS = {
    # Deduplication state outgrows the heap; RocksDB keeps it on disk and uploads only changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count costs an extra lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No output waits on a watermark, so state eviction can be left to the next non-empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# On a mounted disk, a plain rename is atomic and Hadoop maintains its own checksums.
_MOUNTED_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class Checkpoint:
    """The checkpoint location and trigger interval of a streaming query.

    ``trigger_interval`` is a duration such as ``"5 seconds"``. If omitted, the query processes
    all available input and then terminates.
    """

    path: str
    trigger_interval: str | None = None

    def child(self, name: str) -> "Checkpoint":
        """Return a nested checkpoint for one of several queries in the same job."""
        return Checkpoint(f"{self.path}/{name}", self.trigger_interval)

    def remembered(
        self, spark: SparkSession, name: str, default_factory: Callable[[], object]
    ):
        """Return the persisted JSON setting ``name``, initialized by ``default_factory`` on first use."""
        path = f"{self.path}/settings/{name}.json"
        if not filesystem.exists(spark, path):
            with filesystem.staging_folder(spark, self.path) as staging_path:
                filesystem.write_text(
                    spark, staging_path, json.dumps(default_factory())
                )
                filesystem.publish(spark, staging_path, path)
        return json.loads(filesystem.read_text(spark, path))


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. ``stream_id`` is stable for the lifetime of the checkpoint.

    Evaluating ``rows`` updates the stream's state, so a handler must evaluate it exactly once:
    either by writing it to a single sink or by materializing it with ``computed``.
    """

    rows: DataFrame
    stream_id: str
    number: int
    spark: SparkSession
    checkpoint: Checkpoint

    @property
    def load_id(self) -> str:
        """An idempotency key that is stable across replays and never reused with a new checkpoint."""
        return batch_load_id(self.stream_id, self.number)

    def files(self) -> DataFrame:
        """Return the ``_metadata`` of each input file in this micro-batch, assuming a single source.

        Empty files produce no rows, so the list is read from the checkpoint's file source log.
        """
        log_offsets = range(
            self._log_offset(self.number - 1) + 1, self._log_offset(self.number) + 1
        )
        log_names = ",".join(f"{offset},{offset}.compact" for offset in log_offsets)
        log_paths = filesystem.glob_paths(
            self.spark, self.checkpoint.path, f"sources/0/{{{log_names}}}"
        )
        source_log_df = self.spark.read.json(
            log_paths, "path string, timestamp long, batchId long"
        )
        metadata = F.struct(
            F.col("path").alias("file_path"),
            F.timestamp_millis("timestamp").alias("file_modification_time"),
        )
        return source_log_df.filter(F.col("batchId") >= log_offsets[0]).select(
            metadata.alias("_metadata")
        )

    @contextmanager
    def computed(self, df: DataFrame) -> Iterator[DataFrame]:
        """Materialize ``df``, derived from ``rows``, so it can be read repeatedly within the block.

        Unlike a cache, the result survives executor loss. It is also read outside the streaming
        session, where Spark disables adaptive query execution and therefore skew handling.
        """
        with filesystem.staging_folder(self.spark, self.checkpoint.path) as path:
            with defaults_within(df.sparkSession, EVENT_WRITE_DEFAULTS):
                materialized_df = write_and_reopen(df, path, self.spark)
            yield materialized_df

    def _log_offset(self, batch_no: int) -> int:
        if batch_no < 0:
            return -1
        offsets = filesystem.read_text(
            self.spark, f"{self.checkpoint.path}/offsets/{batch_no}"
        )
        return json.loads(offsets.splitlines()[-1])["logOffset"]


BatchHandler = Callable[[MicroBatch], None]


def append_to(folder: AppendFolder) -> BatchHandler:
    """Return a handler that appends each micro-batch to ``folder`` exactly once."""
    return lambda batch: folder.append(batch.rows, batch.load_id)


def upsert_into(table: KeyedTable) -> BatchHandler:
    """Return a handler that upserts into ``table``. Each micro-batch must have one row per key."""
    return lambda batch: table.upsert(batch.rows, batch.load_id)


def start_stream(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: Checkpoint,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch of ``stream_df``."""
    spark = stream_df.sparkSession
    stream_id: Future[str] = Future()

    def run_batch(batch_df: DataFrame, batch_no: int) -> None:
        handler(MicroBatch(batch_df, stream_id.result(), batch_no, spark, checkpoint))

    interval = checkpoint.trigger_interval
    writer = (
        stream_df.writeStream.foreachBatch(run_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint.path)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    with _STREAM_START_LOCK, defaults_within(
        spark, _stream_defaults(spark, checkpoint)
    ):
        query = writer.start()
    stream_id.set_result(query.id)
    return query


def supervise(
    *queries: StreamingQuery,
    stop: threading.Event | None = None,
    on_poll: Callable[[], None] = lambda: None,
) -> None:
    """Block until all ``queries`` finish or ``stop`` is set, calling ``on_poll`` on each poll.

    A stop request lets in-flight micro-batches finish. If one query fails, the others are
    stopped and its exception is raised, so a job is never left partially running.
    """
    log.info(messages.STREAMS_RUNNING)
    try:
        while active_queries := [query for query in queries if query.isActive]:
            _raise_any_failure(queries)
            on_poll()
            if stop is not None and stop.is_set():
                log.info(messages.STOP_REQUESTED)
                for query in active_queries:
                    _stop_after_current_batch(query)
            active_queries[0].awaitTermination(_POLL_SECONDS)
        _raise_any_failure(queries)
    finally:
        for query in queries:
            query.stop()
        on_poll()


def _raise_any_failure(queries: tuple[StreamingQuery, ...]) -> None:
    for query in queries:
        if error := query.exception():
            raise error


def _stop_after_current_batch(query: StreamingQuery) -> None:
    def get_progress_timestamp() -> str | None:
        return query.lastProgress and query.lastProgress.timestamp

    initial_timestamp = get_progress_timestamp()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_progress_timestamp() == initial_timestamp
    ):
        query.awaitTermination(_POLL_SECONDS)
    query.stop()


def _stream_defaults(spark: SparkSession, checkpoint: Checkpoint) -> dict[str, str]:
    # A checkpoint permanently fixes the shuffle partition count, so override Spark's default of 200.
    defaults = _STATE_STORE_DEFAULTS | {SHUFFLE_PARTITIONS: str(parallelism(spark))}
    if filesystem.mounted_path(spark, checkpoint.path):
        defaults |= _MOUNTED_CHECKPOINT_DEFAULTS
    return defaults
