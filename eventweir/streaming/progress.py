"""Progress metrics for the ingestion job."""

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from eventweir.operators.summaries import with_share
from eventweir.schema import build_schema
from eventweir.sinks.folders import AppendFolder
from eventweir.sinks.keyed_table import KeyedTable
from eventweir.sinks.receipt import WRITER_METRICS_SCHEMA, WriteResult
from eventweir.streaming.lifecycle import MicroBatch

# Maps each micro-batch phase's duration column to its key in Spark's durationMs.
_PHASES = {
    "discover_ms": "latestOffset",
    "log_offsets_ms": "walCommit",
    "open_ms": "getBatch",
    "plan_ms": "queryPlanning",
    "process_ms": "addBatch",
    "commit_ms": "commitOffsets",
    "total_ms": "triggerExecution",
}
_BATCH_KEY_SCHEMA = build_schema(run_id=LongType(), batch_id=LongType())
_BATCH_SCHEMA = build_schema(
    _BATCH_KEY_SCHEMA,
    triggered_at=TimestampType(),
    n_input_rows=LongType(),
    input_rows_per_second=DoubleType(),
    processed_rows_per_second=DoubleType(),
    n_distinct_ids=LongType(),
    state_memory_bytes=LongType(),
    **dict.fromkeys(_PHASES, LongType()),
)
_ATTEMPT_SCHEMA = build_schema(
    _BATCH_KEY_SCHEMA,
    attempt_id=LongType(),
    sink=StringType(),
    n_rows=LongType(),
    start_ts=TimestampType(),
    end_ts=TimestampType(),
    status=StringType(),
    error=StringType(),
    replayed=BooleanType(),
    transaction_seconds=DoubleType(),
)


class ProgressLog:
    """Store Spark micro-batch progress and sink write metrics in tables under ``path``.

    ``run_id`` stays the same for the lifetime of a checkpoint, across restarts.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._batches = KeyedTable(
            spark, f"{path}/batches", _BATCH_SCHEMA, _BATCH_KEY_SCHEMA.names
        )
        self._writes = AppendFolder(
            spark,
            f"{path}/writes",
            build_schema(_ATTEMPT_SCHEMA, WRITER_METRICS_SCHEMA),
        )
        self.tables = [self._batches, self._writes]
        self._recorded_until: dict[str, str] = {}

    @contextmanager
    def reading(self, batch: MicroBatch) -> Iterator[None]:
        """Record an error while reading ``batch`` as a failed attempt with sink name ``input``."""
        with self._on_failure(_build_attempt_columns("input", batch, None)):
            yield

    def record_write(
        self,
        sink: str,
        batch: MicroBatch,
        n_rows: int,
        write_fn: Callable[[], WriteResult],
    ) -> None:
        """Call ``write_fn`` and record the attempt, whether it succeeds or raises."""
        attempt_columns = _build_attempt_columns(sink, batch, n_rows)
        with self._on_failure(attempt_columns):
            result = write_fn()
        self._record(attempt_columns, None, result)

    def record_batches(self, query: StreamingQuery) -> None:
        """Upsert the micro-batch progress that ``query`` has reported since the last call."""
        last_recorded_ts = self._recorded_until.get(query.id, "")
        last_progress = query.lastProgress
        if last_progress is None or last_progress.timestamp <= last_recorded_ts:
            return
        reports = [
            report
            for report in query.recentProgress
            if report.timestamp > last_recorded_ts
        ]
        # Idle streams also report progress, so skip reports that have no processing phase.
        rows = [
            _build_batch_row(r)
            for r in reports
            if _PHASES["process_ms"] in r.durationMs
        ]
        if rows:
            self._batches.upsert(
                self._spark.createDataFrame(pa.Table.from_pylist(rows))
            )
        self._recorded_until[query.id] = reports[-1].timestamp

    def attempts(self) -> DataFrame:
        """Return one row per sink write attempt, in the schema that the run reports expect."""
        return self._writes.read().select(*_ATTEMPT_SCHEMA.names).distinct()

    def phase_shares(self) -> DataFrame:
        """Return the total duration and share of time of each micro-batch phase, per run."""
        phases = [name for name in _PHASES if name != "total_ms"]
        totals = (
            self._batches.read()
            .unpivot("run_id", phases, "phase", "millis")
            .groupBy("run_id", F.substring_index("phase", "_ms", 1).alias("phase"))
            .agg(F.sum("millis").alias("total_millis"))
        )
        return with_share(totals, ["run_id"], "total_millis")

    def read(self) -> DataFrame:
        """Return one row per write and writer, full outer joined with the micro-batch metrics.

        Failed writes and ``replayed`` writes (already committed to the sink) each have one row with
        null writer columns. Unfinished micro-batches have null batch metrics, and micro-batches
        that wrote nothing have only batch metrics.
        """
        return self._batches.read().join(
            self._writes.read(), _BATCH_KEY_SCHEMA.names, "full"
        )

    @contextmanager
    def _on_failure(self, attempt_columns: dict[str, Column]) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            self._record(
                attempt_columns, f"{type(error).__name__}: {error}", WriteResult()
            )
            raise

    def _record(
        self, attempt_columns: dict[str, Column], error: str | None, result: WriteResult
    ) -> None:
        outcome_columns = {
            "end_ts": F.timestamp_micros(F.lit(_now_micros())),
            "status": F.lit("failed" if error else "ok"),
            "error": F.lit(error),
            "replayed": F.lit(result.replayed),
            "transaction_seconds": F.lit(result.transaction_seconds),
        }
        if result.writers:
            writer_metrics = result.writers()
        else:
            null_metrics = dict.fromkeys(WRITER_METRICS_SCHEMA.names, F.lit(None))
            writer_metrics = self._spark.range(1, numPartitions=1).withColumns(
                null_metrics
            )
        self._writes.append(
            writer_metrics.withColumns(attempt_columns | outcome_columns)
        )


def _build_attempt_columns(
    sink: str, batch: MicroBatch, n_rows: int | None
) -> dict[str, Column]:
    """Build the metadata columns for an attempt starting now, using the start time as its id."""
    start_micros = F.lit(_now_micros())
    return {
        "run_id": F.lit(_derive_run_id(batch.stream_id)),
        "batch_id": F.lit(batch.number),
        "attempt_id": start_micros,
        "sink": F.lit(sink),
        "n_rows": F.lit(n_rows),
        "start_ts": F.timestamp_micros(start_micros),
    }


def _build_batch_row(report: StreamingQueryProgress) -> dict[str, object]:
    return {
        "run_id": _derive_run_id(str(report.id)),
        "batch_id": report.batchId,
        "triggered_at": datetime.fromisoformat(report.timestamp),
        "n_input_rows": report.numInputRows,
        "input_rows_per_second": report.inputRowsPerSecond,
        "processed_rows_per_second": report.processedRowsPerSecond,
        "n_distinct_ids": sum(state.numRowsUpdated for state in report.stateOperators),
        "state_memory_bytes": sum(
            state.memoryUsedBytes for state in report.stateOperators
        ),
        **{name: report.durationMs.get(phase, 0) for name, phase in _PHASES.items()},
    }


def _derive_run_id(stream_id: str) -> int:
    """Return the 63 most significant bits of the stream's UUID."""
    return uuid.UUID(stream_id).int >> 65


def _now_micros() -> int:
    return time.time_ns() // 1000
