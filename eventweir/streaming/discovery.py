"""A ledger of landing files: their counts, arrival times and the micro-batches that read them."""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, TimestampType

from eventweir.schema import build_schema
from eventweir.sinks.folders import AppendFolder
from eventweir.sources.files import SOURCE_FILE_SCHEMA, source_file
from eventweir.sources.landing import LandingZone
from eventweir.streaming.lifecycle import Checkpoint, MicroBatch, start_stream

_FILE_COUNTS_SCHEMA = build_schema(
    n_records=LongType(), n_stored=LongType(), size_bytes=LongType()
)
_FILE_TIMES_SCHEMA = build_schema(
    available_at=TimestampType(), batch_no=LongType(), committed_at=TimestampType()
)


def ledger_folder(spark: SparkSession, path: str) -> AppendFolder:
    """Return the ledger dataset, with one row per file for each micro-batch that read part of it."""
    return AppendFolder(
        spark,
        path,
        build_schema(SOURCE_FILE_SCHEMA, _FILE_COUNTS_SCHEMA, _FILE_TIMES_SCHEMA),
    )


@dataclass(frozen=True)
class FileLedger:
    """Records the files read from ``landing`` in ``entries``, a ``ledger_folder`` dataset."""

    entries: AppendFolder
    landing: LandingZone

    def enter(
        self, batch: MicroBatch, counts_df: DataFrame, committed_at: float
    ) -> None:
        """Append one ledger entry per file in ``batch``, including zero-byte files.

        ``counts_df`` may have any number of rows per file. Whichever count columns it has are summed.
        """
        batch_files_df = batch.files().select(
            *source_file(self.landing.folder),
            F.col("_metadata.file_modification_time").alias("available_at"),
            *(F.lit(0).cast("long").alias(name) for name in _FILE_COUNTS_SCHEMA.names),
        )
        entries_df = (
            batch_files_df.unionByName(counts_df, allowMissingColumns=True)
            .groupBy(*SOURCE_FILE_SCHEMA.names)
            .agg(
                *(F.sum(name).alias(name) for name in _FILE_COUNTS_SCHEMA.names),
                F.max("available_at").alias("available_at"),
                F.lit(batch.number).alias("batch_no"),
                F.timestamp_seconds(F.lit(committed_at)).alias("committed_at"),
            )
        )
        self.entries.append(entries_df, batch.load_id)


def start_file_ledger(ledger: FileLedger, checkpoint: Checkpoint) -> StreamingQuery:
    """Start a standalone ``ledger`` query for a landing folder that is monitored but not ingested."""

    def record_batch_files(batch: MicroBatch) -> None:
        with batch.computed(batch.rows) as counts_df:
            ledger.enter(batch, counts_df, time.time())

    return start_stream(
        ledger.landing.watch_tallies(ledger.entries.spark),
        record_batch_files,
        checkpoint,
    )
