"""The ingestion job: deduplicate, validate, store valid records and quarantine the rest.

A single stream feeds all sinks, so they always agree on which copy of an event was validated. Sink
writes are idempotent per micro-batch, so after any failure a restart from the same checkpoint
leaves each event in either the table or the quarantine, never both.
"""

import logging
import math
import time
from collections.abc import Sequence
from contextlib import ExitStack, nullcontext
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventweir import messages
from eventweir.functions.times import utc_date
from eventweir.operators.validation import (
    BUSINESS_RULES,
    TABLE_CONSTRAINTS,
    Rule,
    is_accepted,
    passes_rules,
    with_canonical_ids,
    with_rejection_reasons,
)
from eventweir.schema import EVENT_KEY
from eventweir.sinks.database import DatabaseSettings, DatabaseTable
from eventweir.sinks.events import (
    dead_letter_folder,
    event_lake,
    open_event_table,
    quarantine_folder,
)
from eventweir.sinks.folders import AppendFolder
from eventweir.sinks.keyed_table import KeyedTable
from eventweir.sources.files import SOURCE_FILE_SCHEMA
from eventweir.sources.landing import ARRIVAL_ORDER, DEAD_LETTER, RECORD, LandingZone
from eventweir.streaming.dedupe import start_deduplicated_stream
from eventweir.streaming.discovery import FileLedger, ledger_folder
from eventweir.streaming.lifecycle import Checkpoint, MicroBatch
from eventweir.streaming.progress import ProgressLog

log = logging.getLogger(__name__)

# Limit the writer tasks for small micro-batches to avoid writing one tiny file per core.
_MIN_ROWS_PER_WRITER = 20_000


@dataclass(frozen=True)
class Sinks:
    """The output sinks of an ingestion job.

    If set, ``progress`` records every write and ``ledger`` records every input file. With
    ``retention``, folders written by this run are deleted that long after they are compacted.
    """

    table: KeyedTable | DatabaseTable
    quarantine: AppendFolder
    lake: AppendFolder | None = None
    dead_letters: AppendFolder | None = None
    progress: ProgressLog | None = None
    ledger: FileLedger | None = None
    retention: timedelta | None = None

    def compact(self) -> None:
        """Compact the small files in each file sink. Must not run while a stream is writing."""
        for sink in self._in_files():
            sink.compact()

    def expire(self, older_than: timedelta) -> None:
        """Delete the folders that this run wrote and compacted at least ``older_than`` ago."""
        for sink in self._in_files():
            sink.expire(older_than)

    def _in_files(self) -> list[KeyedTable | AppendFolder]:
        sinks = [self.table, self.quarantine, self.lake, self.dead_letters]
        sinks += [self.ledger.entries] if self.ledger else []
        sinks += self.progress.tables if self.progress else []
        return [sink for sink in sinks if isinstance(sink, KeyedTable | AppendFolder)]


def ingest_folder(
    spark: SparkSession,
    landing_zone: LandingZone,
    table: str | DatabaseSettings | KeyedTable | DatabaseTable,
    quarantine_dir: str,
    checkpoint: Checkpoint,
    *,
    rules: Sequence[Rule] = BUSINESS_RULES,
    validate_first: bool = False,
    lake_dir: str | None = None,
    dead_letter_dir: str | None = None,
    ledger_dir: str | None = None,
    progress: ProgressLog | None = None,
    retention: timedelta | None = None,
) -> StreamingQuery:
    """Start ingesting ``landing_zone`` into ``table``, given as a table, path or database settings."""
    sinks = Sinks(
        (
            open_event_table(spark, table)
            if isinstance(table, str | DatabaseSettings)
            else table
        ),
        quarantine_folder(spark, quarantine_dir, SOURCE_FILE_SCHEMA),
        event_lake(spark, lake_dir) if lake_dir else None,
        dead_letter_folder(spark, dead_letter_dir) if dead_letter_dir else None,
        progress,
        (
            FileLedger(ledger_folder(spark, ledger_dir), landing_zone)
            if ledger_dir
            else None
        ),
        retention,
    )
    records_df = landing_zone.watch(
        spark, dead_letters=bool(dead_letter_dir), tallies=bool(ledger_dir)
    )
    return start_ingestion(
        records_df, ARRIVAL_ORDER, sinks, checkpoint, rules, validate_first
    )


def start_ingestion(
    records_df: DataFrame,
    order: Sequence[str],
    sinks: Sinks,
    checkpoint: Checkpoint,
    rules: Sequence[Rule] = BUSINESS_RULES,
    validate_first: bool = False,
) -> StreamingQuery:
    """Start ingesting a stream of typed records, which must be unique by the ``order`` columns.

    Only the first record per event id is processed, valid or not. With ``validate_first``, every
    invalid record is quarantined and the first valid one is stored. Rows may have a ``role`` column,
    as those from a ``LandingZone`` do. Extra columns go to the sinks whose schema includes them.
    """
    sinks.table.create_if_absent()
    sinks.quarantine.create_if_absent()
    role = F.col("role") if "role" in records_df.columns else F.lit(RECORD)
    is_record = role == RECORD
    is_dead_letter = role == DEAD_LETTER
    should_deduplicate = is_record & passes_rules(
        [*rules, *TABLE_CONSTRAINTS] if validate_first else []
    )
    timestamped_df = with_canonical_ids(records_df).withColumn(
        "ingestion_timestamp", F.current_timestamp()
    )
    is_valid = is_record & is_accepted()
    is_invalid = is_record & ~is_accepted()

    def process_batch(batch: MicroBatch) -> None:
        observation = Observation()
        validated_df = with_rejection_reasons(batch.rows, rules).observe(
            observation,
            F.array(*map(F.count_if, [is_valid, is_invalid, is_dead_letter])).alias(
                "counts"
            ),
        )
        with ExitStack() as stack:
            with sinks.progress.reading(batch) if sinks.progress else nullcontext():
                batch_df = stack.enter_context(batch.computed(validated_df))
            n_valid, n_invalid, n_dead_letters = observation.get["counts"]
            committed_at = _write_accepted(
                sinks, batch, batch_df.filter(is_valid), n_valid
            )
            _write_quarantine(sinks, batch, batch_df.filter(is_invalid), n_invalid)
            _write_dead_letters(
                sinks, batch, batch_df.filter(is_dead_letter), n_dead_letters
            )
            if sinks.ledger:
                counts_df = batch_df.withColumn("n_stored", is_valid.cast("long"))
                sinks.ledger.enter(batch, counts_df, committed_at)
        if sinks.retention is not None:
            sinks.expire(sinks.retention)

    return start_deduplicated_stream(
        timestamped_df, EVENT_KEY, order, process_batch, checkpoint, ~should_deduplicate
    )


def _write_accepted(
    sinks: Sinks, batch: MicroBatch, accepted_df: DataFrame, n_rows: int
) -> float:
    """Write accepted rows to the table and the lake, and return the table's commit time."""
    if not n_rows:
        log.info(messages.NOTHING_TO_STORE, batch.number)
        return time.time()
    log.info(messages.STORING, batch.number, n_rows)
    n_writers = math.ceil(n_rows / _MIN_ROWS_PER_WRITER)
    _write(sinks, "table", batch, accepted_df.coalesce(n_writers), n_rows)
    committed_at = time.time()
    if sinks.lake:
        # Rebalance to keep few files per date while still splitting skewed dates across writers.
        lake_df = accepted_df.withColumn("event_date", utc_date("event_timestamp"))
        _write(sinks, "lake", batch, lake_df.hint("rebalance", "event_date"), n_rows)
    log.info(messages.STORED, batch.number)
    return committed_at


def _write_quarantine(
    sinks: Sinks, batch: MicroBatch, rejected_df: DataFrame, n_rows: int
) -> None:
    if not n_rows:
        log.info(messages.NOTHING_TO_QUARANTINE, batch.number)
        return
    log.warning(messages.QUARANTINING, batch.number, n_rows)
    _write(sinks, "quarantine", batch, rejected_df.hint("rebalance"), n_rows)


def _write_dead_letters(
    sinks: Sinks, batch: MicroBatch, dead_letters_df: DataFrame, n_rows: int
) -> None:
    if n_rows and sinks.dead_letters:
        log.warning(messages.WRITING_DEAD_LETTERS, batch.number, n_rows)
        _write(sinks, "dead_letters", batch, dead_letters_df.hint("rebalance"), n_rows)


def _write(
    sinks: Sinks, sink_name: str, batch: MicroBatch, df: DataFrame, n_rows: int
) -> None:
    write_fn = (
        sinks.table.upsert if sink_name == "table" else getattr(sinks, sink_name).append
    )
    if sinks.progress:
        sinks.progress.record_write(
            sink_name, batch, n_rows, lambda: write_fn(df, batch.load_id)
        )
    else:
        write_fn(df, batch.load_id)
