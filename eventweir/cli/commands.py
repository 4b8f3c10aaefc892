"""CLI command handlers. Each function's name and docstring become the command name and help."""

import signal
import threading
from argparse import Namespace
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventweir import filesystem
from eventweir.loads import rejects
from eventweir.loads.backfill import backfill as load_folder
from eventweir.operators.validation import BUSINESS_RULES, Rule
from eventweir.plans import get_plan_catalog
from eventweir.reports import files, shop, table
from eventweir.reports import latency as latency_reports
from eventweir.reports import logs as log_reports
from eventweir.reports import runs as run_reports
from eventweir.reports.quarantine import reason_counts, recorded_reasons
from eventweir.sinks.database import DatabaseSettings, DatabaseTable
from eventweir.sinks.events import event_lake, event_table_for_stream, open_event_table
from eventweir.sinks.folders import AppendFolder
from eventweir.sinks.keyed_table import KeyedTable
from eventweir.sources.landing import LandingZone
from eventweir.sources.lines import read_lines
from eventweir.sources.logs import read_job_logs
from eventweir.streaming import attribution, features, sessions, windows
from eventweir.streaming.discovery import FileLedger, ledger_folder, start_file_ledger
from eventweir.streaming.following import stream_dataset
from eventweir.streaming.ingest import ingest_folder
from eventweir.streaming.lifecycle import Checkpoint, supervise
from eventweir.streaming.progress import ProgressLog

TABLE_REPORTS = {
    "verify": table.verify,
    "types": table.type_distribution,
    "latest": table.latest,
    "growth": table.growth,
    "delays": table.ingestion_delays,
    "daily": shop.daily_summary,
    "funnel": shop.product_funnel,
    "retention": shop.weekly_retention,
}
FILE_AUDITS = {
    "headers": files.header_verdicts,
    "quality": files.record_quality,
    "resent": files.resent_files,
    "drift": files.schema_drift,
}
RUN_REPORTS = {
    "writers": ProgressLog.read,
    "phases": ProgressLog.phase_shares,
    "performance": lambda progress: run_reports.performance(progress.attempts()),
    "batches": lambda progress: run_reports.compute_batch_shares(progress.attempts()),
    "outages": lambda progress: run_reports.outages(progress.attempts()),
    "cost": lambda progress: run_reports.fit_duration_model(progress.attempts()),
    "slow": lambda progress: run_reports.find_slow_writes(progress.attempts()),
}
LOG_REPORTS = {
    "entries": log_reports.entries,
    "batches": log_reports.batch_metrics,
    "lives": log_reports.job_lives,
    "failures": log_reports.failure_causes,
}
QUARANTINE_REPORTS = {"reasons": recorded_reasons, "daily": reason_counts}
LATENCY_REPORTS = {
    "files": latency_reports.file_latencies,
    "summary": latency_reports.ledger_summary,
}
LIVE_TABLES = {
    "sessions": (sessions.session_table, sessions.start_sessions),
    "features": (features.user_feature_table, features.start_user_features),
    "leaderboard": (windows.leaderboard_table, windows.start_leaderboard),
    "attribution": (attribution.attribution_table, attribution.start_attribution),
}


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream files from a landing directory into the event table."""
    progress = ProgressLog(spark, args.progress) if args.progress else None
    filesystem.make_folder(spark, args.input)
    with event_table_for_stream(spark, _table_location(spark, args)) as event_table:
        query = ingest_folder(
            spark,
            LandingZone(
                args.input, args.format, args.files_per_batch, args.strict_header
            ),
            event_table,
            args.quarantine,
            _build_checkpoint(args),
            rules=_build_rules(args),
            validate_first=args.validate_first,
            lake_dir=args.lake,
            dead_letter_dir=args.dead_letters,
            ledger_dir=args.ledger,
            progress=progress,
            retention=(
                None if args.keep_hours is None else timedelta(hours=args.keep_hours)
            ),
        )
        _run_until_stopped(
            spark, args, query, progress.record_batches if progress else None
        )


def discover(spark: SparkSession, args: Namespace) -> None:
    """Track incoming CSV files in a ledger and output its rows when the stream stops."""
    landing_zone = LandingZone(args.input, "csv", args.files_per_batch)
    ledger = FileLedger(ledger_folder(spark, args.into), landing_zone)
    _run_until_stopped(spark, args, start_file_ledger(ledger, _build_checkpoint(args)))
    _write_or_show(ledger.entries.read(), args)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load a directory of CSV files in one batch run."""
    target = _table_location(spark, args)
    outcomes = load_folder(
        spark, args.input, target, args.quarantine, _build_rules(args)
    )
    outcomes.groupBy("fate").count().show()


def replay(spark: SparkSession, args: Namespace) -> None:
    """Revalidate corrected quarantine files and load the records that now pass."""
    target = open_event_table(spark, _table_location(spark, args))
    lines = read_lines(spark, args.input)
    outcomes = rejects.replay_quarantined(
        lines, target, args.quarantine, _build_rules(args), not args.no_header
    )
    outcomes.groupBy("outcome").count().show()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files and list obsolete directories. The sinks must have no active writers."""
    tables = [KeyedTable.open(spark, path) for path in args.table]
    for sink in tables + [AppendFolder.open(spark, path) for path in args.folder]:
        sink.compact()
        for folder in sink.obsolete_folders():
            print(folder)


def live(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a live table from the lake and output its rows when the stream stops."""
    open_table, start_query = LIVE_TABLES[args.name]
    target = open_table(spark, args.into)
    events = stream_dataset(
        event_lake(spark, args.lake), _build_checkpoint(args), args.files_per_batch
    )
    _run_until_stopped(
        spark, args, start_query(events, target, _build_checkpoint(args))
    )
    _write_or_show(target.read(), args)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a standard report on the event table."""
    _write_or_show(TABLE_REPORTS[args.name](_read_stored_events(spark, args)), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against the event table."""
    _read_stored_events(spark, args).createOrReplaceTempView(args.view)
    _write_or_show(spark.sql(args.query), args)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Audit the files in a landing directory without loading them."""
    _write_or_show(FILE_AUDITS[args.name](read_lines(spark, args.input)), args)


def runs(spark: SparkSession, args: Namespace) -> None:
    """Report on the metrics that ingest recorded in its progress directory."""
    _write_or_show(
        RUN_REPORTS[args.name](ProgressLog(spark, _require_path(spark, args.input))),
        args,
    )


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Report on records quarantined by ingest, backfill or replay."""
    _write_or_show(
        QUARANTINE_REPORTS[args.name](AppendFolder.open(spark, args.input).read()), args
    )


def latency(spark: SparkSession, args: Namespace) -> None:
    """Report file latency from arrival to commit, using the ledger written by ingest."""
    ledger = ledger_folder(spark, _require_path(spark, args.input))
    _write_or_show(LATENCY_REPORTS[args.name](ledger.read()), args)


def logs(spark: SparkSession, args: Namespace) -> None:
    """Report on a directory of job log files."""
    _write_or_show(LOG_REPORTS[args.name](read_job_logs(spark, args.input)), args)


def plan(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined plan on a data directory."""
    _write_or_show(get_plan_catalog()[args.name](spark, args.data), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _require_path(spark: SparkSession, path: str) -> str:
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"there is nothing at {path}")
    return path


def _read_stored_events(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.table:
        return KeyedTable.open(spark, args.table).read()
    return DatabaseTable(spark, DatabaseSettings.from_session(spark)).read()


def _table_location(spark: SparkSession, args: Namespace) -> str | DatabaseSettings:
    return args.table or DatabaseSettings.from_session(spark)


def _build_rules(args: Namespace) -> list[Rule]:
    return [
        *BUSINESS_RULES,
        *(Rule(reason, predicate) for reason, predicate in args.rule),
    ]


def _build_checkpoint(args: Namespace) -> Checkpoint:
    return Checkpoint(args.checkpoint, None if args.once else args.every)


def _run_until_stopped(
    spark: SparkSession,
    args: Namespace,
    query: StreamingQuery,
    poll_callback: Callable[[StreamingQuery], None] | None = None,
) -> None:
    with _stop_on_signal() as stop_event:

        def on_poll() -> None:
            if poll_callback:
                poll_callback(query)
            if args.stop_file and filesystem.exists(spark, args.stop_file):
                stop_event.set()

        supervise(query, stop=stop_event, on_poll=on_poll)


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM, allowing a graceful shutdown."""
    stop_event = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = [
        signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    ]
    try:
        yield stop_event
    finally:
        for signum, handler in zip(signals, previous_handlers):
            signal.signal(signum, handler)
