"""The commands and their options."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable

import eventweir
from eventweir.cli import commands
from eventweir.plans import get_plan_catalog
from eventweir.sinks.database import SETTINGS_PREFIX
from eventweir.sources.landing import FILE_FORMATS


def build_parser() -> ArgumentParser:
    """A parser whose result has the chosen ``command`` and, as ``run``, the function for it."""
    parser = ArgumentParser(prog="eventweir", description=eventweir.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        added = subparsers.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for add_options in (*option_groups, _job):
            add_options(added)
        return added

    command(commands.ingest, _input, _target, _validation, _stream, _ingestion)
    command(commands.backfill, _input, _target, _validation)
    replay = command(commands.replay, _input, _target, _validation)
    replay.add_argument(
        "--no-header", action="store_true", help="the files have no header line"
    )
    compact = command(commands.compact)
    for flag, meaning in {
        "--table": "a keyed table",
        "--folder": "a lake or quarantine",
    }.items():
        compact.add_argument(
            flag, action="append", default=[], metavar="DIR", help=meaning
        )

    discover = command(commands.discover, _input, _stream, _result)
    discover.add_argument(
        "--into", metavar="DIR", required=True, help="the ledger's folder"
    )
    live = command(commands.live, _stream, _result)
    live.add_argument("name", choices=commands.LIVE_TABLES)
    live.add_argument(
        "--lake", metavar="DIR", required=True, help="the lake that ingest fills"
    )
    live.add_argument(
        "--into", metavar="DIR", required=True, help="the live table's folder"
    )

    sql = command(commands.sql, _target, _result)
    sql.add_argument("query", help="a SELECT statement")
    sql.add_argument(
        "--view", default="events", help="the table's name in the statement"
    )
    command(commands.report, _target, _result).add_argument(
        "name", choices=commands.TABLE_REPORTS
    )
    for run, reports in {
        commands.audit: commands.FILE_AUDITS,
        commands.runs: commands.RUN_REPORTS,
        commands.quarantine: commands.QUARANTINE_REPORTS,
        commands.latency: commands.LATENCY_REPORTS,
        commands.logs: commands.LOG_REPORTS,
    }.items():
        command(run, _input, _result).add_argument("name", choices=reports)

    plan = command(commands.plan, _result)
    plan.add_argument(
        "name", choices=get_plan_catalog(), metavar="PLAN", help="see the plans command"
    )
    plan.add_argument(
        "--data", metavar="DIR", required=True, help="the folder of Parquet tables"
    )
    subparsers.add_parser("plans", help="List the ready-made plans.")
    return parser


def _job(parser: ArgumentParser) -> None:
    _add_key_value_argument(parser, "--conf", "KEY=VALUE", "a Spark setting")
    parser.add_argument(
        "--log-file", metavar="PATH", help="append the log to this file"
    )


def _input(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", metavar="DIR", required=True, help="the folder to read"
    )


def _target(parser: ArgumentParser) -> None:
    add = parser.add_mutually_exclusive_group(required=True).add_argument
    add("--table", metavar="DIR", help="the event table's folder")
    add(
        "--database",
        action="store_true",
        help=f"use the table that {SETTINGS_PREFIX}* names",
    )


def _validation(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--quarantine", metavar="DIR", required=True, help="where rejects go"
    )
    _add_key_value_argument(
        parser, "--rule", "REASON=SQL", "also reject the rows for which SQL is true"
    )


def _stream(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--checkpoint", metavar="DIR", required=True, help="where progress is kept")
    add(
        "--every",
        default="5 seconds",
        metavar="DURATION",
        help="how often to look for new files",
    )
    add("--once", action="store_true", help="work off the backlog, then end")
    add("--files-per-batch", type=int, metavar="N", help="limit on a micro-batch")
    add("--stop-file", metavar="PATH", help="stop cleanly once this path exists")


def _ingestion(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--format",
        choices=FILE_FORMATS,
        default="csv",
        help="the format of the landing files",
    )
    add(
        "--strict-header",
        action="store_true",
        help="fail on a CSV file with another header",
    )
    add(
        "--validate-first",
        action="store_true",
        help="let no bad copy hide a later good one",
    )
    add("--lake", metavar="DIR", help="also append accepted events here, by day")
    add("--dead-letters", metavar="DIR", help="keep malformed lines here")
    add("--progress", metavar="DIR", help="record metrics of each micro-batch here")
    add(
        "--ledger",
        metavar="DIR",
        help="record each file's size, arrival and commit here",
    )
    add(
        "--keep-hours",
        type=float,
        metavar="H",
        help="remove this run's merged files after that",
    )


def _result(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--output", metavar="DIR", help="write all rows to this new Parquet folder")
    add(
        "--show",
        type=int,
        default=50,
        metavar="N",
        help="without --output, print N rows",
    )


def _add_key_value_argument(
    parser: ArgumentParser, flag: str, form: str, meaning: str
) -> None:
    def assignment(text: str) -> tuple[str, str]:
        name, equals, value = text.partition("=")
        if not (name and equals):
            raise ArgumentTypeError(f"{text!r} is not of the form {form}")
        return name, value

    parser.add_argument(
        flag, type=assignment, action="append", default=[], metavar=form, help=meaning
    )
