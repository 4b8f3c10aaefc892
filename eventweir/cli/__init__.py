"""Command-line interface. ``arguments`` defines the parser and ``commands`` the handlers."""

import inspect
import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from eventweir import messages
from eventweir.cli.arguments import build_parser
from eventweir.plans import get_plan_catalog
from eventweir.session import build_session

log = logging.getLogger("eventweir")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "plans":
        for name, plan in get_plan_catalog().items():
            print(f"{name}\n    {inspect.getdoc(plan).splitlines()[0]}")
        return 0
    with _configure_logging(args.log_file):
        try:
            log.info(messages.JOB_STARTING)
            args.run(
                build_session(f"eventweir {args.command}", settings=dict(args.conf)),
                args,
            )
        except Exception:
            log.exception(messages.JOB_FAILED)
            return 1
        log.info(messages.JOB_STOPPED)
    return 0


@contextmanager
def _configure_logging(path: str | None) -> Iterator[None]:
    """Log to ``path`` (stderr if unset) with UTC timestamps, in the format log reports parse."""
    formatter = logging.Formatter(messages.LOG_FORMAT)
    formatter.converter = time.gmtime
    handler = (
        logging.FileHandler(path, encoding="utf-8") if path else logging.StreamHandler()
    )
    handler.setFormatter(formatter)
    log.addHandler(handler)
    log.setLevel(logging.INFO)
    try:
        yield
    finally:
        log.removeHandler(handler)
        handler.close()
