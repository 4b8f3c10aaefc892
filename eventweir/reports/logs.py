"""Reports derived from job and producer logs.

A log consists of the numbered lines for one ``run_id`` and ``component``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir import messages
from eventweir.functions.times import seconds_between
from eventweir.operators.joins import lookup_join
from eventweir.operators.ordered import (
    RunningAggregate,
    line_block,
    with_running_aggregates,
    with_previous_row,
)
from eventweir.scratch import materialize
from eventweir.sources.logs import parse_log

_LOG_KEY = ["run_id", "component"]
_ENTRY_KEY = [*_LOG_KEY, "line_no"]
_COUNT_PATTERN = "([0-9]{1,9})"
_NAME_PATTERN = "([^ ]+)"
# Match a stack trace line that names an exception, such as "socket.TimeoutError: no answer". Class
# names are recognised by a module prefix, an Error or Exception suffix, or multi-word CamelCase.
_EXCEPTION_CLASS_PATTERN = (
    r"(?:[a-z_]\w*\.)++[A-Z][\w$]*|\w*(?:Error|Exception)|(?:[A-Z][a-z0-9]+){2,}+"
)
_EXCEPTION_LINE_PATTERN = rf"\A(?:Caused by: )?({_EXCEPTION_CLASS_PATTERN})(?::|\z)"


def entries(lines: DataFrame) -> DataFrame:
    """Return one row per log entry, with continuation lines such as stack traces in ``detail``."""
    parsed = materialize(parse_log(lines), "log")
    sorted_lines = F.sort_array(F.collect_list(F.struct("more_no", "more")))["more"]
    details = (
        _get_continuation_lines(parsed)
        .groupBy(*_ENTRY_KEY)
        .agg(
            F.count("*").alias("n_more_lines"),
            F.array_join(sorted_lines, "\n").alias("detail"),
        )
    )
    first_lines = parsed.dropna(subset="logged_at").select(
        *_ENTRY_KEY, "logged_at", "log_level", "message"
    )
    return first_lines.join(details, _ENTRY_KEY, "left").fillna({"n_more_lines": 0})


def failure_causes(lines: DataFrame) -> DataFrame:
    """Summarise logged errors by component and ``cause``, the last exception in the stack trace.

    Entries in the same log with the same timestamp and message count as one failure.
    """
    parsed = materialize(parse_log(lines), "log")
    causes = (
        _get_continuation_lines(parsed)
        .filter(F.col("more").rlike(_EXCEPTION_LINE_PATTERN))
        .groupBy(*_ENTRY_KEY)
        .agg(
            F.max_by(
                F.regexp_extract("more", _EXCEPTION_LINE_PATTERN, 1), "more_no"
            ).alias("cause")
        )
    )
    failures = (
        parsed.filter(F.col("log_level") == "ERROR")
        .join(causes, _ENTRY_KEY, "left")
        .groupBy(*_LOG_KEY, "logged_at", "message")
        .agg(
            F.max_by(
                "cause", F.when(F.col("cause").isNotNull(), F.col("line_no"))
            ).alias("cause")
        )
    )
    cause = F.coalesce("cause", F.lit("unknown"))
    return failures.groupBy("component", cause.alias("cause")).agg(
        F.count("*").alias("n_failures"),
        F.count_distinct("run_id").alias("n_runs"),
        F.min("logged_at").alias("first_seen"),
        F.max("logged_at").alias("last_seen"),
    )


def batch_metrics(lines: DataFrame) -> DataFrame:
    """Return the last logged valid and invalid row counts and write duration per run and batch."""
    message_formats = {
        "storing": (messages.STORING, _COUNT_PATTERN, _COUNT_PATTERN),
        "stored": (messages.STORED, _COUNT_PATTERN),
        "nothing_stored": (messages.NOTHING_TO_STORE, _COUNT_PATTERN),
        "quarantining": (messages.QUARANTINING, _COUNT_PATTERN, _COUNT_PATTERN),
        "nothing_quarantined": (messages.NOTHING_TO_QUARANTINE, _COUNT_PATTERN),
    }
    message_kind = F.coalesce(
        *(
            F.when(F.col("message").rlike(_template_to_regex(*fmt)), name)
            for name, fmt in message_formats.items()
        )
    )
    numbers = F.regexp_extract_all("message", F.lit(_COUNT_PATTERN), 1)
    batch_entries = _parse_component_entries(lines, "job").select(
        "run_id",
        "line_no",
        "logged_at",
        message_kind.alias("kind"),
        F.get(numbers, 0).cast("long").alias("batch_id"),
        F.coalesce(F.get(numbers, 1).cast("long"), F.lit(0)).alias("n_rows"),
    )
    batch_entries = materialize(batch_entries, "mentions").dropna(subset="kind")

    def line_no_if_kind(*kinds: str) -> Column:
        return F.when(F.col("kind").isin(*kinds), F.col("line_no"))

    batch_key = ["run_id", "batch_id"]
    end_lines = batch_entries.groupBy(*batch_key).agg(
        F.max(line_no_if_kind("stored")).alias("end_line")
    )
    write_start = F.max_by(
        "logged_at",
        F.when(F.col("line_no") < F.col("end_line"), line_no_if_kind("storing")),
    )
    return (
        lookup_join(batch_entries, end_lines, batch_key)
        .groupBy(*batch_key)
        .agg(
            F.max_by("n_rows", line_no_if_kind("storing", "nothing_stored")).alias(
                "n_valid"
            ),
            F.max_by(
                "n_rows", line_no_if_kind("quarantining", "nothing_quarantined")
            ).alias("n_invalid"),
            seconds_between(
                write_start, F.max_by("logged_at", line_no_if_kind("stored"))
            ).alias("write_seconds"),
        )
    )


def job_lives(lines: DataFrame) -> DataFrame:
    """Return the termination status and the startup and shutdown durations per job execution."""
    lifecycle_messages = {
        "started_at": messages.JOB_STARTING,
        "running_at": messages.STREAMS_RUNNING,
        "stop_requested_at": messages.STOP_REQUESTED,
        "stopped_at": messages.JOB_STOPPED,
    }
    message = F.col("message")
    job_entries = _parse_component_entries(lines, "job").select(
        "run_id",
        "line_no",
        "logged_at",
        (F.col("log_level") == "ERROR").alias("is_error"),
        F.when(message.isin(*lifecycle_messages.values()), message).alias("message"),
        F.when(message == messages.JOB_STARTING, F.col("line")).alias("start_text"),
    )
    # A start line that duplicates the previous entry does not begin a new execution.
    lagged = with_previous_row(
        job_entries, ["run_id"], ["line_no"], ["start_text"], line_block()
    )
    is_duplicate_start = (
        F.col("start_text") == F.col("previous.start_text")
    ).eqNullSafe(True)
    lifecycle_entries = lagged.filter(
        ~is_duplicate_start & (message.isNotNull() | F.col("is_error"))
    ).drop("previous")

    def line_no_if_message(text: str) -> Column:
        return F.when(message == text, F.col("line_no"))

    execution_id_agg = {
        "life": RunningAggregate(F.max, line_no_if_message(messages.JOB_STARTING))
    }
    executions = (
        with_running_aggregates(
            materialize(lifecycle_entries, "milestones"),
            ["run_id"],
            ["line_no"],
            execution_id_agg,
            line_block(),
        )
        .dropna(subset="life")
        .groupBy("run_id", "life")
        .agg(
            F.bool_or("is_error").alias("had_error"),
            *(
                F.min_by("logged_at", line_no_if_message(text)).alias(name)
                for name, text in lifecycle_messages.items()
            ),
        )
    )
    termination_status = (
        F.when(F.col("stopped_at").isNotNull(), "clean")
        .when(F.col("had_error"), "crashed")
        .when(F.col("stop_requested_at").isNotNull(), "hung")
        .otherwise("unknown")
    )
    return executions.select(
        "run_id",
        F.col("life").alias("line_no"),
        "started_at",
        termination_status.alias("ending"),
        seconds_between("started_at", "running_at").alias("startup_seconds"),
        seconds_between("stop_requested_at", "stopped_at").alias("shutdown_seconds"),
    )


def find_missed_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile producer logs with ``files`` to find unlisted, unlogged and unprocessed files."""
    written_pattern = _template_to_regex(
        messages.FILE_WRITTEN, _NAME_PATTERN, _COUNT_PATTERN
    )
    logged_files = (
        _parse_component_entries(lines, "producer")
        .filter(F.col("message").rlike(written_pattern))
        .select(
            "run_id",
            F.regexp_extract("message", written_pattern, 1).alias("file_name"),
            F.regexp_extract("message", written_pattern, 2)
            .try_cast("long")
            .alias("n_events"),
            "line_no",
        )
    )
    listed_files = files.select(
        "run_id", "file_name", F.col("batch_id").isNotNull().alias("taken")
    )
    finding = (
        F.when(F.count("taken") == 0, "not_listed")
        .when(F.count("line_no") == 0, "not_logged")
        .when(~F.bool_or("taken"), "not_taken")
    )
    return (
        logged_files.unionByName(listed_files, allowMissingColumns=True)
        .groupBy("run_id", "file_name")
        .agg(
            finding.alias("finding"), F.max_by("n_events", "line_no").alias("n_events")
        )
        .dropna(subset="finding")
    )


def _get_continuation_lines(parsed: DataFrame) -> DataFrame:
    """Return continuation lines as ``more_no`` and ``more``, keyed by their parent log entry."""
    # Keep the text only for the few continuation lines to reduce shuffle size.
    continuation_text = F.when(F.col("logged_at").isNull(), F.col("line"))
    projected = parsed.select(*_ENTRY_KEY, continuation_text.alias("more"))
    entry_line_no = RunningAggregate(
        F.max, F.when(F.col("more").isNull(), F.col("line_no"))
    )
    return (
        with_running_aggregates(
            projected, _LOG_KEY, ["line_no"], {"entry": entry_line_no}, line_block()
        )
        .dropna(subset=["more", "entry"])
        .select(
            *_LOG_KEY,
            F.col("entry").alias("line_no"),
            F.col("line_no").alias("more_no"),
            "more",
        )
    )


def _parse_component_entries(lines: DataFrame, component: str) -> DataFrame:
    return parse_log(lines.filter(F.col("component") == component)).dropna(
        subset="logged_at"
    )


def _template_to_regex(template: str, *field_patterns: str) -> str:
    """Build a regular expression that matches an entire message formatted from ``template``."""
    return rf"\A{template % field_patterns}\z"
