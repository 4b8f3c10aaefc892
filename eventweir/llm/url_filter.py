"""Point-in-time filtering of page captures against URL blocklists and allowlists.

A list is a changelog of timestamped entries. Each entry becomes a validity interval that ends at
the next entry for the same pattern or at its own expiry. Each capture is exploded into its candidate
patterns, and an as-of join finds the interval active for each pattern at fetch time. The join scans
bounded-size blocks in time order, so skew (a host with a third of the captures, or a pattern with a
long history) neither causes row fan-out nor concentrates work in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.llm.frames import checkpoint_to_storage
from eventweir.llm.urls import extract_host, extract_path_segments
from eventweir.operators.joins import lookup_join
from eventweir.operators.ordered import RunningAggregate, with_running_aggregates

# Listed in ascending precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
_EARLIEST, _LATEST = -(1 << 62), 1 << 62


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``pattern, action, category, valid_from, valid_to`` for each block or allow entry.

    ``entries`` has ``pattern``, ``action``, ``category``, ``listed_at`` and ``expires_at``. A
    pattern is a domain with an optional path, and also matches subdomains and subpaths. An entry
    supersedes earlier entries for its pattern; ``remove`` only closes their intervals. Intervals
    are half-open, ``[valid_from, valid_to)``, and a null start or end is unbounded. Ties on pattern
    and timestamp are broken by action (``block`` > ``allow`` > ``remove``), then by latest expiry.
    Entries without a host or a known action are ignored.
    """
    pattern = F.col("pattern")
    parsed = entries.select(
        F.concat_ws("/", extract_host(pattern), extract_path_segments(pattern)).alias(
            "pattern"
        ),
        F.col("listed_at").cast("timestamp").alias("valid_from"),
        F.struct(
            F.array_position(F.lit(list(ACTIONS)), F.col("action")).alias("precedence"),
            F.col("expires_at").isNull().alias("lasting"),
            F.col("expires_at").cast("timestamp").alias("expires_at"),
            "action",
            "category",
        ).alias("entry"),
        extract_host(pattern).alias("host"),
    )
    deduplicated = checkpoint_to_storage(
        parsed.filter(F.col("host").isNotNull() & (F.col("entry.precedence") > 0))
        .groupBy("pattern", "valid_from")
        .agg(F.max("entry").alias("entry"))
        .withColumn("backwards", -_to_epoch_micros("valid_from", _EARLIEST)),
        "list-entries",
    )
    next_entry_agg = {
        "replaced_at": RunningAggregate(F.min, "valid_from", exclusive=True)
    }
    intervals = with_running_aggregates(
        deduplicated, ["pattern"], ["backwards"], next_entry_agg
    ).select(
        "pattern",
        "entry.action",
        "entry.category",
        "valid_from",
        F.least("replaced_at", "entry.expires_at").alias("valid_to"),
    )
    is_nonempty = _to_epoch_micros("valid_from", _EARLIEST) < _to_epoch_micros(
        "valid_to", _LATEST
    )
    return intervals.filter(is_nonempty & (F.col("action") != "remove"))


def apply_url_rules(
    captures: DataFrame,
    entries: DataFrame,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Return each row as a ``capture`` struct with a ``kept`` flag and the ``entry`` applied.

    ``entry`` is a row of ``validity_intervals``. The most specific match active at fetch time
    applies: longest domain first, then longest path. Unmatched captures are kept, including those
    whose URL is null or has no host. Captures with a null timestamp are evaluated against
    open-ended entries. Duplicate rows get the same result.
    """
    intervals = checkpoint_to_storage(validity_intervals(entries), "validity-intervals")
    url = F.col(url_column)
    join_keys = [
        url.alias("url"),
        _to_epoch_micros(time_column, _LATEST - 1).alias("at"),
    ]

    # Cap candidates at the list's maximum depth; deeper ones cannot match, however long the URL is.
    max_labels, max_segments = (
        F.zeroifnull(F.max(depth)) for depth in _host_and_path_depths(F.col("pattern"))
    )
    patterns = _candidate_patterns(
        F.col("url"), *intervals.agg(max_labels, max_segments).first()
    )
    candidates = captures.select(*join_keys).withColumn("pattern", F.explode(patterns))
    matched = lookup_join(
        candidates, intervals.select("pattern").distinct(), ["pattern"], "inner"
    )

    interval_starts = intervals.select(
        "pattern",
        _to_epoch_micros("valid_from", _EARLIEST).alias("at"),
        F.struct("*").alias("entry"),
    )
    timeline = interval_starts.unionByName(matched, allowMissingColumns=True)
    timeline = checkpoint_to_storage(
        timeline.withColumn("is_capture", F.col("entry").isNull()), "list-timeline"
    )
    latest_entry_agg = {
        "latest": RunningAggregate(
            F.max, F.when(~F.col("is_capture"), F.struct("at", "entry"))
        )
    }
    with_latest_entry = with_running_aggregates(
        timeline, ["pattern"], ["at", "is_capture", "url"], latest_entry_agg
    )

    entry = F.col("latest.entry")
    best_matches = (
        with_latest_entry.filter(F.col("is_capture") & entry.isNotNull())
        .filter(F.col("at") < _to_epoch_micros("latest.entry.valid_to", _LATEST))
        .groupBy("url", "at")
        .agg(
            F.max_by(entry, F.struct(*_host_and_path_depths(F.col("pattern")))).alias(
                "entry"
            )
        )
    )
    keyed_captures = captures.select(F.struct("*").alias("capture"), *join_keys)
    is_allowed = ~F.col("entry.action").eqNullSafe("block")
    joined = lookup_join(
        keyed_captures,
        checkpoint_to_storage(best_matches, "url-verdicts"),
        ["url", "at"],
    )
    return joined.select("capture", is_allowed.alias("kept"), "entry")


def _to_epoch_micros(time_column: str, default: int) -> Column:
    return F.coalesce(
        F.unix_micros(F.col(time_column).cast("timestamp")), F.lit(default)
    )


def _host_and_path_depths(pattern: Column) -> tuple[Column, Column]:
    return F.size(F.split(extract_host(pattern), r"\.")), F.size(
        extract_path_segments(pattern)
    )


def _candidate_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Combine each host suffix with each path prefix. IP addresses are only matched in full."""
    host = extract_host(url)
    segments = extract_path_segments(url)
    n_labels, n_segments = _host_and_path_depths(url)
    host_suffixes = F.transform(
        F.sequence(F.lit(1), F.least(n_labels, F.lit(max(max_labels, 1)))),
        lambda n: F.call_function("substring_index", host, F.lit("."), -n),
    )
    domains = F.when(host.rlike(r"^[0-9.]+$"), F.array(host)).otherwise(host_suffixes)
    prefix_lengths = F.sequence(F.lit(0), F.least(n_segments, F.lit(max_segments)))
    patterns = F.transform(
        domains,
        lambda domain: F.transform(
            prefix_lengths, lambda n: F.concat_ws("/", domain, F.slice(segments, 1, n))
        ),
    )
    return F.when(host.isNotNull(), F.flatten(patterns))
