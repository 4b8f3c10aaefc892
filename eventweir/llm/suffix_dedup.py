"""Exact substring deduplication across a corpus, using one suffix array per shard.

A suffix array only finds duplicates within its shard, so the corpus is sharded by content. Each
window of ``min_bytes`` selects an anchor (minimizer), a shorter substring that depends only on the
window's contents. Consecutive windows with the same anchor form a segment, and segments are
partitioned by anchor, so identical windows are always co-located regardless of input partitioning.

Initially only hashes are shuffled. A segment with a unique anchor cannot contain a duplicate.
Identical segments are duplicates in full and are reduced to one representative, so a passage shared
by a third of the corpus adds only one copy to its shard. Identical segments that overlap, as in
periodic text, are collapsed before the shuffle. The suffix arrays then find duplicates between
distinct segments. A skewed anchor with too many distinct segments for one shard is split by
re-segmenting with longer anchors, up to the full window length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventweir.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    sliding_uint64,
    hash_spans,
    to_list_array,
    concat_ranges,
    as_int64,
    to_struct_array,
)
from eventweir.llm.frames import (
    TEXT_KEY,
    join_on_text_key,
    checkpoint_to_storage,
    settled,
    text_key,
)
from eventweir.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from eventweir.llm.texts import to_ragged_bytes, iter_chunks, to_utf8_bytes
from eventweir.operators.joins import lookup_join

# Anchor length at each recursion depth, as a fraction of the window length.
_ANCHOR_LENGTH_RATIOS = (1 / 3, 7 / 8, 1)
_SEGMENTS_PER_BATCH = 4096
# Identifies a chunk of text to segment: a whole document, or a segment starting at ``origin``.
_CHUNK_KEY = (*TEXT_KEY, "origin")
_SEGMENT_KEY = ("anchor", "digest")
_REMOVAL_SCHEMA = "kept binary, spans array<struct<start:long,end:long>>"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for exact substring deduplication.

    A byte is a duplicate if it lies in a substring of ``min_bytes`` that also occurs elsewhere.
    ``shard_bytes`` is the target shard size. It bounds task memory and never affects the result.
    """

    min_bytes: int = 200
    shard_bytes: int = 1 << 19


def find_duplicate_spans(
    documents: DataFrame,
    repeats: SubstringDedupConfig = SubstringDedupConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row as a ``document`` struct with its duplicate ``spans`` and ``kept`` bytes.

    Spans are maximal runs of duplicate bytes in the UTF-8 text, given as ``start`` and exclusive
    ``end``. All occurrences are removed, including the first and any that overlap within a document.
    Matches never cross document boundaries. Null text is treated as empty. Each row is a separate
    document regardless of its ID, so duplicate rows count as duplicate text.
    """
    stretches = documents.select(
        *text_key(id_column, text_column),
        F.lit(0).cast("long").alias("origin"),
        to_utf8_bytes(F.col(text_column)).alias("bytes"),
    )
    with_spans = join_on_text_key(
        documents, _spans_by_document(stretches, repeats), id_column, text_column
    )
    remove_spans_udf = F.arrow_udf(
        _merge_and_remove_spans, _REMOVAL_SCHEMA
    ).asNondeterministic()
    removal = remove_spans_udf(
        to_utf8_bytes(F.col("document")[text_column]), F.col("spans")
    )
    return with_spans.select("document", removal.alias("removal")).select(
        "document", "removal.*"
    )


def remove_duplicate_spans(
    documents: DataFrame,
    repeats: SubstringDedupConfig = SubstringDedupConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from each document's text.

    Characters split by a span boundary are removed entirely, and documents left with only whitespace
    are dropped. Texts without duplicates, including null and empty ones, are unchanged.
    """

    @F.arrow_udf("string")
    def decode_utf8(kept_bytes: pa.Array) -> pa.Array:
        return pa.array(
            [data.decode(errors="ignore") for data in kept_bytes.to_pylist()],
            pa.string(),
        )

    document = F.col("document")
    is_unchanged = F.size("spans") == 0
    remaining_text = decode_utf8.asNondeterministic()(
        to_utf8_bytes(F.when(~is_unchanged, F.col("kept")))
    )
    deduplicated = find_duplicate_spans(
        documents, repeats, id_column, text_column
    ).withColumn("rest", remaining_text)
    text = F.when(is_unchanged, document[text_column]).otherwise(F.col("rest"))
    return (
        deduplicated.filter(is_unchanged | F.col("rest").rlike(r"\S"))
        .select(document.withField(text_column, text).alias("document"))
        .select("document.*")
    )


@settled
def _spans_by_document(
    stretches: DataFrame, repeats: SubstringDedupConfig
) -> DataFrame:
    anchor_lengths = [
        math.ceil(ratio * repeats.min_bytes) for ratio in _ANCHOR_LENGTH_RATIOS
    ]
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    spans = _find_spans_in_chunks(stretches, repeats, anchor_lengths)
    return spans.groupBy(*TEXT_KEY).agg(sorted_spans.alias("spans"))


def _find_spans_in_chunks(
    stretches: DataFrame, repeats: SubstringDedupConfig, anchor_lengths: list[int]
) -> DataFrame:
    """Return possibly overlapping spans that cover all duplicate windows in ``stretches``."""
    segments = _segments_with_shared_anchors(
        stretches, repeats.min_bytes, anchor_lengths[0]
    )
    first_occurrence = F.min(F.struct(*_CHUNK_KEY, "start", "end"))
    distinct_segments = checkpoint_to_storage(
        segments.groupBy(*_SEGMENT_KEY)
        .agg(
            _has_multiple_occurrences().alias("is_copied"),
            first_occurrence.alias("first"),
        )
        .select(*_SEGMENT_KEY, "is_copied", "first.*"),
        "distinct-segments",
    )
    duplicates = lookup_join(
        segments,
        distinct_segments.filter("is_copied").select(*_SEGMENT_KEY),
        _SEGMENT_KEY,
        "inner",
    )
    spans = duplicates.select(
        *TEXT_KEY, "start", (F.col("end") + F.col("overhang")).alias("end")
    )

    unresolved = checkpoint_to_storage(
        _with_bytes(_find_unresolved_segments(distinct_segments, repeats), stretches),
        "shard-segments",
    )
    bytes_by_skew = dict(
        unresolved.groupBy("crowded").agg(F.sum(F.col("end") - F.col("start"))).take(2)
    )
    if False in bytes_by_skew:
        shard_id = F.pmod(
            "anchor", F.lit(math.ceil(bytes_by_skew[False] / repeats.shard_bytes))
        )
        shards = unresolved.filter(~F.col("crowded")).groupBy(shard_id.alias("shard"))
        shard_spans = shards.applyInArrow(
            lambda shard: _find_duplicates_in_shard(shard, repeats.min_bytes),
            spans.schema,
        )
        spans = spans.union(checkpoint_to_storage(shard_spans, "shard-repeats"))
    if True in bytes_by_skew:
        skewed_segments = unresolved.filter("crowded").select(
            *TEXT_KEY, F.col("start").alias("origin"), "bytes"
        )
        spans = spans.union(
            _find_spans_in_chunks(skewed_segments, repeats, anchor_lengths[1:])
        )
    return spans


@settled
def _segments_with_shared_anchors(
    stretches: DataFrame, window: int, anchor: int
) -> DataFrame:
    segment_fields = StructType.fromDDL(
        "start long, end long, overhang long, anchor long, digest long"
    )
    schema = StructType([*stretches.select(*_CHUNK_KEY).schema, *segment_fields])
    split_batches = partial(_split_into_segments, window=window, anchor_bytes=anchor)
    segments = checkpoint_to_storage(
        stretches.mapInArrow(split_batches, schema), "segments"
    )
    anchors = segments.groupBy("anchor").agg(
        _has_multiple_occurrences().alias("is_shared")
    )
    return lookup_join(
        segments, anchors.filter("is_shared").select("anchor"), ["anchor"], "inner"
    )


def _has_multiple_occurrences() -> Column:
    """Check whether a group represents multiple segments: several rows or a nonzero ``overhang``."""
    return F.sum(1 + F.col("overhang")) > 1


def _find_unresolved_segments(
    distinct_segments: DataFrame, repeats: SubstringDedupConfig
) -> DataFrame:
    """Return all distinct segments of anchors that have a segment not yet known to be a duplicate."""
    is_skewed = (F.sum(F.col("end") - F.col("start")) > repeats.shard_bytes) & (
        F.count("*") > 1
    )
    anchors = distinct_segments.groupBy("anchor").agg(
        F.every("is_copied").alias("is_decided"), is_skewed.alias("crowded")
    )
    return lookup_join(
        distinct_segments, anchors.filter(~F.col("is_decided")), ["anchor"], "inner"
    )


def _with_bytes(segments: DataFrame, stretches: DataFrame) -> DataFrame:
    """Attach ``bytes`` to ``segments``, joining each text once regardless of its segment count."""
    segments_by_chunk = segments.groupBy(*_CHUNK_KEY).agg(
        F.collect_list(F.struct("start", "end", "anchor", "crowded")).alias("segments")
    )

    def attach_bytes(segment):
        position = segment["start"] - F.col("origin") + 1
        length = segment["end"] - segment["start"]
        return segment.withField("bytes", F.substring("bytes", position, length))

    joined = stretches.withColumnsRenamed(
        {key: f"own_{key}" for key in _CHUNK_KEY}
    ).join(
        checkpoint_to_storage(segments_by_chunk, "wanted-segments"),
        [F.col(f"own_{key}").eqNullSafe(F.col(key)) for key in _CHUNK_KEY],
    )
    # Deduplicate because duplicate input rows would emit the same segments more than once.
    return joined.select(
        *TEXT_KEY, F.inline(F.transform("segments", attach_bytes))
    ).distinct()


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        origins, row_offset = batch["origin"].to_numpy(), 0
        for texts in iter_chunks(batch["bytes"]):
            packed_bytes = sliding_uint64(texts.values)
            all_segments = _find_anchored_segments(
                texts, packed_bytes, window, anchor_bytes
            )
            for batch_start in range(0, all_segments.shape[1], _SEGMENTS_PER_BATCH):
                segments = all_segments[
                    :, batch_start : batch_start + _SEGMENTS_PER_BATCH
                ]
                starts, ends, anchors, digests, overhangs = _collapse_segment_chains(
                    segments, packed_bytes
                )
                rows = np.searchsorted(texts.bounds, starts, "right") - 1
                shift = origins[row_offset + rows] - texts.bounds[rows]
                yield pa.record_batch(
                    {name: batch[name].take(row_offset + rows) for name in _CHUNK_KEY}
                    | {
                        "start": starts + shift,
                        "end": ends + shift,
                        "overhang": overhangs,
                        "anchor": as_int64(
                            hash_spans(packed_bytes, anchors, anchors + anchor_bytes)
                        ),
                        "digest": digests,
                    }
                )
            row_offset += len(texts)


def _collapse_segment_chains(
    segments: np.ndarray, packed_bytes: np.ndarray
) -> np.ndarray:
    """Collapse each chain of identical, overlapping ``segments`` into its first segment.

    Two rows are appended: the segment's digest and its overhang, the number of bytes the chain
    extends past the segment's end.
    """
    starts, ends, _ = segments
    digests = as_int64(hash_spans(packed_bytes, starts, ends))
    order = np.argsort(digests, kind="stable")
    previous, current = order[:-1], order[1:]
    is_chain_start = np.append(
        True,
        (digests[previous] != digests[current]) | (ends[previous] <= starts[current]),
    )
    first_idx = order[is_chain_start]
    last_idx = order[np.roll(is_chain_start, -1)]
    chains = np.vstack(
        [segments[:, first_idx], digests[first_idx], ends[last_idx] - ends[first_idx]]
    )
    return chains.take(np.argsort(first_idx), axis=1)


def _find_anchored_segments(
    texts: Ragged, packed_bytes: np.ndarray, window: int, anchor_bytes: int
) -> np.ndarray:
    """Return the start, end and anchor offsets of the segments in ``texts`` as a three-row array.

    A window's anchor is the candidate whose leading bytes have the minimum hash. Ties resolve to
    the leftmost position.
    """
    window_starts = concat_ranges(
        texts.bounds[:-1], np.maximum(texts.lengths - window + 1, 0)
    )
    if not len(window_starts):
        return np.zeros((3, 0), np.int64)
    min_hashes = packed_bytes << 8 * max(0, 8 - anchor_bytes)
    min_hashes *= GOLDEN_GAMMA
    min_hashes.view("<u4")[::2] = np.arange(len(min_hashes), dtype=np.uint32)
    n_covered = 1
    n_candidates = window - anchor_bytes + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    anchors = min_hashes.view("<u4")[::2][window_starts]
    last_idx = np.append(
        np.flatnonzero(anchors[1:] != anchors[:-1]), len(window_starts) - 1
    )
    first_idx = np.append(0, last_idx[:-1] + 1)
    return np.stack(
        [window_starts[first_idx], window_starts[last_idx] + window, anchors[first_idx]]
    )


def _find_duplicates_in_shard(segments: pa.Table, window: int) -> pa.Table:
    """Return the spans of ``segments`` whose windows match an adjacent suffix in the suffix array."""
    data = to_ragged_bytes(segments["bytes"].combine_chunks())
    # Symbol 1 is the segment separator and 0 is the end-of-shard sentinel.
    text = np.insert(data.values.astype(np.int16) + 2, data.bounds[1:], 1)
    text[-1] = 0
    segment_starts = data.bounds[:-1] + np.arange(len(data))
    predecessors, lcp = compute_permuted_lcp(text, build_suffix_array(text))

    window_starts = concat_ranges(segment_starts, data.lengths - window + 1)
    match_starts = window_starts[lcp[window_starts] >= window]
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[match_starts] = is_duplicate[predecessors[match_starts]] = True
    starts, stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    rows = np.searchsorted(segment_starts, starts, "right") - 1
    shift = segments["start"].to_numpy()[rows] - segment_starts[rows]
    spans = {"start": starts + shift, "end": stops + window - 1 + shift}
    return pa.table({name: segments[name].take(rows) for name in TEXT_KEY} | spans)


def _merge_and_remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's sorted spans into maximal runs and concatenate the remaining bytes."""
    data = to_ragged_bytes(texts)
    flat_spans = spans.flatten()
    rows = np.repeat(np.arange(len(data)), spans.value_lengths().fill_null(0))
    # A one-position gap after each text prevents runs from merging across texts.
    shift = data.bounds[rows] + rows
    starts = flat_spans.field("start").to_numpy() + shift
    max_ends = np.maximum.accumulate(flat_spans.field("end").to_numpy() + shift)
    is_run_start = starts > np.append(-1, max_ends)[:-1]
    rows, starts, ends = (
        rows[is_run_start],
        (starts - shift)[is_run_start],
        (max_ends - shift)[np.roll(is_run_start, -1)],
    )
    bounds = np.searchsorted(rows, np.arange(len(data) + 1))

    def remove_spans(row: int) -> bytes:
        text = data[row].data
        span_slice = slice(bounds[row], bounds[row + 1])
        return b"".join(
            text[start:end]
            for start, end in zip(
                [0, *ends[span_slice]], [*starts[span_slice], len(text)]
            )
        )

    return to_struct_array(
        kept=pa.array(map(remove_spans, range(len(data))), pa.binary(), size=len(data)),
        spans=to_list_array(to_struct_array(start=starts, end=ends), bounds),
    )
