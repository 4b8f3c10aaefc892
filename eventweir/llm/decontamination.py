"""Detect benchmark contamination in documents using sliding-window SimHash fingerprints.

Benchmark items are bucketed by length. For each bucket, a window of roughly the item length slides
over every document and is fingerprinted from its weighted words (Charikar, 2002). A multi-index over
fingerprint blocks returns every item window within the Hamming radius (Norouzi, Punjani and Fleet,
"Fast Search in Hamming Space with Multi-Index Hashing", 2012). Each hit aligns the item with a
candidate span of the document, which is verified by exact weighted shingle overlap.

Documents are scanned in place and never shuffled. The benchmark is sent to the tasks in blocks of
bounded size, with one scan per block.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventweir.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from eventweir.llm.frames import (
    TEXT_KEY,
    join_on_text_key,
    checkpoint_to_storage,
    text_key,
)
from eventweir.llm.texts import (
    LETTERS_AND_DIGITS,
    to_ragged_bytes,
    iter_chunks,
    shingles,
    split_words,
    to_utf8_bytes,
)

_N_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_MAX_WORD_WEIGHT = 8
# Cap the window size for longer items so that weighted bit counts fit in 16 bits.
_MAX_CLASS_WORDS = 1024
_WORDS_PER_CHUNK = 4096
_WORDS_PER_MARGIN_WORD = 6


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document spans against benchmark items.

    A span matches an item if it contains at least ``min_similarity`` of the item's shingle weight.
    Words are runs of letters and digits with A to Z lowercased, so case, punctuation and spacing
    are ignored. A word's weight is its byte length, capped at eight, because longer words are
    rarer. A shingle's weight is the sum over its ``shingle_words`` words. Verbatim copies are
    always detected. Edited copies are detected if one of their 64-bit window fingerprints is within
    Hamming distance ``radius`` of one of the item's.
    """

    shingle_words: int = 5
    min_similarity: float = 0.75
    radius: int = 11
    block_bytes: int = 1 << 18


class HammingIndex:
    """Index for finding all 64-bit fingerprints within Hamming distance ``radius`` of a query.

    A match differs from the query by at most ``radius // 4`` bits in one of its four blocks, so
    each fingerprint is indexed under every block value within that distance of its own.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _N_BLOCKS
        )
        slots = (
            self._slots(fingerprints)[:, None] ^ flip_masks.astype(np.int32)
        ).ravel()
        self.entries = (np.argsort(slots) // (_N_BLOCKS * len(flip_masks))).astype(
            np.int32
        )
        self.bounds = lengths_to_offsets(
            np.bincount(slots, minlength=_N_BLOCKS * _BLOCK_VALUES)
        )

    @staticmethod
    def _slots(fingerprints: np.ndarray) -> np.ndarray:
        blocks = fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS)
        return (blocks + np.arange(_N_BLOCKS, dtype=np.int32) * _BLOCK_VALUES).ravel()

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of pairs within the radius; pairs may repeat."""
        slots = self._slots(queries)
        starts = self.bounds[slots]
        counts = self.bounds[slots + 1] - starts
        query_idx = np.repeat(np.arange(len(slots)) // _N_BLOCKS, counts)
        entry_idx = self.entries[concat_ranges(starts, counts)]
        within_radius = (
            np.bitwise_count(queries[query_idx] ^ self.fingerprints[entry_idx])
            <= self.radius
        )
        return query_idx[within_radius], entry_idx[within_radius]


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row as a ``document`` struct with its ``matches`` against ``benchmark``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each match holds the ``item_id``,
    ``similarity`` and byte offsets ``start`` and ``end`` (exclusive) of the item's best span, with
    ties going to the first. Null texts and texts without words never match, on either side. An item
    shorter than one shingle only matches a document that consists entirely of that item. Duplicate
    items are reported once, and IDs may be null or duplicated.
    """
    items_df = benchmark.select(
        "item_id", to_utf8_bytes(F.col("text")).alias("text")
    ).distinct()
    n_bytes = items_df.agg(F.zeroifnull(F.sum(F.length("text")))).first()[0]
    n_blocks = max(1, math.ceil(n_bytes / matching.block_bytes))
    block_expr = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))

    key_columns = text_key(id_column, text_column)
    texts_df = documents.select(
        *key_columns, to_utf8_bytes(F.col(text_column)).alias("text")
    )
    span_schema = StructType.fromDDL("similarity double, start long, end long")
    schema = StructType(
        [*texts_df.select(*TEXT_KEY).schema, items_df.schema["item_id"], *span_schema]
    )
    match_dfs = []
    for block_id in range(n_blocks):
        match_fn = partial(
            _match_batches,
            items=items_df.filter(block_expr == block_id).toArrow(),
            matching=matching,
        )
        match_dfs.append(
            checkpoint_to_storage(
                texts_df.mapInArrow(match_fn, schema), "benchmark-matches"
            )
        )

    match_struct = F.struct("item_id", *span_schema.names)
    grouped = reduce(DataFrame.union, match_dfs).groupBy(*TEXT_KEY)
    contaminated_df = checkpoint_to_storage(
        grouped.agg(F.sort_array(F.collect_set(match_struct)).alias("matches")),
        "contaminated",
    )
    matches = F.coalesce("matches", F.array()).alias("matches")
    return join_on_text_key(documents, contaminated_df, id_column, text_column).select(
        "document", matches
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``documents`` with no ``find_benchmark_items`` matches, unchanged."""
    matches_df = find_benchmark_items(
        documents, benchmark, matching, id_column, text_column
    )
    return matches_df.filter(F.size("matches") == 0).select("document.*")


class _WeightedWords:
    """Word hashes and weights for a batch of texts, indexed consecutively across the batch."""

    def __init__(self, texts: Ragged):
        self.words = split_words(texts, LETTERS_AND_DIGITS)
        self.hashes = self.words.hashes()
        self.weights = np.minimum(self.words.lengths, _MAX_WORD_WEIGHT).astype(
            np.uint16
        )
        self.weight_before = lengths_to_offsets(self.weights)

    def fingerprints(
        self, starts_by_width: dict[int, np.ndarray]
    ) -> dict[int, np.ndarray]:
        """Compute the SimHash of each window, keyed by width. Start offsets must be ascending.

        Prefix sums of the weighted hash bits are shared by all widths. They are computed one chunk
        at a time, with four 16-bit sums packed into each uint64.
        """
        simhashes = {
            width: np.empty(len(offsets), np.uint64)
            for width, offsets in starts_by_width.items()
        }
        chunk_size = _WORDS_PER_CHUNK + max(simhashes, default=0)
        for chunk_start in range(0, len(self.weights), _WORDS_PER_CHUNK):
            chunk = slice(chunk_start, chunk_start + chunk_size)
            bits = np.unpackbits(self.hashes.values[chunk].view(np.uint8)).reshape(
                -1, 64
            )
            prefix_sums = np.zeros((len(bits) + 1, 16), np.uint64)
            np.cumsum(
                (bits * self.weights[chunk, None]).view(np.uint64),
                axis=0,
                out=prefix_sums[1:],
            )
            for width, starts in starts_by_width.items():
                chunk_windows = slice(
                    *np.searchsorted(
                        starts, [chunk_start, chunk_start + _WORDS_PER_CHUNK]
                    )
                )
                offsets = starts[chunk_windows]
                bit_counts = prefix_sums.take(
                    offsets - chunk_start + width, axis=0
                ) - prefix_sums.take(offsets - chunk_start, axis=0)
                half_weight = (
                    self.weight_before[offsets + width] - self.weight_before[offsets]
                ) // 2
                majority_bits = (
                    bit_counts.view(np.uint16) > half_weight.astype(np.uint16)[:, None]
                )
                simhashes[width][chunk_windows] = np.packbits(majority_bits).view(
                    np.uint64
                )
        return simhashes

    def shingles(self, starts: np.ndarray, ends: np.ndarray, size: int) -> Ragged:
        """Return the shingles of each word span."""
        lengths = ends - starts
        spans = Ragged(
            self.hashes.values[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths),
        )
        return shingles(spans, size)


def _get_window_params(n_words: int, shingle_words: int) -> tuple[int, int]:
    """Return the window width and stride for an item's length bucket.

    Bucket boundaries grow by a factor of 1.5. An item is fingerprinted at every offset and has at
    least ``stride`` offsets, so one window of a copy always aligns with one of the item's windows.
    """
    bucket_min = min(n_words, shingle_words)
    while (next_bucket_min := math.ceil(1.5 * bucket_min)) <= min(
        n_words, _MAX_CLASS_WORDS
    ):
        bucket_min = next_bucket_min
    stride = max(1, bucket_min // 5)
    return bucket_min - stride + 1, stride


class _BenchmarkIndex:
    """Per-task index over one block of benchmark items."""

    def __init__(self, texts: Ragged, matching: MatchConfig):
        self.matching = matching
        words = _WeightedWords(texts)
        self.n_words = words.hashes.lengths
        item_starts = words.hashes.bounds[:-1]

        buckets = defaultdict(list)
        for item in np.flatnonzero(self.n_words):
            buckets[
                _get_window_params(int(self.n_words[item]), matching.shingle_words)
            ].append(item)
        self.strides = dict(buckets.keys())
        self.windows = {}
        starts_by_width = {}
        for (width, _), bucket_items in buckets.items():
            window_counts = self.n_words[bucket_items] - width + 1
            self.windows[width] = np.repeat(bucket_items, window_counts), concat_ranges(
                0, window_counts
            )
            starts_by_width[width] = concat_ranges(
                item_starts[bucket_items], window_counts
            )
        self.indexes = {
            width: HammingIndex(simhashes, matching.radius)
            for width, simhashes in words.fingerprints(starts_by_width).items()
        }

        item_shingles = shingles(words.hashes, matching.shingle_words)
        self.shingles = []
        for item, item_start in enumerate(item_starts):
            unique_shingles, offsets = np.unique(item_shingles[item], return_index=True)
            ends = item_start + np.minimum(
                offsets + matching.shingle_words, self.n_words[item]
            )
            weights = (
                words.weight_before[ends] - words.weight_before[item_start + offsets]
            )
            self.shingles.append((unique_shingles, weights))

    def matches(self, texts: Ragged) -> Iterator[tuple[int, int, float, int, int]]:
        """Yield (text index, item index, similarity, start byte, end byte) for each match."""
        words = _WeightedWords(texts)
        candidates = self._candidates(words)
        items, group_starts = np.unique(candidates[0], return_index=True)
        for item, spans in zip(
            items, np.split(candidates[1:], group_starts[1:], axis=1)
        ):
            for row, similarity, first_word, last_word in self._best_spans(
                words, item, *spans
            ):
                text_offset = texts.bounds[row]
                start = words.words.starts[first_word]
                end = words.words.ends[last_word]
                yield row, item, similarity, start - text_offset, end - text_offset

    def _best_spans(
        self,
        words: _WeightedWords,
        item: int,
        rows: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> Iterator[tuple[int, float, int, int]]:
        """Yield each text's best match as (text index, similarity, first word, last word)."""
        (item_shingles, weights), shingle_size = (
            self.shingles[item],
            self.matching.shingle_words,
        )
        span_shingles = words.shingles(starts, ends, shingle_size)
        unique_shingles = span_shingles.tally()[0]
        positions = np.searchsorted(item_shingles, unique_shingles.values).clip(
            max=len(item_shingles) - 1
        )
        similarity = (
            unique_shingles.sums(
                weights[positions]
                * (item_shingles[positions] == unique_shingles.values)
            )
            / weights.sum()
        )
        matched_idx = np.flatnonzero(similarity >= self.matching.min_similarity)
        ranked_idx = matched_idx[np.argsort(-similarity[matched_idx], kind="stable")]
        for best_idx in ranked_idx[np.unique(rows[ranked_idx], return_index=True)[1]]:
            match_starts = starts[best_idx] + np.flatnonzero(
                np.isin(span_shingles[best_idx], item_shingles)
            )
            yield rows[best_idx], similarity[best_idx], match_starts[0], min(
                match_starts[-1] + shingle_size, ends[best_idx]
            ) - 1

    def _candidates(self, words: _WeightedWords) -> np.ndarray:
        """Return the item index, text index, start word and end word of each candidate span.

        Each index hit aligns an item with a span, padded by a margin on both sides to allow for
        insertions and deletions. Spans start at multiples of the margin, so even in repetitive text
        each word appears in only a few spans per item.
        """
        n_words = words.hashes.lengths
        bounds = words.hashes.bounds
        starts_by_width = {}
        for width, stride in self.strides.items():
            window_counts = np.maximum((n_words - width) // stride + 1, 0)
            if width < self.matching.shingle_words and stride == 1:
                window_counts *= n_words == width
            starts_by_width[width] = np.repeat(
                bounds[:-1], window_counts
            ) + stride * concat_ranges(0, window_counts)

        candidates = [np.zeros((4, 0), np.int64)]
        for width, simhashes in words.fingerprints(starts_by_width).items():
            for chunk_start in range(0, len(simhashes), _WORDS_PER_CHUNK):
                window_idx, entry_idx = self.indexes[width].near(
                    simhashes[chunk_start : chunk_start + _WORDS_PER_CHUNK]
                )
                window_start = starts_by_width[width][chunk_start + window_idx]
                item, offset = (column[entry_idx] for column in self.windows[width])
                row = np.searchsorted(bounds, window_start, "right") - 1
                margin = 1 + self.n_words[item] // _WORDS_PER_MARGIN_WORD
                aligned_start = (
                    window_start
                    - offset
                    - (window_start - offset - bounds[row]) % margin
                )
                start = np.maximum(aligned_start - margin, bounds[row])
                end = np.minimum(
                    aligned_start + self.n_words[item] + 2 * margin, bounds[row + 1]
                )
                candidates.append(np.stack([item, row, start, end]))
        return np.unique(np.concatenate(candidates, axis=1), axis=1)


def _match_batches(
    batches: Iterator[pa.RecordBatch], items: pa.Table, matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    benchmark_index = _BenchmarkIndex(
        to_ragged_bytes(items["text"].combine_chunks()), matching
    )
    item_ids = items["item_id"].combine_chunks()
    for batch in batches:
        row_offset = 0
        for texts in iter_chunks(batch["text"]):
            if matches := list(benchmark_index.matches(texts)):
                rows, item_idx, similarity, starts, ends = map(np.array, zip(*matches))
                yield pa.record_batch(
                    {name: batch[name].take(row_offset + rows) for name in TEXT_KEY}
                    | {"item_id": item_ids.take(item_idx), "similarity": similarity}
                    | {"start": starts, "end": ends}
                )
            row_offset += len(texts)
