"""Executor-side text utilities for byte conversion, tokenization and word shingling.

Tasks process whole texts in chunks of about 1 MB, so memory use scales with the longest text rather
than the partition size. Null text is treated as empty. Words and shingles are represented by 64-bit
hashes.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eventweir.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    lengths_to_offsets,
    sliding_uint64,
    hash_spans,
    mix64,
    concat_ranges,
)
from eventweir.session import set_defaults

SPACE = ord(" ")
_CHUNK_BYTES = 1 << 20
# The JVM and each Python worker use several times the Arrow batch size (64 MB by default) in memory.
_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * _CHUNK_BYTES)
}


def _build_translation_table(separators: str, lower: bool = True) -> bytes:
    table = bytes(SPACE if chr(byte) in separators else byte for byte in range(256))
    return table.lower() if lower else table


_NOT_ALPHANUMERIC = "".join(chr(byte) for byte in range(128) if not chr(byte).isalnum())

# Byte translation tables that map word separators to spaces. All except PRESERVE_CASE also
# lowercase A-Z. Non-ASCII bytes are always treated as part of a word.
PRESERVE_CASE = _build_translation_table(string.whitespace, lower=False)
LOWER_CASE = _build_translation_table(string.whitespace)
LETTERS_AND_DIGITS = _build_translation_table(_NOT_ALPHANUMERIC)
LETTERS = _build_translation_table(_NOT_ALPHANUMERIC + string.digits)


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` groups words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.ends - self.starts

    def hashes(self) -> Ragged:
        """Return the word hashes of each text, in order."""
        return Ragged(
            hash_spans(sliding_uint64(self.data), self.starts, self.ends), self.bounds
        )


def to_utf8_bytes(text: Column) -> Column:
    """Cast ``text`` to the UTF-8 binary that tasks expect, replacing null with empty bytes.

    Also sets a small Arrow batch size on the active session unless one is already configured.
    """
    set_defaults(SparkSession.active(), _ARROW_BATCH_CONF)
    return F.coalesce(text.cast("binary"), F.lit(b""))


def to_ragged_bytes(texts: pa.Array) -> Ragged:
    """Convert an Arrow binary array, which must have no nulls, to a ragged array of bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def iter_chunks(texts: pa.Array) -> Iterator[Ragged]:
    """Yield the bytes of ``texts`` in chunks of whole texts. An oversized text gets its own chunk."""
    all_texts, start_row = to_ragged_bytes(texts), 0
    while start_row < len(all_texts):
        start_byte = all_texts.bounds[start_row]
        end_row = max(
            start_row + 1,
            np.searchsorted(all_texts.bounds, start_byte + _CHUNK_BYTES, "right") - 1,
        )
        bounds = all_texts.bounds[start_row : end_row + 1]
        yield Ragged(all_texts.values[start_byte : bounds[-1]], bounds - start_byte)
        start_row = end_row


def map_texts(
    func: Callable[[Ragged], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``func`` to chunks of ``text`` in an Arrow UDF. It must return one value per text."""

    @F.arrow_udf(result_type)
    def map_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_chunks(texts)])

    # Mark as nondeterministic so the optimizer does not rerun the UDF for a filter on its result.
    return map_chunks.asNondeterministic()(to_utf8_bytes(text))


def split_words(texts: Ragged, translation_table: bytes = LOWER_CASE) -> Words:
    """Tokenize ``texts`` by applying ``translation_table`` and splitting on spaces."""
    data = np.frombuffer(texts.values.tobytes().translate(translation_table), np.uint8)
    is_word_byte = data != SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, texts.bounds))


def shingles(word_hashes: Ragged, size: int) -> Ragged:
    """Hash each text's ``size``-word shingles. A text with 1 to ``size`` words yields one shingle."""
    lengths = word_hashes.lengths
    padded_bounds = lengths_to_offsets(lengths + size - 1)
    padded = np.zeros(padded_bounds[-1] + size, np.uint64)
    padded[concat_ranges(padded_bounds[:-1], lengths)] = word_hashes.values
    hashes = np.zeros(padded_bounds[-1], np.uint64)
    for offset in range(size):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + len(hashes)]
    counts = np.maximum(lengths - size + 1, lengths > 0)
    return Ragged(
        mix64(hashes[concat_ranges(padded_bounds[:-1], counts)]),
        lengths_to_offsets(counts),
    )
