"""Find rows with potentially duplicate keys without shuffling the full rows.

Only key hashes are shuffled. Duplicate hashes populate a bounded-size Bloom filter, which has no
false negatives. Its false positive rate climbs once there are tens of millions of duplicate keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.scratch import materialize

# Caps the filter at 2**19 rows of two longs (8 MB), regardless of input size.
_WORD_INDEX_BITS = 19
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class DuplicateKeyFilter:
    """Bloom filter over the duplicate values of ``keys``, stored as 64-bit ``words``."""

    keys: Sequence[str]
    words: DataFrame

    @classmethod
    def among(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Build a filter from the keys that occur more than once in ``df``."""
        hash_counts = df.groupBy(F.xxhash64(*keys).alias("hash")).count()
        word_index, mask = _word_index_and_mask(F.col("hash"))
        words = (
            hash_counts.filter(F.col("count") > 1)
            .groupBy(word_index.alias("_word_no"))
            .agg(F.bit_or(mask).alias("_word"))
        )
        return cls(keys, materialize(words, "repeated-keys"))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into candidate duplicates and rows whose key is definitely unique."""
        word_index, mask = _word_index_and_mask(F.xxhash64(*self.keys))
        joined = df.join(
            F.broadcast(self.words), word_index == F.col("_word_no"), "left"
        )
        is_match = F.col("_word").bitwiseAND(mask).eqNullSafe(mask)
        return joined.filter(is_match).select(df.columns), joined.filter(
            ~is_match
        ).select(df.columns)


def _word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index for a hash, and its bit mask within that word."""
    one = F.lit(1).cast("long")
    offsets = (
        F.shiftright(key_hash, 6 * index).bitwiseAND(63)
        for index in range(_BITS_PER_KEY)
    )
    bits = (F.call_function("shiftleft", one, offset.cast("int")) for offset in offsets)
    return F.shiftrightunsigned(key_hash, 64 - _WORD_INDEX_BITS), reduce(
        Column.bitwiseOR, bits
    )
