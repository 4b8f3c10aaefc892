"""Frequency counts and lookups for keys extracted from text, such as words or n-grams.

Tables can be arbitrarily large. Counts are pre-aggregated within each task before the shuffle.
Lookups broadcast a bounded number of the most frequent keys and join the rest, so hot keys are
never shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.llm.arrays import GOLDEN_GAMMA, Ragged, as_int64, to_struct_array
from eventweir.llm.frames import checkpoint_to_storage
from eventweir.llm.texts import iter_chunks, map_texts, to_utf8_bytes

KeyExtractor = Callable[[Ragged], Ragged]
MAX_BROADCAST_KEYS = 1 << 20
_KEYS_PER_MERGE = 1 << 20


@dataclass(frozen=True)
class Lookup:
    """Lookup ``table`` with ``uses`` and ``values`` columns for each ``key`` from ``keys_of``."""

    keys_of: KeyExtractor
    table: DataFrame
    values: Sequence[str]


def count_keys(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Count occurrences of each ``key`` in all rows (``uses``) and ``training`` rows (``count``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in batches:
            for is_training in (True, False):
                for chunk in iter_chunks(
                    batch["text"].filter(pc.equal(batch["training"], is_training))
                ):
                    keys, occurrences = np.unique(
                        extract_keys(chunk).values, return_counts=True
                    )
                    partial_counts.append(
                        np.stack(
                            [as_int64(keys), occurrences, occurrences * is_training]
                        )
                    )
                    if (
                        sum(counts.shape[1] for counts in partial_counts[1:])
                        > _KEYS_PER_MERGE
                    ):
                        partial_counts = [_merged(partial_counts)]
                    if partial_counts[0].shape[1] > _KEYS_PER_MERGE:
                        yield pa.record_batch(
                            list(partial_counts.pop(0)), ["key", "uses", "count"]
                        )
        if partial_counts:
            yield pa.record_batch(
                list(_merged(partial_counts)), ["key", "uses", "count"]
            )

    encoded_df = texts.select(to_utf8_bytes(F.col("text")).alias("text"), "training")
    partial_df = encoded_df.mapInArrow(
        count_partition, "key long, uses long, count long"
    )
    return partial_df.groupBy("key").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def sum_over_keys(
    texts: DataFrame,
    lookups: Sequence[Lookup],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Replace the ``text`` column with each lookup's values, summed over the keys in the text.

    At most ``max_broadcast_keys`` rows per table are broadcast; this does not affect the result.
    """
    hot_sums = {
        f"head_{i}": _sum_hot_keys(lookup, max_broadcast_keys)
        for i, lookup in enumerate(lookups)
    }
    # Checkpointing makes the generated row ids a stable join key, independent of any input ids.
    indexed_df = texts.withColumns(
        hot_sums | {"row_no": F.monotonically_increasing_id()}
    )
    hot_sums_df = checkpoint_to_storage(indexed_df.drop("text"), "head-sums")

    result_df, totals = hot_sums_df, []
    for hot_col, lookup in zip(hot_sums, lookups):
        tail_keys_df = hot_sums_df.select(
            "row_no", F.explode(f"{hot_col}.missed").alias("key")
        )
        tail_sums_df = (
            tail_keys_df.join(lookup.table, "key")
            .groupBy("row_no")
            .agg(*(F.sum(name).alias(name) for name in lookup.values))
        )
        result_df = result_df.join(
            checkpoint_to_storage(tail_sums_df, "tail-sums"), "row_no", "left"
        )
        totals += [
            (F.col(hot_col)[name] + F.zeroifnull(name)).alias(name)
            for name in lookup.values
        ]
    return result_df.select(*texts.drop("text").columns, *totals)


def _merged(partial_counts: list[np.ndarray]) -> np.ndarray:
    """Sum partial counts by key. Each array has keys in its first row and counts in the rest."""
    combined = np.concatenate(partial_counts, axis=1)
    order = np.argsort(combined[0], kind="stable")
    keys = combined[0][order]
    run_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return np.stack(
        [
            keys[run_starts],
            *(np.add.reduceat(row[order], run_starts) for row in combined[1:]),
        ]
    )


def _select_hot_keys(table: DataFrame, max_keys: int) -> DataFrame:
    """Select up to ``max_keys`` rows with the highest ``uses``, in whole log-scale buckets."""
    bucket = F.floor(4 * F.log2("uses"))
    histogram = sorted(table.groupBy(bucket).count().collect(), reverse=True)
    within_limit = np.cumsum([n for _, n in histogram]) <= max_keys
    return table.filter(
        bucket.isin(
            [value for (value, _), fits in zip(histogram, within_limit) if fits]
        )
    )


def _slots(keys: np.ndarray, n_slots: int) -> np.ndarray:
    return as_int64((keys * GOLDEN_GAMMA) >> (65 - n_slots.bit_length()))


def _sum_hot_keys(lookup: Lookup, max_broadcast_keys: int) -> Column:
    """Sum lookup values over each text's hot keys and return the remaining keys as ``missed``."""
    extract_keys = lookup.keys_of
    value_cols = lookup.values
    hot_table = (
        _select_hot_keys(lookup.table, max_broadcast_keys)
        .select("key", "uses", *value_cols)
        .toArrow()
    )
    hot_table = hot_table.sort_by([("uses", "descending")])
    keys = hot_table["key"].to_numpy().view(np.uint64)
    # Build a hash table with separate chaining; each chain starts with its most frequent key.
    slots = _slots(keys, n_slots := 4 << len(keys).bit_length())
    slot_order = np.argsort(slots, kind="stable")
    is_collision = np.diff(slots[slot_order], prepend=-1) == 0
    chain_heads = np.full(n_slots, -1, np.int32)
    chain_next = np.full(len(keys) + 1, -1, np.int32)
    chain_heads[slots[slot_order[~is_collision]]] = slot_order[~is_collision]
    chain_next[slot_order[np.roll(is_collision, -1)]] = slot_order[is_collision]
    # Index -1 is the "not found" sentinel and contributes 0 to each sum.
    values = {name: np.append(hot_table[name].to_numpy(), 0.0) for name in value_cols}
    hash_table = (np.append(keys, np.uint64(0)), chain_heads, chain_next, values)
    broadcast_table = lookup.table.sparkSession.sparkContext.broadcast(hash_table)

    def probe_and_sum(texts: Ragged) -> pa.StructArray:
        hot_keys, chain_heads, chain_next, values = broadcast_table.value
        probe_keys = extract_keys(texts)
        indices = chain_heads[_slots(probe_keys.values, len(chain_heads))].astype(
            np.intp
        )
        pending = np.flatnonzero(hot_keys[indices] != probe_keys.values)
        while len(pending):
            indices[pending] = candidates = chain_next[indices[pending]]
            pending = pending[
                (candidates >= 0) & (hot_keys[candidates] != probe_keys.values[pending])
            ]
        sums = {
            name: probe_keys.sums(column[indices]) for name, column in values.items()
        }
        return to_struct_array(
            **sums, missed=probe_keys.at(np.flatnonzero(indices < 0)).to_arrow()
        )

    fields_ddl = "".join(f"{name} double, " for name in value_cols)
    return map_texts(probe_and_sum, f"{fields_ddl}missed array<long>", F.col("text"))
