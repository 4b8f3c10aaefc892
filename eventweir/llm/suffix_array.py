"""Suffix array construction by induced sorting (SA-IS) and permuted LCP arrays for a single shard.

Based on Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array Construction"
(2011), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). The input
text is an array of positive integers terminated by a single 0 sentinel.
"""

import numpy as np

from eventweir.llm.arrays import lengths_to_offsets, concat_ranges

# At or above this mean bucket size, a vectorized sweep is faster than moving suffixes one by one.
_BULK_BUCKET_THRESHOLD = 256


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of ``text`` in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _s_type_mask(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    lms_lengths = np.zeros(len(text), np.int32)
    lms_lengths[lms_positions] = np.diff(lms_positions, append=len(text) - 1) + 1
    initial_order = _induced_sort(text, is_s_type, lms_positions)
    sorted_lms = initial_order[lms_lengths[initial_order] > 0]
    previous = sorted_lms[:-1]
    current = sorted_lms[1:]
    max_lengths = np.where(
        lms_lengths[previous] == lms_lengths[current], lms_lengths[current], 0
    )
    is_distinct = (
        _common_prefix_lengths(text, previous, current, max_lengths)
        < lms_lengths[current]
    )

    if not is_distinct.all():
        lms_ranks = np.zeros(len(text), np.int32)
        lms_ranks[current] = np.cumsum(is_distinct)
        sorted_lms = lms_positions[build_suffix_array(lms_ranks[lms_positions])]
    return _induced_sort(text, is_s_type, sorted_lms)


def compute_permuted_lcp(
    text: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in ``order`` and their LCP length, indexed by text position.

    If both suffixes are preceded by the same symbol, their LCP is one less than the value at the
    previous position. Only the remaining (irreducible) pairs are compared directly.
    """
    predecessors = np.empty(len(text), np.int64)
    predecessors[order] = np.roll(order, 1)
    positions = np.arange(len(text))
    irreducible = np.flatnonzero(np.roll(text, 1) != text[predecessors - 1])
    lcp = _common_prefix_lengths(
        text, irreducible, predecessors[irreducible], len(text) - 1 - irreducible
    )
    match_ends = positions.copy()
    match_ends[irreducible] += lcp
    return predecessors, np.maximum.accumulate(match_ends) - positions


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Mark S-type suffixes, which sort before the next suffix. The last suffix is always S-type."""
    run_ends = np.append(np.flatnonzero(text[:-1] != text[1:]), len(text) - 1)
    symbols = text[run_ends]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True), np.diff(run_ends, prepend=-1)
    )


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each ``left``/``right`` suffix pair, capped at ``max_lengths``."""
    lcp = np.zeros(len(left), np.int64)
    active, depth = np.flatnonzero(max_lengths), 0
    while len(active):
        active = active[text[depth:][left[active]] == text[depth:][right[active]]]
        depth += 1
        lcp[active] = depth
        active = active[max_lengths[active] > depth]
    return lcp


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Place the LMS suffixes at their bucket tails, then induce the L-type and S-type suffixes."""
    sizes = np.bincount(text)
    lms_counts = np.bincount(text[lms_positions], minlength=len(sizes))
    # Empty slots hold suffix 0, which has no preceding suffix and therefore induces nothing.
    order = np.zeros(len(text), np.int32)
    by_bucket = np.argsort(text[lms_positions], kind="stable")
    order[concat_ranges(np.cumsum(sizes) - lms_counts, lms_counts)] = lms_positions[
        by_bucket
    ]

    use_bulk_sweep = len(text) >= _BULK_BUCKET_THRESHOLD * np.count_nonzero(sizes)
    sweep = _sweep_buckets if use_bulk_sweep else _sweep_suffixes
    sweep(order, np.roll(np.where(is_s_type, -1, text), 1), sizes)
    reverse_targets = np.roll(np.where(is_s_type, len(sizes) - 1 - text, -1), 1)
    reverse_targets[0] = -1
    sweep(order[::-1], reverse_targets, sizes[::-1])
    return order


def _sweep_suffixes(order: np.ndarray, targets: np.ndarray, sizes: np.ndarray) -> None:
    """Scan ``order``, appending ``suffix - 1`` to bucket ``targets[suffix]`` unless that is -1."""
    slots, buckets, heads = map(memoryview, (order, targets, lengths_to_offsets(sizes)))
    for suffix in slots:
        bucket = buckets[suffix]
        if bucket >= 0:
            head = heads[bucket]
            slots[head] = suffix - 1
            heads[bucket] = head + 1


def _sweep_buckets(order: np.ndarray, targets: np.ndarray, sizes: np.ndarray) -> None:
    """Run a vectorized ``_sweep_suffixes`` that processes a bucket's current contents in one step."""
    bounds = lengths_to_offsets(sizes)
    heads = bounds[:-1].copy()
    for bucket in np.flatnonzero(sizes):
        cursor, end = bounds[bucket], bounds[bucket + 1]
        while cursor < end:
            stop = heads[bucket] if heads[bucket] > cursor else end
            suffixes, cursor = order[cursor:stop], stop
            buckets = targets[suffixes]
            counts = np.bincount(buckets + 1, minlength=len(sizes) + 1)
            inducing_suffixes = suffixes[
                np.argsort(buckets, kind="stable")[counts[0] :]
            ]
            order[concat_ranges(heads, counts[1:])] = inducing_suffixes - 1
            heads += counts[1:]
