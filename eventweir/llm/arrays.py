"""NumPy helpers for vectorized operations on variable-length rows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Ragged:
    """Ragged array in a flat buffer: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` (one per value) by row. Empty rows sum to 0."""
        totals = np.zeros(len(self), terms.dtype)
        nonempty_rows = np.flatnonzero(self.lengths)
        totals[nonempty_rows] = np.add.reduceat(terms, self.bounds[nonempty_rows])
        return totals

    def at(self, indices: np.ndarray) -> "Ragged":
        """Select the values at the ascending flat ``indices``, preserving the row structure."""
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts in that row."""
        values = self.values.copy()
        for start, end in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            values[start:end].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        return Ragged(values, self.bounds).at(run_starts[:-1]), np.diff(run_starts)

    def to_arrow(self) -> pa.ListArray:
        """Convert to Arrow lists, viewing uint64 hashes as int64 since Spark integers are signed."""
        values = (
            as_int64(self.values) if self.values.dtype == np.uint64 else self.values
        )
        return to_list_array(values, self.bounds)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row ``lengths`` to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def as_int64(hashes: np.ndarray) -> np.ndarray:
    """Reinterpret 64-bit hashes as signed integers."""
    return hashes.view(np.int64)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of ``data``, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(windows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte span to 64 bits, given the data's ``sliding_uint64`` windows."""
    lengths = ends - starts
    hashes = mix64(windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_blocks)
    block_idx = concat_ranges(1, n_extra_blocks)
    offsets = starts[span_idx] + 8 * block_idx
    block_hashes = mix64(
        windows[offsets] & LOW_BYTE_MASKS[np.minimum(ends[span_idx] - offsets, 8)]
    )
    block_hashes = mix64(block_hashes + block_idx.view(np.uint64) * GOLDEN_GAMMA)
    hashes[long_spans] += np.add.reduceat(
        block_hashes, lengths_to_offsets(n_extra_blocks)[:-1]
    )
    return mix64(hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA)


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each ``(a, b)`` pair in place. ``roots`` maps each node to its component's lowest id."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and row ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
