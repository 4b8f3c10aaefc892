"""Find near-duplicate vectors with an exact epsilon grid order similarity join.

Unit vectors with cosine similarity of at least ``c`` are within ``epsilon = sqrt(2 - 2c)`` of each
other, as are their projections onto the leading principal axes. Vectors are sorted by their cell in
an epsilon-wide grid over those axes (Böhm et al., "Epsilon Grid Order", 2001). The sorted sequence
is then self-joined recursively: interval pairs whose bounding boxes are more than epsilon apart are
pruned, and the rest are split. Spark recurses down to blocks of bounded size, and one task per
block pair continues locally.

Each task returns per-vector link counts and a spanning forest instead of all matching pairs, so a
very large near-duplicate cluster adds compute but no shuffle. Pruning depends on the data: it is
more effective when the leading axes explain more of the variance.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.llm.arrays import to_list_array, union_components
from eventweir.llm.frames import assign_component_ids, checkpoint_to_storage
from eventweir.operators.graph import connected_components
from eventweir.operators.joins import lookup_join
from eventweir.operators.ordered import RunningAggregate, with_running_aggregates
from eventweir.session import parallelism

_MAX_AXIS_LENGTH = 1024
# Each interval of blocks is split into 2 ** _SPLIT_BITS subintervals.
_SPLIT_BITS = 3
_LEAF_ROWS = 512
# Floating-point tolerance for pruning bounds; not applied to the final cosine comparison.
_EPSILON = 1e-9


@dataclass(frozen=True)
class _Grid:
    """Epsilon grid over the leading principal directions, the orthonormal columns of ``axes``."""

    axes: np.ndarray
    min_cosine: float

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.min_cosine + _EPSILON)

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project vectors onto the axes. Truncating or padding to fit never increases distances."""
        n_dims = min(unit_vectors.shape[1], len(self.axes))
        return unit_vectors[:, :n_dims] @ self.axes[:n_dims]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    n_axes: int = 8,
    block_rows: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if their cosine similarity, in double precision, is at least ``min_cosine``.
    ``component_id`` is the minimum ID in the connected component, and ``kept`` flags the row with
    that ID. Null, empty and zero vectors, and those with a null or non-finite element, have no
    links. Vectors of different dimensions are never linked. A row with a null ID has no links and
    is kept with a null component. Rows that share an ID are treated as separate vectors, so
    duplicate rows link to each other. Other columns are ignored. Each task holds up to
    ``2 * block_rows`` vectors.
    """
    vector = F.col(vector_column)
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        is_finite & F.exists(vector, lambda x: x != 0) & F.col(id_column).isNotNull()
    )
    vectors_df = embeddings.select(
        F.col(id_column).alias("vec_id"), F.when(is_valid, vector).alias("vector")
    )
    distinct_df = checkpoint_to_storage(
        vectors_df.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    grid = _Grid(_compute_principal_axes(distinct_df, n_axes), min_cosine)
    sequence = _assign_grid_blocks(distinct_df, grid, block_rows)
    links_df = _join_blocks(sequence, _find_candidate_block_pairs(sequence, grid), grid)

    edges_df = links_df.select(
        F.col("node").alias("source"), F.col("root").alias("target")
    ).distinct()
    components_df = connected_components(sequence.select("node"), edges_df)
    link_counts_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = F.zeroifnull("n_links") + F.col("copies") - 1
    lookup_df = (
        assign_component_ids(sequence, components_df, "vec_id")
        .join(link_counts_df, "node", "left")
        .select("vector", n_links.alias("n_links"), "component_id")
    )
    component_id = F.coalesce("component_id", "vec_id")
    return lookup_join(vectors_df, lookup_df, ["vector"]).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and vector matrix for each distinct dimension.

    Each vector is scaled by a power of two, which preserves cosines and prevents overflow.
    """
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(rows).flatten().to_numpy().astype(np.float64).reshape(-1, dim)
        )
        yield rows, np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_principal_axes(vectors: DataFrame, n_axes: int) -> np.ndarray:
    """Return the top covariance eigenvectors of the unit vectors with the most common dimension."""
    dim_counts_df = vectors.groupBy(F.size("vector").alias("length")).count()
    dim, _ = dim_counts_df.orderBy(F.desc("count"), "length").first() or (1, 0)
    matrix_size = min(dim, _MAX_AXIS_LENGTH) + 1

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((matrix_size, matrix_size))
        for batch in batches:
            for _, matrix in _group_by_dimension(batch["vector"]):
                # Prepend a column of ones so the same product also yields the count and the sums.
                augmented = np.insert(_l2_normalize(matrix), 0, 1, axis=1)[
                    :, :matrix_size
                ]
                moments += augmented.T @ augmented
        nonzero_idx = np.flatnonzero(moments)
        yield pa.record_batch(
            {"cell": nonzero_idx, "moment": moments.ravel()[nonzero_idx]}
        )

    same_dim_df = vectors.filter(F.size("vector") == dim).select("vector")
    partial_moments_df = same_dim_df.mapInArrow(
        accumulate_moments, "cell long, moment double"
    )
    totals = (
        partial_moments_df.groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
    )
    moments = np.zeros((matrix_size, matrix_size))
    moments.ravel()[totals["cell"].to_numpy()] = totals["moment"].to_numpy()
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
        moments[0, 0], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :n_axes].copy()


def _assign_grid_blocks(vectors: DataFrame, grid: _Grid, block_rows: int) -> DataFrame:
    """Add each vector's projection (``point``), rank in grid order (``node``) and ``block``."""

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        points = np.zeros((len(column), grid.axes.shape[1]))
        for rows, matrix in _group_by_dimension(column):
            points[rows] = grid.project(_l2_normalize(matrix))
        return to_list_array(
            points.ravel(), np.arange(len(points) + 1) * points.shape[1]
        )

    cell = F.transform("point", lambda x: F.floor(x / grid.epsilon))
    projected_df = vectors.withColumn("point", project("vector")).withColumn(
        "cell", cell
    )
    rank_agg = {"node": RunningAggregate(F.sum, F.lit(1))}
    ranked_df = with_running_aggregates(
        checkpoint_to_storage(projected_df, "grid-cells"),
        [],
        ["cell", "point", "vec_id"],
        rank_agg,
    )
    block_id = F.floor((F.col("node") - 1) / block_rows)
    return checkpoint_to_storage(
        ranked_df.withColumn("block", block_id).drop("cell"), "grid-order"
    )


def _find_candidate_block_pairs(sequence: DataFrame, grid: _Grid) -> DataFrame:
    """Return the block pairs (``left <= right``) that pass bounding-box pruning at every level."""
    axes = range(grid.axes.shape[1])

    def build_bbox_aggs(low_column: str, high_column: str) -> list[Column]:
        return [
            F.array(*(F.min(F.col(low_column)[axis]) for axis in axes)).alias("low"),
            F.array(*(F.max(F.col(high_column)[axis]) for axis in axes)).alias("high"),
        ]

    def compute_gap(axis: int) -> Column:
        right_gap = F.col("right_low")[axis] - F.col("left_high")[axis]
        left_gap = F.col("left_low")[axis] - F.col("right_high")[axis]
        return F.greatest(right_gap, left_gap, F.lit(0.0))

    def split_interval(column: str) -> Column:
        first_child = F.shiftleft(column, _SPLIT_BITS)
        return F.explode(F.sequence(first_child, first_child + (1 << _SPLIT_BITS) - 1))

    bboxes_df = checkpoint_to_storage(
        sequence.groupBy("block").agg(*build_bbox_aggs("point", "point")), "block-boxes"
    )
    max_block_id = bboxes_df.agg(F.max("block")).first()[0] or 1
    pairs_df = sequence.sparkSession.range(1).selectExpr("id AS left", "id AS right")
    for shift in reversed(range(0, max_block_id.bit_length(), _SPLIT_BITS)):
        intervals_df = bboxes_df.groupBy(F.shiftright("block", shift)).agg(
            *build_bbox_aggs("low", "high")
        )
        pairs_df = (
            pairs_df.withColumn("left", split_interval("left"))
            .join(intervals_df.toDF("left", "left_low", "left_high"), "left")
            .withColumn("right", split_interval("right"))
            .filter(F.col("left") <= F.col("right"))
            .join(intervals_df.toDF("right", "right_low", "right_high"), "right")
            .filter(sum(compute_gap(axis) ** 2 for axis in axes) <= grid.epsilon**2)
            .select("left", "right")
        )
    return checkpoint_to_storage(pairs_df, "block-pairs")


def _join_blocks(sequence: DataFrame, pairs: DataFrame, grid: _Grid) -> DataFrame:
    """Return the linked vectors of each block pair, with ``n_links`` and ``root`` in that pair."""
    pair_blocks_df = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    # This stage is CPU-bound, so partitions must not be coalesced based on data size.
    replicated_df = sequence.drop("point").join(pair_blocks_df, "block")
    tiles_df = replicated_df.repartition(
        parallelism(sequence.sparkSession), "left", "right"
    )
    links_df = tiles_df.groupBy("left", "right").applyInArrow(
        lambda tile: _join_tile(tile, grid), "node long, root long, n_links long"
    )
    return checkpoint_to_storage(links_df, "vector-links")


def _join_tile(tile: pa.Table, grid: _Grid) -> pa.Table:
    tile = tile.sort_by("node")
    block_ids = tile["block"].to_numpy()
    results = []
    for rows, matrix in _group_by_dimension(tile["vector"].combine_chunks()):
        join = _IntervalJoin(matrix, tile["copies"].to_numpy()[rows], grid)
        left, right = (
            slice(*np.searchsorted(block_ids[rows], [block_id, block_id + 1]))
            for block_id in (block_ids[0], block_ids[-1])
        )
        join.visit(left, right)
        nodes = tile["node"].to_numpy()[rows]
        links = pa.table(
            {"node": nodes, "root": nodes[join.roots], "n_links": join.n_links}
        )
        results.append(links.filter(join.n_links > 0))
    return pa.concat_tables(results)


class _IntervalJoin:
    """Similarity join over grid-ordered vectors that tracks ``n_links`` and component ``roots``."""

    def __init__(self, matrix: np.ndarray, copies: np.ndarray, grid: _Grid):
        self.matrix = matrix
        self.copies = copies
        self.grid = grid
        self.norms = np.linalg.norm(matrix, axis=1)
        self.units = _l2_normalize(matrix)
        self.points = grid.project(self.units)
        self.n_links = np.zeros(len(matrix), np.int64)
        self.roots = np.arange(len(matrix))

    def visit(self, left: slice, right: slice) -> None:
        """Recursively join two intervals, which must be identical or disjoint."""
        longer, shorter = sorted(
            [left, right], key=lambda interval: interval.start - interval.stop
        )
        if shorter.start == shorter.stop or self._are_distant(left, right):
            return
        if longer.stop - longer.start <= _LEAF_ROWS:
            self._compare(left, right)
            return
        middle = (longer.start + longer.stop) // 2
        first_half = slice(longer.start, middle)
        second_half = slice(middle, longer.stop)
        if left == right:
            child_pairs = [
                (first_half, first_half),
                (first_half, second_half),
                (second_half, second_half),
            ]
        else:
            child_pairs = [(first_half, shorter), (second_half, shorter)]
        for pair in child_pairs:
            self.visit(*pair)

    def _are_distant(self, left: slice, right: slice) -> bool:
        a, b = self.points[left], self.points[right]
        gaps = np.maximum(
            a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)
        ).clip(0)
        return gaps @ gaps > self.grid.epsilon**2

    def _compare(self, left: slice, right: slice) -> None:
        if (
            self.units[left] @ self.units[right].T
        ).max() < self.grid.min_cosine - _EPSILON:
            return
        dot_products = self.matrix[left] @ self.matrix[right].T
        adjacency = (
            dot_products / np.outer(self.norms[left], self.norms[right])
            >= self.grid.min_cosine
        )
        if left == right:
            adjacency = np.triu(adjacency, 1)
        self.n_links[left] += adjacency @ self.copies[right]
        self.n_links[right] += self.copies[left] @ adjacency
        left_idx, right_idx = np.nonzero(adjacency)
        union_components(self.roots, left_idx + left.start, right_idx + right.start)
