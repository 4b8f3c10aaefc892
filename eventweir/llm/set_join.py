"""Exact Jaccard similarity join over sets that are already grouped into connected components.

Each set is a row of ``node`` and ``elements``, an array of distinct integers. Only cross-component
edges are needed, and only enough of them to preserve connectivity.

Candidates come from prefix filtering, with elements sorted by ascending frequency. The overlap of
two sets is bounded by the elements remaining in either one from their first shared element onward,
so similar sets must share an element in a short prefix (Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection", 2008). Boilerplate sorts last and generates no candidates. Sets that
share a rare prefix element are paired by a self-join. Sets that share a frequent one are compared
blockwise within tasks, which return a spanning forest instead of every matching pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.llm.arrays import union_components
from eventweir.llm.frames import checkpoint_to_storage
from eventweir.operators.joins import lookup_join

_FEW_HOLDERS = 32
# Target number of elements per block, and the minimum size each set counts as toward that target.
_BLOCK_ELEMENTS = 1 << 18
_LEAST_SET_WEIGHT = 1 << 8
_ELEMENTS_PER_PRODUCT = 2048


def is_similar(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    """Check whether the set sizes and ``overlap`` give a Jaccard similarity >= ``percent`` %."""
    return (100 + percent) * overlap >= percent * (size + other_size)


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the ``source, target`` pairs whose full sets meet the Jaccard threshold."""
    with_source = pairs.join(sets.toDF("source", "own"), "source")
    with_both_sets = with_source.join(sets.toDF("target", "other"), "target")
    sizes = map(
        _size, [F.array_intersect("own", "other"), F.col("own"), F.col("other")]
    )
    return with_both_sets.filter(is_similar(*sizes, percent)).select(*pairs.columns)


def find_cross_component_edges(
    nodes: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return enough ``source, target`` edges to connect all components that contain similar sets.

    Each row of ``nodes`` has its ``component`` and ``least_partner``, the minimum size of the sets
    it needs to be compared with.
    """
    members = checkpoint_to_storage(sets.join(nodes, "node"), "undecided-sets")
    prefixes = checkpoint_to_storage(_build_prefix_index(members, percent), "prefixes")
    component_counts = prefixes.groupBy("element", "component").count()
    element_stats = component_counts.groupBy("element").agg(
        F.count("*").alias("n_components"),
        F.sum("count").alias("n_holders"),
        F.max(F.struct("count", "component"))["component"].alias("largest"),
    )
    shared_elements = element_stats.filter(F.col("n_components") > 1)
    entries = checkpoint_to_storage(
        lookup_join(prefixes, shared_elements, ["element"], "inner"),
        "contested-prefixes",
    )

    is_rare = F.col("n_holders") <= _FEW_HOLDERS
    candidate_pairs = _find_candidate_pairs(entries.filter(is_rare), percent)
    verified_pairs = verified(
        candidate_pairs, members.select("node", "elements"), percent
    )
    block_edges = _find_edges_by_block(entries.filter(~is_rare), members, percent)
    return block_edges.union(
        verified_pairs.select("source_component", "target_component")
    ).distinct()


def _size(elements: Column) -> Column:
    return F.size(elements).cast("long")


def _build_prefix_index(members: DataFrame, percent: int) -> DataFrame:
    """Index each set's prefix: the elements that could be its first match with a similar set.

    ``n_left`` counts the cross-component elements from that element onward.
    """
    size = _size(F.col("elements")).alias("size")
    exploded = members.select(
        "node",
        "component",
        "least_partner",
        size,
        F.explode("elements").alias("element"),
    )
    element_stats = exploded.groupBy("element").agg(
        F.count("*").alias("frequency"),
        (F.min("component") < F.max("component")).alias("crosses"),
    )
    frequency_window = Window.partitionBy("node", "size").orderBy(
        F.desc("frequency"), "element"
    )
    n_remaining = F.col("n_left")
    return (
        lookup_join(exploded, element_stats.filter("crosses"), ["element"], "inner")
        .withColumn("n_left", F.row_number().over(frequency_window).cast("long"))
        .filter(
            is_similar(
                n_remaining,
                F.col("size"),
                F.greatest("least_partner", n_remaining),
                percent,
            )
        )
        .select("element", "node", "component", "size", "n_left")
    )


def _find_candidate_pairs(entries: DataFrame, percent: int) -> DataFrame:
    posting = F.struct("node", "component", "size", "n_left")
    a, b = F.col("a"), F.col("b")
    return (
        entries.select("element", posting.alias("a"))
        .join(entries.select("element", posting.alias("b")), "element")
        .filter(a["component"] > b["component"])
        .filter(
            is_similar(F.least(a["n_left"], b["n_left"]), a["size"], b["size"], percent)
        )
        .select(a["node"], b["node"], a["component"], b["component"])
        .toDF("source", "target", "source_component", "target_component")
        .distinct()
    )


def _find_edges_by_block(
    entries: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Compare sets outside their elements' ``largest`` component blockwise with the other sets.

    Elements are grouped by their largest component, so a cluster of near-duplicates is compared
    once rather than once per element.
    """
    is_outside_largest = F.col("component") != F.col("largest")
    size = F.col("size")
    group_members = entries.groupBy("largest", "node", "component", "size").agg(
        F.max("n_left").alias("n_left")
    )
    block_fraction = F.greatest(size, F.lit(_LEAST_SET_WEIGHT)) / _BLOCK_ELEMENTS
    max_candidate_size = F.floor((100 + percent) * F.col("n_left") / percent) - size
    group_stats = group_members.groupBy("largest").agg(
        F.ceil(F.sum(F.when(is_outside_largest, block_fraction))).alias("n_rows"),
        F.ceil(F.sum(block_fraction)).alias("n_columns"),
        F.max(F.when(is_outside_largest, max_candidate_size)).alias("greatest_partner"),
    )
    group_members = checkpoint_to_storage(
        lookup_join(group_members, group_stats, ["largest"], "inner"), "block-members"
    )

    def assign_to_tiles(
        condition: Column, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return group_members.filter(condition).select(
            "largest",
            "node",
            F.lit(hash_axis == "rows").alias("in_rows"),
            F.pmod(F.xxhash64("node"), F.col(f"n_{hash_axis}")).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"n_{replicate_axis}") - 1)).alias(
                replicate_axis
            ),
        )

    candidates = assign_to_tiles(size <= F.col("greatest_partner"), "columns", "rows")
    tiles = (
        assign_to_tiles(is_outside_largest, "rows", "columns")
        .unionByName(candidates)
        .join(members, "node")
    )
    edge_template = members.select(
        F.col("component").alias("source"), F.col("component").alias("target")
    )
    return tiles.groupBy("largest", "rows", "columns").applyInArrow(
        lambda tile: _find_spanning_edges(tile, percent), edge_template.schema
    )


def _find_spanning_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Return a spanning forest of the components linked by matches between the tile's two blocks."""
    in_rows = tile["in_rows"].to_numpy()
    blocks = [
        tile["elements"].filter(mask).combine_chunks() for mask in (in_rows, ~in_rows)
    ]
    row_sizes, column_sizes = (
        block.value_lengths().to_numpy().astype(np.int64) for block in blocks
    )
    row_idx, column_idx = np.nonzero(
        is_similar(
            _intersection_sizes(*blocks), row_sizes[:, None], column_sizes, percent
        )
    )

    encoded = tile["component"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    roots = np.arange(len(encoded.dictionary))
    union_components(roots, codes[in_rows][row_idx], codes[~in_rows][column_idx])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    component_ids = encoded.dictionary
    return pa.table(
        {
            "source": component_ids.take(non_roots),
            "target": component_ids.take(roots[non_roots]),
        }
    )


def _intersection_sizes(
    row_sets: pa.ListArray, column_sets: pa.ListArray
) -> np.ndarray:
    """Compute the matrix of intersection sizes between ``row_sets`` and ``column_sets``."""
    shared_elements = np.intersect1d(row_sets.flatten(), column_sets.flatten())

    def iter_incidence_matrices(sets: pa.ListArray) -> Iterator[np.ndarray]:
        elements = sets.flatten().to_numpy()
        is_shared = np.isin(elements, shared_elements)
        set_indices = np.repeat(np.arange(len(sets)), sets.value_lengths())[is_shared]
        chunk_ids, offsets = np.divmod(
            np.searchsorted(shared_elements, elements[is_shared]), _ELEMENTS_PER_PRODUCT
        )
        for chunk_id in np.unique(chunk_ids):
            matrix = np.zeros(
                (len(sets), min(len(shared_elements), _ELEMENTS_PER_PRODUCT)),
                np.float32,
            )
            matrix[
                set_indices[chunk_ids == chunk_id], offsets[chunk_ids == chunk_id]
            ] = 1
            yield matrix

    overlaps = np.zeros((len(row_sets), len(column_sets)), np.int64)
    for left, right in zip(
        iter_incidence_matrices(row_sets), iter_incidence_matrices(column_sets)
    ):
        overlaps += (left @ right.T).astype(np.int64)
    return overlaps
