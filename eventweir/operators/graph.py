"""Join-based graph algorithms. Each pass is materialized, so executor loss costs only one pass."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.operators.joins import lookup_join
from eventweir.scratch import materialize

_STEPS_PER_PASS = 6
_RESCALED_PASSES = 4


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each ``source`` to ``target`` edge and its reverse, in one scan of ``edges``."""
    both_directions = F.array(
        F.struct("source", "target"),
        F.struct(F.col("target").alias("source"), F.col("source").alias("target")),
    )
    return edges.select(
        F.inline(both_directions), *edges.drop("source", "target").columns
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` over ``source, target, weight`` edges.

    The random walk follows an edge with probability ``damping``. Otherwise, or from a dangling
    node, it teleports to a random node. Visit counts are proportional to the solution of
    ``x = 1 + damping * P'x``, which needs no global sum per step. If another step changes no value
    by more than ``e``, the relative error is at most ``e``, so each score is within ``tolerance``.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = lookup_join(edges, out_weights, ["source"]).select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    # Zero-weight self-loops keep every node in the result and carry its previous value forward.
    self_loops = nodes.select(
        F.col("node").alias("source"),
        F.col("node").alias("target"),
        F.lit(0.0).alias("share"),
    )
    transition_matrix = materialize(transitions.unionByName(self_loops), "shares")

    visits = nodes.select(
        F.col("node").alias("source"), F.lit(1 / (1 - damping)).alias("visits")
    )
    for pass_index in count():
        for _ in range(_STEPS_PER_PASS):
            visits = _page_rank_step(visits, transition_matrix)
        visits = materialize(visits, "visits")
        n_nodes, mass, previous_mass, max_delta = visits.agg(
            F.count("*"),
            F.sum("visits"),
            F.sum("before"),
            F.max(F.abs(F.col("visits") - F.col("before"))),
        ).first()
        if not n_nodes or max_delta <= tolerance / 2:
            break
        if pass_index < _RESCALED_PASSES:
            # Total mass converges slowest, so extrapolate it from the fraction propagated per step.
            estimated_mass = n_nodes / (1 - (mass - n_nodes) / previous_mass)
            visits = visits.withColumn(
                "visits", F.col("visits") * (estimated_mass / mass)
            )
    return visits.select(
        F.col("source").alias("node"), (F.col("visits") / mass).alias("score")
    )


def _page_rank_step(visits: DataFrame, transition_matrix: DataFrame) -> DataFrame:
    is_self_loop = F.col("source") == F.col("target")
    return (
        lookup_join(
            transition_matrix, visits.select("source", "visits"), ["source"], "inner"
        )
        .groupBy("target")
        .agg(
            (1 + F.sum(F.col("visits") * F.col("share"))).alias("visits"),
            F.max(F.when(is_self_loop, F.col("visits"))).alias("before"),
        )
        .withColumnRenamed("target", "source")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with ``component``: the smallest node reachable via undirected ``edges``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which contract a path of n nodes in about log n passes.
    """
    canonical_edges = edges.filter(F.col("source") != F.col("target")).select(
        F.greatest("source", "target").alias("source"),
        F.least("source", "target").alias("target"),
    )
    current_edges = materialize(canonical_edges, "links")
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)), "links")
    leaves = current_edges.select(F.col("source").alias("node"), "target")
    component = F.coalesce("target", "node").alias("component")
    return nodes.join(leaves, "node", "left").select("node", component)


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("source").agg(
        F.least(F.min("target"), "source").alias("least")
    )
    return lookup_join(edges, min_neighbours, ["source"], "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours = _with_min_neighbour(symmetrize_edges(edges)).filter(
        F.col("target") > F.col("source")
    )
    return neighbours.select(
        F.col("target").alias("source"), F.col("least").alias("target")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    is_min_neighbour = F.col("target") == F.col("least")
    new_source = F.when(is_min_neighbour, F.col("source")).otherwise(F.col("target"))
    neighbours = _with_min_neighbour(edges)
    return neighbours.select(
        new_source.alias("source"), F.col("least").alias("target")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    by_node = symmetrize_edges(edges).groupBy("source")
    node_stats = by_node.agg(F.min("target").alias("least"), F.count("*").alias("n"))
    return node_stats.filter(
        (F.col("least") < F.col("source")) & (F.col("n") > 1)
    ).isEmpty()
