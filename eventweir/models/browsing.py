"""The product transition graph derived from user browsing."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions.times import micros, micros_between
from eventweir.operators.graph import symmetrize_edges, connected_components, page_rank
from eventweir.operators.joins import lookup_join
from eventweir.operators.ordered import with_previous_row
from eventweir.scratch import materialize

MAX_TRANSITION_GAP = timedelta(minutes=30)


def moves(events: DataFrame, max_gap: timedelta = MAX_TRANSITION_GAP) -> DataFrame:
    """Return one row per direct transition from product ``source`` to a different ``target``."""
    order = ["event_timestamp", "event_id"]
    product_events = events.select("user_id", *order, "product_id")
    gap = micros_between("previous.event_timestamp", "event_timestamp")
    return (
        with_previous_row(product_events, ["user_id"], order, ["product_id"])
        .filter(gap <= micros(max_gap))
        .select(
            "user_id",
            F.col("previous.product_id").alias("source"),
            F.col("product_id").alias("target"),
        )
        .filter(F.col("source") != F.col("target"))
    )


def count_transitions(transitions: DataFrame) -> DataFrame:
    """Return ``n_moves`` (both directions) per ordered pair, and its source's total ``traffic``."""
    pairs = (
        symmetrize_edges(transitions)
        .groupBy("source", "target")
        .agg(F.count("*").alias("n_moves"))
    )
    pairs = materialize(pairs, "pairs")
    traffic = pairs.groupBy("source").agg(F.sum("n_moves").alias("traffic"))
    return lookup_join(pairs, traffic, ["source"], "inner")


def rank_products(events: DataFrame) -> DataFrame:
    """Compute each product's PageRank ``score`` on the weighted transition graph."""
    edges = moves(events).groupBy("source", "target").agg(F.count("*").alias("weight"))
    ranks = page_rank(_build_product_nodes(events), materialize(edges, "moves"))
    return ranks.withColumnRenamed("node", "product_id")


def cluster_products(
    events: DataFrame, min_transitions: int = 2, min_percent: int = 5
) -> DataFrame:
    """Group products into families: the connected components formed by strong edges.

    A strong edge has at least ``min_transitions`` and at least ``min_percent`` % of each endpoint's
    traffic. The second rule prevents a best-seller from connecting the whole catalogue.
    """
    n_moves = F.col("n_moves")
    meets_thresholds = (n_moves >= min_transitions) & (
        100 * n_moves >= min_percent * F.col("traffic")
    )
    strong_edges = (
        count_transitions(moves(events))
        .filter(meets_thresholds)
        .groupBy(
            F.greatest("source", "target").alias("source"),
            F.least("source", "target").alias("target"),
        )
        .count()
        .filter(F.col("count") == 2)
    )
    components = connected_components(_build_product_nodes(events), strong_edges).toDF(
        "product_id", "family_id"
    )
    family_sizes = components.groupBy("family_id").agg(
        F.count("*").alias("family_size")
    )
    return lookup_join(components, family_sizes, ["family_id"])


def _build_product_nodes(events: DataFrame) -> DataFrame:
    return materialize(
        events.select(F.col("product_id").alias("node")).distinct(), "products"
    )
