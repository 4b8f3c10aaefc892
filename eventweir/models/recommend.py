"""Item-to-item product recommendations based on browsing transitions.

Two products are neighbours if users transition between them; no edges are pruned. A user's score
for a candidate is the highest score it gets from any product they have seen. Products that are not
neighbours of a seen product rank below all others, ordered by popularity.

With this scoring, a recommendation must be near the top of either a seen product's neighbour
ranking or the popularity ranking. These rankings are scanned only to the depth each user needs,
which gives exact top-k results without a cross join of users and products.

An initial top-k from each seen product's nearest neighbours bounds that depth. The final list can
only improve on it, so its last entry is a threshold for pruning the rest of each ranking.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.models.browsing import moves, count_transitions
from eventweir.operators.joins import lookup_join
from eventweir.operators.ordered import RunningAggregate, with_running_aggregates
from eventweir.operators.summaries import top_per_key
from eventweir.scratch import materialize

_RANKS_PER_ROW = 4096
_INITIAL_CANDIDATE_DEPTH = 3


def recommend(history: DataFrame, size: int = 10) -> DataFrame:
    """Return each user's top ``size`` unseen products, ranked by ``place``."""
    seen = history.groupBy("user_id", "product_id").agg(F.count("*").alias("n_events"))
    seen = materialize(seen, "seen")
    # Any ``depth`` entries of a ranking include at least ``size`` products the user has not seen.
    depths = seen.groupBy("user_id").agg((F.count("*") + size).alias("depth"))
    seeds = seen.withColumnRenamed("product_id", "source")
    neighbours = _rank_neighbours(history)

    nearest = seeds.join(
        neighbours.filter(F.col("rank") <= _INITIAL_CANDIDATE_DEPTH), "source"
    )
    initial_top_k = _select_top_unseen(
        nearest.select("user_id", "product_id", _candidate_score()), seen, size
    )
    threshold = _ranking_key(F.col("score"), F.col("product_id")).alias("bar")
    thresholds = initial_top_k.filter(F.col("place") == size).select(
        "user_id", threshold
    )
    search_bounds = materialize(lookup_join(depths, thresholds, ["user_id"]), "needs")

    # Users with a threshold already have enough candidates and need no popularity fallback.
    fallback = _get_popular_candidates(
        seen, search_bounds.filter(F.col("bar").isNull()).drop("bar")
    )
    return _select_top_unseen(
        _generate_candidates(seeds, neighbours, search_bounds).unionByName(fallback),
        seen,
        size,
    )


def _select_top_unseen(scored: DataFrame, seen: DataFrame, size: int) -> DataFrame:
    candidates = (
        scored.unionByName(seen, allowMissingColumns=True)
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"), F.count("n_events").alias("times_seen"))
        .filter(F.col("times_seen") == 0)
    )
    top_k = top_per_key(candidates, ["user_id"], [F.desc("score"), "product_id"], size)
    return top_k.select("user_id", "place", "product_id", "score")


def _rank_neighbours(history: DataFrame) -> DataFrame:
    """Rank each ``source``'s neighbours by ``merit``, their share of its traffic.

    Transitions are deduplicated per user, so a bot cannot inflate the similarity of two products.
    """
    edges = count_transitions(moves(history).distinct()).select(
        "source",
        F.col("target").alias("product_id"),
        (F.col("n_moves") / F.col("traffic")).alias("merit"),
    )
    return _with_rank(edges, ["source"])


def _generate_candidates(
    seeds: DataFrame, neighbours: DataFrame, search_bounds: DataFrame
) -> DataFrame:
    """Return candidates within each user's ``depth`` that meet the threshold ``bar``, if set."""

    def is_below_threshold(similarity: Column, product_id: Column) -> Column:
        return (
            _ranking_key(F.col("n_events") * similarity, product_id) > F.col("bar")
        ).eqNullSafe(True)

    # Probing ranks 1, 2, 4, 8 and so on locates the threshold to within a factor of two.
    probe = F.when(F.bit_count("rank") == 1, F.struct("rank", "merit", "product_id"))
    source_stats = neighbours.groupBy("source").agg(
        F.count("*").alias("degree"), F.collect_list(probe).alias("milestones")
    )
    pruned_probes = F.filter(
        "milestones", lambda x: is_below_threshold(x["merit"], x["product_id"])
    )
    depth = F.least("depth", "degree", F.array_min(pruned_probes["rank"]) - 1)
    seed_depths = (
        lookup_join(
            lookup_join(seeds, search_bounds, ["user_id"]),
            source_stats,
            ["source"],
            "inner",
        )
        .select("user_id", "source", "n_events", "bar", depth.alias("depth"))
        .filter(F.col("depth") > 0)
    )
    candidates = _ranks_to_depth(seed_depths).join(neighbours, ["source", "rank"])
    eligible = candidates.filter(
        ~is_below_threshold(F.col("merit"), F.col("product_id"))
    )
    return eligible.select("user_id", "product_id", _candidate_score())


def _candidate_score() -> Column:
    """Multiply the user's event count for a seen product by the neighbour's traffic share."""
    return (F.col("n_events") * F.col("merit")).alias("score")


def _ranking_key(score: Column, product_id: Column) -> Column:
    """Build a sort key that orders by descending score, then ascending product id."""
    return F.struct((-score).alias("demerit"), product_id.alias("product_id"))


def _get_popular_candidates(seen: DataFrame, depths: DataFrame) -> DataFrame:
    popularity = _with_rank(
        seen.groupBy("product_id").agg(F.count("*").alias("merit")), []
    )
    candidates = _ranks_to_depth(depths).join(popularity, "rank")
    return candidates.select(
        "user_id", "product_id", (-F.col("rank")).cast("double").alias("score")
    )


def _with_rank(products: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``rank`` by descending ``merit`` within ``keys``, breaking ties by lowest product id."""
    rows = materialize(products.withColumn("demerit", -F.col("merit")), "merits")
    ranked = with_running_aggregates(
        rows,
        keys,
        ["demerit", "product_id"],
        {"rank": RunningAggregate(F.sum, F.lit(1))},
    )
    return materialize(ranked, "ranking")


def _ranks_to_depth(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per ``rank`` from 1 to its ``depth``."""
    # Shuffle between two explodes to avoid skew from users who have seen most of the catalogue.
    chunk_starts = F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_ROW))
    ranks = F.sequence("start", F.least(F.col("start") + _RANKS_PER_ROW - 1, "depth"))
    chunks = rows.withColumn("start", F.explode(chunk_starts))
    return chunks.repartition(*chunks.columns).withColumn("rank", F.explode(ranks))
