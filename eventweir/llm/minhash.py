"""Near-duplicate detection using fast similarity sketching, LSH banding and exact verification.

1. Sketch each text's shingle set (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching",
   2017) and collapse documents with identical sets into one representative.
2. Split the sketches into bands. Sets that match on a band share a bucket.
3. Verify each bucket member against the bucket's pivot, the member with the most collisions across
   all bands. This connects a cluster of near-duplicates of any size with a linear number of
   comparisons.
4. Run an exact similarity join (``set_join``) on the members of buckets that still span multiple
   connected components, to find the remaining edges between those components.

Any pair that shares a bucket and meets the similarity threshold thus ends up in the same component.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.llm.arrays import GOLDEN_GAMMA, Ragged, mix64, as_int64, to_struct_array
from eventweir.llm.frames import (
    TEXT_KEY,
    assign_component_ids,
    checkpoint_to_storage,
    settled,
    text_key,
)
from eventweir.llm.set_join import find_cross_component_edges, is_similar, verified
from eventweir.llm.texts import map_texts, shingles, split_words
from eventweir.operators.graph import connected_components
from eventweir.operators.joins import lookup_join

_EMPTY_BIN = np.iinfo(np.uint64).max
_SET_KEY = ("size", "digest", "check_digest")


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration for locality-sensitive hashing (LSH).

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent`` percent.

    Two sets with similarity ``s`` share no bucket with a probability of about
    ``(1 - s ** band_width) ** bands``. With the defaults, this false negative rate is 5 in a
    million at the threshold and lower above it.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_width: int = 4

    def sets(self, texts: Ragged) -> Ragged:
        """Return the distinct shingles of each text."""
        return shingles(split_words(texts).hashes(), self.shingle_words).tally()[0]

    def summaries(self, texts: Ragged) -> pa.StructArray:
        """Return the size, 128-bit digest and LSH buckets of each text's shingle set."""
        shingle_sets = self.sets(texts)
        n_coordinates = self.bands * self.band_width
        position_salts = np.arange(n_coordinates, dtype=np.uint64) * GOLDEN_GAMMA
        salted_hashes = mix64(fast_sketch(shingle_sets, n_coordinates) + position_salts)
        buckets = salted_hashes.reshape(-1, self.band_width).sum(axis=1)
        return to_struct_array(
            size=shingle_sets.lengths,
            digest=as_int64(shingle_sets.sums(shingle_sets.values)),
            check_digest=as_int64(shingle_sets.sums(mix64(shingle_sets.values))),
            buckets=Ragged(
                buckets, np.arange(len(shingle_sets) + 1) * self.bands
            ).to_arrow(),
        )


def fast_sketch(sets: Ragged, n_coordinates: int) -> np.ndarray:
    """Compute similarity sketches, returning one row of ``n_coordinates`` values per set.

    Each round hashes every element into a bin, and each bin keeps the minimum value from the first
    round that fills it. A set is finished once all its bins are filled, which takes a single round
    for large sets. After ``n_coordinates`` rounds, each further round targets one bin so that none
    stays empty. Two sketches match on a coordinate with probability equal to the sets' Jaccard
    similarity, and the fraction of matches obeys the same Chernoff bounds as independent MinHash
    values.
    """
    sketch = np.full((len(sets), n_coordinates), _EMPTY_BIN)
    elements = sets.values
    rows = sets.rows()
    unfilled = sets.lengths > 0
    seeds = np.arange(1, 2 * n_coordinates + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for round_idx, seed in enumerate(seeds):
        if not len(elements):
            break
        hashes = mix64(elements + seed)
        hashed_bins = as_int64((hashes & 0xFFFF) * n_coordinates >> 16)
        bins = hashed_bins if round_idx < n_coordinates else round_idx - n_coordinates
        np.minimum.at(
            sketch.ravel(),
            rows * n_coordinates + bins,
            (hashes >> 16) | (round_idx << 48),
        )
        unfilled[unfilled] = (sketch[unfilled] == _EMPTY_BIN).any(axis=1)
        active = unfilled[rows]
        elements, rows = elements[active], rows[active]
    return sketch


def cluster_near_duplicates(
    documents: DataFrame,
    method: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.
    ``component_id`` is the smallest id in the component, and ``kept`` flags the document with that
    id.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text that is null or has no words
    has no shingles and matches nothing. A row with a null id also matches nothing; it is kept, with
    a null component. Rows with duplicate ids are each evaluated on their own text. Other columns
    are ignored.
    """
    return _classify(documents, method, id_column, text_column).drop("text_hash")


def drop_near_duplicates(
    documents: DataFrame,
    method: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` keeps, deduplicated by id and text."""
    clusters = _classify(documents, method, id_column, text_column)
    duplicate_keys = checkpoint_to_storage(
        clusters.filter(~F.col("kept")).select(*TEXT_KEY), "near-copies"
    )
    keyed_documents = documents.select(
        *text_key(id_column, text_column), F.struct("*").alias("document")
    )
    representatives = keyed_documents.join(duplicate_keys, list(TEXT_KEY), "left_anti")
    return representatives.dropDuplicates(list(TEXT_KEY)).select("document.*")


@settled
def _classify(
    documents: DataFrame, method: MinHash, id_column: str, text_column: str
) -> DataFrame:
    texts = documents.select(
        *text_key(id_column, text_column), F.col(text_column).alias("text")
    )
    summary = map_texts(
        method.summaries,
        "size long, digest long, check_digest long, buckets array<long>",
        F.col("text"),
    )
    summaries = texts.withColumn("summary", summary).select(*TEXT_KEY, "summary.*")
    sketches = checkpoint_to_storage(summaries, "sketches")
    distinct_sets = checkpoint_to_storage(
        sketches.filter(F.col("doc_id").isNotNull() & (F.col("size") > 0))
        .groupBy(*_SET_KEY, "buckets")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("text_hash", "doc_id").alias("text_hash"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-sets",
    )
    clusters = assign_component_ids(
        distinct_sets, _components(distinct_sets, texts, method), "doc_id"
    )
    component_id = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")
    )
    return lookup_join(
        sketches, clusters.select(*_SET_KEY, "component_id"), _SET_KEY
    ).select(
        *TEXT_KEY,
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


@settled
def _components(distinct: DataFrame, texts: DataFrame, method: MinHash) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that shares a bucket with another."""
    node_buckets = distinct.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = node_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    n_collisions = F.sum(F.col("count") - 1).over(Window.partitionBy("node"))
    members = checkpoint_to_storage(
        lookup_join(node_buckets, shared_buckets, ["bucket"], "inner").withColumn(
            "agreements", n_collisions
        ),
        "buckets",
    )
    nodes = members.select("node").distinct()

    shingle_set = map_texts(
        lambda chunk: method.sets(chunk).to_arrow(), "array<long>", F.col("text")
    )
    candidate_texts = texts.join(
        distinct.select(*TEXT_KEY, "node").join(nodes, "node"), list(TEXT_KEY)
    )
    sets = checkpoint_to_storage(
        candidate_texts.distinct().select("node", shingle_set.alias("elements")),
        "shingle-sets",
    )

    pivot_edges = checkpoint_to_storage(
        verified(_find_pivot_pairs(members, method), sets, method.percent), "spokes"
    )
    components = checkpoint_to_storage(
        connected_components(nodes, pivot_edges), "stars"
    )
    cross_edges = find_cross_component_edges(
        _find_nodes_in_mixed_buckets(members.join(components, "node")),
        sets,
        method.percent,
    )
    roots = components.filter(F.col("node") == F.col("component")).select("node")
    merged_components = connected_components(roots, cross_edges).withColumnRenamed(
        "node", "hub"
    )
    return components.toDF("node", "hub").join(merged_components, "hub").drop("hub")


def _find_pivot_pairs(members: DataFrame, method: MinHash) -> DataFrame:
    top_member = F.min(F.struct(-F.col("agreements"), "size", "node"))
    pivots = members.groupBy("bucket").agg(top_member.alias("pivot"))
    sizes = F.col("size"), F.col("pivot.size")
    return (
        lookup_join(members, pivots, ["bucket"], "inner")
        .filter(is_similar(F.least(*sizes), *sizes, method.percent))
        .select(F.col("node").alias("source"), F.col("pivot.node").alias("target"))
        .filter(F.col("source") != F.col("target"))
        .distinct()
    )


def _find_nodes_in_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return each node in a multi-component bucket and the minimum set size in those buckets."""
    bucket_stats = members.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("is_mixed"),
        F.min("size").alias("least_size"),
    )
    candidates = lookup_join(
        members, bucket_stats.filter("is_mixed"), ["bucket"], "inner"
    )
    return candidates.groupBy("node", "component").agg(
        F.min("least_size").alias("least_partner")
    )
