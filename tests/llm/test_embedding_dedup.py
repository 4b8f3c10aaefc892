"""Tests for the grid order join against an all-pairs comparison of synthetic embeddings."""

import numpy as np
import pytest

from eventweir.llm import embedding_dedup
from eventweir.llm.embedding_dedup import find_near_duplicate_vectors
from tests.helpers import create_df, rows_of
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_embedding_clusters(
    matrix: np.ndarray, min_cosine: float
) -> list[tuple]:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(matrix), dtype=bool
    )
    components = reference_connected_components(
        len(matrix), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), components[n], components[n] == n)
        for n in range(len(matrix))
    ]


def create_embeddings_df(spark, matrix: np.ndarray):
    return create_df(
        spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA
    ).repartition(3)


@pytest.mark.parametrize("block_rows", [150, 4096])
def test_clusters_match_brute_force_with_skew_and_exact_duplicates(spark, block_rows):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 9))
    near_duplicates = vectors[0] + 0.3 * rng.normal(size=(600, 9))
    matrix = rng.permutation(
        np.concatenate([vectors, near_duplicates, [vectors[1]] * 300])
    )
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, matrix), block_rows=block_rows
    )
    assert rows_of(result_df) == brute_force_embedding_clusters(matrix, 0.9)


def test_prunes_distant_blocks_without_losing_matches(spark, monkeypatch):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(2000, 3)) @ rng.normal(size=(3, 32))
    matrix += 0.05 * rng.normal(size=matrix.shape)
    original_join_blocks = embedding_dedup._join_blocks
    pair_counts = []

    def join_blocks_spy(sequence, pairs, grid):
        pair_counts.append(pairs.count())
        return original_join_blocks(sequence, pairs, grid)

    monkeypatch.setattr(embedding_dedup, "_join_blocks", join_blocks_spy)
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, matrix), min_cosine=0.995, block_rows=25
    )
    assert rows_of(result_df) == brute_force_embedding_clusters(matrix, 0.995)
    assert pair_counts[0] < 0.2 * (80 * 81 / 2)


def test_handles_edge_case_vectors_ids_and_conflicting_columns(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1.0]),
        (22, [1e-300, -0.0]),
    ]
    rows += [
        (23, [1.0, 0.0, 0.0]),
        (24, [2.0, 0.1, 0.0]),
        (25, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings = with_conflicting_columns(
        create_df(spark, rows, VECTOR_SCHEMA), "vector", "node", "rank", "n_links"
    )
    assert rows_of(find_near_duplicate_vectors(embeddings, block_rows=2)) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
        (22, 3, 20, False),
        (23, 1, 23, True),
        (24, 1, 23, False),
        (25, 0, 25, True),
    ]


def test_cosine_threshold_is_inclusive(spark):
    matrix = np.array([[1.0, 0.0], [4.0, 3.0], [4.0, -3.000001]])
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, matrix), min_cosine=0.8
    )
    assert rows_of(result_df) == [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)]


def test_empty_input_returns_no_clusters(spark):
    assert (
        rows_of(find_near_duplicate_vectors(create_df(spark, [], VECTOR_SCHEMA))) == []
    )
