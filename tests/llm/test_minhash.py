"""Tests for MinHash deduplication against an all-pairs comparison of synthetic texts."""

import numpy as np
import pytest

from eventweir.llm import minhash, set_join
from eventweir.llm.arrays import Ragged, mix64
from eventweir.llm.minhash import (
    drop_near_duplicates,
    fast_sketch,
    cluster_near_duplicates,
)
from tests.helpers import create_df, rows_of
from tests.llm.corpus import (
    TEXT_SCHEMA,
    brute_force_text_clusters,
    replace_random_words,
    create_documents_df,
    prose,
    with_conflicting_columns,
)


def make_word_sequence(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.mark.parametrize("n_shared", [3, 30, 3000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(n_shared):
    n_pairs, size = 200, n_shared * 4 // 3
    elements = mix64(np.arange(1, n_pairs * size + 1, dtype=np.uint64)).reshape(
        n_pairs, size
    )
    full_sketches, subset_sketches = (
        fast_sketch(Ragged(elements[:, :n].ravel(), np.arange(n_pairs + 1) * n), 128)
        for n in (size, n_shared)
    )
    jaccard_estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert subset_sketches.max() < np.iinfo(np.uint64).max
    assert jaccard_estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert jaccard_estimates.std() < 1.15 * np.sqrt(0.75 * 0.25 / 128)
    assert (
        (full_sketches == subset_sketches)
        .reshape(n_pairs, 32, 4)
        .all(axis=2)
        .any(axis=1)
        .all()
    )


def test_clusters_match_brute_force(spark):
    base_text = prose("base", 200)
    long_text = prose("long", 150_000)
    threshold_cases = [
        make_word_sequence(0, 44),
        make_word_sequence(0, 34),
        make_word_sequence(100, 144),
        make_word_sequence(100, 133),
    ]
    transitive_chain = [
        make_word_sequence(1000 + 8 * step, 1080 + 8 * step)
        for step in (5, 0, 3, 1, 4, 2)
    ]
    near_duplicates = [
        replace_random_words(base_text, seed, seed % 9) for seed in range(60)
    ]
    edge_cases = [
        None,
        "",
        " \t\n",
        None,
        "One",
        " oNE\n",
        "one two",
        "É",
        "é",
        long_text,
        f"{long_text} more",
    ]
    texts = threshold_cases + transitive_chain + near_duplicates + edge_cases
    expected = brute_force_text_clusters(texts)
    assert [row[2] for row in expected[:10]] == [0, 0, 2, 3, 4, 4, 4, 4, 4, 4]
    assert (
        rows_of(cluster_near_duplicates(create_documents_df(spark, texts))) == expected
    )


def test_finds_duplicate_pair_when_bucket_pivot_matches_neither_text(spark):
    shared_prefix = make_word_sequence(0, 74)
    texts = [shared_prefix] + [
        f"{shared_prefix} {make_word_sequence(1000 * pair_id, 1000 * pair_id + 30 + extra_words)}"
        for pair_id in range(1, 30)
        for extra_words in (0, 1)
    ]
    lsh_config = minhash.MinHash(bands=3, band_width=1)
    result_df = cluster_near_duplicates(create_documents_df(spark, texts), lsh_config)
    assert rows_of(result_df) == brute_force_text_clusters(texts)


def test_comparison_count_is_linear_for_skewed_buckets(spark, monkeypatch):
    base_text = prose("base", 150)
    boilerplate = prose("boilerplate", 100)
    texts = [replace_random_words(base_text, seed, 1) for seed in range(400)] + [
        prose("copy", 50)
    ] * 400
    texts += [f"{boilerplate} {prose(seed, 25)}" for seed in range(400)]
    original_verified = set_join.verified
    pair_counts = []

    def verified_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    for module in (minhash, set_join):
        monkeypatch.setattr(module, "verified", verified_spy)
    retained_ids = rows_of(
        cluster_near_duplicates(create_documents_df(spark, texts)).filter("kept"),
        "doc_id",
    )
    assert retained_ids == [(doc_id,) for doc_id in [0, 400, *range(800, 1200)]]
    assert sum(pair_counts) < 15 * len(texts)


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    a, b = prose("a", 40), prose("b", 40)
    rows = [
        (None, a),
        (5, a),
        (5, a),
        (7, a),
        (7, b),
        (9, b),
        (11, None),
        (11, None),
        (11, ""),
    ]
    documents = with_conflicting_columns(
        create_df(spark, rows, TEXT_SCHEMA), "size", "node", "kept", "document"
    )
    assert rows_of(
        cluster_near_duplicates(documents), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        *[(5, 5, True)] * 2,
        (7, 5, False),
        (7, 7, True),
        (9, 7, False),
        *[(11, 11, True)] * 3,
    ]
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert rows_of(deduped_df, "doc_id", "text") == [
        (None, a),
        (5, a),
        (7, b),
        (11, None),
        (11, ""),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert rows_of(cluster_near_duplicates(create_documents_df(spark, []))) == []
