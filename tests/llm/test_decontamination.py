"""Tests for benchmark contamination detection on synthetic documents and benchmark items."""

import numpy as np
import pyarrow as pa
import pytest

from eventweir.llm.decontamination import (
    HammingIndex,
    MatchConfig,
    _WeightedWords,
    drop_contaminated,
    find_benchmark_items,
)
from eventweir.llm.texts import to_ragged_bytes
from tests.helpers import create_df, rows_of
from tests.llm.corpus import (
    TEXT_SCHEMA,
    replace_random_words,
    create_documents_df,
    prose,
    reference_shingles,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def collect_matches(spark, texts, items, matching=MatchConfig()) -> list[list]:
    benchmark = create_df(spark, list(enumerate(items)), ITEM_SCHEMA)
    matches_df = find_benchmark_items(
        create_documents_df(spark, texts), benchmark, matching
    )
    return [row.matches for row in matches_df.orderBy("document.doc_id").collect()]


def best_similarity(text: str, item: str) -> float:
    """Return the item's maximum weighted shingle containment in any item-sized text window."""

    def total_weight(shingles: set) -> int:
        return sum(min(len(word), 8) for shingle in shingles for word in shingle)

    words = text.split()
    item_shingles = reference_shingles(item.split())
    size = len(item.split())
    windows = (
        reference_shingles(words[start : start + size]) for start in range(len(words))
    )
    return max(
        total_weight(item_shingles & window) for window in windows
    ) / total_weight(item_shingles)


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    bit_flips = rng.random((3000, 64)) < rng.random((3000, 1)) / 4
    queries = np.tile(fingerprints, 10) ^ np.packbits(bit_flips).view(np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).near(queries))) == set(
        zip(*expected)
    )


def test_sliding_fingerprints_match_per_window_simhash():
    words = _WeightedWords(to_ragged_bytes(pa.array([prose(0, 30_000).encode()])))
    signs = (
        2
        * np.unpackbits(words.hashes.values.view(np.uint8)).reshape(-1, 64).astype(int)
        - 1
    )
    starts = {width: np.arange(0, 29_000, 97) for width in (1, 10, 820)}
    for width, actual in words.fingerprints(starts).items():
        bit_sums = [
            words.weights[i : i + width] @ signs[i : i + width] for i in starts[width]
        ]
        assert (
            actual.tolist()
            == np.packbits(np.array(bit_sums) > 0).view(np.uint64).tolist()
        )


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(radius=0, block_bytes=12_000)]
)
def test_finds_exact_matches_at_any_length_and_offset(spark, matching):
    items = [prose(f"item{n}", n) for n in [*range(5, 64), 200, 2500]]
    prefixes = [prose(item_id, item_id % 17) + " " for item_id in range(len(items))]
    texts = [
        f"{prefix}{item} {prose(item, len(item) % 3)}"
        for prefix, item in zip(prefixes, items)
    ]
    assert [
        list(map(tuple, matches))
        for matches in collect_matches(spark, texts, items, matching)
    ] == [
        [(item_id, 1.0, len(prefix), len(prefix + item))]
        for item_id, (prefix, item) in enumerate(zip(prefixes, items))
    ]


def test_fuzzy_matching_has_high_recall_and_no_false_positives(spark):
    items = [prose(f"item{item_id}", 30 + item_id % 40) for item_id in range(200)]
    texts = [
        f"{prose(n, 13)} {replace_random_words(item, n, 1 + n % 3)} {prose(-n, 9)}"
        for n, item in enumerate(items)
    ]
    similarities = {n: best_similarity(texts[n], items[n]) for n in range(200)}
    expected = {n for n, similarity in similarities.items() if similarity >= 0.75}
    actual = {
        n: m
        for n, matches in enumerate(collect_matches(spark, texts, items))
        for m in matches
    }
    assert 50 < len(expected) < 150
    assert set(actual) <= expected and len(actual) >= 0.95 * len(expected)
    assert all(
        (m.item_id, m.similarity) == (n, pytest.approx(similarities[n]))
        for n, m in actual.items()
    )


def test_handles_edge_case_texts_and_items(spark):
    item = prose("item", 20)
    other_item = prose("other", 30, "cc")
    items = [item, other_item, None, "", "?!", "just three words", "0 " * 500]
    cases = {
        None: [],
        "": [],
        "?!": [],
        item.upper().replace(" ", ",\n"): [0],
        f"{prose('long', 200_000)} {other_item} {item} {item}": [0, 1],
        " ".join(reversed(item.split())): [],
        " ".join(item.split()[:10]): [],
        "Just three words.": [5],
        "more than just three words here": [],
        "0 " * 50_000: [6],
    }
    actual = collect_matches(spark, cases, items)
    assert [[match.item_id for match in matches] for matches in actual] == list(
        cases.values()
    )


def test_drop_contaminated_filters_by_text_regardless_of_ids_and_other_columns(spark):
    item = prose("item", 20)
    rows = [
        (None, item),
        (None, "clean"),
        (1, item),
        (1, item),
        (1, "clean"),
        (1, "clean"),
    ]
    documents = with_conflicting_columns(
        create_df(spark, rows, TEXT_SCHEMA), "matches", "document", "text_hash"
    )
    benchmark = create_df(spark, [(None, item), (None, item)], ITEM_SCHEMA)
    expected_df = documents.filter("text = 'clean'")
    assert rows_of(drop_contaminated(documents, benchmark)) == rows_of(expected_df)


def test_handles_empty_inputs(spark):
    assert collect_matches(spark, [], ["an item of five words"]) == []
    assert collect_matches(spark, ["a text of five words"], []) == [[]]
