"""Tests for suffix arrays and substring deduplication against brute force on synthetic texts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventweir.llm import suffix_dedup
from eventweir.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from eventweir.llm.suffix_dedup import (
    SubstringDedupConfig,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from tests.helpers import create_df, rows_of
from tests.llm.corpus import (
    TEXT_SCHEMA,
    replace_random_words,
    create_documents_df,
    prose,
    brute_force_substring_dedup,
    with_conflicting_columns,
)


def assert_valid_suffix_and_lcp_arrays(symbols: list[int]) -> None:
    data = bytes([*symbols, 0])
    text = np.frombuffer(data, np.uint8).astype(np.int16)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    predecessors, plcp = compute_permuted_lcp(text, suffix_array)
    for prev_start, start in zip(suffix_array, suffix_array[1:]):
        assert predecessors[start] == prev_start
        assert plcp[start] == len(
            os.path.commonprefix([data[prev_start:], data[start:]])
        )


def assert_dedup_matches_brute_force(
    spark, texts: list[str | None], config: SubstringDedupConfig
) -> None:
    actual = (
        find_duplicate_spans(create_documents_df(spark, texts), config)
        .orderBy("document.doc_id")
        .collect()
    )
    expected = brute_force_substring_dedup(texts, config.min_bytes)
    assert [
        (row.kept, [tuple(span) for span in row.spans]) for row in actual
    ] == expected


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=80))
def test_small_suffix_arrays(symbols):
    assert_valid_suffix_and_lcp_arrays(symbols)


def test_suffix_array_with_large_buckets_and_deep_recursion():
    block = random.Random(1).choices([1, 2, 2, 9], k=700)
    assert_valid_suffix_and_lcp_arrays(
        block * 3 + [2] * 300 + [1, 2] * 200 + block[::-1]
    )


def test_finds_duplicate_spans_of_at_least_200_bytes(spark):
    passage = prose("passage", 80)
    long_text = prose("long", 180_000)
    texts = [
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        f"({passage[210:409]})",
        f"{{{passage[210:409]}}}",
        prose("twice", 60, "cc") + " and " + prose("twice", 60, "cc"),
        "a" * 200,
        "b" * 201,
        "xyz" * 3000,
        prose("split", 60)[:150],
        prose("split", 60)[150:],
        prose("split", 60),
        long_text,
        replace_random_words(long_text[500_000:503_000], 1, 6),
        None,
        "",
        "short",
        "short",
    ]
    assert_dedup_matches_brute_force(spark, texts, SubstringDedupConfig())


def test_deduplicates_periodic_texts_with_lengths_around_window_size(spark):
    rng = random.Random(3)
    texts = []
    for doc_id in range(400):
        symbols = [chr(0x100 + doc_id), *"ab"] if doc_id % 4 else "ab"
        period = "".join(rng.choices(symbols, k=rng.randint(1, 20)))
        texts.append(f"{doc_id}<{(period * 90)[: rng.randint(10, 90)]}>{doc_id}")
    assert_dedup_matches_brute_force(
        spark, [*texts, "z" * 20_000, "y" * 24, "y" * 24], SubstringDedupConfig(24)
    )


def test_long_periodic_texts_produce_few_segments():
    texts = [b"a" * 300_000, b"spam " * 60_000, (b"-" * 30 + b"+") * 10_000]
    batch = pa.record_batch(
        {
            "doc_id": [1, 2, 3],
            "text_hash": [1, 2, 3],
            "origin": [0, 0, 0],
            "bytes": texts,
        }
    )
    segments = suffix_dedup._split_into_segments([batch], window=200, anchor_bytes=67)
    assert sum(map(len, segments)) < 2000


@pytest.mark.parametrize("min_bytes", [1, 12])
def test_splitting_skewed_anchors_preserves_results(spark, min_bytes):
    rng = random.Random(min_bytes)

    def make_noise() -> str:
        return "".join(rng.choices("ab\0é", k=rng.randint(0, 30)))

    texts = [
        f"{make_noise()}{rng.choice(['common', 'a common line'])}{make_noise()}"
        for _ in range(300)
    ]
    assert_dedup_matches_brute_force(
        spark, [*texts, "Z"], SubstringDedupConfig(min_bytes, shard_bytes=100)
    )


def test_removes_duplicate_spans_regardless_of_ids_and_other_columns(spark):
    line = "0123456789"
    # The duplicate span ends mid-character: "é" and "è" share their first UTF-8 byte.
    rows = [
        (None, f"a{line}é."),
        (None, f"b{line}è!"),
        (1, f"c{line}"),
        (1, "untouched"),
    ]
    rows += [
        (2, "a repeated row"),
        (2, "a repeated row"),
        (3, None),
        (4, " "),
        (5, f" {line}\n"),
    ]
    documents = with_conflicting_columns(
        create_df(spark, rows, TEXT_SCHEMA), "spans", "kept", "document", "rest"
    )
    deduped_df = remove_duplicate_spans(documents, SubstringDedupConfig(min_bytes=10))
    assert deduped_df.columns == documents.columns
    assert rows_of(deduped_df, "doc_id", "text") == [
        (None, "a."),
        (None, "b!"),
        (1, "c"),
        (1, "untouched"),
        (3, None),
        (4, " "),
    ]


def test_empty_input_returns_no_duplicate_spans(spark):
    assert_dedup_matches_brute_force(spark, [], SubstringDedupConfig())
