"""Tests for vectorized tokenization and shingling against pure-Python implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from eventweir.llm.texts import to_ragged_bytes, iter_chunks, shingles, split_words
from tests.llm.corpus import reference_shingles, reference_tokenize

TEXT_LISTS = st.lists(st.text("aAbé\0\xa0 \t\n\x0b", max_size=40), max_size=6)


def to_binary_array(texts: list[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


@settings(deadline=None)
@given(TEXT_LISTS)
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes = split_words(to_ragged_bytes(to_binary_array(texts))).hashes()
    words = [word for text in texts for word in reference_tokenize(text)]
    assert hashes.lengths.tolist() == [len(reference_tokenize(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values)))
    )


@settings(deadline=None)
@given(TEXT_LISTS, st.integers(1, 5))
def test_shingle_intersection_sizes_match_reference(texts, size):
    actual = shingles(
        split_words(to_ragged_bytes(to_binary_array(texts))).hashes(), size
    ).tally()[0]
    expected = [reference_shingles(reference_tokenize(text), size) for text in texts]
    for i in range(len(texts)):
        for j in range(len(texts)):
            assert len(np.intersect1d(actual[i], actual[j])) == len(
                expected[i] & expected[j]
            )


def test_chunks_preserve_text_boundaries_and_order():
    texts = ["skipped", "", "a" * 700_000, "b" * 3_000_000, "", "c", "d" * 700_000]
    chunks = list(iter_chunks(to_binary_array(texts)[1:]))
    assert len(chunks) == 3
    assert [
        chunk[n].tobytes().decode() for chunk in chunks for n in range(len(chunk))
    ] == texts[1:]
