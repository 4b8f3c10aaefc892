"""Tests for PPM scoring against a reference implementation on synthetic texts."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventweir.llm.ppm import score_texts
from tests.helpers import create_df, rows_of
from tests.llm.corpus import (
    create_documents_df,
    prose,
    with_conflicting_columns,
    reference_tokenize,
)


class ReferencePpmModel:
    """Prediction by partial matching with escape method D and an explicit set of exclusions."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.events(text):
                for start in range(order + 1):
                    self.followers[context[start:]][symbol] += 1

    def events(self, text: str | None) -> list[tuple[bytes, int]]:
        data = (
            "\n" * self.order
            + "".join(f"{word} " for word in reference_tokenize(text))
            + "\n"
        ).encode()
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                s: n
                for s, n in self.followers[context[start:]].items()
                if s not in excluded
            }
            if symbol in counts:
                return escape_prob * (counts[symbol] - 0.5) / sum(counts.values())
            if counts:
                escape_prob *= len(counts) / 2 / sum(counts.values())
                excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        event_counts = Counter(self.events(text))
        return sum(
            n * math.log10(self.probability(*event))
            for event, n in event_counts.items()
        )


def compute_reference_scores(
    texts: list[str | None], train_mask: list[bool], order: int
) -> list[tuple]:
    train_texts = [text for text, is_train in zip(texts, train_mask) if is_train]
    counts = Counter(
        token for text in train_texts for token in [*reference_tokenize(text), None]
    )
    model = ReferencePpmModel(train_texts, order)
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    rows = []
    for text, is_train in zip(texts, train_mask):
        token_counts = [counts[token] for token in [*reference_tokenize(text), None]]
        unigram_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        n_in_vocab = sum(count > 0 for count in token_counts)
        scores = [
            pytest.approx(score, rel=1e-9)
            for score in (unigram_score, model.score(text))
        ]
        rows.append(
            (not is_train, len(token_counts), n_in_vocab, counts.total(), *scores)
        )
    return rows


def test_reference_model_probabilities_sum_to_one():
    model = ReferencePpmModel([prose(1, 200)], 3)
    for context in [b"kal", b"\n\n\n", b"zka", b"???"]:
        assert sum(
            model.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "head_keys"), [(4, 1 << 20), (6, 40), (0, 0)])
def test_scores_match_reference_regardless_of_broadcast_size(spark, order, head_keys):
    texts = [prose(n, 10 * n, ["aa", "bb", "cc"][n % 5 % 3]) for n in range(20)]
    texts += [
        None,
        "",
        " \t",
        "KALO\n\nkalo\0 🛒",
        "never-seen §",
        "twice",
        "twice",
        None,
    ]
    is_train = F.col("doc_id") % 3 != 0
    result_df = score_texts(
        create_documents_df(spark, texts), is_train, order, head_keys=head_keys
    )
    train_mask = [doc_id % 3 != 0 for doc_id in range(len(texts))]
    assert [row[1:7] for row in rows_of(result_df)] == compute_reference_scores(
        texts, train_mask, order
    )


def test_handles_long_texts_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None, "kalo mi", None),
        (1, prose(1, 170_000), True),
        *[(2, "lomi xyz", False)] * 2,
    ]
    documents = create_df(spark, rows, "doc_id long, text string, learn boolean")
    conflicting_df = with_conflicting_columns(
        documents, "training", "score", "row_no", "key"
    )
    actual = rows_of(score_texts(conflicting_df, F.col("learn"), order=1, head_keys=5))
    _, texts, train_mask = zip(*rows)
    assert [row[1:7] for row in actual] == compute_reference_scores(
        texts, train_mask, 1
    )


def test_held_out_text_has_fewer_bits_per_byte_than_foreign_or_garbled_text(spark):
    texts = [
        prose("new", 100),
        prose("new", 100)[::-1],
        prose("new", 100, "bb"),
        prose(0, 5000),
    ]
    scores = score_texts(create_documents_df(spark, texts), F.col("doc_id") == 3)
    in_domain, garbled, foreign, _ = (
        bits for _, bits in rows_of(scores, "doc_id", "bits_per_byte")
    )
    assert in_domain < 2.5 and 2 * in_domain < min(garbled, foreign)


def test_empty_training_set_scores_eight_bits_per_byte(spark):
    scores = score_texts(create_documents_df(spark, ["a b"]), F.lit(False))
    assert rows_of(scores, "train_tokens", "base_score", "bits_per_byte") == [
        (0, 0.0, pytest.approx(8))
    ]
    assert rows_of(score_texts(create_documents_df(spark, []), F.lit(True))) == []
