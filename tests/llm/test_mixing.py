"""Tests that mixtures sampled from synthetic documents meet their target proportions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventweir.llm.mixing import MarginalTarget, balance_corpus, sample_mixture, rake
from tests.helpers import create_df, rows_of
from tests.llm.corpus import DOCUMENT_SCHEMA, prose, with_conflicting_columns


@pytest.fixture
def documents(spark):
    """Return documents skewed toward one source, with language and topic correlated with source."""
    return spark.range(30_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
        "IF(id % 7 < IF(id % 10 < 6, 5, 3), 'aa', 'bb') AS lang",
        "INT(id % 11 + id % 10) % 3 AS topic",
        "10 + id % 13 AS n_tokens",
    )


def token_shares(mixture_df, group_col: str, weight_col: str) -> dict:
    weighted_tokens = F.sum(
        F.col("document.n_tokens") * F.col(weight_col).cast("double")
    )
    totals = dict(
        mixture_df.groupBy(f"document.{group_col}").agg(weighted_tokens).collect()
    )
    return {value: total / sum(totals.values()) for value, total in totals.items()}


def test_sample_meets_marginal_targets_and_token_budget(documents):
    targets = {
        "source": {"web": 0.4, "books": 0.4, None: 0.2},
        "lang": {"aa": 0.45, "bb": 0.55},
        "topic": {0: 0.5, 1: 0.3, 2: 0.2},
    }
    marginals = [MarginalTarget(column, weights) for column, weights in targets.items()]
    mixture_df = sample_mixture(documents, marginals, "n_tokens", token_fraction=0.4)
    for column, weights in targets.items():
        assert token_shares(mixture_df, column, "probability") == pytest.approx(
            weights, abs=1e-5
        )
        assert token_shares(mixture_df, column, "kept") == pytest.approx(
            weights, abs=0.015
        )
    expected_fraction = F.sum(
        F.col("probability") * F.col("document.n_tokens")
    ) / F.sum("document.n_tokens")
    assert tuple(
        mixture_df.agg(expected_fraction, F.max("probability")).first()
    ) == pytest.approx((0.4, 1), 1e-5)

    resampled_df = sample_mixture(
        documents.repartition(7), marginals, "n_tokens", token_fraction=0.4
    )
    assert mixture_df.exceptAll(resampled_df).isEmpty()


def test_raking_preserves_odds_ratio():
    tokens = np.array([400.0, 100.0, 200.0, 300.0])
    levels = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    a, b, c, d = tokens * rake(tokens, levels, [np.array([50, 50]), np.array([30, 70])])
    assert (a + b, a + c, a * d / (b * c)) == pytest.approx((50, 30, 6), 1e-4)


def test_fully_samples_undersized_stratum_and_excludes_unlisted_stratum(documents):
    mixture_df = sample_mixture(
        documents, [MarginalTarget("source", {"web": 1, None: 1})], F.lit(1), 0.4
    )
    probabilities = dict(
        mixture_df.select("document.source", "probability").distinct().collect()
    )
    assert probabilities == pytest.approx({"web": 0.5, None: 1.0, "books": 0.0})


def test_logs_conflicting_targets(documents, caplog):
    marginals = [
        MarginalTarget("lang", {"aa": 1, "bb": 3}),
        MarginalTarget("lang", {"aa": 3, "bb": 1}),
    ]
    mixture_df = sample_mixture(documents, marginals, "n_tokens", 0.2)
    assert "conflict" in caplog.text
    assert mixture_df.filter("NOT probability BETWEEN 0 AND 1").isEmpty()


def test_handles_edge_case_documents_and_conflicting_columns(spark):
    rows = [
        (1, "Keyword, keyword and another", "aa", "web", 0),
        (1, "Keyword, keyword and another", "aa", "web", 0),
        (2, "the KEYWORD", None, None, None),
        (3, None, "bb", "web", None),
        (4, "", "bb", "web", 0),
        (None, "no long word", "aa", "web", 0),
        (5, prose(5, 200_000), "aa", "books", 0),
    ]
    documents = with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "topic", "kept", "row", "probability"
    )
    mixture_df = balance_corpus(documents, token_fraction=1.0)
    assert rows_of(mixture_df.select("document.*")) == rows_of(documents)
    actual = rows_of(mixture_df.select("document.doc_id", "n_tokens", "kept", "topic"))
    assert [row[:3] for row in actual] == [
        (None, 3, True),
        *[(1, 4, True)] * 2,
        (2, 2, True),
        (3, 0, False),
        (4, 0, False),
        (5, 200_000, True),
    ]
    assert actual[0][3] is None and actual[1][3] == actual[3][3] is not None


def test_empty_input_returns_empty_mixture(spark):
    assert balance_corpus(create_df(spark, [], DOCUMENT_SCHEMA)).isEmpty()
