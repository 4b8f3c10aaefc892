"""Tests for the ordinal quality classifier on synthetic texts graded by flaw count."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventweir.llm import quality
from eventweir.llm.quality import fit_quality_model
from eventweir.llm.queries import read_corpus_table
from tests.helpers import create_df, rows_of
from tests.llm.corpus import create_documents_df, prose, with_conflicting_columns

RATING_SCHEMA = "doc_id long, grade int"
GRADES = [5, 3, 2, 1]
FLAWS = ["clickbait", "lorem", "jackpot"]


def flawed(number: int) -> str:
    """Generate a text with ``number % 4`` low-quality keywords from ``FLAWS`` appended."""
    flaws = [FLAWS[(number // 4 + step) % 3] for step in range(number % 4)]
    return " ".join([prose(number, 20 + number % 7 * 30), *flaws])


def collect_ratings(documents, model, min_grade: float) -> list[tuple]:
    rating = model.rate(F.col("text"), min_grade)
    return rows_of(
        documents.select("doc_id", rating.alias("r")).select("doc_id", "r.*")
    )


def test_predicts_held_out_grades_with_monotonic_tail_probabilities(spark):
    documents = with_conflicting_columns(
        create_documents_df(spark, map(flawed, range(600))), "grade", "features", "draw"
    )
    ratings = create_df(
        spark, [(doc_id, GRADES[doc_id % 4]) for doc_id in range(400)], RATING_SCHEMA
    )
    model = fit_quality_model(documents, ratings)
    assert model.grades.tolist() == sorted(GRADES)
    assert (np.diff(model.thresholds) > 0).all()

    held_out_df = documents.filter("doc_id >= 400")
    predictions_by_grade = np.array(
        [collect_ratings(held_out_df, model, grade) for grade in (1, 2, 3, 5, 6)]
    )
    assert np.abs(predictions_by_grade[0, :, 1] - GRADES * 50).max() < 0.5
    tail_probs = predictions_by_grade[:, :, 2]
    assert (
        (tail_probs[0] == 1).all()
        and (tail_probs[-1] == 0).all()
        and (np.diff(tail_probs, axis=0) <= 0).all()
    )
    assert ((tail_probs[2] > 0.5) == (np.array(GRADES * 50) >= 3)).all()


def test_rejects_held_out_low_quality_and_toxic_documents(spark, data_root):
    documents, labels = (
        read_corpus_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    ratings = labels.withColumn("grade", F.col("quality") + 1 - F.col("toxic"))
    model = fit_quality_model(documents, ratings.filter("doc_id % 4 != 0"))
    held_out_df = documents.join(ratings.filter("doc_id % 4 = 0"), "doc_id")
    passed = model.rate(F.col("text"), 2)["tail_probability"] >= 0.5
    predictions_df = held_out_df.withColumn("passed", passed.cast("int"))
    pass_rates_df = predictions_df.groupBy("quality", "toxic").avg("passed")
    for is_high_quality, is_toxic, pass_rate in pass_rates_df.collect():
        assert pass_rate > 0.98 if is_high_quality and not is_toxic else pass_rate < 0.1


@pytest.mark.parametrize("bound", [{"max_texts": 10}, {"max_features": 1000}])
def test_training_sample_respects_size_limits(spark, monkeypatch, bound):
    documents = create_documents_df(spark, map(flawed, range(100)))
    ratings = create_df(
        spark, [(doc_id, doc_id % 4) for doc_id in range(100)], RATING_SCHEMA
    )
    monkeypatch.setattr(quality, "_fit", lambda features, *_: features)
    sample = fit_quality_model(documents.union(documents), ratings, **bound)
    assert 0 < len(sample) <= bound.get("max_texts", 100)
    assert len(sample.values) <= bound.get("max_features", np.inf)


def test_handles_edge_case_texts_and_ratings(spark):
    documents = create_documents_df(
        spark, [None, "", prose(1, 200_000), "tie", "unrated"]
    )
    rows = [
        (0, 0),
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 0),
        (3, 1),
        (4, None),
        (None, 1),
        (99, 7),
    ]
    model = fit_quality_model(documents, create_df(spark, rows, RATING_SCHEMA))
    null_score, empty_score, long_score, tie_score, _ = (
        row[1] for row in collect_ratings(documents, model, 1)
    )
    assert model.grades.tolist() == [0, 1]
    assert null_score == empty_score < tie_score < long_score


@pytest.mark.parametrize(
    ("rows", "result"), [([], (None, None)), ([(0, 3)], (3.0, 1.0))]
)
def test_handles_fewer_than_two_grades(spark, rows, result):
    documents = create_documents_df(spark, ["any text"])
    model = fit_quality_model(documents, create_df(spark, rows, RATING_SCHEMA))
    assert collect_ratings(documents, model, 2) == [(0, *result)]
    assert collect_ratings(documents.limit(0), model, 2) == []
