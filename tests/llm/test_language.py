"""Tests for language identification and mixture estimation on synthetic languages."""

import pytest
from pyspark.sql import functions as F

from eventweir.llm.language import fit_language_model, filter_by_language_score
from tests.helpers import create_df, rows_of
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    prose,
    with_conflicting_columns,
)

LABELLED_TEXT_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(prose(seed, 300, lang), lang) for lang in SYLLABLES for seed in range(5)]
    invalid_rows = [(None, "dd"), ("123", "ee"), (prose(0, 500, "bb"), None)]
    return fit_language_model(
        create_df(spark, rows + invalid_rows, LABELLED_TEXT_SCHEMA).repartition(3)
    )


def predict_languages(spark, model, texts: list[str | None]) -> list:
    predictions_df = create_documents_df(spark, texts).withColumn(
        "found", model.identify(F.col("text"))
    )
    return [row.found for row in predictions_df.orderBy("doc_id").collect()]


def test_training_ignores_null_labels_and_texts_without_letters(model):
    assert model.languages == ("aa", "bb", "cc")


@pytest.mark.parametrize(
    "n_words",
    [
        {"aa": 5},
        {"cc": 200_000},
        {"aa": 30, "bb": 70},
        {"aa": 500, "bb": 20, "cc": 480},
    ],
)
def test_recovers_languages_and_mixture_proportions(spark, model, n_words):
    text = " ".join(prose("unseen", n, lang) for lang, n in n_words.items())
    (prediction,) = predict_languages(spark, model, [text])
    expected_shares = {lang: n / sum(n_words.values()) for lang, n in n_words.items()}
    assert dict(prediction.mixture) == pytest.approx(expected_shares, abs=0.01)
    assert prediction.lang_pred == max(expected_shares, key=expected_shares.get)
    assert prediction.score == pytest.approx(max(expected_shares.values()), abs=0.01)


def test_single_foreign_word_does_not_add_second_language(spark, model):
    (prediction,) = predict_languages(spark, model, [f"{prose('unseen', 2000)} schung"])
    assert dict(prediction.mixture) == {"aa": 1.0}


def test_predictions_are_independent_of_other_rows_in_batch(spark, model):
    texts = ["ka", "sch", f"{prose(1, 9)} {prose(1, 7, 'bb')}", "x"]
    single_row_predictions = [
        predict_languages(spark, model, [text])[0] for text in texts
    ]
    assert predict_languages(spark, model, texts * 6) == single_row_predictions * 6


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(spark, model, [None, "", " 12 + 3 ", "€ — 🛒"])
    assert [tuple(row) for row in predictions] == [("und", 0.0, [])] * 4


def test_filter_keeps_high_confidence_documents_unchanged(spark, model):
    multilingual_text = " ".join(prose(0, 50, lang) for lang in SYLLABLES)
    texts = [prose(9, 20), None, multilingual_text, "!!!", prose(9, 20)]
    documents = with_conflicting_columns(
        create_documents_df(spark, texts), "found", "document", "score"
    )
    assert rows_of(filter_by_language_score(documents, model)) == rows_of(
        documents.filter("doc_id % 4 = 0")
    )
    assert rows_of(filter_by_language_score(documents.limit(0), model)) == []


def test_empty_training_set_predicts_undetermined(spark):
    untrained_model = fit_language_model(create_df(spark, [], LABELLED_TEXT_SCHEMA))
    assert tuple(predict_languages(spark, untrained_model, ["kalo"])[0]) == (
        "und",
        0.0,
        [],
    )


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1 values"):
        fit_language_model(
            create_df(spark, [("a", "aa"), ("b", "bb")], LABELLED_TEXT_SCHEMA),
            max_languages=1,
        )
