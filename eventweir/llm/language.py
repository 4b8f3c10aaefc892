"""Language identification for monolingual and multilingual documents using a mixture model.

Each language is a distribution over hashed byte trigrams, and a document is a bag of words, each
drawn from one language. Expectation-maximisation (EM) estimates the language proportions. Greedy
forward selection then adds languages to the document's set while the log-likelihood gain of the
refitted mixture exceeds a penalty (based on Lui, Lau and Baldwin, "Automatic Detection and Language
Identification of Multilingual Documents", 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    to_list_array,
    to_struct_array,
)
from eventweir.llm.texts import (
    LETTERS,
    SPACE,
    Words,
    iter_chunks,
    map_texts,
    split_words,
    to_utf8_bytes,
)

UNDETERMINED = "und"
_N_BUCKETS = 1 << 16
_SMOOTHING = 0.1
_EM_STEPS = 12
# Floor on a word's relative likelihood, so an outlier such as a name cannot rule out a language.
_MIN_ODDS = 1e-6


@dataclass(frozen=True)
class LanguageModel:
    """Byte-trigram model for language identification.

    ``log_probabilities`` has one row per entry in ``languages`` and one column per trigram bucket.

    An additional language is selected only if it raises a text's log-likelihood by more than
    ``penalty`` plus ``log(n_words) / 2``, the Bayesian information criterion (BIC) penalty for one
    extra parameter.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    penalty: float = 3.0

    def identify(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``mixture`` for the full ``text``.

        ``mixture`` lists the selected languages with their word shares. ``lang_pred`` is the
        language with the largest share, with ties broken by name. ``score`` is that share times
        the language's posterior probability given the words assigned to it. If the text is null or
        has no letters, or the model has no languages, the result is ``und`` with score 0 and an
        empty mixture.
        """
        schema = "lang_pred string, score double, mixture array<struct<lang:string,share:double>>"
        return map_texts(self._identify, schema, _prepare_text(text))

    def _identify(self, texts: Ragged) -> pa.StructArray:
        words = split_words(texts, LETTERS)
        n_words = np.diff(words.bounds)
        shares = np.zeros((len(texts), len(self.languages)))
        predicted_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages and n_words.any():
            has_words = n_words > 0
            odds = self._word_odds(words)
            mixture = _select_languages(odds, n_words[has_words], self.penalty)
            shares[has_words], predicted_idx[has_words] = mixture.T, mixture.argmax(
                axis=0
            )
            score[has_words] = mixture.max(axis=0) * _main_language_confidence(
                odds, n_words[has_words], mixture
            )
        labels = pa.array([*self.languages, UNDETERMINED])
        text_idx, lang_idx = np.nonzero(shares)
        components = to_struct_array(
            lang=labels.take(lang_idx), share=shares[text_idx, lang_idx]
        )
        return to_struct_array(
            lang_pred=labels.take(predicted_idx),
            score=score.clip(0, 1),
            mixture=to_list_array(
                components, lengths_to_offsets(np.count_nonzero(shares, axis=1))
            ),
        )

    def _word_odds(self, words: Words) -> np.ndarray:
        """Return each word's likelihood per language, relative to its most likely language."""
        buckets = _trigram_buckets(words)
        word_offsets = lengths_to_offsets(words.lengths)[:-1]
        log_likelihoods = np.stack(
            [
                np.add.reduceat(row[buckets], word_offsets)
                for row in self.log_probabilities
            ]
        )
        # Each byte appears in three trigrams, so divide by 3 to avoid overcounting it.
        return np.maximum(
            np.exp((log_likelihoods - log_likelihoods.max(axis=0)) / 3), _MIN_ODDS
        )


def fit_language_model(
    labelled_documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    max_languages: int = 256,
) -> LanguageModel:
    """Train a language identification model on all rows of ``labelled_documents``.

    Rows with a null language or no letters are ignored. Rows are not deduplicated. The model uses
    256 KB per language regardless of corpus size. Raises ``ValueError`` if there are more than
    ``max_languages`` languages.
    """
    training_rows = labelled_documents.filter(
        F.col(language_column).isNotNull()
    ).select(
        F.col(language_column).cast("string").alias("lang"),
        to_utf8_bytes(_prepare_text(F.col(text_column))).alias("text"),
    )
    languages = sorted(
        row.lang
        for row in training_rows.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"{language_column} has more than {max_languages} values")

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), _N_BUCKETS), np.int64)
        for batch in batches:
            for language in batch["lang"].unique():
                for texts in iter_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    buckets = _trigram_buckets(split_words(texts, LETTERS))
                    counts[languages.index(language.as_py())] += np.bincount(
                        buckets, minlength=_N_BUCKETS
                    )
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_idx, "n": counts.ravel()[nonzero_idx]})

    partition_counts = training_rows.mapInArrow(count_trigrams, "cell long, n long")
    totals = partition_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), _N_BUCKETS))
    counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    observed_idx = np.flatnonzero(counts.any(axis=1))
    smoothed = counts[observed_idx] + _SMOOTHING
    log_probabilities = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        tuple(languages[i] for i in observed_idx), log_probabilities.astype(np.float32)
    )


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unmodified, with a detected language that scores at least ``min_score``."""
    scored = documents.select(
        F.struct("*").alias("document"),
        model.identify(F.col(text_column)).alias("found"),
    )
    is_confident = (F.col("found.lang_pred") != UNDETERMINED) & (
        F.col("found.score") >= min_score
    )
    return scored.filter(is_confident).select("document.*")


def _prepare_text(text: Column) -> Column:
    return F.when(text.rlike(r"\p{L}"), text)


def _trigram_buckets(words: Words) -> np.ndarray:
    """Return the hash bucket of the trigram centred on each byte, padding words with spaces."""
    current_bytes = words.data[words.data != SPACE].astype(np.uint32)
    prev_bytes = np.roll(current_bytes, 1)
    next_bytes = np.roll(current_bytes, -1)
    offsets = lengths_to_offsets(words.lengths)
    prev_bytes[offsets[:-1]] = next_bytes[offsets[1:] - 1] = SPACE
    return (
        (prev_bytes << 16 | current_bytes << 8 | next_bytes) * np.uint32(0x9E3779B1)
        >> 16
    ).astype(np.intp)


def _fit_mixture(
    odds: np.ndarray, n_words: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM restricted to ``language_mask`` and return each text's shares and log-likelihood."""
    text_offsets = lengths_to_offsets(n_words)[:-1]
    shares = (language_mask / language_mask.sum(axis=0)).astype(np.float32)
    for _ in range(_EM_STEPS):
        responsibilities = np.repeat(shares, n_words, axis=1) * odds
        responsibilities /= responsibilities.sum(axis=0)
        shares = np.add.reduceat(responsibilities, text_offsets, axis=1)
        shares /= shares.sum(axis=0)
    likelihoods = (np.repeat(shares, n_words, axis=1) * odds).sum(axis=0)
    return shares, np.add.reduceat(np.log(likelihoods), text_offsets, dtype=np.float64)


def _select_languages(
    odds: np.ndarray, n_words: np.ndarray, penalty: float
) -> np.ndarray:
    """Greedily select each text's languages by penalised likelihood and return their shares."""
    n_languages = len(odds)
    text_idx = np.arange(len(n_words))
    monolingual_loglik = np.add.reduceat(
        np.log(odds), lengths_to_offsets(n_words)[:-1], axis=1, dtype=np.float64
    )
    selected = np.arange(n_languages)[:, None] == monolingual_loglik.argmax(axis=0)
    shares = selected.astype(np.float64)
    loglik = monolingual_loglik.max(axis=0)
    full_shares, full_loglik = _fit_mixture(odds, n_words, np.ones_like(selected))
    min_gain = penalty + np.log(n_words) / 2

    active = np.ones(len(text_idx), bool)
    for _ in range(n_languages - 1):
        # The mixture of all languages gives an upper bound on the gain from any subset.
        active &= full_loglik - loglik > min_gain
        if not active.any():
            break
        candidate = selected.copy()
        candidate[np.where(selected, -1, full_shares).argmax(axis=0), text_idx] = True
        active_odds = odds.compress(np.repeat(active, n_words), axis=1)
        candidate_shares, candidate_loglik = _fit_mixture(
            active_odds, n_words[active], candidate[:, active]
        )
        accepted = candidate_loglik - loglik[active] > min_gain[active]
        active[active] = accepted
        selected[:, active], shares[:, active] = (
            candidate[:, active],
            candidate_shares[:, accepted],
        )
        loglik[active] = candidate_loglik[accepted]
    return shares


def _main_language_confidence(
    odds: np.ndarray, n_words: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Return the posterior of each text's main language, given the words soft-assigned to it."""
    main_idx = shares.argmax(axis=0)
    weighted_odds = np.repeat(shares.astype(np.float32), n_words, axis=1) * odds
    responsibility = weighted_odds[
        np.repeat(main_idx, n_words), np.arange(odds.shape[1])
    ] / weighted_odds.sum(axis=0)
    loglik = np.add.reduceat(
        np.log(odds) * responsibility, lengths_to_offsets(n_words)[:-1], axis=1
    )
    posterior = np.exp(loglik - loglik.max(axis=0))
    return posterior[main_idx, np.arange(len(main_idx))] / posterior.sum(axis=0)
