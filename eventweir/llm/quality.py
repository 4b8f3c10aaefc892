"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

A linear model over hashed text features gives each text a latent quality score ``s``, and ordered
thresholds divide that scale into grades: ``P(grade > k) = sigmoid(s - threshold[k])`` (McCullagh,
"Regression Models for Ordinal Data", 1980).
"""

import string
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.llm.arrays import (
    LOW_BYTE_MASKS,
    Ragged,
    lengths_to_offsets,
    sliding_uint64,
    mix64,
    concat_ranges,
    to_struct_array,
)
from eventweir.llm.frames import checkpoint_to_storage
from eventweir.llm.texts import (
    PRESERVE_CASE,
    LETTERS_AND_DIGITS,
    map_texts,
    shingles,
    split_words,
)

_FEATURE_BITS = 20
_STEM_BYTES = (5, 7)
# Pseudo-count of mean-grade texts used to smooth each feature's association with the grade.
_PRIOR_TEXTS = 20
_LBFGS_MAX_ITERATIONS = 100
_LBFGS_HISTORY_SIZE = 10
# Map letters, digits and non-ASCII bytes to their character class for word shape features.
_WORD_SHAPE_TABLE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint32)


@dataclass(frozen=True)
class QualityModel:
    """A fitted ordinal regression model.

    ``thresholds`` separate the ascending ``grades``, and ``weights`` holds one weight per feature.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def rate(self, text: Column, from_grade: float) -> Column:
        """Score ``text`` and return a struct of ``expected_grade`` and ``tail_probability``.

        ``tail_probability`` is ``P(grade >= from_grade)``. Texts are not truncated, and a null text
        is scored as an empty string. Both fields are null if the model was fitted on no ratings.
        """

        def score_batch(texts: Ragged) -> pa.StructArray:
            if not len(self.grades):
                nulls = pa.nulls(len(texts), pa.float64())
                return to_struct_array(expected_grade=nulls, tail_probability=nulls)
            features = extract_text_features(texts)
            tail_probs = _tail_probabilities(
                features.sums(self.weights[features.values]), self.thresholds
            )
            return to_struct_array(
                expected_grade=-np.diff(tail_probs) @ self.grades,
                tail_probability=tail_probs[
                    :, np.searchsorted(self.grades, from_grade)
                ],
            )

        return map_texts(
            score_batch, "expected_grade double, tail_probability double", text
        )


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_texts: int = 20_000,
    max_features: int = 4_000_000,
    l2_penalty: float = 0.1,
    id_column: str = "doc_id",
    text_column: str = "text",
    grade_column: str = "grade",
) -> QualityModel:
    """Fit a model to a deterministic random sample of the rated ``documents``.

    The sample is capped at ``max_texts`` untruncated texts and ``max_features`` features in total
    to bound memory usage. Grades can be any numbers, and higher is better. Ratings with a missing
    grade, id or document are dropped. Identical ratings of a document are deduplicated, while
    conflicting ones are all kept. If there is only one distinct grade, it is always predicted.
    """
    grade = F.col(grade_column).cast("double")
    valid_ratings = ratings.select(
        F.col(id_column).alias("doc_id"), grade.alias("grade")
    ).dropna()
    hashed_ratings = valid_ratings.distinct().withColumn(
        "draw", F.xxhash64("doc_id", "grade")
    )
    texts = documents.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
    )
    features = map_texts(
        lambda batch: extract_text_features(batch).to_arrow(),
        "array<int>",
        F.col("text"),
    )
    sample = checkpoint_to_storage(
        texts.join(
            F.broadcast(hashed_ratings.orderBy("draw").limit(max_texts)), "doc_id"
        )
        .select("draw", "grade", features.alias("features"))
        .distinct(),
        "rated-sample",
    )

    sizes = (
        sample.select("draw", F.size("features").alias("n"))
        .orderBy("draw")
        .take(max_texts + 1)
    )
    n_samples = min(
        max_texts, np.count_nonzero(np.cumsum([n for _, n in sizes]) <= max_features)
    )
    if n_samples < len(sizes):
        sample = sample.filter(F.col("draw") < sizes[n_samples].draw)
    table = sample.toArrow().sort_by("draw")
    feature_lists = table["features"].combine_chunks()
    train_features = Ragged(
        feature_lists.flatten().to_numpy(),
        lengths_to_offsets(feature_lists.value_lengths().to_numpy()),
    )
    return _fit(train_features, table["grade"].to_numpy(), l2_penalty)


def extract_text_features(texts: Ragged) -> Ragged:
    """Return the distinct hashed feature indices for each text.

    Features cover words, prefix stems, word shapes paired with their log-bucketed relative
    frequency, the log-bucketed word count, and the fraction of unique shingles binned into tenths.
    """
    tokens = split_words(texts, LETTERS_AND_DIGITS)
    word_hashes = tokens.hashes()
    prefixes = sliding_uint64(tokens.data)[tokens.starts]
    stems = [
        Ragged(mix64(prefixes & LOW_BYTE_MASKS[n]), tokens.bounds).at(
            np.flatnonzero(tokens.lengths > n)
        )
        for n in _STEM_BYTES
    ]
    trigrams = shingles(word_hashes, 3)
    uniqueness_bins = (
        10 * trigrams.tally()[0].lengths // np.maximum(trigrams.lengths, 1)
    )
    length_bins = np.log2(word_hashes.lengths + 1).astype(np.int64)
    doc_features = (
        np.stack([uniqueness_bins, ~length_bins], axis=1).ravel().view(np.uint64)
    )

    raw_tokens = split_words(texts, PRESERVE_CASE)
    first = _WORD_SHAPE_TABLE[raw_tokens.data[raw_tokens.starts]]
    last = _WORD_SHAPE_TABLE[raw_tokens.data[raw_tokens.ends - 1]]
    middle = _WORD_SHAPE_TABLE[
        raw_tokens.data[(raw_tokens.starts + raw_tokens.ends) // 2]
    ]
    shapes, counts = Ragged(first << 16 | middle << 8 | last, raw_tokens.bounds).tally()
    log_inverse_freq = np.log2(
        np.diff(raw_tokens.bounds)[shapes.rows()] / counts
    ).astype(np.uint64)

    feature_groups = [
        word_hashes,
        *stems,
        Ragged(
            mix64(shapes.values.astype(np.uint64) << 8 | log_inverse_freq),
            shapes.bounds,
        ),
        Ragged(mix64(doc_features), 2 * np.arange(len(texts) + 1)),
    ]
    bounds = sum(group.bounds for group in feature_groups)
    buckets = np.empty(bounds[-1], np.int32)
    starts = bounds[:-1]
    for group in feature_groups:
        buckets[concat_ranges(starts, group.lengths)] = group.values >> (
            64 - _FEATURE_BITS
        )
        starts = starts + group.lengths
    return Ragged(buckets, bounds).tally()[0]


def _tail_probabilities(
    latent_scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return ``P(grade >= k)`` per text and grade. Each row starts at 1 and has a 0 appended."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return (1 + np.tanh((latent_scores[:, None] - cutpoints) / 2)) / 2


def _fit(features: Ragged, ratings: np.ndarray, l2_penalty: float) -> QualityModel:
    grades, labels = np.unique(ratings, return_inverse=True)
    weights = np.zeros(1 << _FEATURE_BITS)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), weights)
    doc_freq = np.bincount(features.values, minlength=len(weights))
    active_features = np.flatnonzero(doc_freq)
    column_indices = (np.cumsum(doc_freq > 0) - 1)[features.values]
    n_thresholds = len(grades) - 1

    def sum_by_feature(per_text_values: np.ndarray) -> np.ndarray:
        return np.bincount(column_indices, np.repeat(per_text_values, features.lengths))

    # Apply weaker regularization to features whose texts deviate from the mean grade, so a few
    # predictive words can outweigh the thousands of neutral ones in a long text.
    scale = np.abs(sum_by_feature(labels - labels.mean())) / (
        doc_freq[active_features] + _PRIOR_TEXTS
    )

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the thresholds and scaled feature weights.

        Thresholds are parameterized as a first value followed by log gaps, so they stay ordered.
        """
        return (
            np.cumsum([params[0], *np.exp(params[1:n_thresholds].clip(max=20))]),
            params[n_thresholds:] * scale,
        )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        (thresholds, active_weights), unscaled_weights = (
            unpack_params(params),
            params[n_thresholds:],
        )
        tail_probs = _tail_probabilities(
            features.sums(active_weights[column_indices]), thresholds
        )
        prob_at_least, prob_above = np.take_along_axis(
            tail_probs, labels[:, None] + [0, 1], axis=1
        ).T
        likelihood = np.maximum(prob_at_least - prob_above, 1e-300)
        lower_grad = prob_at_least * (1 - prob_at_least) / likelihood
        upper_grad = -prob_above * (1 - prob_above) / likelihood
        threshold_grad = (
            np.bincount(labels, lower_grad)[1:] + np.bincount(labels, upper_grad)[:-1]
        )
        threshold_param_grad = np.cumsum(threshold_grad[::-1])[::-1] * [
            1,
            *np.diff(thresholds),
        ]
        weight_grad = l2_penalty * unscaled_weights - scale * sum_by_feature(
            lower_grad + upper_grad
        )
        loss = (
            l2_penalty / 2 * _dot(unscaled_weights, unscaled_weights)
            - np.log(likelihood).sum()
        )
        return loss, np.concatenate([threshold_param_grad, weight_grad])

    thresholds, weights[active_features] = unpack_params(
        _minimize_lbfgs(
            compute_loss_and_gradient, np.zeros(n_thresholds + len(active_features))
        )
    )
    return QualityModel(grades, thresholds, weights)


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a single-threaded dot product; ``a @ b`` would compete with Spark for CPU cores."""
    return float(np.einsum("i,i", a, b, dtype=np.float64))


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize ``loss_fn`` using limited-memory BFGS with a backtracking line search."""
    (loss, gradient), history = loss_fn(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_LBFGS_MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(_dot(step, direction) / _dot(step, grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction *= _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
        else:
            direction /= max(1.0, _dot(direction, direction) ** 0.5)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - _dot(grad_delta, direction) / _dot(step, grad_delta)
            ) * step

        while (trial := loss_fn(params + direction))[0] > loss + 1e-4 * _dot(
            gradient, direction
        ):
            direction /= 2
        params = params + direction
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        loss, gradient = trial
        if improvement <= 1e-5 * loss:
            break
        if _dot(direction, grad_delta) > 0:
            history.append(
                (direction.astype(np.float32), grad_delta.astype(np.float32))
            )
    return params
