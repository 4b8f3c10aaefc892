"""Corpus sampling that matches target token shares across multiple dimensions.

Token counts are aggregated per cell, a combination of levels such as one source, language and
topic. Iterative proportional fitting, or raking (Deming and Stephan, 1940), adjusts the cell
weights to the target marginals one dimension at a time. A cell's weight is the sampling probability
of its documents. It is capped at 1, so documents are never upsampled.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions import ColumnOrName, column
from eventweir.llm.arrays import Ragged, to_struct_array
from eventweir.llm.texts import LETTERS, map_texts, split_words
from eventweir.operators.joins import lookup_join

log = logging.getLogger(__name__)

_KEYWORD_BYTES = 6
_MAX_SWEEPS = 1000
_TOLERANCE = 1e-7
_MAX_LOG_WEIGHT = 30


@dataclass(frozen=True)
class MarginalTarget:
    """Target token distribution over the values of the ``level`` column.

    ``weights`` maps each value to a relative weight; missing values get zero. If it is omitted,
    each value's weight is its token count raised to ``exponent``: 1 preserves the current
    distribution and 0 makes it uniform. Null is treated as a regular value.
    """

    level: ColumnOrName
    weights: Mapping[object, float] | None = None
    exponent: float = 1.0


def text_profile(text: Column, n_topics: int) -> Column:
    """Return a struct of ``n_tokens`` (the word count) and a ``topic`` id in ``[0, n_topics)``.

    Intended for corpora without topic labels. The topic is a hash of the text's most frequent long
    word, or null if it has no long words. Null text is treated as empty.
    """

    def profile_chunk(texts: Ragged) -> pa.StructArray:
        words = split_words(texts, LETTERS)
        keyword_idx = np.flatnonzero(words.lengths >= _KEYWORD_BYTES)
        keywords, counts = words.hashes().at(keyword_idx).tally()
        top_keyword = np.zeros(len(texts), np.uint64)
        np.maximum.at(
            top_keyword,
            keywords.rows(),
            counts.view(np.uint64) << 32 | keywords.values >> 32,
        )
        topics = pa.array(
            ((top_keyword & 0xFFFFFFFF) % n_topics).astype(np.int32),
            mask=top_keyword == 0,
        )
        return to_struct_array(
            n_tokens=np.diff(split_words(texts).bounds), topic=topics
        )

    return map_texts(profile_chunk, "n_tokens long, topic int", text)


def sample_mixture(
    documents: DataFrame,
    margins: Sequence[MarginalTarget],
    n_tokens: ColumnOrName,
    token_fraction: float,
    id_column: ColumnOrName = "doc_id",
    seed: int = 0,
    max_cells: int = 500_000,
) -> DataFrame:
    """Flag a sample of ``documents`` that matches the target token marginals.

    Returns each row as a ``document`` struct, with its calibrated sampling ``probability`` and a
    ``kept`` flag. In expectation, the kept rows hold ``token_fraction`` of all tokens, distributed
    according to ``margins``. A level with too few tokens is included in full, and its shortfall is
    redistributed to the other levels. If targets conflict, a warning is logged and the raking
    result is used as a best-effort fit.

    Sampling uses a hash of the id and ``seed``, so it is deterministic, and rows with the same id
    (including null) get the same random value. A null or negative ``n_tokens`` counts as 0, and
    cells with no tokens are never sampled. The cells are collected to the driver and broadcast;
    ``ValueError`` is raised if there are more than ``max_cells``.
    """
    if not 0 <= token_fraction <= 1:
        raise ValueError("token_fraction must be from 0 to 1")
    level_names = [f"level_{i}" for i in range(len(margins))]
    level_columns = [
        column(margin.level).alias(name) for margin, name in zip(margins, level_names)
    ]
    tokens = F.greatest(column(n_tokens), F.lit(0)).cast("double").alias("tokens")
    totals = (
        documents.select(*level_columns, tokens)
        .groupBy(*level_names)
        .agg(F.sum("tokens").alias("tokens"))
    )
    cells = totals.filter(F.col("tokens") > 0).limit(max_cells + 1).toArrow()
    if len(cells) > max_cells:
        raise ValueError(
            f"the margins make more than {max_cells} cells; use coarser levels"
        )

    cells = cells.sort_by(
        [(name, "ascending") for name in level_names]
    ).combine_chunks()
    weighted_cells = cells.append_column(
        "probability", [_calibrate(cells, margins, token_fraction)]
    )
    sampling_rates = F.broadcast(
        documents.sparkSession.createDataFrame(weighted_cells.drop("tokens"))
    )
    uniform_hash = F.shiftrightunsigned(
        F.xxhash64(column(id_column), F.lit(seed)), 11
    ) / float(1 << 53)
    rows = documents.select(
        F.struct("*").alias("document"), *level_columns, uniform_hash.alias("draw")
    )
    probability = F.zeroifnull("probability")
    return lookup_join(rows, sampling_rates, level_names).select(
        "document",
        probability.alias("probability"),
        (F.col("draw") < probability).alias("kept"),
    )


def balance_corpus(
    documents: DataFrame,
    token_fraction: float = 0.5,
    source_weights: Mapping[object, float] | None = None,
    language_weights: Mapping[object, float] | None = None,
    n_topics: int = 8,
) -> DataFrame:
    """Run ``sample_mixture`` over ``source``, ``lang`` and the ``text_profile`` topic of ``text``.

    Without explicit weights, sources are weighted by the square root of their token counts, and
    languages and topics are rebalanced less aggressively. The output also includes ``n_tokens`` and
    ``topic``.
    """
    profiled = documents.select(
        F.struct("*").alias("row"),
        text_profile(F.col("text"), n_topics).alias("profile"),
    )
    margins = [
        MarginalTarget("profile.topic", exponent=0.8),
        MarginalTarget("row.lang", language_weights, exponent=0.7),
        MarginalTarget("row.source", source_weights, exponent=0.5),
    ]
    sampled = sample_mixture(
        profiled, margins, "profile.n_tokens", token_fraction, "row.doc_id"
    )
    document = F.col("document.row").alias("document")
    return sampled.select(document, "document.profile.*", "probability", "kept")


def rake(
    token_counts: np.ndarray, level_codes: list[np.ndarray], targets: list[np.ndarray]
) -> np.ndarray:
    """Fit per-cell sampling probabilities so expected tokens match each margin's ``targets``.

    ``level_codes`` gives each cell's index into each margin's targets. A cell's weight is the
    product of one scaling factor per level, capped at 1 when used as a probability.
    """
    weights = np.ones(len(token_counts))
    abs_tolerance = _TOLERANCE * token_counts.sum()
    for _ in range(_MAX_SWEEPS):
        max_error = 0.0
        for codes, target in zip(level_codes, targets):
            marginal = np.bincount(
                codes, token_counts * np.minimum(weights, 1), len(target)
            )
            max_error = max(max_error, np.abs(marginal - target).max(initial=0))
            factors = np.divide(
                target, marginal, out=np.ones(len(target)), where=marginal > 0
            )
            weights = np.minimum(weights * factors[codes], np.exp(_MAX_LOG_WEIGHT))
        if max_error <= abs_tolerance:
            break
    if max_error > 1e-3 * token_counts.sum():
        log.warning(
            "The target shares conflict; a level is off by %.0f tokens", max_error
        )
    return np.minimum(weights, 1)


def _calibrate(
    cells: pa.Table, margins: Sequence[MarginalTarget], token_fraction: float
) -> np.ndarray:
    token_counts = cells["tokens"].to_numpy()
    level_codes, weights = [], []
    for margin, values in zip(margins, cells.columns):
        encoded = pc.dictionary_encode(values.combine_chunks(), null_encoding="encode")
        level_codes.append(encoded.indices.to_numpy())
        if margin.weights is None:
            weights.append(
                np.bincount(level_codes[-1], token_counts) ** margin.exponent
            )
        else:
            explicit_weights = [
                margin.weights.get(value, 0) for value in encoded.dictionary.to_pylist()
            ]
            weights.append(np.array(explicit_weights, float))
    eligible_tokens = token_counts * np.all(
        [weight[codes] > 0 for codes, weight in zip(level_codes, weights)], axis=0
    )
    budget = token_fraction * token_counts.sum()
    targets = [
        _allocate_budget(budget, weight, np.bincount(codes, eligible_tokens))
        for codes, weight in zip(level_codes, weights)
    ]
    return rake(token_counts, level_codes, targets)


def _allocate_budget(
    budget: float, weights: np.ndarray, capacity: np.ndarray
) -> np.ndarray:
    """Allocate ``budget`` by ``weights``, redistributing any excess over a level's ``capacity``."""
    exhausted = np.zeros(len(weights), bool)
    while remaining_weight := weights[~exhausted].sum():
        allocations = (budget - capacity[exhausted].sum()) * weights / remaining_weight
        over_capacity = ~exhausted & (allocations > capacity)
        if not over_capacity.any():
            return np.where(exhausted, capacity, allocations)
        exhausted |= over_capacity
    return capacity * exhausted
