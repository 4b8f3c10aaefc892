"""Language model scoring with prediction by partial matching (PPM) and a word-unigram baseline.

The model is a trie of byte contexts, pretrained on the training rows and stored as Spark tables so
that it scales with the corpus. Each byte is predicted from its longest context. If the byte was
never observed in that context, the model applies an escape probability and backs off to the next
shorter context, excluding bytes already ruled out, and finally to a uniform distribution (Cleary
and Witten, 1984). Escape probabilities use method D (Howard, 1993): each distinct byte in a context
contributes half a count to the escape.

An n-gram is a context plus the following byte, packed into an integer with the oldest byte least
significant. Shifting it right by one byte therefore gives its parent in the trie.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.llm.arrays import (
    LOW_BYTE_MASKS,
    Ragged,
    lengths_to_offsets,
    sliding_uint64,
    concat_ranges,
)
from eventweir.llm.counts import MAX_BROADCAST_KEYS, Lookup, count_keys, sum_over_keys
from eventweir.llm.frames import checkpoint_to_storage
from eventweir.llm.texts import SPACE, split_words
from eventweir.operators.joins import lookup_join

MAX_ORDER = 6
_ALPHABET = 256
# Words never contain a line feed, so it is safe to use as the end-of-text marker and start padding.
_END_BYTE = ord("\n")
_END_TOKEN = 0
_UNIGRAM_SMOOTHING = 0.1


def score_texts(
    documents: DataFrame,
    training: Column,
    order: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    head_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score each row's full text with models trained on the rows where ``training`` is true.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Each
    output row has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and these scores:

    - ``base_score``: the tokens' log10 probability under a unigram model with add-0.1 smoothing.
    - ``score``: the PPM log10 probability of the words, each followed by one space, and the
      end-of-text marker, using contexts of up to ``order`` bytes. ``bits_per_byte`` expresses the
      same score as a mean code length.

    Null text is treated as empty and has only the end-of-text token. Rows where ``training`` is
    null are held out. Duplicate rows are counted and scored separately, and ids may be null. With
    no training rows, the byte distribution is uniform. Other columns are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    texts = documents.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(training, F.lit(False)).alias("training"),
        F.col(text_column).alias("text"),
    )
    unigram_lookup, train_tokens = _build_unigram_lookup(texts)
    totals = sum_over_keys(
        texts, [unigram_lookup, _build_ngram_lookup(texts, order)], head_keys
    )
    return totals.select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (-F.col("score") / F.log10(F.lit(2)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _tokenize(texts: Ragged) -> Ragged:
    word_hashes = split_words(texts).hashes()
    tokens = np.insert(word_hashes.values, word_hashes.bounds[1:], _END_TOKEN)
    return Ragged(tokens, lengths_to_offsets(word_hashes.lengths + 1))


def _byte_ngrams(texts: Ragged, order: int) -> Ragged:
    """Return the packed n-gram ending at each word byte, trailing space and end-of-text marker."""
    words = split_words(texts)
    padded_lengths = Ragged(words.lengths + 1, words.bounds)
    n_symbols = padded_lengths.sums(padded_lengths.values) + 1
    offsets = lengths_to_offsets(order + n_symbols)

    stream = np.zeros(offsets[-1], np.uint8)
    stream[concat_ranges(offsets[:-1], np.full(len(texts), order))] = stream[
        offsets[1:] - 1
    ] = _END_BYTE
    stream[
        np.cumsum(padded_lengths.values)
        + padded_lengths.rows() * (order + 1)
        + order
        - 1
    ] = SPACE
    stream[stream == 0] = words.data[words.data != SPACE]
    is_ngram_start = np.ones(len(stream), bool)
    is_ngram_start[concat_ranges(offsets[1:] - order, np.full(len(texts), order))] = (
        False
    )
    return Ragged(
        (sliding_uint64(stream) & LOW_BYTE_MASKS[order + 1])[is_ngram_start],
        lengths_to_offsets(n_symbols),
    )


def _build_unigram_lookup(texts: DataFrame) -> tuple[Lookup, int]:
    counts = checkpoint_to_storage(count_keys(texts, _tokenize), "word-counts")
    count = F.col("count")
    n_tokens, vocab_size = counts.agg(
        F.zeroifnull(F.sum(count)), F.count_if(count > 0)
    ).first()
    smoothed_total = n_tokens + _UNIGRAM_SMOOTHING * (vocab_size + 1)
    value_columns = {
        "n_tokens": F.lit(1.0),
        "n_known": (count > 0).cast("double"),
        "base_score": F.log10((count + _UNIGRAM_SMOOTHING) / smoothed_total),
    }
    return (
        Lookup(_tokenize, counts.withColumns(value_columns), list(value_columns)),
        n_tokens,
    )


def _build_ngram_lookup(texts: DataFrame, order: int) -> Lookup:
    extract_ngrams = partial(_byte_ngrams, order=order)
    counts = checkpoint_to_storage(count_keys(texts, extract_ngrams), "gram-counts")
    scores = checkpoint_to_storage(_score_ngrams(counts, order), "gram-scores")
    return Lookup(
        extract_ngrams, scores.withColumn("n_bytes", F.lit(1.0)), ["score", "n_bytes"]
    )


def _backoff_path(order: int) -> list[Column]:
    """Return ``depth``, ``gram`` and ``context`` for each backoff step from ``key`` to the root."""
    steps = []
    for depth in range(order, -1, -1):
        ngram = F.shiftright("key", 8 * (order - depth))
        context = ngram.bitwiseAND((1 << 8 * depth) - 1)
        steps.append(
            F.struct(
                F.lit(depth).alias("depth"),
                ngram.alias("gram"),
                context.alias("context"),
            )
        )
    return steps


def _build_trie(counts: DataFrame, order: int) -> tuple[DataFrame, DataFrame]:
    """Return the trie's edges (with their ``count``) and nodes.

    Each node has the sum of its edge counts (``total``), its number of edges (``n_symbols``) and
    the total count of the same symbols in its parent (``excludes``), which is subtracted from the
    parent's total after an escape from this node.
    """
    edges = checkpoint_to_storage(
        counts.filter(F.col("count") > 0)
        .select(F.inline(F.array(*_backoff_path(order))), "count")
        .groupBy("depth", "gram", "context")
        .agg(F.sum("count").alias("count")),
        "trie-edges",
    )
    parents = edges.select(
        (F.col("depth") + 1).alias("depth"),
        F.col("gram").alias("parent"),
        F.col("count").alias("parent_count"),
    )
    children = edges.withColumn("parent", F.shiftright("gram", 8))
    nodes = (
        children.join(parents, ["depth", "parent"], "left")
        .groupBy("depth", "context")
        .agg(
            F.sum("count").alias("total"),
            F.count("*").alias("n_symbols"),
            F.sum("parent_count").alias("excludes"),
        )
    )
    return edges.drop("context"), nodes


def _score_ngrams(counts: DataFrame, order: int) -> DataFrame:
    """Compute the last byte's log10 probability, with one trie traversal per distinct n-gram."""
    edges, nodes = _build_trie(counts, order)
    path = _backoff_path(order)
    # N-grams seen in training match at the longest context and need no backoff.
    required_steps = F.when(F.col("count") > 0, F.array(path[0])).otherwise(
        F.array(*path)
    )
    steps = counts.select("key", "uses", F.inline(required_steps)).join(
        edges, ["depth", "gram"], "left"
    )

    # A node's symbols are a superset of its children's, so exclusion only needs the previous step.
    def get_previous(column_name: str) -> Column:
        return F.lag(column_name).over(
            Window.partitionBy("key").orderBy(F.desc("depth"))
        )

    adjusted_total = F.col("total") - F.zeroifnull(get_previous("excludes"))
    n_new_symbols = F.col("n_symbols") - F.zeroifnull(get_previous("n_symbols"))
    escape_probability = F.when(
        n_new_symbols > 0, n_new_symbols / 2 / adjusted_total
    ).otherwise(1.0)
    n_fallback_symbols = F.when(
        F.col("depth") == 0, _ALPHABET - F.zeroifnull("n_symbols")
    ).otherwise(1)
    probability = (
        F.when(get_previous("count").isNotNull(), 1.0)
        .when(F.col("count").isNotNull(), (F.col("count") - 0.5) / adjusted_total)
        .otherwise(escape_probability / n_fallback_symbols)
    )
    return (
        lookup_join(steps, nodes, ["depth", "context"])
        .select("key", "uses", F.log10(probability).alias("score"))
        .groupBy("key", "uses")
        .agg(F.sum("score").alias("score"))
    )
