"""Synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import create_df

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string, n_chars long"
# Syllables used to generate words in each synthetic language.
SYLLABLES = {
    "aa": "ka lo mi ran te su po ni va del".split(),
    "bb": "sch ung ör eit pf ach zü ler bt ig".split(),
    "cc": "да но ли ст ра ко ве мы жи ту".split(),
}
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: object, n_words: int, lang: str = "aa") -> str:
    """Generate ``n_words`` random words in a synthetic language."""
    rng = random.Random(f"{seed}{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with unique tokens."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of documents from ``texts``, with ids starting at 0."""
    return create_df(spark, list(enumerate(texts)), TEXT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add extra columns whose ``names`` may collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in names))


def reference_tokenize(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def reference_shingles(words: list[str], size: int = 5) -> set[tuple[str, ...]]:
    """Return the distinct ``size``-word shingles. Shorter non-empty input yields one shingle."""
    starts = range(max(len(words) - size + 1, min(len(words), 1)))
    return {tuple(words[start : start + size]) for start in starts}


def reference_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node id in each node's connected component, with ids starting at 0."""
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def brute_force_text_clusters(texts: list[str | None]) -> list[tuple]:
    """Return each text's id, shingle count, cluster id and keep flag at 75% Jaccard similarity."""
    shingle_sets = [reference_shingles(reference_tokenize(text)) for text in texts]
    inverted_index, edges = defaultdict(list), []
    for doc_id, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        edges += [
            (doc_id, other_id)
            for other_id, overlap in overlaps.items()
            if 100 * overlap
            >= 75 * (len(shingles) + len(shingle_sets[other_id]) - overlap)
        ]
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    cluster_ids = reference_connected_components(len(texts), edges)
    return [
        (i, len(shingle_sets[i]), cluster_ids[i], cluster_ids[i] == i)
        for i in range(len(texts))
    ]


def brute_force_substring_dedup(
    texts: list[str | None], window: int
) -> list[tuple[bytes, list[tuple]]]:
    """Remove repeated ``window``-byte substrings, returning each text's kept bytes and removed spans."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[offset : offset + window]
        for data in encoded
        for offset in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if counts[data[offset : offset + window]] > 1:
                duplicate_mask[offset : offset + window] = b"\1" * window
        deduplicated = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", duplicate_mask)
        )
        results.append(
            (deduplicated, [run.span() for run in re.finditer(b"\1+", duplicate_mask)])
        )
    return results
