"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes the session, the previous stage's output, and the data directory, and returns
documents with the same columns, including any extra ones. Each result is checkpointed to storage
before the next stage starts, so losing an executor never recomputes an earlier stage. Empty input
produces empty output. See the operators' docstrings for null and duplicate row handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.llm.decontamination import drop_contaminated
from eventweir.llm.frames import checkpoint_to_storage
from eventweir.llm.language import fit_language_model, filter_by_language_score
from eventweir.llm.minhash import drop_near_duplicates
from eventweir.llm.mixing import balance_corpus
from eventweir.llm.queries import read_corpus_table
from eventweir.llm.suffix_dedup import remove_duplicate_spans


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no clear dominant language.

    The model is trained on documents with a ``lang`` label. If none has one, all are dropped.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of at least 200 bytes and drop documents that end up empty."""
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return remove_duplicate_spans(docs).withColumn("n_chars", n_chars)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing across sources, languages and topics."""
    return balance_corpus(docs).filter("kept").select("document.*")


PIPELINE_STAGES = [
    ("language_id", identify_languages),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mixture."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir), name)
    return docs
