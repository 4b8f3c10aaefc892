"""Queries that run the corpus operators on full tables in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.llm.decontamination import find_benchmark_items
from eventweir.llm.embedding_dedup import find_near_duplicate_vectors
from eventweir.llm.html_extraction import extract_main_text
from eventweir.llm.language import fit_language_model
from eventweir.llm.minhash import cluster_near_duplicates
from eventweir.llm.mixing import balance_corpus
from eventweir.llm.ppm import score_texts
from eventweir.llm.quality import fit_quality_model
from eventweir.llm.suffix_dedup import find_duplicate_spans
from eventweir.llm.texts import to_utf8_bytes
from eventweir.sources.tables import table_path


def read_corpus_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(sf_dir, table_name))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.75 over five-word shingles."""
    return cluster_near_duplicates(read_corpus_table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether its top-grade probability is >= 0.5.

    Grades range from 0 to 2: a label scores one point for quality and one for being non-toxic.
    """
    documents = read_corpus_table(spark, sf_dir, "documents")
    grade = F.col("quality") + 1 - F.col("toxic")
    labels = read_corpus_table(spark, sf_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    prediction = fit_quality_model(documents, labels).rate(F.col("text"), from_grade=2)
    scored = documents.select("doc_id", prediction.alias("rating")).select(
        "doc_id", "rating.*"
    )
    return scored.withColumn(
        "kept", F.coalesce(F.col("tail_probability") >= 0.5, F.lit(True))
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's languages, excluding the 25% ``held_out`` fold from training."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    prediction = fit_language_model(documents.filter(~is_held_out)).identify(
        F.col("text")
    )
    classified = documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    )
    return classified.select("doc_id", "held_out", "found.*")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matches with their positions."""
    documents = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    with_matches = find_benchmark_items(
        documents, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return with_matches.select(
        "document.doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.zeroifnull(F.array_max("matches.similarity")).alias("similarity"),
        "matches",
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's edge count and near-duplicate cluster at cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(read_corpus_table(spark, sf_dir, "embeddings"))


def balanced_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome in a rebalanced 50% token sample."""
    sampled = balance_corpus(read_corpus_table(spark, sf_dir, "documents"))
    strata_columns = ("document.source", "document.lang", "topic")
    return sampled.select(
        "document.doc_id", *strata_columns, "n_tokens", "probability", "kept"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a language model trained without the 10% ``held_out`` fold."""
    return score_texts(
        read_corpus_table(spark, sf_dir, "documents"), training=_assign_fold(10) != 0
    )


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    extracted = extract_main_text(read_corpus_table(spark, sf_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page.page_id", "page.url", "text", n_chars, "consensus_path"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics for removing all duplicate spans of at least 200 bytes."""
    n_bytes = F.length(to_utf8_bytes(F.col("document.text"))).cast("long")
    documents = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    return find_duplicate_spans(documents).select(
        "document.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id``, or -1 if the ID is null."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n_folds, F.lit(-1))
