"""End-to-end tests for the corpus queries and pipeline."""

import hashlib
import html
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from eventweir.llm import queries, statements
from tests.helpers import assert_same_rows, create_df, rows_of, read_table_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    prose,
    brute_force_substring_dedup,
    reference_shingles,
    with_conflicting_columns,
    reference_tokenize,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_documents, statements.NEAR_DUPLICATE_DOCUMENTS_SQL),
        (queries.near_duplicate_embeddings, statements.NEAR_DUPLICATE_EMBEDDINGS_SQL),
    ],
    ids=["documents", "embeddings"],
)
def test_near_duplicate_queries_match_reference_sql(spark, shop, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(str(shop / f"{name}.parquet")).create_view(name)
    assert_same_rows(
        query(spark, str(shop)), connection.sql(statement).to_arrow_table()
    )


def test_language_predictions_are_accurate_on_held_out_documents(spark, shop):
    predictions = rows_of(
        queries.document_languages(spark, str(shop)), "doc_id", "held_out", "lang_pred"
    )
    labels = dict(read_table_rows(shop, "documents", "doc_id", "lang"))
    assert [row[:2] for row in predictions] == [
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in labels
    ]
    is_correct = [
        labels[doc_id] == lang for doc_id, held_out, lang in predictions if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_contamination_matches_brute_force_shingle_overlap(spark, shop):
    item_shingles = [
        reference_shingles(reference_tokenize(text))
        for (text,) in read_table_rows(shop, "benchmark", "text")
    ]
    expected = [
        (
            doc_id,
            any(len(doc_shingles & item) >= 0.75 * len(item) for item in item_shingles),
        )
        for doc_id, text in read_table_rows(shop, "documents", "doc_id", "text")
        for doc_shingles in [reference_shingles(reference_tokenize(text))]
    ]
    result_df = queries.benchmark_contamination(spark, str(shop))
    assert rows_of(result_df, "doc_id", "contaminated") == expected


def test_repeated_passages_match_brute_force_substring_dedup(spark, data_root):
    data_dir = data_root / "sf0.001"
    doc_ids, texts = zip(*read_table_rows(data_dir, "documents", "doc_id", "text"))
    assert rows_of(queries.repeated_passages(spark, str(data_dir))) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, text, (deduped, spans) in zip(
            doc_ids, texts, brute_force_substring_dedup(texts, 200)
        )
        for n_bytes in [len(text.encode())]
    ]


def test_extracted_text_matches_article_element(spark, shop):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )

    pages = read_table_rows(shop, "pages", "page_id", "html")
    actual = rows_of(
        queries.page_main_texts(spark, str(shop)), "page_id", "text", "n_chars"
    )
    assert actual == [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in pages
    ]


@pytest.mark.parametrize(
    "query",
    [queries.document_quality, queries.balanced_mixture, queries.language_model_scores],
)
def test_returns_one_row_per_document(spark, shop, query):
    assert rows_of(query(spark, str(shop)), "doc_id") == read_table_rows(
        shop, "documents", "doc_id"
    )


def test_each_pipeline_stage_drops_or_rewrites_expected_documents(spark, tmp_path):
    # The documents and the benchmark item are synthetic test data.
    item = prose("item", 25)
    passage = prose("passage", 60)
    clean_texts = {n: prose(n, 80, "aa" if n % 3 else "bb") for n in range(100, 300)}
    texts = clean_texts | {
        None: prose("no id", 50),
        1: None,
        2: "",
        3: "12 + 34",
        301: clean_texts[100],
        302: replace_random_words(clean_texts[101], 0, 1),
        303: f"{prose(303, 40)}({passage})",
        304: f"[{passage}]{prose(304, 40)}",
        305: f"{prose(305, 170_000)} {item}",
    }
    rows = [
        (
            n,
            text,
            "bb" if "sch" in (text or "") else "aa",
            "web" if (n or 0) % 5 else None,
            0,
        )
        for n, text in [*texts.items(), (102, clean_texts[102])]
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA),
        "document",
        "kept",
        "score",
        "text_hash",
    )
    create_df(spark, [(0, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    snapshots = [dict(texts)]
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        assert spark.read.parquet(f"{tmp_path}/{name}").dtypes == docs.dtypes
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        snapshots.append(dict(rows_of(docs, "doc_id", "text")))
    dropped_ids = [
        before.keys() - after.keys() for before, after in zip(snapshots, snapshots[1:])
    ]
    assert dropped_ids[:4] == [{1, 2, 3}, {301, 302}, set(), {305}]
    assert clean_texts.items() <= snapshots[4].items()
    assert (snapshots[4][303], snapshots[4][304]) == (
        f"{prose(303, 40)}()",
        f"[]{prose(304, 40)}",
    )
    assert snapshots[5].items() <= snapshots[4].items() and 80 < len(snapshots[5]) < 125
    assert docs.filter("n_chars != length(text)").isEmpty()


def test_pipeline_handles_empty_corpus(spark, shop, tmp_path):
    for name in ("documents", "benchmark"):
        pq.write_table(
            pq.read_table(shop / f"{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
    ]
