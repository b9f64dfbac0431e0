"""Tests for the predefined queries on sample, edge-case and empty tables."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpora import connect_duckdb
from tests.support.comparing import assert_same_rows, get_expected_sql
from wardledger.llm import queries

QUERIES_WITH_SQL = [
    queries.nearest_embeddings,
    queries.archived_pages,
    queries.exact_duplicate_documents,
]
CLASSIFIERS = {"quality": queries.document_quality, "toxic": queries.document_toxicity}


def documents(data_dir: str) -> list[tuple]:
    return (
        connect_duckdb(data_dir)
        .execute("SELECT doc_id, text FROM documents")
        .fetchall()
    )


def in_fold(doc_id: int | None, n_folds: int, fold: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == fold


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, query, corpus_dir):
    actual = query(spark, corpus_dir).toArrow()
    expected = connect_duckdb(corpus_dir).sql(get_expected_sql(query)).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_near_duplicates_match_pairwise_reference(spark, corpus_dir):
    docs = documents(corpus_dir)
    actual = queries.near_duplicate_documents(spark, corpus_dir).collect()
    expected = plain.find_near_duplicate_clusters(
        {doc_id: text for doc_id, text in docs if doc_id is not None}
    )
    assert len(actual) == len(docs)
    assert {
        row.doc_id: row.class_id for row in actual if row.doc_id is not None
    } == expected
    assert sorted(row.doc_id for row in actual if row.kept) == sorted(
        set(expected.values())
    )
    cluster_sizes = Counter(row.class_id for row in actual)
    assert all(row.class_size == cluster_sizes[row.class_id] for row in actual)


def test_every_token_is_packed_once(spark, corpus_dir, sample_dir):
    chunks = queries.packed_documents(spark, corpus_dir).collect()
    expected = []
    for doc_id, text in documents(corpus_dir):
        ids = np.array([*plain.token_ids(text), 2], "<u4")
        doc_chunks = [
            (start, ids[start : start + 4096]) for start in range(0, len(ids), 4096)
        ]
        expected += [
            (
                doc_id,
                start,
                len(chunk_tokens),
                zlib.crc32(chunk_tokens.tobytes()),
                len(ids),
            )
            for start, chunk_tokens in doc_chunks
        ]
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    assert plain.padding_ratio(chunks, 4096) < (
        0.015 if corpus_dir == sample_dir else 0.05
    )


@pytest.mark.parametrize(
    ("query", "threshold"),
    [(queries.document_quality, 0.7), (queries.document_toxicity, 0.3)],
)
def test_classifiers_score_every_row(spark, query, threshold, corpus_dir):
    predictions = query(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        [(doc_id, in_fold(doc_id, 4, 2)) for doc_id, _ in documents(corpus_dir)],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in predictions
    )


@pytest.mark.parametrize(("label", "query"), CLASSIFIERS.items())
def test_classifier_recall_on_held_out_documents(spark, query, label, large_sample_dir):
    connection = connect_duckdb(large_sample_dir).register(
        "scored", query(spark, large_sample_dir).toArrow()
    )
    held_out_sql = "FROM scored JOIN labels USING (doc_id) WHERE held_out"
    recall_sql = (
        f"SELECT avg((predicted = {label})::INT) {held_out_sql} GROUP BY {label}"
    )
    min_recall, max_recall = sorted(
        recall for (recall,) in connection.execute(recall_sql).fetchall()
    )
    assert min_recall > 0.9 and max_recall > 0.99


def test_predicts_language_for_every_text_containing_a_letter(spark, corpus_dir):
    predictions = queries.document_languages(spark, corpus_dir).collect()
    expected = [
        (doc_id, in_fold(doc_id, 5, 0), any(map(str.isalpha, text or "")))
        for doc_id, text in documents(corpus_dir)
    ]
    assert_same_rows(
        [(row.doc_id, row.held_out, row.lang_pred != "und") for row in predictions],
        expected,
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_language_accuracy_on_held_out_documents(spark, large_sample_dir):
    connection = connect_duckdb(large_sample_dir).register(
        "found", queries.document_languages(spark, large_sample_dir).toArrow()
    )
    held_out_sql = "FROM found JOIN documents USING (doc_id) WHERE held_out"
    accuracy, rejection_rate = connection.execute(
        f"SELECT avg((lang = lang_pred)::INT), avg(rejected::INT) {held_out_sql}"
    ).fetchone()
    assert accuracy > 0.99 and rejection_rate < 0.02


def test_source_mix_samples_whole_documents_at_most_twice(spark, corpus_dir):
    mix_rows = queries.source_mix(spark, corpus_dir).collect()
    word_counts = [
        (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for doc_id, text in documents(corpus_dir)
    ]
    assert_same_rows([row[:2] for row in mix_rows], word_counts)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in mix_rows)
    total_target = sum(
        row.target * row.size / row.source_size for row in mix_rows if row.size
    )
    assert total_target == pytest.approx(1.5 * sum(count for _, count in word_counts))
