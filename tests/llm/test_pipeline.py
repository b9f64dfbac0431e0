"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpora import connect_duckdb
from wardledger.sources.tables import Tables
from wardledger.storage.scratch import materialize


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    results = [Tables(spark, sample_dir).as_stored("documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], sample_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, non_toxic, exact_deduped, near_deduped, mixed, packed = (
        result.collect() for result in results
    )
    assert (
        set(mixed) < set(near_deduped) < set(exact_deduped) < set(non_toxic) < set(raw)
    )

    toxicity_labels = dict(
        connect_duckdb(sample_dir)
        .execute("SELECT doc_id, toxic FROM labels")
        .fetchall()
    )
    label_counts = Counter(toxicity_labels.values())
    retained_counts = Counter(toxicity_labels.get(row.doc_id) for row in non_toxic)
    assert (
        retained_counts[1] < 0.2 * label_counts[1]
        and retained_counts[0] > 0.99 * label_counts[0]
    )

    min_id_by_text = {
        row.text.encode().lower(): row.doc_id for row in sorted(non_toxic, reverse=True)
    }
    assert sorted(row.doc_id for row in exact_deduped) == sorted(
        min_id_by_text.values()
    )
    clusters = plain.find_near_duplicate_clusters(
        {row.doc_id: row.text for row in exact_deduped}
    )
    assert sorted(row.doc_id for row in near_deduped) == sorted(set(clusters.values()))

    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (near_deduped, mixed)
    )
    assert 1.4 < words_after / words_before < 1.6
    assert Counter(chunk.doc_id for chunk in packed if chunk.start == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert plain.padding_ratio(packed, 4096) < 0.015


def test_pipeline_handles_edge_case_rows(spark, odd_corpus_dir):
    packed = corpus_pipeline.run(spark, odd_corpus_dir).collect()
    assert max(chunk.doc_tokens for chunk in packed) > 60_000
    assert plain.padding_ratio(packed, 4096) < 0.05


def test_empty_corpus_produces_no_chunks(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
