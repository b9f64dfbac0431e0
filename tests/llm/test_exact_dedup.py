"""Tests for exact deduplication."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_texts_df
from tests.support.comparing import assert_same_rows
from tests.support.plans import max_partition_fraction, get_physical_plan
from wardledger.llm import sieve
from wardledger.llm.exact_dedup import (
    find_duplicate_groups,
    drop_exact_duplicates,
    fold_ascii_case,
    md5_fingerprint,
)

ROWS = [
    (3, "ab"),
    (1, "ab"),
    (1, "ab"),
    (None, "ab"),
    (2, "cd"),
    (2, "ef"),
    (5, None),
    (4, ""),
    (None, "xyz"),
]
DEDUPLICATED_ROWS = [(1, "ab"), (2, "cd"), (2, "ef"), (4, ""), (None, "xyz")]


@pytest.mark.parametrize("fingerprint", [md5_fingerprint, F.length])
def test_hash_collisions_do_not_affect_duplicate_groups(spark, fingerprint):
    docs = make_texts_df(spark, ROWS)
    duplicate_rows = [
        (3, 1, 4, False),
        (1, 1, 4, True),
        (1, 1, 4, False),
        (None, 1, 4, False),
        (5, 4, 2, False),
    ]
    other_rows = [
        (4, 4, 2, True),
        (2, 2, 1, True),
        (2, 2, 1, True),
        (None, None, 1, True),
    ]
    assert_same_rows(
        find_duplicate_groups(docs, fingerprint=fingerprint),
        duplicate_rows + other_rows,
    )
    assert_same_rows(
        drop_exact_duplicates(docs, fingerprint=fingerprint),
        make_texts_df(spark, DEDUPLICATED_ROWS),
    )


def test_saturated_filter_does_not_affect_result(spark, monkeypatch):
    monkeypatch.setattr(sieve, "FILTER_WORDS", 1)
    docs = make_texts_df(spark, [(doc_id, str(doc_id % 300)) for doc_id in range(500)])
    assert_same_rows(
        drop_exact_duplicates(docs, keep="largest").select("doc_id"),
        [(n,) for n in range(200, 500)],
    )


def test_case_folding_affects_only_ascii_letters(spark):
    docs = make_texts_df(spark, enumerate(["ABC", "ÉCOLE İ K", None]))
    assert_same_rows(
        docs.select(fold_ascii_case("text")), [("abc",), ("École İ k",), (None,)]
    )


def test_spreads_hot_key_across_partitions_without_python_udfs(spark, as_if_large):
    docs = spark.range(0, 4_000, 1, 8).select(
        F.col("id").alias("doc_id"), F.lit("one text").alias("text")
    )
    groups_df = find_duplicate_groups(docs)
    assert max_partition_fraction(groups_df) < 0.8
    assert not any(
        keyword
        in get_physical_plan(groups_df) + get_physical_plan(drop_exact_duplicates(docs))
        for keyword in ("Python", "Arrow")
    )
