"""Tests for ProbMinHash signatures and near-duplicate clustering."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.corpora import generate_text, make_texts_df, words
from tests.support.comparing import assert_same_rows
from tests.support.plans import written_plans
from wardledger.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from wardledger.llm.near_links import SimilarityConfig
from wardledger.llm.prob_minhash import (
    probability_jaccard,
    build_shingle_bags,
    compute_signatures,
    similarity_upper_bounds,
)

REPEATED_PHRASE = "a b c d e f "
WEIGHTED_TEXTS = [
    REPEATED_PHRASE * 9 + generate_text(1, 20),
    REPEATED_PHRASE * 2 + generate_text(1, 20),
    REPEATED_PHRASE + generate_text(1, 12),
    generate_text(1, 30),
    "a b",
    "",
]


def make_edited_text(seed: object, n_words: int, n_edits: int, variant: int) -> str:
    text_words = words(seed, n_words)
    for index in random.Random(variant).sample(range(n_words), n_edits):
        text_words[index] = f"edit{variant}"
    return " ".join(text_words)


def test_signatures_approximate_exact_similarity_and_upper_bounds_hold():
    bags = build_shingle_bags(pa.array(WEIGHTED_TEXTS), 5)
    signatures = compute_signatures(bags, 4_096)
    upper_bounds = similarity_upper_bounds(bags)
    for a, b in combinations(range(len(WEIGHTED_TEXTS)), 2):
        expected = plain.similarity(
            plain.shingles(WEIGHTED_TEXTS[a]), plain.shingles(WEIGHTED_TEXTS[b])
        )
        assert probability_jaccard(bags[a], bags[b]) == pytest.approx(expected)
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(
            expected, abs=0.03
        )
        assert upper_bounds[a, b] >= expected - 1e-12


def test_signature_is_independent_of_other_texts_in_batch():
    batch_signatures = compute_signatures(
        build_shingle_bags(pa.array(WEIGHTED_TEXTS), 5), 64
    )
    assert batch_signatures.tolist() == [
        compute_signatures(build_shingle_bags(pa.array([text]), 5), 64)[0].tolist()
        for text in WEIGHTED_TEXTS
    ]


def test_clustering_matches_reference_with_oversized_buckets(spark, as_if_large):
    borderline = [
        make_edited_text("family", 140, 1 + variant % 5, variant)
        for variant in range(80)
    ]
    chain = [
        " ".join(words("chain", 300)[start : start + 100])
        for start in range(0, 200, 10)
    ]
    shared_prefix_pairs = [
        f"{generate_text('passage', 70)} {generate_text(i // 2, 30)} {i}"
        for i in range(60)
    ]
    singletons = [
        f"{generate_text('passage', 70)} {generate_text(f'own {i}', 30)}"
        for i in range(30)
    ]
    texts = dict(enumerate(borderline + chain + shared_prefix_pairs + singletons))
    clusters_df = cluster_near_duplicates(
        make_texts_df(spark, texts.items()), SimilarityConfig(block_bytes=16_384)
    )
    assert dict(
        clusters_df.select("doc_id", "class_id").collect()
    ) == plain.find_near_duplicate_clusters(texts)


def test_multi_pass_clustering_matches_reference_for_loosely_connected_group(spark):
    texts = {
        variant: make_edited_text("loose", 110, 2, variant) for variant in range(150)
    }
    clusters_df = cluster_near_duplicates(
        make_texts_df(spark, texts.items()), SimilarityConfig(block_bytes=16_384)
    )
    assert dict(
        clusters_df.select("doc_id", "class_id").collect()
    ) == plain.find_near_duplicate_clusters(texts)


def test_compares_to_leaders_in_single_join_and_clusters_edge_case_rows(
    spark, as_if_large
):
    # These texts differ only in whitespace, so they all hash to one bucket, which is large enough to be split.
    duplicate_rows = [(i, generate_text("group", 30) + " " * i) for i in range(100)]
    edge_case_rows = [
        duplicate_rows[0],
        (None, duplicate_rows[1][1]),
        (100, None),
        (101, ""),
        (102, "alone"),
        (102, "under the same id"),
    ]
    with written_plans() as plans:
        clusters_df = cluster_near_duplicates(
            make_texts_df(spark, duplicate_rows + edge_case_rows)
        )
    expected_cluster = [
        (0, 0, 102, True),
        *((doc_id, 0, 102, False) for doc_id in (None, *range(100))),
    ]
    assert_same_rows(
        clusters_df,
        [
            *expected_cluster,
            (100, 100, 2, True),
            (101, 100, 2, False),
            *[(102, 102, 1, True)] * 2,
        ],
    )
    assert [plan.count(") Exchange") for plan in plans if "leader_text" in plan] == [2]


def test_threshold_is_inclusive_and_one_full_row_is_kept_per_cluster(spark):
    long_words = words("long", 104)
    other_words = words("other", 104)
    expected_rows = [
        (1, " ".join(long_words[:84])),
        (3, " ".join(other_words)),
        (4, " ".join(other_words[:83])),
        (5, "Two  Words"),
        (7, None),
    ]
    duplicate_rows = [
        (2, " ".join(long_words)),
        (None, " ".join(long_words)),
        expected_rows[0],
        (6, "two\nwords"),
        (8, " "),
    ]
    assert_same_rows(
        drop_near_duplicates(make_texts_df(spark, duplicate_rows + expected_rows)),
        make_texts_df(spark, expected_rows),
    )
