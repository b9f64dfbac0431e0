"""Tests for exact top-k search."""

import numpy as np
import pytest

from tests.llm.corpora import add_conflicting_columns, frame
from tests.support.comparing import assert_same_rows
from wardledger.llm.top_k import SortedLists, top_k_search

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize("largest", [1, 64, 2**28])
@pytest.mark.parametrize("n", [1, 4, 7, 200])
def test_pruned_search_matches_brute_force(largest, n):
    rng = np.random.default_rng(n)
    vectors, queries = (
        rng.integers(-largest, largest + 1, (n_rows, 6)) for n_rows in (n, 30)
    )
    eligible = rng.random((30, n)) < 0.9
    for scores, eligible_mask, top_k_mask in zip(
        queries @ vectors.T, eligible, SortedLists(vectors).best(queries, eligible, 3)
    ):
        expected = [
            index
            for index in np.argsort(-scores, kind="stable")
            if eligible_mask[index]
        ][:3]
        assert np.flatnonzero(top_k_mask).tolist() == sorted(expected)


def test_scan_stops_early_when_no_remaining_candidate_can_qualify():
    vectors = np.random.default_rng(0).integers(0, 10, (1_000, 4))
    vectors[[5, 6]] = 1_000
    sorted_lists = SortedLists(vectors)
    assert np.flatnonzero(
        sorted_lists.best(np.ones((1, 4), int), np.ones((1, 1_000), bool), 2)
    ).tolist() == [5, 6]
    assert sorted_lists.entries_read <= vectors.size / 2


def test_sharding_and_blocking_do_not_affect_result(spark):
    rng = np.random.default_rng(1)
    rows = [(vec_id, rng.integers(-3, 4, vec_id % 5).tolist()) for vec_id in range(120)]
    candidates_df = add_conflicting_columns(
        frame(
            spark,
            SCHEMA,
            [*rows, rows[4], (500, [2**40]), (501, [1, None]), (None, [9])],
        )
    )
    result_df = top_k_search(
        frame(spark, SCHEMA, rows[:20] * 2),
        candidates_df,
        4,
        shard_rows=25,
        block_rows=6,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[:20], [*rows, rows[4]], 4))


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = frame(spark, SCHEMA, [(1, [2]), (2, [-3])])
    expected = [(1, 1, 1, 4), (1, 2, 2, -6), (2, 1, 2, 9), (2, 2, 1, -6)]
    assert_same_rows(
        top_k_search(vectors_df, vectors_df, 5, skip_own_id=False), expected
    )
    assert top_k_search(vectors_df, vectors_df.limit(0), 5).collect() == []
