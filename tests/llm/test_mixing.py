"""Tests for weighted source mixing."""

from collections import Counter

import pytest

from tests.llm.corpora import add_conflicting_columns, frame
from tests.support.comparing import assert_same_rows
from wardledger.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    compute_source_sizes,
    compute_source_targets,
)

WEIGHTED_SOURCES_SCHEMA = "source string, source_size bigint, weight double"


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "a10", "a2", "～", "😀", None]
    weighted_df = assign_round_robin_weights(
        frame(spark, "source string", [(name,) for name in reversed(names)]), (3, 1, 2)
    )
    assert_same_rows(weighted_df, list(zip(names, [3, 1, 2] * 3)))


@pytest.mark.parametrize(
    ("ratio", "wanted"),
    [(1.5, [20, 800, 1295, 0]), (0.01, [4.7, 4.7, 4.7, 0]), (3, [20, 800, 2000, 0])],
)
def test_redistributes_excess_until_no_target_exceeds_cap(spark, ratio, wanted):
    sources_df = frame(
        spark,
        WEIGHTED_SOURCES_SCHEMA,
        [("a", 10, 1), ("b", 400, 1), ("c", 1_000, 1), ("d", 0, 5)],
    )
    targets = (
        compute_source_targets(sources_df, ratio, most_repeats=2)
        .orderBy("source")
        .collect()
    )
    assert [row.target for row in targets] == pytest.approx(wanted)


def test_resamples_rows_deterministically_at_source_rate(spark, as_if_large):
    rows = [
        (doc_id, ("up", "down", None, "unweighed")[doc_id % 4], 10)
        for doc_id in range(8_000)
    ]
    docs = add_conflicting_columns(
        frame(
            spark,
            "doc_id bigint, source string, words bigint",
            [*rows, (None, "unweighed", None)],
        )
    )
    targets_df = compute_source_targets(
        assign_round_robin_weights(compute_source_sizes(docs, "words"), (3, 0, 25, 12)),
        1.0,
        most_repeats=4,
    )
    mixed_rows = mix_sources(docs, targets_df, "words").collect()
    assert set(mixed_rows) <= set(docs.collect())
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"up": 5_000, "down": 600, None: 2_400}, abs=80
    )
    assert {n for row, n in Counter(mixed_rows).items() if row.source == "up"} == {2, 3}
    assert_same_rows(mix_sources(docs.repartition(7), targets_df, "words"), mixed_rows)
    assert Counter(mix_sources(docs, targets_df, "words", seed=1).collect()) != Counter(
        mixed_rows
    )
