"""Tests that operators return correct results and keep partitions balanced under key skew."""

import pytest
from pyspark.sql import functions as F

from tests.support.comparing import assert_same_rows
from tests.support.plans import max_partition_fraction, get_physical_plan
from wardledger.operators.joins import join_dimension, join_splitting_hot_keys
from wardledger.operators.numbering import add_group_row_index
from wardledger.session import session_settings


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where two thirds of the rows have key 0 and some have a null key."""
    key = F.when(F.col("id") % 3 > 0, 0).when(F.col("id") % 100 > 0, F.col("id"))
    return spark.range(0, 3000, 1, 16).select(key.alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [join_dimension, join_splitting_hot_keys])
def test_salted_joins_match_unsalted_joins(make, lopsided, as_if_large, join, how):
    right_df = make.frame(
        "key int, label string",
        [(0, "a"), (0, "b"), (3, "c"), (4, "unused"), (None, "null")],
    )
    assert_same_rows(
        join(lopsided, right_df, ["key"], how), lopsided.join(right_df, "key", how)
    )


@pytest.mark.parametrize("join", [join_dimension, join_splitting_hot_keys])
def test_hot_key_is_distributed_across_partitions(spark, lopsided, as_if_large, join):
    right_df = spark.range(3000).toDF("key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert max_partition_fraction(lopsided.join(right_df, "key")) > 0.6
        assert max_partition_fraction(join(lopsided, right_df, ["key"])) < 0.2


def test_broadcasts_small_aggregate_of_large_table(spark):
    large_df = spark.range(5_000_000).withColumn("key", F.col("id") % 7)
    assert "BroadcastHashJoin" in get_physical_plan(
        join_dimension(large_df, large_df.select("key").distinct(), ["key"])
    )


def test_group_row_index_is_contiguous_across_partitions(make, as_if_large):
    rows = [(1, value) for value in range(0, 900, 3)] + [(2, 5), (2, -5), (3, 0)]
    indexed_df = add_group_row_index(
        make.frame("site int, value int", rows).repartition(5), "site", "value"
    )
    assert_same_rows(
        indexed_df,
        [(1, value, value // 3) for _, value in rows[:300]]
        + [(2, -5, 0), (2, 5, 1), (3, 0, 0)],
    )
