"""Tests that profiling parallelism scales with the number of values, regardless of compressed size."""

import pytest
from pyspark.sql import functions as F

from tests.support.plans import stage_sizes
from wardledger.plans.quality.profile import profile_tables
from wardledger.session import session_settings

SINGLE_PARTITION_CONF = {"spark.sql.shuffle.partitions": "1"}
COALESCED_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


@pytest.mark.parametrize(
    "settings",
    [SINGLE_PARTITION_CONF, COALESCED_PARTITIONS_CONF],
    ids=["too_few", "merged"],
)
def test_high_cardinality_distinct_count_uses_multiple_tasks(spark, settings):
    ids_df = spark.range(0, 5_000_000, 1, 2)
    with session_settings(spark, settings), stage_sizes(spark) as task_counts:
        profile = profile_tables({"ids": ids_df}).collect()
    assert profile == [("ids", "id", 5_000_000, 0, 0, 5_000_000, None)]
    assert max(task_counts) >= 3


def test_highly_compressed_files_are_read_by_more_tasks_than_cores(spark, folder):
    df = spark.range(0, 8_000_000, 1, 16).select(
        F.lit(" ").alias("blank"), F.lit("né").alias("text")
    )
    df.write.parquet(folder.path_of("rows"))
    with stage_sizes(spark) as task_counts:
        profile = profile_tables(
            {"rows": spark.read.parquet(folder.path_of("rows"))}
        ).collect()
    assert sorted(profile) == [
        ("rows", "blank", 8_000_000, 0, 8_000_000, 1, 1),
        ("rows", "text", 8_000_000, 0, 0, 1, 2),
    ]
    assert max(task_counts) >= 8


def test_profiling_preserves_session_config(spark, make):
    df = make.values("double", [0.0, -0.0, float("nan"), float("nan"), None])
    original_conf = spark.conf.getAll
    assert profile_tables({"floats": df}).collect() == [
        ("floats", "value", 5, 1, 2, 2, None)
    ]
    assert spark.conf.getAll == original_conf
