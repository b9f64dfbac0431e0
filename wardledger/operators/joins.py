"""Equi-joins that handle key skew on the left side.

No broadcast hints are used. If the right side is within the session's broadcast threshold, Spark broadcasts it and
skew is harmless. Otherwise hot keys are salted: left rows are salted by source partition ID, which is stable across
task retries and also spreads exact duplicates, and the matching right rows are replicated once per salt. Adaptive
query execution is not enough, because it does not split a skewed join when one side is an aggregate.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.session import get_shuffle_partitions
from wardledger.storage.scratch import materialize

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

HOT_KEY_ROWS_SETTING = "spark.wardledger.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Only the most frequent keys are salted. Any other key accounts for less than 1/2,000 of the rows.
MAX_HOT_KEYS = 2_000


def join_dimension(
    rows: DataFrame, dimension: DataFrame, on: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join to a dimension with a few rows per site, file or call, shuffling ``rows`` only if the dimension is large.

    Spark overestimates aggregates of large tables, so such a dimension is materialized to get accurate size statistics.
    """
    if not _fits_broadcast(dimension):
        dimension = materialize(dimension)
    return join_splitting_hot_keys(rows, dimension, on, how)


def join_splitting_hot_keys(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join two large tables, salting only the hot keys in ``rows``.

    Detecting hot keys takes an extra scan of the join keys; materialize ``rows`` first if it is expensive to compute.
    """
    if _fits_broadcast(other) or _fits_broadcast(rows):
        return rows.join(other, list(on), how)
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in rows.select(*on).schema)
    )
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    hot_key_counts = (
        rows.groupBy(key_hash.alias("key")).count().filter(F.col("count") > threshold)
    )
    hot_keys = [
        row["key"]
        for row in hot_key_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    ]
    if not hot_keys:
        return rows.join(other, list(on), how)
    return _salted_join(rows, other, on, how, is_hot=key_hash.isin(hot_keys))


def cross_join_dimensions(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join two dimensions, such as sites and pulls, so that combinations without data still get a row.

    Both sides are materialized first, so Spark has accurate sizes and broadcasts one only if it is small.
    """
    return materialize(left).join(materialize(right))


def _fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's own size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _salted_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: JoinType, is_hot: Column
) -> DataFrame:
    n_salts = F.when(is_hot, get_shuffle_partitions(rows.sparkSession)).otherwise(1)
    salted = rows.withColumn("_salt", F.spark_partition_id() % n_salts)
    replicated = other.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")
