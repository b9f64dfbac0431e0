"""Partition tables into buckets, so that a small batch reads only the buckets it needs."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardledger.operators.frames import create_empty_df
from wardledger.storage.folders import Folder

# A bucket ID is an integer, such as a key hash or a week number, modulo this count.
NUM_BUCKETS = 256


def collect_bucket_ids(df: DataFrame, *bucket_exprs: Column) -> set[int]:
    """Collect the distinct bucket IDs of the given integer expressions across all rows."""
    return {
        row[0]
        for row in df.select(F.explode(F.array(*map(_bucket_id, bucket_exprs))))
        .distinct()
        .collect()
    }


def in_buckets(number: Column, buckets: Collection[int]) -> Column:
    """Return a predicate that checks whether ``number`` maps to one of the given buckets."""
    return _bucket_id(number).isin(sorted(buckets))


def save_bucketed(folder: Folder, name: str, df: DataFrame, number: Column) -> None:
    """Write a DataFrame partitioned by bucket. Large buckets are split across several tasks."""
    folder.write(
        name,
        df.withColumn("bucket", _bucket_id(number)).hint("rebalance", "bucket"),
        ["bucket"],
    )


def get_bucket_paths(
    folder: Folder, name: str, buckets: Collection[int] | None
) -> list[str]:
    """Return the existing paths of the given buckets, or the table's root path if ``buckets`` is None."""
    if buckets is None:
        return [folder.path_of(name)]
    return [
        folder.path_of(bucket_dir)
        for bucket_dir in folder.names(f"{name}/bucket=*")
        if int(bucket_dir.split("=")[-1]) in buckets
    ]


def read_parquet_paths(
    spark: SparkSession, schema: StructType, paths: list[str]
) -> DataFrame:
    """Read Parquet directories recursively, returning an empty DataFrame if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        if paths
        else create_empty_df(spark, schema)
    )


def _bucket_id(number: Column) -> Column:
    return F.pmod(F.zeroifnull(number), F.lit(NUM_BUCKETS))
