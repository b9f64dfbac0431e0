"""Small helpers for building DataFrames."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from plan literals. ``createDataFrame`` would start Python workers and hide the size."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def to_struct(values: Sequence[object]) -> Column:
        pairs = zip(values, fields, strict=True)
        return F.struct(
            *(
                F.lit(value).cast(field.dataType).alias(field.name)
                for value, field in pairs
            )
        )

    df = spark.range(0, 1, 1, 1).select(
        F.inline(F.array(*map(to_struct, rows or [[None] * len(fields)])))
    )
    return df if rows else df.limit(0)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_literal_df(spark, [], schema)
