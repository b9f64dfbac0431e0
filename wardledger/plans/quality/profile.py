"""Column profiling for arbitrary tables.

All metrics are derived from value counts. The aggregation is partitioned by value, so no single column causes skew.
Columns of the same type are processed together, so values keep their compact native type and are scanned only once.

A task holds all of its distinct values in memory. Spark sizes partitions by compressed bytes, which greatly
underestimates the in-memory size of IDs, so the partition count is derived from the number of values instead.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardledger.functions.ids import is_float
from wardledger.operators.frames import create_literal_df, union_all
from wardledger.session import (
    session_settings,
    get_shuffle_partitions,
    run_concurrently,
)
from wardledger.storage.scratch import materialize

COUNT_COLUMNS = ["n_rows", "n_null", "n_blank", "n_distinct"]

# Roughly 200 MB of memory when the values are short and all distinct.
VALUES_PER_TASK = 2_000_000

# Approximate shuffle size per value for sequential IDs, the best case for compression.
MIN_SHUFFLE_BYTES_PER_VALUE = 4


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, blank and exact distinct counts and the maximum string length per table and column.

    Blanks are empty or space-only strings, or NaN. The profile is materialized eagerly, and the session's
    partition size settings are overridden while it is computed.
    """
    columns, unpivoted_by_type = [], defaultdict(list)
    for table_name, table in tables.items():
        structs_by_type = defaultdict(list)
        for index, field in enumerate(table.schema):
            structs_by_type[field.dataType].append(
                F.struct(
                    F.lit(len(columns)).alias("column"), table[index].alias("value")
                )
            )
            columns.append((len(columns), table_name, field.name))
        for data_type, structs in structs_by_type.items():
            unpivoted_by_type[data_type].append(
                table.select(F.inline(F.array(*structs)))
            )

    metrics = (
        union_all(
            _compute_value_metrics(union_all(dfs)) for dfs in unpivoted_by_type.values()
        )
        .groupBy("column")
        .agg(
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
            F.max("length").alias("max_length"),
        )
    )
    spark = metrics.sparkSession
    column_lookup = create_literal_df(
        spark, columns, "column int, table_name string, column_name string"
    )
    with session_settings(spark, _build_partition_size_config(spark, tables.values())):
        return materialize(
            column_lookup.join(metrics, "column", "left")
            .drop("column")
            .fillna(0, COUNT_COLUMNS)
        )


def _build_partition_size_config(
    spark: SparkSession, tables: Collection[DataFrame]
) -> dict[str, str]:
    """Build Spark settings that limit file scan and shuffle partitions to about ``VALUES_PER_TASK`` values.

    A Parquet row group, or a partition of a non-file source, is still read by a single task.
    """
    max_scan_values, shuffle_values_by_type = 0, Counter()
    for table, n_rows in zip(
        tables, run_concurrently(spark, DataFrame.count, tables), strict=True
    ):
        for data_type, n_columns in Counter(
            field.dataType for field in table.schema
        ).items():
            max_scan_values = max(max_scan_values, n_rows * n_columns)
            shuffle_values_by_type[data_type] += n_rows * n_columns
    scan_partitions, shuffle_partitions = (
        math.ceil(n_values / VALUES_PER_TASK)
        for n_values in (max_scan_values, max(shuffle_values_by_type.values()))
    )
    current_scan_partitions = int(
        spark.conf.get(
            "spark.sql.files.minPartitionNum",
            str(spark.sparkContext.defaultParallelism),
        )
    )
    return {
        "spark.sql.files.minPartitionNum": str(
            max(scan_partitions, current_scan_partitions)
        ),
        "spark.sql.shuffle.partitions": str(
            max(shuffle_partitions, get_shuffle_partitions(spark))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            VALUES_PER_TASK * MIN_SHUFFLE_BYTES_PER_VALUE
        ),
    }


def _compute_value_metrics(unpivoted: DataFrame) -> DataFrame:
    """Compute each distinct value's contribution to its column's metrics."""
    value = F.col("value")
    row_count = F.col("count")
    data_type = unpivoted.schema["value"].dataType
    if isinstance(data_type, StringType):
        is_blank = F.trim(value) == ""
        length = F.length(value)
    else:
        is_blank = F.isnan(value) if is_float(data_type) else F.lit(False)
        length = F.lit(None).cast("int")
    value_counts = unpivoted.groupBy("column", "value").count()
    return value_counts.select(
        "column",
        row_count.alias("n_rows"),
        F.when(value.isNull(), row_count).alias("n_null"),
        F.when(is_blank, row_count).alias("n_blank"),
        value.isNotNull().cast("int").alias("n_distinct"),
        length.alias("length"),
    )
