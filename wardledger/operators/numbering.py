"""Distributed row numbering for groups that are too large for a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.operators.joins import join_dimension
from wardledger.storage.scratch import materialize


def add_group_row_index(
    df: DataFrame, group_col: str, order_col: str, index_col: str = "position"
) -> DataFrame:
    """Add a zero-based row index within each group. The group column must not be null.

    ``row_number`` would sort an entire group in one task. Instead, rows are range-partitioned and sorted, and each
    index is the row's position within its group and partition plus the group's row count in earlier partitions.
    """
    partitioned = df.repartitionByRange(group_col, order_col)
    with_ids = partitioned.sortWithinPartitions(group_col, order_col).withColumns(
        {"_slice": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )
    # Range boundaries are sampled, so materialize to give both downstream branches the same partitioning.
    with_ids = materialize(with_ids)
    sizes = with_ids.groupBy(group_col, "_slice").agg(
        F.count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(group_col).orderBy("_slice")
    ) - F.col("_rows")
    offsets = sizes.select(
        group_col, "_slice", (preceding_rows - F.col("_first")).alias("_offset")
    )
    with_offsets = join_dimension(with_ids, offsets, [group_col, "_slice"])
    return with_offsets.select(
        *df.columns, (F.col("_place") + F.col("_offset")).alias(index_col)
    )
