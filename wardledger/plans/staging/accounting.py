"""Row count reconciliation that accounts for the source rows excluded from reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.dates import ReportWindow
from wardledger.operators.care import union_care_records


def reconcile_row_counts(
    sources: Mapping[str, DataFrame], sites: DataFrame, window: ReportWindow
) -> DataFrame:
    """Count staged and excluded rows per source and site, attributing each exclusion to the first reason that applies.

    ``n_undated``, ``n_outside_window``, ``n_unsynced``, ``n_copies`` and ``n_staged`` add up to ``rows_read``.
    """
    counts = (
        union_care_records(sources, "site_id", "event_ts")
        .groupBy("source_table", "site_id")
        .agg(
            F.count("*").alias("rows_read"),
            F.count("event_ts").alias("dated"),
            F.count_if(window.holds()).alias("due"),
            F.count_distinct(F.when(window.holds(), F.col("row_id"))).alias(
                "distinct_due"
            ),
        )
    )
    is_synced = F.col("listed")
    n_in_window = F.col("due")
    return counts.join(
        sites.withColumn("listed", F.lit(True)), "site_id", "left"
    ).select(
        "source_table",
        "site_id",
        "rows_read",
        (F.col("rows_read") - F.col("dated")).alias("n_undated"),
        (F.col("dated") - n_in_window).alias("n_outside_window"),
        F.when(is_synced, 0).otherwise(n_in_window).alias("n_unsynced"),
        F.when(is_synced, n_in_window - F.col("distinct_due"))
        .otherwise(0)
        .alias("n_copies"),
        F.when(is_synced, F.col("distinct_due")).otherwise(0).alias("n_staged"),
    )
