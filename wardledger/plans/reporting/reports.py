"""The four standard reports. Each is a single aggregation across all sites, regardless of the number of sites."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.dates import ReportWindow, truncate_to_date
from wardledger.functions.report_text import REPORT_COLUMNS
from wardledger.operators.cleaning import cast_ids_to_bigint, drop_missing_patient_ids
from wardledger.operators.frames import union_all
from wardledger.operators.sets import membership
from wardledger.operators.sites import (
    filter_reportable_records,
    get_synced_sites,
    with_facility_name,
)
from wardledger.schemas import CARE_TABLE_ID_COLUMNS, PATIENT_KEY


class ReportSource(NamedTuple):
    """A report's source table, the category column it groups by, and its column name in the site overview."""

    table: str
    category: str
    overview: str


REPORTS = {
    "REPORT_1": ReportSource("visits", "visit_type", "n_visited"),
    "REPORT_2": ReportSource("dispensings", "regimen", "n_supplied"),
    "REPORT_3": ReportSource("lab_results", "test_name", "n_tested"),
    "REPORT_4": ReportSource("outcomes", "outcome", "n_exited"),
}


def get_records_in_window(
    tables: Mapping[str, DataFrame], window: ReportWindow
) -> dict[str, DataFrame]:
    """Return the synced sites' care records in the window directly from the sources, for jobs that skip staging."""
    sites_df = get_synced_sites(tables["site_syncs"])
    return {
        name: filter_reportable_records(tables[name], sites_df, window)
        for name in CARE_TABLE_ID_COLUMNS
    }


def build_standard_reports(
    records: Mapping[str, DataFrame], facilities_df: DataFrame, has_copies: bool = True
) -> dict[str, DataFrame]:
    """Return the record count and latest date per patient and category, keyed by report name. Keeps rows with nulls.

    Staged records are already deduplicated, so pass ``has_copies=False`` for them to avoid a shuffle.
    """

    def build_report(source: ReportSource) -> DataFrame:
        grouped = cast_ids_to_bigint(records[source.table]).groupBy(
            *PATIENT_KEY, F.col(source.category).alias("category")
        )
        n_records = (
            F.count_distinct(CARE_TABLE_ID_COLUMNS[source.table])
            if has_copies
            else F.count("*")
        )
        counts_df = grouped.agg(
            n_records.alias("n_records"), F.max(truncate_to_date()).alias("last_date")
        )
        return with_facility_name(counts_df, facilities_df).select(*REPORT_COLUMNS)

    return {name: build_report(source) for name, source in REPORTS.items()}


def build_reports_for_window(
    tables: Mapping[str, DataFrame], window: ReportWindow
) -> dict[str, DataFrame]:
    """Run :func:`build_standard_reports` on the output of :func:`get_records_in_window`."""
    return build_standard_reports(
        get_records_in_window(tables, window), tables["facilities"]
    )


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union all reports into one DataFrame, with the report name in a leading ``report`` column."""
    return union_all(
        report_df.select(F.lit(name).alias("report"), "*")
        for name, report_df in reports.items()
    )


def count_rows_dropped_for_nulls(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows the export will drop per report and site, attributing each row to its first null column."""
    metric_by_column = {
        "facility": "n_null_facility",
        "patient_id": "n_null_patient",
        "category": "n_null_category",
    }
    metric_col = F.coalesce(
        *(
            F.when(F.col(column).isNull(), metric)
            for column, metric in metric_by_column.items()
        ),
        F.lit("n_kept"),
    )
    return (
        union_reports(reports)
        .withColumn("fate", metric_col)
        .groupBy("report", "site_id")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(F.col("fate") == metric).alias(metric)
                for metric in (*metric_by_column.values(), "n_kept")
            ),
            F.sum(
                F.when(F.col("fate") == "n_kept", 0).otherwise(F.col("n_records"))
            ).alias("n_records_lost"),
        )
    )


def build_site_overview(
    tables: Mapping[str, DataFrame], window: ReportWindow
) -> DataFrame:
    """Return one row per synced site with distinct patient counts for each report source and across all sources."""
    records_by_metric = {
        source.overview: drop_missing_patient_ids(
            cast_ids_to_bigint(tables[source.table].filter(window.holds()))
        )
        for source in REPORTS.values()
    }
    counts_df = (
        membership(PATIENT_KEY, **records_by_metric)
        .groupBy("site_id")
        .agg(
            *(F.count_if(metric).alias(metric) for metric in records_by_metric),
            F.count("*").alias("n_any"),
        )
    )
    sites_df = with_facility_name(
        get_synced_sites(tables["site_syncs"]), tables["facilities"]
    )
    return sites_df.join(counts_df, "site_id", "left").fillna(
        0, [*records_by_metric, "n_any"]
    )
