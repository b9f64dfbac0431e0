"""Validation queries for the per-site report files, run against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.functions.dates import ReportWindow
from wardledger.functions.report_text import passes_header_filter
from wardledger.operators.cleaning import drop_rows_with_nulls
from wardledger.operators.sites import get_synced_sites
from wardledger.plans.report_checks.audits import (
    reconcile_with_sources,
    check_file_completeness,
    count_header_filter_losses,
    diff_runs,
)
from wardledger.plans.report_checks.lines import (
    filter_data_lines,
    filter_site_file_lines,
    parse_by_position,
    parse_with_quarantine,
)
from wardledger.plans.reporting.reports import union_reports, build_reports_for_window
from wardledger.plans.reporting.results import CURRENT_FOLDER
from wardledger.sources.tables import Tables
from wardledger.storage.scratch import create_scratch_folder

# The month covered by the stored current run, and the snapshot of the first run for that month.
REPORTED_MONTH = ReportWindow.parse("2024-09-01", "2024-09-30")
PREVIOUS_RUN = "final_pull_prev_2024-10-21"


def report_files_strict_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the current site files into typed rows by header name, quarantining malformed lines."""
    lines_df = filter_site_file_lines(
        Tables(spark, data_dir)["report_lines"], CURRENT_FOLDER
    )
    return parse_with_quarantine(lines_df, create_scratch_folder(spark, "strict-read"))


def header_filter_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data rows that the substring header filter incorrectly drops."""
    return count_header_filter_losses(Tables(spark, data_dir)["report_lines"])


def report_file_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the current run's site files as present, empty, missing or unexpected."""
    tables = Tables(spark, data_dir)
    return check_file_completeness(
        tables["report_lines"], CURRENT_FOLDER, get_synced_sites(tables["site_syncs"])
    )


def report_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines added or removed between the previous run and its rerun."""
    return diff_runs(
        Tables(spark, data_dir)["report_lines"], PREVIOUS_RUN, CURRENT_FOLDER
    )


def report_files_against_sources(
    spark: SparkSession, data_dir: str, period: ReportWindow = REPORTED_MONTH
) -> DataFrame:
    """Recompute the period's reports from the current source data and return mismatches with the report files."""
    recomputed_df = drop_rows_with_nulls(
        union_reports(build_reports_for_window(Tables(spark, data_dir), period))
    )
    return reconcile_with_sources(
        report_files_strict_read(spark, data_dir), recomputed_df
    )


def header_row_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows from all stored runs that pass the substring header filter, as strings."""
    parsed_df = parse_by_position(
        filter_site_file_lines(Tables(spark, data_dir)["report_lines"])
    )
    return parsed_df.filter(passes_header_filter(F.col("facility")))


def header_row_filter_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows from all stored runs, dropping only actual headers and blank lines so no valid facility is lost."""
    lines_df = filter_site_file_lines(Tables(spark, data_dir)["report_lines"])
    return parse_by_position(filter_data_lines(lines_df))
