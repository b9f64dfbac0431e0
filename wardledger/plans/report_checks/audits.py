"""Pre-publication audits of a run's site files."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.report_text import (
    REPORT_NAMES,
    passes_header_filter,
    extract_report_name,
    site_file_name,
    extract_site_text,
)
from wardledger.operators.frames import all_of
from wardledger.operators.sets import membership
from wardledger.plans.report_checks.lines import (
    filter_data_lines,
    filter_site_file_lines,
    parse_by_position,
)
from wardledger.schemas import PATIENT_KEY
from wardledger.sources.report_files import read_report_lines
from wardledger.storage.folders import Folder


def count_header_filter_losses(lines: DataFrame) -> DataFrame:
    """Count the data rows that publishing would wrongly drop as headers, per folder, report and facility."""
    rows = parse_by_position(filter_data_lines(filter_site_file_lines(lines)))
    return (
        rows.filter(~passes_header_filter(F.col("facility")))
        .groupBy(
            "folder",
            extract_report_name(F.col("file_name")).alias("report"),
            "facility",
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("file_name").alias("n_files"),
        )
    )


def check_file_completeness(
    lines: DataFrame, folder: str, sites: DataFrame
) -> DataFrame:
    """Classify each expected or present file in a folder as 'unexpected', 'missing', 'header_only' or 'ok'."""
    lines = lines.filter(F.col("folder") == folder)
    expected_names = F.array(
        *(site_file_name(F.lit(report), F.col("site_id")) for report in REPORT_NAMES)
    )
    files = membership(
        ["file_name"],
        expected=sites.select(F.explode(expected_names).alias("file_name")),
        present=lines,
    )
    line_counts = filter_data_lines(lines).groupBy("file_name").count()
    status = (
        F.when(~F.col("expected"), "unexpected")
        .when(~F.col("present"), "missing")
        .when(F.col("count").isNull(), "header_only")
        .otherwise("ok")
    )
    return files.join(line_counts, "file_name", "left").select(
        "file_name",
        extract_report_name(F.col("file_name")).alias("report"),
        extract_site_text(F.col("file_name")).alias("site_text"),
        F.zeroifnull("count").alias("n_data_lines"),
        status.alias("status"),
    )


def check_stored_run_completeness(
    results_folder: Folder, run_name: str, sites: DataFrame
) -> DataFrame:
    """Run :func:`check_file_completeness` on a run's folder.

    A file with no lines is classified as 'empty' if it is expected and 'unexpected' otherwise.
    """
    results_folder.create(run_name)
    file_names = pa.table(
        {"file_name": pa.array((results_folder / run_name).names(), pa.string())}
    )
    listed_files = results_folder.spark.createDataFrame(file_names).withColumn(
        "listed", F.lit(True)
    )
    file_statuses = check_file_completeness(
        read_report_lines(results_folder, run_name), run_name, sites
    ).join(listed_files, "file_name", "full")
    status = F.when(
        F.col("listed") & (F.col("status") == "missing"), "empty"
    ).otherwise(F.col("status"))
    return (
        file_statuses.withColumn("status", status)
        .drop("listed")
        .fillna({"status": "unexpected", "n_data_lines": 0})
    )


def diff_runs(lines: DataFrame, before_folder: str, after_folder: str) -> DataFrame:
    """Return the data lines whose occurrence counts differ between two folders' site files, ignoring line order."""
    folder = F.col("folder")
    line_counts = (
        filter_data_lines(filter_site_file_lines(lines, before_folder, after_folder))
        .groupBy("file_name", "line_text")
        .agg(
            F.count_if(folder == before_folder).alias("n_before"),
            F.count_if(folder == after_folder).alias("n_after"),
        )
    )
    change = (
        F.when(F.col("n_before") == 0, "added")
        .when(F.col("n_after") == 0, "removed")
        .otherwise("recounted")
    )
    return line_counts.filter(F.col("n_before") != F.col("n_after")).withColumn(
        "change", change
    )


def reconcile_with_sources(
    file_rows: DataFrame, recomputed_rows: DataFrame
) -> DataFrame:
    """Find mismatches between typed site file rows and the same reports recomputed from current source records.

    A row is 'missing' if it is absent from the files, 'unfounded' if it has no source records, or 'outdated' if its
    count or last date differs. In addition to the six report columns, ``file_rows`` must have ``file_name`` and
    ``recomputed_rows`` must have ``report``.
    """
    metric_columns = ("n_records", "last_date")
    with_report = file_rows.withColumn(
        "report", extract_report_name(F.col("file_name"))
    )
    combined = with_report.withColumn("filed_records", F.col("n_records")).unionByName(
        recomputed_rows.withColumn("source_records", F.col("n_records")),
        allowMissingColumns=True,
    )
    state = (
        F.when(F.count("filed_records") == 0, "missing")
        .when(F.count("source_records") == 0, "unfounded")
        .when(
            ~all_of(F.min(metric) == F.max(metric) for metric in metric_columns),
            "outdated",
        )
    )
    comparison = combined.groupBy("report", *PATIENT_KEY, "category").agg(
        state.alias("state"),
        *(F.max(name).alias(name) for name in ("filed_records", "source_records"))
    )
    return comparison.filter(F.col("state").isNotNull())
