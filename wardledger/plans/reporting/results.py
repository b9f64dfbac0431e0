"""Layout, rotation and publishing of the reporting results folder.

final_pull/                 current run's output, one file per report and site
final_pull_prev_<date>/     snapshot of the output taken before the last run on that date
processed_files/            one merged CSV output per report
all_reports/                cleaned bundle, stored as Parquet partitioned by report
run_audit/                  status and duration of every step of every run
task_audit/                 status per report and site, for custom SQL runs
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.report_text import (
    REPORT_NAMES,
    passes_header_filter,
    extract_report_name,
)
from wardledger.sources.report_files import (
    merged_name,
    read_site_lines,
    write_merged_reports,
)
from wardledger.storage.folders import Folder

log = logging.getLogger(__name__)

CURRENT_FOLDER = "final_pull"
PUBLISHED_FOLDER = "processed_files"
BUNDLE_NAME = "all_reports"
RUN_AUDIT = "run_audit"
TASK_AUDIT = "task_audit"


class PublishResult(NamedTuple):
    """The saved bundle, the names of reports with no site files to merge, and the run's task audit, if any."""

    bundle: DataFrame
    without_files: list[str]
    tasks: DataFrame | None = None


def rotate(results_folder: Folder, run_date: date) -> None:
    """Rename the current results, if any, to the snapshot for ``run_date``. No data is copied.

    An existing snapshot for the same date is moved to ``<results_folder>_superseded``.
    """
    results_folder.recover()
    if results_folder.exists(CURRENT_FOLDER):
        results_folder.replace(
            CURRENT_FOLDER, f"{CURRENT_FOLDER}_prev_{run_date.isoformat()}"
        )
    results_folder.hand_over_replaced()


def list_stored_runs(results_folder: Folder) -> list[str]:
    """Return the folder names of the current run and all snapshots."""
    return results_folder.names(f"{CURRENT_FOLDER}*")


def publish(
    site_file_dfs: Sequence[DataFrame],
    results_folder: Folder,
    report_names: Sequence[str] = REPORT_NAMES,
) -> PublishResult:
    """Merge site file rows into one output per report, then union those into a bundle with header rows removed.

    ``site_file_dfs`` has one DataFrame per schema. Header rows are detected using the ``facility`` column, if present.
    """
    report_dfs = [
        rows.select(extract_report_name(F.col("file_name")).alias("report"), "*")
        for rows in site_file_dfs
    ]
    published_dfs = write_merged_reports(
        [rows.drop("file_name") for rows in report_dfs],
        results_folder / PUBLISHED_FOLDER,
        report_names,
    )
    missing_reports = [
        name
        for name in report_names
        if not results_folder.exists(f"{PUBLISHED_FOLDER}/{merged_name(name)}")
    ]
    if missing_reports:
        log.warning("there are no site files for %s", ", ".join(missing_reports))
    bundle_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(_drop_header_rows, published_dfs),
    )
    return PublishResult(
        results_folder.save(BUNDLE_NAME, bundle_df, partition_by=["report"]),
        missing_reports,
    )


def _drop_header_rows(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(passes_header_filter(F.col("facility")))
        if "facility" in rows.columns
        else rows
    )


def merge_and_publish_site_files(
    results_folder: Folder, report_names: Sequence[str] = REPORT_NAMES
) -> PublishResult:
    """:func:`publish` the current site files from any producer, parsing fields by position as strings."""
    results_folder.create(CURRENT_FOLDER)
    return publish(
        [read_site_lines(results_folder / CURRENT_FOLDER, report_names)],
        results_folder,
        report_names,
    )
