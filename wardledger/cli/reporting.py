"""Commands that generate, validate and publish the per-site reports."""

from argparse import Namespace
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.cli.commands import (
    NEEDS_ATTENTION,
    OK,
    PREVIEW_ROWS,
    AddCommand,
    add_window_arguments,
    day,
)
from wardledger.cli.settings import Settings
from wardledger.functions.dates import ReportWindow
from wardledger.operators.sites import get_synced_sites
from wardledger.plans.report_checks.audits import check_stored_run_completeness
from wardledger.plans.reporting.export import export_resumably
from wardledger.plans.reporting.reports import build_reports_for_window
from wardledger.plans.reporting.results import (
    CURRENT_FOLDER,
    PublishResult,
    merge_and_publish_site_files,
)
from wardledger.plans.reporting.run import run_reporting, run_sql_reporting
from wardledger.plans.reporting.site_sql import FAILED, SqlJob
from wardledger.plans.staging.area import StagingArea
from wardledger.schemas import CARE_TABLE_ID_COLUMNS
from wardledger.storage.folders import Folder
from wardledger.storage.scratch import materialize, scratch_database

STANDARD_TABLES = (*CARE_TABLE_ID_COLUMNS, "facilities")


def register(add_command: AddCommand) -> None:
    """Register the reporting commands."""
    parser = add_command("report", report)
    add_window_arguments(parser)
    parser.add_argument(
        "--run-date",
        type=day,
        help="the day that names the snapshot of old results (default: today)",
    )

    parser = add_command("restage", restage)
    add_window_arguments(parser)
    parser.add_argument(
        "--since",
        type=day,
        required=True,
        help="reload the sites that have synced from this day on",
    )

    parser = add_command("export", export)
    add_window_arguments(parser)
    parser.add_argument(
        "output", help="the folder in which each window gets a subfolder"
    )

    add_command("check-files", check_files)
    add_command("publish", publish_files)


def report(settings: Settings, arguments: Namespace) -> int:
    """Rotate old results, stage a window, write every report per site, then merge and publish them.

    Runs the four standard reports unless reporting.sql specifies a folder of SQL files. If a SQL report
    fails for any site, the remaining results are still published and the exit code is 1.
    """
    results_folder = settings.folder("reporting.results")
    tables = _load_tables(
        settings, settings.get("reporting.sql.tables", STANDARD_TABLES)
    )
    dates = str(arguments.start), str(arguments.end), arguments.run_date or date.today()
    configured_database = settings.get("reporting.staging_database", None)
    with (
        nullcontext(configured_database)
        if configured_database
        else scratch_database(settings.spark)
    ) as database:
        if sql_folder := settings.get("reporting.sql.folder", None):
            scripts = settings.get("reporting.sql.scripts", None)
            job = SqlJob.in_folder(
                sql_folder, settings.get("reporting.sql.columns"), scripts
            )
            return _summarise_publication(
                run_sql_reporting(job, tables, database, results_folder, *dates)
            )
        staging = StagingArea(
            settings.spark, database, by_site=bool(configured_database)
        )
        return _summarise_publication(
            run_reporting(tables, staging, results_folder, *dates)
        )


def restage(settings: Settings, arguments: Namespace) -> int:
    """Overwrite the previously staged rows in reporting.staging_database for sites that have synced again."""
    source = settings.store("reporting.source")
    window = ReportWindow(arguments.start, arguments.end)
    staging = StagingArea(
        settings.spark, settings.get("reporting.staging_database"), by_site=True
    )
    sites_df = get_synced_sites(settings.site_syncs(), arguments.since)
    for name in CARE_TABLE_ID_COLUMNS:
        staging.reload_sites(name, source.read(name), sites_df, window)
    return OK


def export(settings: Settings, arguments: Namespace) -> int:
    """Write the standard reports per site without publishing them. A rerun skips completed reports."""
    window = ReportWindow(arguments.start, arguments.end)
    reports = build_reports_for_window(_load_tables(settings, STANDARD_TABLES), window)
    output = Folder(settings.spark, arguments.output) / f"{window.start}_{window.end}"
    manifest_df = export_resumably(reports, output / "site_files", output)
    manifest_df.groupBy("report", "attempt").agg(
        F.sum("n_rows").alias("n_rows")
    ).orderBy("report").show()
    return OK


def check_files(settings: Settings, arguments: Namespace) -> int:
    """List the current site files that are missing, empty or unexpected. If there are any, the exit code is 1."""
    sites_df = get_synced_sites(settings.site_syncs())
    file_status_df = check_stored_run_completeness(
        settings.folder("reporting.results"), CURRENT_FOLDER, sites_df
    )
    issues_df = materialize(file_status_df.filter(F.col("status") != "ok"))
    issues_df.groupBy("status").count().show()
    issues_df.orderBy("file_name").show(PREVIEW_ROWS, truncate=False)
    return OK if issues_df.isEmpty() else NEEDS_ATTENTION


def publish_files(settings: Settings, arguments: Namespace) -> int:
    """Merge and publish the existing site files in the results folder, including any written externally."""
    return _summarise_publication(
        merge_and_publish_site_files(settings.folder("reporting.results"))
    )


def _load_tables(settings: Settings, names: Sequence[str]) -> dict[str, DataFrame]:
    source = settings.store("reporting.source")
    return {
        "site_syncs": settings.site_syncs(),
        **{name: source.read(name) for name in names},
    }


def _summarise_publication(result: PublishResult) -> int:
    result.bundle.groupBy("report").count().orderBy("report").show()
    if (
        result.tasks is None
        or (failed_df := result.tasks.filter(F.col("status") == FAILED)).isEmpty()
    ):
        return OK
    failed_df.groupBy("report").agg(
        F.count("*").alias("failed_sites"), F.min("error").alias("error")
    ).show(truncate=False)
    return NEEDS_ATTENTION
