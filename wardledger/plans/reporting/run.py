"""The end-to-end reporting job, for either the standard reports or custom SQL files.

Dates are validated before anything is modified. Published reports are replaced last, so consumers see the previous
run's output until the current run succeeds. Every step is logged to the audit trail; see :func:`run_audit`.
"""

from collections import defaultdict
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from wardledger.functions.dates import ReportWindow
from wardledger.operators.sites import get_synced_sites
from wardledger.plans.reporting.export import export_reports
from wardledger.plans.reporting.reports import build_standard_reports
from wardledger.plans.reporting.results import (
    RUN_AUDIT,
    CURRENT_FOLDER,
    TASK_AUDIT,
    PublishResult,
    publish,
    rotate,
)
from wardledger.plans.reporting.site_sql import SqlJob, run_sql_report_job
from wardledger.plans.staging.area import StagingArea
from wardledger.schemas import CARE_TABLE_ID_COLUMNS
from wardledger.sources.report_files import read_site_files
from wardledger.storage.audit import AuditLogger, read_audit_trail
from wardledger.storage.folders import Folder


def run_reporting(
    tables: Mapping[str, DataFrame],
    staging: StagingArea,
    results_folder: Folder,
    start_date: str,
    end_date: str,
    run_date: date,
) -> PublishResult:
    """Rotate old results, refresh staging, export the four reports per site, and merge, publish and bundle them."""
    window = ReportWindow.parse(start_date, end_date)
    audit = _begin_run(results_folder, window, run_date)
    with audit.step("stage"):
        staging.refresh(
            {name: tables[name] for name in CARE_TABLE_ID_COLUMNS},
            get_synced_sites(tables["site_syncs"]),
            window,
        )
    with audit.step("export"):
        staged_tables = {name: staging.read(name) for name in CARE_TABLE_ID_COLUMNS}
        export_reports(
            build_standard_reports(
                staged_tables, tables["facilities"], has_copies=False
            ),
            results_folder / CURRENT_FOLDER,
        )
    with audit.step("publish"):
        return publish(
            [read_site_files(results_folder / CURRENT_FOLDER)], results_folder
        )


def run_sql_reporting(
    job: SqlJob,
    tables: Mapping[str, DataFrame],
    database: str,
    results_folder: Folder,
    start_date: str,
    end_date: str,
    run_date: date,
) -> PublishResult:
    """Like :func:`run_reporting`, but the job's scripts load tables in ``database`` and its queries are the reports.

    Partial results are published even if some reports or sites fail; the result's ``tasks`` records the failures.
    """
    window = ReportWindow.parse(start_date, end_date)
    audit = _begin_run(results_folder, window, run_date)
    with audit.step("export"):
        status_df = run_sql_report_job(
            job,
            tables,
            get_synced_sites(tables["site_syncs"]),
            window,
            database,
            results_folder / CURRENT_FOLDER,
        )
        task_audit_df = (results_folder / TASK_AUDIT).save(
            f"attempt-{audit.attempt}", status_df
        )
    with audit.step("publish"):
        reports_by_schema = defaultdict(list)
        for name, report in job.reports.items():
            reports_by_schema[
                ", ".join(f"`{column}` string" for column in report.columns)
            ].append(name)
        site_file_dfs = [
            read_site_files(results_folder / CURRENT_FOLDER, report_names, schema_ddl)
            for schema_ddl, report_names in reports_by_schema.items()
        ]
        return publish(site_file_dfs, results_folder, list(job.reports))._replace(
            tasks=task_audit_df
        )


def run_audit(results_folder: Folder) -> DataFrame:
    """Return the audit trail of all runs, with the status and duration of each step."""
    return read_audit_trail(
        results_folder / RUN_AUDIT, "run_date date, start_date date, end_date date"
    )


def _begin_run(
    results_folder: Folder, window: ReportWindow, run_date: date
) -> AuditLogger:
    audit = AuditLogger(
        results_folder / RUN_AUDIT,
        run_date=str(run_date),
        start_date=str(window.start),
        end_date=str(window.end),
    )
    with audit.step("rotate"):
        rotate(results_folder, run_date)
    return audit
