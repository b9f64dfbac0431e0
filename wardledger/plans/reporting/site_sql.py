"""Run custom single-site SQL files: staging scripts first, then reports that are saved per site.

A script failure aborts the job. A report failure, at some or all sites, is audited and the rest of the job continues.
"""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.errors import SchemaError, UsageError, format_error_message
from wardledger.functions.dates import ReportWindow
from wardledger.functions.report_text import site_file_name
from wardledger.operators.cleaning import (
    drop_rows_with_nulls,
    rename_columns_by_position,
)
from wardledger.operators.frames import union_all
from wardledger.plans.reporting.all_sites import SPARK_ERRORS, MultiSiteRunner
from wardledger.plans.reporting.site_scope import SITE
from wardledger.sources.report_files import unpublish_site_files, write_site_files
from wardledger.sources.sql_files import read_statements, sql_scope
from wardledger.storage.folders import Folder
from wardledger.storage.scratch import materialize

log = logging.getLogger(__name__)

SAVED = "saved"
NO_DATA = "no_data"
FAILED = "failed"


class SqlReport(NamedTuple):
    """A SQL file containing setup statements and a final query, plus that query's output column names."""

    path: Path
    columns: Sequence[str]


@dataclass(frozen=True)
class SqlJob:
    """Ordered scripts that create and load staging tables, plus the reports keyed by name."""

    scripts: Sequence[Path]
    reports: Mapping[str, SqlReport]

    @classmethod
    def in_folder(
        cls,
        folder: str | Path,
        columns: Sequence[str] | Mapping[str, Sequence[str]],
        scripts: Sequence[str] | None = None,
    ) -> Self:
        """Build a job from a folder, loading ``report*<n>.sql`` as REPORT_<n> with shared or per-report ``columns``.

        ``scripts`` lists the files to run before the reports. It defaults to all other SQL files, sorted by name.
        """
        sql_files = sorted(Path(folder).glob("*.sql"))
        reports = {}
        report_files = [
            path for path in sql_files if path.stem.lower().startswith("report")
        ]
        for path in (path for path in report_files if path.name not in (scripts or ())):
            if not (number_match := re.fullmatch(r"\D*(\d+)", path.stem)):
                raise UsageError(
                    f"{path} must end in its only number, like report_1.sql, or be listed as a script"
                )
            name = f"REPORT_{int(number_match[1])}"
            if name in reports:
                raise UsageError(
                    f"{reports[name].path} and {path.name} would both be {name}"
                )
            if isinstance(columns, Mapping) and name not in columns:
                raise UsageError(f"no column names are given for {name}")
            reports[name] = SqlReport(
                path, columns[name] if isinstance(columns, Mapping) else columns
            )
        if not any(read_statements(report.path) for report in reports.values()):
            raise UsageError(
                f"{folder} holds no report file with a query, such as report_1.sql"
            )
        if scripts is None:
            scripts = [path.name for path in sql_files if path not in report_files]
        return cls([Path(folder, name) for name in scripts], reports)


def run_sql_report_job(
    job: SqlJob,
    sources: Mapping[str, DataFrame],
    sites_df: DataFrame,
    window: ReportWindow,
    database: str,
    output_folder: Folder,
) -> DataFrame:
    """Run the scripts, then save each report as one CSV output per site, dropping rows that contain nulls.

    The SQL can reference ``sources`` by name, and tables it creates or loads are stored in ``database``. All files
    are read before the first statement runs. Returns a ``status`` and ``error`` per ``report`` and ``site_id``. The
    status is 'failed', 'no_data' (the file is empty or its query returns no rows for the site), or 'saved'.
    """
    script_statements = [
        statement for script in job.scripts for statement in read_statements(script)
    ]
    report_statements = {
        name: read_statements(report.path) for name, report in job.reports.items()
    }
    runner = MultiSiteRunner(materialize(sites_df.select("site_id")), window)
    status_dfs = []
    with sql_scope(output_folder.spark, sources, database):
        for statement in script_statements:
            runner.execute(statement)
        output_folder.create()
        unpublish_site_files(output_folder, list(job.reports))
        for name, report in job.reports.items():
            report_runner = MultiSiteRunner(runner.sites, window, runner.views)
            status_df = _save_report(
                report_runner,
                name,
                report_statements[name],
                report.columns,
                output_folder,
            )
            status_dfs.append(
                status_df.select(
                    F.lit(name).alias("report"), "site_id", "status", "error"
                )
            )
    return union_all(status_dfs)


def _save_report(
    runner: MultiSiteRunner,
    report_name: str,
    statements: Sequence[str],
    columns: Sequence[str],
    output_folder: Folder,
) -> DataFrame:
    def mark_all_sites(status: str, error: str | None = None) -> DataFrame:
        return runner.sites.withColumns(
            {"status": F.lit(status), "error": F.lit(error).cast("string")}
        )

    if not statements:
        return mark_all_sites(NO_DATA)
    *setup_statements, query = statements
    try:
        for statement in setup_statements:
            runner.execute(statement)
        rename_columns_by_position(runner.no_rows(query), columns, after=[SITE])
    except (*SPARK_ERRORS, SchemaError, UsageError) as error:
        log.error(
            "%s fails at every site: %s", report_name, format_error_message(error)
        )
        return mark_all_sites(FAILED, format_error_message(error))

    result_df, failures_df = runner.query_isolating_failures(query)
    file_name_col = site_file_name(F.lit(report_name), F.col(SITE)).alias("file_name")
    string_cols = (F.col(column).cast("string") for column in result_df.columns[1:])
    cleaned_df = (
        drop_rows_with_nulls(result_df)
        .select(file_name_col, *string_cols)
        .toDF("file_name", *columns)
    )
    write_site_files(
        cleaned_df,
        output_folder,
        [report_name],
        even_if_empty=result_df.select(file_name_col),
    )
    saved_sites_df = result_df.select(
        F.col(SITE).alias("site_id"), F.lit(SAVED).alias("saved")
    ).distinct()
    status_col = F.when(F.col("error").isNotNull(), FAILED).otherwise(
        F.coalesce("saved", F.lit(NO_DATA))
    )
    joined_df = runner.sites.join(saved_sites_df, "site_id", "left").join(
        failures_df, "site_id", "left"
    )
    return joined_df.withColumn("status", status_col)
