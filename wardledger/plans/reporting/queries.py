"""Entry points for the reporting jobs and their individual steps, run against a directory of tables."""

from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardledger.functions.dates import ReportWindow, truncate_to_date
from wardledger.operators.cleaning import drop_rows_with_nulls
from wardledger.operators.frames import union_all
from wardledger.operators.sites import get_synced_sites
from wardledger.plans.periods import QUARTER
from wardledger.plans.reporting.export import export_reports
from wardledger.plans.reporting.reports import (
    union_reports,
    count_rows_dropped_for_nulls,
    build_site_overview,
    build_reports_for_window,
)
from wardledger.plans.reporting.requests import run_requests, validate_requests
from wardledger.plans.reporting.results import CURRENT_FOLDER, rotate, list_stored_runs
from wardledger.plans.reporting.run import run_reporting
from wardledger.plans.reporting.site_sql import SqlJob, run_sql_report_job
from wardledger.plans.staging.area import StagingArea
from wardledger.schemas import CARE_TABLE_ID_COLUMNS, PATIENT_KEY
from wardledger.sources.report_files import read_site_files
from wardledger.sources.tables import Tables
from wardledger.storage.scratch import scratch_database, create_scratch_folder

SQL_FOLDER = Path(__file__).with_name("sql")
SITE_JOB_SCHEMA = """facility string, site_id bigint, category string, n_patients bigint, n_records bigint,
    last_date date"""
VISITORS_SCHEMA = """facility string, site_id bigint, patient_id bigint, n_visits bigint, last_date date,
    site_patients bigint"""

# Monthly runs as (run date, reporting month) pairs. The last two have the same run date.
MONTHLY_RUNS = (
    (date(2024, 10, 1), ReportWindow.parse("2024-09-01", "2024-09-30")),
    (date(2024, 11, 1), ReportWindow.parse("2024-10-01", "2024-10-31")),
    (date(2025, 1, 2), ReportWindow.parse("2024-11-01", "2024-11-30")),
    (date(2025, 1, 2), ReportWindow.parse("2024-12-01", "2024-12-31")),
)


def reporting_run(
    spark: SparkSession, data_dir: str, period: ReportWindow = QUARTER
) -> DataFrame:
    """Run the end-to-end reporting job for the period and return the published bundle."""
    with scratch_database(spark) as database:
        return run_reporting(
            Tables(spark, data_dir),
            StagingArea(spark, database),
            create_scratch_folder(spark, "results"),
            period.start.isoformat(),
            period.end.isoformat(),
            run_date=period.end + timedelta(days=1),
        ).bundle


def site_report_export(
    spark: SparkSession, data_dir: str, period: ReportWindow = QUARTER
) -> DataFrame:
    """Write the period's four reports as one CSV output per report and site, and read them back."""
    output_folder = create_scratch_folder(spark, "site-files")
    export_reports(
        build_reports_for_window(Tables(spark, data_dir), period), output_folder
    )
    return read_site_files(output_folder)


def sql_file_report_run(
    spark: SparkSession, data_dir: str, period: ReportWindow = QUARTER
) -> DataFrame:
    """Run the example insert and report files in ``sql/site_job`` for every synced site and read the saved results."""
    return _run_sql_job_and_read_results(
        spark, data_dir, period, "site_job", SITE_JOB_SCHEMA
    )


def site_script_frequent_visitors(
    spark: SparkSession, data_dir: str, period: ReportWindow = QUARTER
) -> DataFrame:
    """Run the single-site ``sql/frequent_visitors`` job: patients in care with more visits than the site average."""
    return _run_sql_job_and_read_results(
        spark, data_dir, period, "frequent_visitors", VISITORS_SCHEMA
    ).drop("file_name")


def _run_sql_job_and_read_results(
    spark: SparkSession,
    data_dir: str,
    period: ReportWindow,
    job_name: str,
    schema_ddl: str,
) -> DataFrame:
    tables = Tables(spark, data_dir)
    schema = StructType.fromDDL(schema_ddl)
    job = SqlJob.in_folder(SQL_FOLDER / job_name, schema.names)
    sources = {name: tables[name] for name in (*CARE_TABLE_ID_COLUMNS, "facilities")}
    output_folder = create_scratch_folder(spark, "site-files")
    with scratch_database(spark) as database:
        run_sql_report_job(
            job,
            sources,
            get_synced_sites(tables["site_syncs"]),
            period,
            database,
            output_folder,
        )
    return read_site_files(output_folder, list(job.reports), schema)


def report_snapshot_rotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the monthly runs of daily visit counts, rotating snapshots before each, and return all retained runs."""
    visits_df = Tables(spark, data_dir)["visits"].filter(F.col("site_id").isNotNull())
    results_folder = create_scratch_folder(spark, "rotation") / "results"
    for run_date, month in MONTHLY_RUNS:
        rotate(results_folder, run_date)
        grouped_visits = visits_df.filter(month.holds()).groupBy(
            "site_id", truncate_to_date().alias("visit_date")
        )
        results_folder.save(
            CURRENT_FOLDER,
            grouped_visits.agg(F.count_distinct("visit_id").alias("n_visits")),
        )
    reader = spark.read.schema("site_id bigint, visit_date date, n_visits bigint")
    return union_all(
        reader.parquet(results_folder.path_of(name)).select(
            F.lit(name).alias("folder"), "*"
        )
        for name in list_stored_runs(results_folder)
    )


def report_window_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate the user-entered dates of every report request."""
    return validate_requests(Tables(spark, data_dir)["report_requests"]).drop("site_id")


def requested_site_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits by gender for the site and period of each valid request."""
    tables = Tables(spark, data_dir)
    sql_path = SQL_FOLDER / "visits_by_gender.sql"
    # Deduplicate before the join fans each visit out to one row per request.
    visits_df = (
        tables["visits"]
        .select("visit_id", *PATIENT_KEY, "gender", "event_ts")
        .distinct()
    )
    return run_requests(
        sql_path, tables["report_requests"], {"visits": visits_df}, tables["facilities"]
    )


def report_site_matrix(
    spark: SparkSession, data_dir: str, period: ReportWindow = QUARTER
) -> DataFrame:
    """Return one row per synced site with the period's patient count for each of the four report sources."""
    return build_site_overview(Tables(spark, data_dir), period)


def report_null_losses(
    spark: SparkSession, data_dir: str, period: ReportWindow = QUARTER
) -> DataFrame:
    """Count the report rows that the export drops because of nulls, by report, site and cause."""
    return count_rows_dropped_for_nulls(
        build_reports_for_window(Tables(spark, data_dir), period)
    )


def site_fanout_report(
    spark: SparkSession, data_dir: str, period: ReportWindow = QUARTER
) -> DataFrame:
    """Return the period's four reports for all synced sites, before null filtering and export."""
    return union_reports(build_reports_for_window(Tables(spark, data_dir), period))


def dropna_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the export's null filter to lab results: drop rows with nulls, but keep NaN values and empty strings."""
    return drop_rows_with_nulls(Tables(spark, data_dir)["lab_results"])
