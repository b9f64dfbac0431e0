"""Query entry points that run the staging jobs on a directory of tables, using a temporary database."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.functions.dates import ReportWindow
from wardledger.operators.care import union_care_records
from wardledger.operators.sites import filter_reportable_records, get_synced_sites
from wardledger.plans.periods import PREVIOUS_QUARTER, QUARTER
from wardledger.plans.staging.accounting import reconcile_row_counts
from wardledger.plans.staging.area import StagingArea
from wardledger.schemas import CARE_TABLE_ID_COLUMNS
from wardledger.sources.sql_files import run_script, sql_scope
from wardledger.sources.tables import Tables
from wardledger.storage.scratch import materialize, scratch_database

ACTIVITY_SCRIPT_PATH = Path(__file__).with_name("patient_activity.sql")


def staging_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage two consecutive quarters in turn, then summarise each staging table's final contents per site."""
    tables = Tables(spark, data_dir)
    sources = {name: tables[name] for name in CARE_TABLE_ID_COLUMNS}
    with scratch_database(spark) as database:
        staging = StagingArea(spark, database)
        for window in (PREVIOUS_QUARTER, QUARTER):
            staging.refresh(sources, get_synced_sites(tables["site_syncs"]), window)
        staged_df = union_care_records(
            {name: staging.read(name) for name in sources}, "site_id", "event_ts"
        )
        summary = staged_df.groupBy("source_table", "site_id").agg(
            F.count("*").alias("n_rows"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
        return materialize(summary)


def staging_rebuild_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the script that drops, recreates and loads the patient activity tables for two consecutive quarters."""
    tables = Tables(spark, data_dir)
    sources = {
        name: tables[name]
        for name in ("visits", "dispensings", "outcomes", "site_syncs")
    }
    with scratch_database(spark) as database, sql_scope(spark, sources, database):
        for window in (PREVIOUS_QUARTER, QUARTER):
            run_script(
                spark,
                ACTIVITY_SCRIPT_PATH,
                {"start_date": window.start, "end_date": window.end},
            )
        return materialize(spark.table("patient_activity"))


def staging_row_accounting(
    spark: SparkSession, data_dir: str, period: ReportWindow = QUARTER
) -> DataFrame:
    """Count the care records staged for the period and those excluded as undated, out of window, unsynced or duplicate."""
    tables = Tables(spark, data_dir)
    return reconcile_row_counts(
        {name: tables[name] for name in CARE_TABLE_ID_COLUMNS},
        get_synced_sites(tables["site_syncs"]),
        period,
    )


def filter_report_window(
    spark: SparkSession, data_dir: str, period: ReportWindow = QUARTER
) -> DataFrame:
    """Return the period's dispensings at synced sites, as selected by staging before deduplication."""
    tables = Tables(spark, data_dir)
    return filter_reportable_records(
        tables["dispensings"], get_synced_sites(tables["site_syncs"]), period
    )
