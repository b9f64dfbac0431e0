"""Monitoring jobs, run on a directory of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardledger.functions.dates import ReportWindow
from wardledger.operators.sites import get_synced_sites
from wardledger.plans.monitoring.activity import (
    roll_up_visits_by_area,
    compute_hierarchy_totals,
    count_rolling_patients,
    find_activity_gaps,
)
from wardledger.plans.monitoring.estimates import (
    patient_sketches,
    estimate_distinct_patients,
    estimate_upload_lag_quantiles,
)
from wardledger.plans.monitoring.monthly_summary import (
    build_summary,
    restate_summary,
    get_summary_table,
)
from wardledger.plans.monitoring.run_logs import summarize_runs, task_audit
from wardledger.plans.periods import YEAR
from wardledger.schemas import CARE_TABLE_ID_COLUMNS
from wardledger.sources.tables import Tables
from wardledger.storage.scratch import create_scratch_folder

FIRST_PUBLICATION_DATE = date(2024, 10, 2)


def task_audit_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw run logs and save an audit of each site's insert and report tasks."""
    return create_scratch_folder(spark, "monitoring").save(
        "task_audit", task_audit(Tables(spark, data_dir)["run_log"])
    )


def run_elapsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's elapsed time in hours, minutes and seconds, and whether it finished."""
    return summarize_runs(Tables(spark, data_dir)["run_log"])


def visits_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly visits and distinct patients per site, with district, province and overall totals."""
    tables = Tables(spark, data_dir)
    return roll_up_visits_by_area(tables["visits"], tables["facilities"])


def site_rolling_patients(
    spark: SparkSession, data_dir: str, period: ReportWindow = YEAR
) -> DataFrame:
    """Count visits and rolling 90-day distinct patients for each synced site and day in the period."""
    tables = Tables(spark, data_dir)
    return count_rolling_patients(
        tables["visits"], get_synced_sites(tables["site_syncs"]), period
    )


def site_silent_spells(
    spark: SparkSession, data_dir: str, period: ReportWindow = YEAR
) -> DataFrame:
    """Find gaps of a week or more in which a synced site has no care records."""
    tables = Tables(spark, data_dir)
    return find_activity_gaps(
        [tables[name] for name in CARE_TABLE_ID_COLUMNS],
        get_synced_sites(tables["site_syncs"]),
        period,
    )


def facility_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the visits and patients under each supervising facility, at any depth."""
    tables = Tables(spark, data_dir)
    return compute_hierarchy_totals(tables["facilities"], tables["visits"])


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the monthly summary as first published, apply late-arriving visits and flag the restated rows."""
    visits = Tables(spark, data_dir)["visits"]
    table = get_summary_table(create_scratch_folder(spark, "monthly-summary"))
    build_summary(visits, table, received_before=FIRST_PUBLICATION_DATE)
    return restate_summary(visits, table, received_from=FIRST_PUBLICATION_DATE)


def approx_patients_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a HyperLogLog sketch per site and month, and merge them to estimate distinct patients at every level."""
    sketches = patient_sketches(Tables(spark, data_dir)["visits"])
    return estimate_distinct_patients(
        create_scratch_folder(spark, "monitoring").save("patient_sketches", sketches)
    )


def approx_upload_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long visit records take to reach the central store, to inform report scheduling."""
    return estimate_upload_lag_quantiles(Tables(spark, data_dir)["visits"])
