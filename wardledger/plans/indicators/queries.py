"""Entry points that run the treatment indicator queries on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.functions.dates import ReportWindow
from wardledger.operators.sites import get_synced_sites
from wardledger.plans.indicators.enrolment import (
    count_new_on_treatment,
    compute_retention,
)
from wardledger.plans.indicators.line_list import line_list
from wardledger.plans.indicators.treatment import (
    count_current_on_treatment,
    build_treatment_episodes,
    classify_treatment_movements,
)
from wardledger.plans.indicators.viral_load import (
    track_high_viral_load_follow_up,
    compute_viral_suppression,
)
from wardledger.plans.periods import FULL_HISTORY, QUARTER, YEAR
from wardledger.sources.tables import Tables
from wardledger.storage.scratch import create_scratch_folder


def indicator_new_on_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients newly started on treatment per synced site and quarter, by gender and age band."""
    tables = Tables(spark, data_dir)
    return count_new_on_treatment(
        tables["patients"], get_synced_sites(tables["site_syncs"])
    )


def indicator_current_on_treatment(
    spark: SparkSession, data_dir: str, period: ReportWindow = YEAR
) -> DataFrame:
    """Count the patients on treatment at each synced site at every month end of the period."""
    tables = Tables(spark, data_dir)
    return count_current_on_treatment(
        tables["dispensings"],
        tables["outcomes"],
        get_synced_sites(tables["site_syncs"]),
        period,
    )


def indicator_treatment_movements(
    spark: SparkSession, data_dir: str, period: ReportWindow = QUARTER
) -> DataFrame:
    """List the patients who started, returned to or left treatment during the period."""
    tables = Tables(spark, data_dir)
    year_to_date = ReportWindow(period.start.replace(month=1, day=1), period.end)
    return classify_treatment_movements(
        tables["dispensings"], tables["outcomes"], period, reasons_from=year_to_date
    )


def indicator_viral_suppression(
    spark: SparkSession, data_dir: str, period: ReportWindow = YEAR
) -> DataFrame:
    """Compute each site's viral suppression rate among patients tested during the period."""
    return compute_viral_suppression(Tables(spark, data_dir)["lab_results"], period)


def treatment_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's continuous treatment episodes and the gaps between them."""
    return build_treatment_episodes(Tables(spark, data_dir)["dispensings"])


def cohort_retention(
    spark: SparkSession, data_dir: str, period: ReportWindow = FULL_HISTORY
) -> DataFrame:
    """Compute 90-, 180- and 365-day retention for each monthly cohort of new patients."""
    tables = Tables(spark, data_dir)
    return compute_retention(
        tables["patients"], tables["dispensings"], period, offsets=(90, 180, 365)
    )


def patient_line_list(
    spark: SparkSession, data_dir: str, period: ReportWindow = QUARTER
) -> DataFrame:
    """Save each registered patient's latest visit, regimen, viral load and status as of the end of the period."""
    return create_scratch_folder(spark, "indicators").save(
        "line_list", line_list(Tables(spark, data_dir), period.end)
    )


def high_viral_load_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retest and regimen switch status of each patient with a high viral load."""
    tables = Tables(spark, data_dir)
    return track_high_viral_load_follow_up(tables["lab_results"], tables["dispensings"])
