"""Entry points that run the data quality checks on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.plans.history.pulls import in_latest_pull
from wardledger.plans.periods import FULL_HISTORY
from wardledger.plans.quality.consistency import (
    find_key_conflicts,
    match_float_ids,
    find_orphan_records,
    find_value_differences,
)
from wardledger.plans.quality.plausibility import (
    count_timestamp_anomalies,
    find_duplicate_dispensings,
    find_care_after_death,
)
from wardledger.plans.quality.profile import profile_tables
from wardledger.plans.quality.sampling import draw_audit_sample
from wardledger.schemas import (
    CARE_TABLE_ID_COLUMNS,
    PATIENT_DETAIL_COLUMNS,
    PATIENT_KEY,
)
from wardledger.sources.tables import Tables


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the patient register and the care tables: nulls, blanks and distinct values."""
    tables = Tables(spark, data_dir)
    return profile_tables(
        {name: tables.as_stored(name) for name in ("patients", *CARE_TABLE_ID_COLUMNS)}
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients whose duplicate records conflict, so the loaded values depend on which record is kept."""
    return find_key_conflicts(
        Tables(spark, data_dir)["patients"], PATIENT_DETAIL_COLUMNS
    )


def source_target_value_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column values that differ between the source register and the latest pull."""
    tables = Tables(spark, data_dir)
    latest_pull = in_latest_pull(tables["patient_pulls"])
    return find_value_differences(
        tables["patients"], latest_pull, [*PATIENT_KEY, *PATIENT_DETAIL_COLUMNS]
    )


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the visits, dispensings and outcomes whose patient is missing from the register."""
    tables = Tables(spark, data_dir)
    return find_orphan_records(
        {name: tables[name] for name in ("visits", "dispensings", "outcomes")},
        tables["patients"],
    )


def float_key_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the lab export's float patient IDs to strings and match them against the loaded register."""
    tables = Tables(spark, data_dir)
    return match_float_ids(tables["lab_results"], "lab_id", tables["patient_pulls"])


def site_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of ten patients per site."""
    return draw_audit_sample(Tables(spark, data_dir)["patients"], per_site=10)


def site_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's care records with timestamp anomalies that could put them in the wrong report window."""
    tables = Tables(spark, data_dir)
    return count_timestamp_anomalies(
        {name: tables[name] for name in CARE_TABLE_ID_COLUMNS}, FULL_HISTORY.start
    )


def double_entered_dispensings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dispensings that were entered more than once under different IDs and are double-counted in reports."""
    return find_duplicate_dispensings(Tables(spark, data_dir)["dispensings"])


def care_after_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patients with visits, dispensings or lab results dated after their recorded death."""
    tables = Tables(spark, data_dir)
    care_tables = {
        name: tables[name] for name in ("visits", "dispensings", "lab_results")
    }
    return find_care_after_death(care_tables, tables["outcomes"])
