"""Load jobs and their individual steps, run on a directory of tables against trial copies of the targets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardledger.operators.cleaning import (
    LATEST_RECORD_ORDER,
    clean_and_deduplicate,
    fill_null_gender,
    standardize,
    cast_patient_id_to_string,
    drop_missing_patient_ids,
)
from wardledger.operators.survivors import deduplicate_by_max, deduplicate_by_min
from wardledger.plans.history.pulls import in_latest_pull
from wardledger.plans.loading.quarantine import clean_with_quarantine
from wardledger.plans.loading.register import (
    merge_register,
    get_register_table,
    initialize_register,
)
from wardledger.plans.loading.table_list import load_tables
from wardledger.plans.loading.trial import create_trial_target
from wardledger.schemas import PATIENT_KEY
from wardledger.sources.pull_targets import PULL_NUMBER_COLUMN, ParquetTarget
from wardledger.sources.tables import Tables
from wardledger.storage.scratch import create_scratch_folder

CONFIGURED_TABLES = ("patients", "referrals", "outcomes", "visits", "lab_results")

# Arrival cutoffs for successive delta loads: two backfills of past quarters, then two loads with no cutoff.
DELTA_CUTOFFS = (date(2024, 7, 1), date(2024, 10, 1), None, None)


def multi_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every configured table, continuing past missing tables and invalid schemas, and return the audit."""
    tables = Tables(spark, data_dir)

    def open_target(table_name: str) -> ParquetTarget:
        return create_trial_target(
            spark,
            table_name,
            tables["patient_pulls"] if table_name == "patients" else None,
        )[0]

    audit = load_tables(
        CONFIGURED_TABLES,
        tables.as_stored,
        open_target,
        create_scratch_folder(spark, "load-state"),
    )
    return audit.select(
        "table_name", "status", "pull_number", "rows_read", "rows_loaded"
    )


def load_quarantine_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the register, quarantine rejected rows and return audit row counts per site."""
    return clean_with_quarantine(
        Tables(spark, data_dir)["patients"], create_scratch_folder(spark, "quarantine")
    ).audit


def patient_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a one-row-per-patient register from the latest pull, upsert the source and return the result."""
    tables = Tables(spark, data_dir)
    register = get_register_table(create_scratch_folder(spark, "register"))
    initialize_register(in_latest_pull(tables["patient_pulls"]), register)
    merge_register(tables["patients"], register)
    return register.read()


def first_visit_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's earliest visit row. Unlike ``dropDuplicates``, the result is deterministic."""
    columns = [
        "patient_id",
        "site_id",
        "visit_id",
        "gender",
        "event_ts",
        "visit_type",
        "next_appointment",
        "note",
    ]
    visits = drop_missing_patient_ids(Tables(spark, data_dir)["visits"]).select(columns)
    return standardize(
        deduplicate_by_min(visits, PATIENT_KEY, ["event_ts", "visit_id"])
    )


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the register as a load would, without writing any output."""
    return clean_and_deduplicate(
        Tables(spark, data_dir)["patients"], LATEST_RECORD_ORDER
    )


def dropna_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the first cleaning step: drop lab results whose patient ID is null or NaN."""
    return drop_missing_patient_ids(Tables(spark, data_dir)["lab_results"])


def dedup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the second cleaning step: keep the most recently updated register row per site and patient ID."""
    return deduplicate_by_max(
        Tables(spark, data_dir)["patients"], PATIENT_KEY, LATEST_RECORD_ORDER
    )


def fillna_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the third cleaning step: fill null genders in the register with 'Unknown'."""
    return fill_null_gender(Tables(spark, data_dir)["patients"])


def cast_key_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the last cleaning step: cast each lab result's float patient ID to the string a load would store."""
    return cast_patient_id_to_string(
        drop_missing_patient_ids(Tables(spark, data_dir)["lab_results"])
    ).select("lab_id", "site_id", "patient_id")
