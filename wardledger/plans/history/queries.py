"""Entry points that run the pull history jobs on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.operators.frames import union_all
from wardledger.plans.history.changes import (
    build_change_feed,
    get_latest_patient_records,
    build_version_history,
)
from wardledger.plans.history.purge import purge
from wardledger.plans.history.upkeep import compact, audit_pull_integrity
from wardledger.schemas import (
    CARE_TABLE_ID_COLUMNS,
    PATIENT_DETAIL_COLUMNS,
    PATIENT_KEY,
)
from wardledger.sources.pull_targets import PULL_NUMBER_COLUMN, ParquetTarget
from wardledger.sources.stores import FolderStore
from wardledger.sources.tables import Tables
from wardledger.storage.scratch import create_scratch_folder


def latest_known_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest record in the append-only target, including patients absent from the last pull."""
    detail_cols = ["gender", "birthdate", "phone", "village", "treatment_start"]
    return get_latest_patient_records(
        Tables(spark, data_dir)["patient_pulls"], detail_cols
    )


def pull_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients inserted, updated or deleted between consecutive pulls."""
    return build_change_feed(
        Tables(spark, data_dir)["patient_pulls"], sorted(PATIENT_DETAIL_COLUMNS)
    )


def patient_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save an SCD Type 2 history from the pulls, with one row per version of a patient's details."""
    versions = build_version_history(
        Tables(spark, data_dir)["patient_pulls"],
        ["gender", "birthdate", "phone", "village"],
    )
    return create_scratch_folder(spark, "history").save("patient_versions", versions)


def pull_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect partially written or duplicated pulls for each site."""
    return audit_pull_integrity(Tables(spark, data_dir)["patient_pulls"])


def pull_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a scratch copy of the target twice to demonstrate idempotency, and return each store's rows."""
    history = Tables(spark, data_dir)["patient_pulls"]
    workspace = create_scratch_folder(spark, "compaction")
    stores = {
        name: ParquetTarget(workspace / name, history.drop(PULL_NUMBER_COLUMN).schema)
        for name in ("target", "archive")
    }
    stores["target"].put_pulls(history)
    for _ in range(2):
        compact(stores["target"], stores["archive"])
    compacted = union_all(
        store.read().withColumn("store", F.lit(name)) for name, store in stores.items()
    )
    return compacted.select(
        PULL_NUMBER_COLUMN, *PATIENT_KEY, "record_id", "gender", "updated_at", "store"
    )


def withdrawn_patient_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge withdrawn patients from a scratch copy of the store and return the audit counts."""
    tables = Tables(spark, data_dir)
    workspace = create_scratch_folder(spark, "purge")
    store = FolderStore(workspace / "store")
    for table in ("patient_pulls", *CARE_TABLE_ID_COLUMNS):
        store.rewrite(table, tables[table])
    return purge(store, "patient_pulls", tables["patients"], workspace / "audit")
