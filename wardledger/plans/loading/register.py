"""A current-state register with one row per patient, maintained by upserts instead of appends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.operators.cleaning import (
    LATEST_RECORD_ORDER,
    require_patient_columns,
    standardize,
    drop_missing_patient_ids,
)
from wardledger.operators.survivors import deduplicate_by_max
from wardledger.schemas import LOADED_REGISTER_SCHEMA, PATIENT_KEY
from wardledger.sources.keyed_table import KeyedTable
from wardledger.storage.folders import Folder


def get_register_table(folder: Folder) -> KeyedTable:
    """Return the register table. ``action`` records the outcome of the latest merge for each patient."""
    return KeyedTable(folder, f"{LOADED_REGISTER_SCHEMA}, action string", PATIENT_KEY)


def initialize_register(pull: DataFrame, table: KeyedTable) -> None:
    """Populate a new register from a single pull."""
    if table.next_version():
        raise FileExistsError(f"{table.folder.path} already holds a register")
    table.upsert(
        0,
        deduplicate_by_max(pull, PATIENT_KEY, ["record_id"]).withColumn(
            "action", F.lit("unchanged")
        ),
    )


def merge_register(source: DataFrame, table: KeyedTable) -> None:
    """Insert new patients, update changed ones and soft-delete those missing from the source.

    Soft-deleted patients keep their last values. A single aggregation selects each patient's latest source row
    and pairs it with the existing row. Only patients whose values or action change are written.
    """
    require_patient_columns(source)
    register = table.read()
    attributes = F.struct(*register.drop(*PATIENT_KEY, "action").columns)
    existing = register.select(
        *PATIENT_KEY, attributes.alias("old"), F.col("action").alias("last_action")
    )
    recency = F.struct(*LATEST_RECORD_ORDER).alias("recency")
    incoming = standardize(drop_missing_patient_ids(source)).select(
        *PATIENT_KEY, attributes.alias("new"), recency
    )
    paired = (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy(*PATIENT_KEY)
        .agg(
            F.max_by("new", "recency").alias("new"),
            *(F.max(column).alias(column) for column in ("old", "last_action")),
        )
    )
    action = (
        F.when(F.col("new").isNull(), "deleted")
        .when(F.col("old").isNull() | (F.col("last_action") == "deleted"), "inserted")
        .when(F.col("new") != F.col("old"), "updated")
        .otherwise("unchanged")
    )
    merged = paired.withColumns({"details": F.coalesce("new", "old"), "action": action})
    changed = merged.filter(
        (F.col("action") == "updated")
        | ~F.col("action").eqNullSafe(F.col("last_action"))
    )
    table.upsert(
        table.next_version(), changed.select(*PATIENT_KEY, "details.*", "action")
    )
