"""Cleaning with quarantine: every source row is either kept or quarantined with a rejection reason."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.ids import has_value
from wardledger.operators.cleaning import (
    LATEST_RECORD_ORDER,
    require_patient_columns,
    standardize,
    drop_missing_patient_ids,
)
from wardledger.operators.survivors import deduplicate_by_max
from wardledger.schemas import PATIENT_KEY
from wardledger.session import run_concurrently
from wardledger.storage.folders import Folder
from wardledger.storage.scratch import materialize


class QuarantineResult(NamedTuple):
    """The saved clean and quarantine tables, with audit row counts per site."""

    clean: DataFrame
    quarantine: DataFrame
    audit: DataFrame


def clean_with_quarantine(
    source: DataFrame,
    output_folder: Folder,
    prefer: Sequence[str] = LATEST_RECORD_ORDER,
) -> QuarantineResult:
    """Write cleaned rows to ``clean`` and rejected rows, unchanged, to ``quarantine`` as 'null_id' or 'duplicate'."""
    require_patient_columns(source)
    # A materialized row ID distinguishes exact duplicates and provides a join key without skew.
    with_row_ids = materialize(
        source.withColumn("_row", F.monotonically_increasing_id())
    )
    candidates = drop_missing_patient_ids(with_row_ids).select(
        *PATIENT_KEY, *prefer, "_row"
    )
    kept_row_ids = deduplicate_by_max(candidates, PATIENT_KEY, prefer).select(
        "_row", F.lit("kept").alias("reason")
    )
    has_patient_id = has_value(
        F.col("patient_id"), source.schema["patient_id"].dataType
    )
    reason = F.coalesce(
        "reason", F.when(has_patient_id, "duplicate").otherwise("null_id")
    )
    classified = materialize(
        with_row_ids.join(kept_row_ids, "_row", "left").select(
            *source.columns, reason.alias("reason")
        )
    )

    is_kept = F.col("reason") == "kept"
    outputs = {
        "clean": standardize(classified.filter(is_kept).drop("reason")),
        "quarantine": classified.filter(~is_kept),
    }
    clean, quarantine = run_concurrently(
        output_folder.spark,
        lambda name: output_folder.save(name, outputs[name]),
        outputs,
    )
    audit = classified.groupBy("site_id").agg(
        F.count("*").alias("rows_read"),
        F.count_if(F.col("reason") == "null_id").alias("n_null_id"),
        F.count_if(F.col("reason") == "duplicate").alias("n_duplicate"),
        F.count_if(is_kept).alias("n_kept"),
        F.count_if(is_kept & F.col("gender").isNull()).alias("n_gender_filled"),
    )
    return QuarantineResult(clean, quarantine, audit)
