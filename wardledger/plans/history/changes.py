"""Derive each patient's latest state, change feed and version history from successive full pulls.

Rows are first deduplicated by pull and patient, so a patient's window partition has at most one row per pull.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardledger.operators.joins import join_dimension
from wardledger.plans.history.pulls import (
    get_latest_pull_number,
    deduplicate_pulls,
    get_pull_sequence,
)
from wardledger.schemas import PATIENT_KEY
from wardledger.sources.pull_targets import PULL_NUMBER_COLUMN


def get_latest_patient_records(
    pulls: DataFrame, detail_cols: Sequence[str]
) -> DataFrame:
    """Return each patient's latest record and pull statistics, including patients absent from the latest pull."""
    patients = pulls.groupBy(*PATIENT_KEY).agg(
        F.max(F.struct(PULL_NUMBER_COLUMN, "record_id", *detail_cols)).alias("newest"),
        F.min(PULL_NUMBER_COLUMN).alias("first_pull"),
        F.max(PULL_NUMBER_COLUMN).alias("last_pull"),
        F.size(F.collect_set(PULL_NUMBER_COLUMN)).cast("bigint").alias("n_pulls"),
    )
    return patients.select(
        *PATIENT_KEY,
        *(f"newest.{column}" for column in ("record_id", *detail_cols)),
        "first_pull",
        "last_pull",
        "n_pulls",
        (F.col("last_pull") == get_latest_pull_number(pulls)).alias("in_latest_pull"),
    )


def build_change_feed(pulls: DataFrame, tracked_cols: Sequence[str]) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive pulls.

    Each row is compared with the patient's previous and next rows, which avoids joining pulls to each other. A row
    emits its own insert or update, if any, plus a delete if the patient is absent from the next pull.
    """
    patient_window = _patient_history_window()
    current_pull = F.col(PULL_NUMBER_COLUMN)
    previous_pull = F.col("previous_pull")
    next_pull = F.col("next_pull")
    changed_names = (
        F.when(~F.col(name).eqNullSafe(F.lag(name).over(patient_window)), name)
        for name in tracked_cols
    )
    diffs = _build_snapshots(pulls, tracked_cols).select(
        *PATIENT_KEY,
        PULL_NUMBER_COLUMN,
        previous_pull,
        next_pull,
        F.lag(PULL_NUMBER_COLUMN)
        .over(patient_window)
        .eqNullSafe(previous_pull)
        .alias("carried_over"),
        F.lead(PULL_NUMBER_COLUMN)
        .over(patient_window)
        .eqNullSafe(next_pull)
        .alias("carries_on"),
        F.concat_ws(",", *changed_names).alias("differing"),
    )

    def build_event(
        to_pull: Column,
        from_pull: Column,
        change_type: str,
        columns: Column | None = None,
    ) -> Column:
        changed_cols = F.lit(None).cast("string") if columns is None else columns
        fields = {
            PULL_NUMBER_COLUMN: to_pull,
            "previous_pull": from_pull,
            "change": F.lit(change_type),
            "changed_columns": changed_cols,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    upsert_event = F.when(
        ~F.col("carried_over"), build_event(current_pull, previous_pull, "insert")
    ).when(
        F.col("differing") != "",
        build_event(current_pull, previous_pull, "update", F.col("differing")),
    )
    delete_event = F.when(
        ~F.col("carries_on"), build_event(next_pull, current_pull, "delete")
    )
    events = diffs.select(*PATIENT_KEY, F.inline(F.array(upsert_event, delete_event)))
    return events.filter(F.col("previous_pull").isNotNull()).select(
        PULL_NUMBER_COLUMN, "previous_pull", *PATIENT_KEY, "change", "changed_columns"
    )


def build_version_history(pulls: DataFrame, tracked_cols: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of consecutive pulls in which a patient is present and unchanged."""
    patient_window = _patient_history_window()
    tracked_values = F.struct(*tracked_cols)
    in_previous_pull = F.lag(PULL_NUMBER_COLUMN).over(patient_window) == F.col(
        "previous_pull"
    )
    is_same_version = in_previous_pull & (
        F.lag(tracked_values).over(patient_window) == tracked_values
    )
    versioned = (
        _build_snapshots(pulls, tracked_cols)
        .withColumn("opens", F.when(is_same_version, 0).otherwise(1))
        .withColumn("version_no", F.sum("opens").over(patient_window).cast("int"))
    )
    return versioned.groupBy(*PATIENT_KEY, "version_no", *tracked_cols).agg(
        F.min(PULL_NUMBER_COLUMN).alias("from_pull"),
        F.max(PULL_NUMBER_COLUMN).alias("to_pull"),
        F.bool_or(F.col("next_pull").isNull()).alias("is_current"),
    )


def _build_snapshots(pulls: DataFrame, tracked_cols: Sequence[str]) -> DataFrame:
    snapshots = deduplicate_pulls(
        pulls.select(PULL_NUMBER_COLUMN, *PATIENT_KEY, "record_id", *tracked_cols)
    )
    return join_dimension(snapshots, get_pull_sequence(pulls), [PULL_NUMBER_COLUMN])


def _patient_history_window() -> WindowSpec:
    return Window.partitionBy(*PATIENT_KEY).orderBy(PULL_NUMBER_COLUMN)
