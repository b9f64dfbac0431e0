"""Track treatment visits with no matching dispensing event.

Events are bucketed into six-hour slots. A visit is served if and only if the last dispensing in its slot is at or
after the visit, or the first dispensing in the next slot is within six hours of it. One row per patient and slot is
therefore enough, which avoids joining each visit to all of the patient's dispensings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardledger.functions.dates import time_bucket
from wardledger.operators.cleaning import drop_incomplete_patient_keys
from wardledger.operators.joins import join_splitting_hot_keys
from wardledger.schemas import PATIENT_KEY
from wardledger.sources.buckets import collect_bucket_ids
from wardledger.sources.keyed_table import KeyedTable
from wardledger.sources.row_log import AppendOnlyLog
from wardledger.storage.folders import Folder
from wardledger.storage.scratch import materialize
from wardledger.streaming.batches import Trigger, for_each_batch

TREATMENT_VISIT_TYPES = ("enrolment", "refill")
SERVED_WITHIN_SECONDS = 6 * 3600
SLOTS_PER_WEEK = 28

DISPENSING_COLUMNS = [*PATIENT_KEY, "event_ts"]
VISIT_COLUMNS = ["visit_id", *DISPENSING_COLUMNS, "visit_type"]
SLOTS_SCHEMA = """site_id bigint, patient_id bigint, slot bigint, first_handout timestamp_ntz,
    last_handout timestamp_ntz"""


def open_unserved_visits_table(folder: Folder) -> KeyedTable:
    """Open the table of treatment visits that have no matching dispensing yet."""
    schema = "visit_id bigint, site_id bigint, patient_id bigint, event_ts timestamp_ntz, visit_type string"
    return KeyedTable(
        folder, schema, ["visit_id"], bucket_by=_week_index(_slot_index())
    )


def start_unserved_visits(
    visits: DataFrame,
    dispensings: DataFrame,
    table: KeyedTable,
    checkpoint: Folder,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Upsert treatment visits with no dispensing in the following six hours, and delete them if a match arrives later.

    A stream-stream outer join would need a watermark, which drops late rows and never emits the final visits.
    Dispensing times are instead stored in a table alongside the checkpoint, so either side may arrive first.
    Dispensings and unserved visits are bucketed by week, and each batch reads only the weeks relevant to its rows.
    """
    dispensing_log = AppendOnlyLog(
        checkpoint / "handouts", SLOTS_SCHEMA, _week_index(F.col("slot"))
    )
    treatment_visits_df = visits.filter(
        F.col("visit_type").isin(*TREATMENT_VISIT_TYPES)
    ).select(VISIT_COLUMNS)
    events_df = treatment_visits_df.unionByName(
        dispensings.select(DISPENSING_COLUMNS), allowMissingColumns=True
    )
    is_visit = F.col("visit_id").isNotNull()
    is_served = F.col("served")

    def update_unserved_visits(batch_df: DataFrame, batch_id: int) -> None:
        dispensing_log.append(
            batch_id, aggregate_dispensing_slots(batch_df.filter(~is_visit))
        )
        slots_df = dispensing_log.read_newest(batch_id)
        candidates_df = batch_df.filter(is_visit).withColumn("listed", F.lit(False))
        if batch_id > 0:
            # New visits can match any dispensing so far; existing unserved visits can only match new dispensings.
            dispensing_weeks = collect_bucket_ids(
                slots_df, _week_index(F.col("slot")), _week_index(F.col("slot") - 1)
            )
            visit_weeks = collect_bucket_ids(
                candidates_df,
                _week_index(_slot_index()),
                _week_index(_slot_index() + 1),
            )
            slots_df = slots_df.unionByName(
                _filter_candidate_slots(
                    dispensing_log.read(batch_id, visit_weeks), candidates_df
                )
            )
            unserved_df = materialize(table.read(batch_id, dispensing_weeks))
            candidates_df = candidates_df.unionByName(
                unserved_df.withColumn("listed", F.lit(True))
            )
        # Insert new visits that are unserved and delete existing ones that are now served.
        changes_df = (
            mark_served(candidates_df, slots_df)
            .filter(is_served == F.col("listed"))
            .distinct()
        )
        table.upsert(batch_id, changes_df, delete_where=is_served)

    return for_each_batch(
        drop_incomplete_patient_keys(events_df).filter(F.col("event_ts").isNotNull()),
        update_unserved_visits,
        checkpoint,
        trigger,
    )


def aggregate_dispensing_slots(dispensings: DataFrame) -> DataFrame:
    """Return the first and last dispensing time for each patient and slot."""
    return dispensings.groupBy(*PATIENT_KEY, _slot_index().alias("slot")).agg(
        F.min("event_ts").alias("first_handout"),
        F.max("event_ts").alias("last_handout"),
    )


def mark_served(visits: DataFrame, slots_df: DataFrame) -> DataFrame:
    """Add a ``served`` flag to each visit using :func:`aggregate_dispensing_slots` output, which may repeat slots."""
    slot_bounds_df = (
        slots_df.withColumn("slots_back", F.explode(F.lit([0, 1])))
        .groupBy(*PATIENT_KEY, (F.col("slot") - F.col("slots_back")).alias("slot"))
        .agg(
            F.max(F.when(F.col("slots_back") == 0, F.col("last_handout"))).alias(
                "last_in_slot"
            ),
            F.min(F.when(F.col("slots_back") == 1, F.col("first_handout"))).alias(
                "first_in_next"
            ),
        )
    )
    deadline = F.col("event_ts") + F.make_dt_interval(secs=F.lit(SERVED_WITHIN_SECONDS))
    is_served = (F.col("last_in_slot") >= F.col("event_ts")) | (
        F.col("first_in_next") <= deadline
    )
    joined_df = join_splitting_hot_keys(
        visits.withColumn("slot", _slot_index()),
        slot_bounds_df,
        [*PATIENT_KEY, "slot"],
        "left",
    )
    return joined_df.select(
        *visits.columns, F.coalesce(is_served, F.lit(False)).alias("served")
    )


def _filter_candidate_slots(slots_df: DataFrame, visits: DataFrame) -> DataFrame:
    """Filter to dispensing slots that could match a visit: same patient, and the visit's slot or the next."""
    join_keys_df = visits.select(
        *PATIENT_KEY, F.explode(F.array(_slot_index(), _slot_index() + 1)).alias("slot")
    )
    return slots_df.join(join_keys_df.distinct(), join_keys_df.columns, "left_semi")


def _slot_index() -> Column:
    return time_bucket(F.col("event_ts"), SERVED_WITHIN_SECONDS)


def _week_index(slot: Column) -> Column:
    return F.floor(slot / SLOTS_PER_WEEK)
