"""Sessionize incoming visit records into per-site upload sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardledger.functions.dates import seconds_between, time_bucket
from wardledger.sources.buckets import collect_bucket_ids
from wardledger.sources.keyed_table import KeyedTable
from wardledger.sources.row_log import AppendOnlyLog
from wardledger.storage.folders import Folder
from wardledger.streaming.batches import Trigger, for_each_batch

SESSION_GAP_SECONDS = 30 * 60
WEEK_SECONDS = 7 * 24 * 3600


def open_upload_sessions_table(folder: Folder) -> KeyedTable:
    """Open the table of upload sessions per site, including sessions still in progress."""
    schema = """site_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, n_rows bigint,
        n_visits bigint, oldest_event_ts timestamp_ntz"""
    return KeyedTable(
        folder, schema, ["site_id", "session_start"], bucket_by=F.col("site_id")
    )


def start_upload_sessions(
    visits: DataFrame, table: KeyedTable, checkpoint: Folder, trigger: Trigger = None
) -> StreamingQuery:
    """Start the query that upserts upload sessions. A session ends when a site is inactive for over 30 minutes.

    ``session_window`` would sort all of a site's rows in one task and not emit its last session. Instead, rows are
    pre-aggregated into 30-minute slots, whose rows always share a session, and only the slots are sessionized.
    """
    week_bucket = time_bucket(F.col("received_at"), WEEK_SECONDS)
    visit_log = AppendOnlyLog(
        checkpoint / "visits", "visit_id bigint, received_at timestamp_ntz", week_bucket
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Duplicates have the same received_at, so only the week buckets in this batch need to be read.
        since_batch_start = (
            F.col("received_at") >= batch_df.agg(F.min("received_at")).scalar()
        )
        slots = _aggregate_upload_slots(
            batch_df,
            visit_log.read(batch_id, collect_bucket_ids(batch_df, week_bucket)).filter(
                since_batch_start
            ),
        )
        existing = table.read(batch_id, collect_bucket_ids(batch_df, table.bucket_by))
        existing = existing.withColumn("stored_as", F.col("session_start"))
        merged = _merge_sessions(slots.unionByName(existing, allowMissingColumns=True))
        # If a session now starts earlier or was merged into another, the row under its old key must be deleted.
        affected_keys = F.array_union(F.array("session_start"), "stored_as")
        changes = merged.withColumn("start", F.col("session_start")).withColumn(
            "session_start", F.explode(affected_keys)
        )
        table.upsert(
            batch_id, changes, delete_where=F.col("session_start") != F.col("start")
        )
        visit_log.append(batch_id, batch_df)

    valid_visits = visits.filter(F.col("site_id").isNotNull()).select(
        "visit_id", "site_id", "received_at", "event_ts"
    )
    return for_each_batch(valid_visits, upsert_batch, checkpoint, trigger)


def _aggregate_upload_slots(batch_df: DataFrame, seen_visits: DataFrame) -> DataFrame:
    """Aggregate by site and 30-minute slot. Visits in ``seen_visits`` count toward ``n_rows`` but not ``n_visits``."""
    in_batch = F.col("in_batch")
    visits = (
        batch_df.withColumn("in_batch", F.lit(True))
        .unionByName(
            seen_visits.withColumn("in_batch", F.lit(False)), allowMissingColumns=True
        )
        .groupBy("visit_id")
        .agg(
            F.max("site_id").alias("site_id"),
            F.min("received_at").alias("session_start"),
            F.max("received_at").alias("session_end"),
            F.count_if(in_batch).alias("n_rows"),
            F.bool_and(in_batch).cast("int").alias("n_visits"),
            F.min("event_ts").alias("oldest_event_ts"),
        )
    )
    slot = time_bucket(F.col("session_start"), SESSION_GAP_SECONDS)
    return (
        visits.filter(F.col("n_rows") > 0)
        .groupBy("site_id", slot.alias("slot"))
        .agg(*_session_aggregates())
    )


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge existing sessions and new slots within the session gap, returning only sessions that contain a new slot."""
    site_window = Window.partitionBy("site_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        site_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens",
            seconds_between(previous_end, F.col("session_start")) > SESSION_GAP_SECONDS,
        )
        .withColumn("session", F.count_if("opens").over(site_window))
        .groupBy("site_id", "session")
        .agg(
            *_session_aggregates(),
            F.collect_set("stored_as").alias("stored_as"),
            F.count("slot").alias("new_slots")
        )
        .filter(F.col("new_slots") > 0)
    )


def _session_aggregates() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_visits").alias("n_visits"),
        F.min("oldest_event_ts").alias("oldest_event_ts"),
    ]
