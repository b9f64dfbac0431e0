"""Streaming visit aggregates per patient and per site and day."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardledger.functions.dates import truncate_to_date, seconds_between
from wardledger.operators.cleaning import drop_incomplete_patient_keys
from wardledger.operators.sites import filter_by_sites, with_facility_name
from wardledger.schemas import PATIENT_KEY
from wardledger.sources.keyed_table import KeyedTable
from wardledger.storage.folders import Folder
from wardledger.streaming.batches import Trigger, deduplicate_stream, for_each_batch

SITE_DAY_KEY = ["site_id", "visit_date"]
DAILY_COUNT_COLUMNS = ("n_visits", "n_patients", "n_late")
LATE_AFTER_HOURS = 168


def open_patient_status_table(folder: Folder) -> KeyedTable:
    """Open the table of each patient's visit count, first visit time and latest visit."""
    schema = """site_id bigint, patient_id bigint, n_visits bigint, first_ts timestamp_ntz, last_visit_id bigint,
        last_ts timestamp_ntz, visit_type string, next_appointment date"""
    return KeyedTable(folder, schema, PATIENT_KEY)


def start_patient_status(
    visits: DataFrame, table: KeyedTable, checkpoint: Folder, trigger: Trigger = None
) -> StreamingQuery:
    """Start the query that upserts patients with new visits. A late, older visit never overwrites a newer one."""
    columns = ["visit_id", *PATIENT_KEY, "event_ts", "visit_type", "next_appointment"]
    new_visits = deduplicate_stream(
        drop_incomplete_patient_keys(visits).filter(F.col("event_ts").isNotNull()),
        columns,
    )
    status_updates = new_visits.withColumnsRenamed(
        {"visit_id": "last_visit_id", "event_ts": "last_ts"}
    ).withColumns({"n_visits": F.lit(1), "first_ts": F.col("last_ts")})

    def merge_statuses(statuses: DataFrame) -> DataFrame:
        latest = F.max(
            F.struct("last_ts", "last_visit_id", "visit_type", "next_appointment")
        ).alias("latest")
        aggregates = F.sum("n_visits").alias("n_visits"), F.min("first_ts").alias(
            "first_ts"
        )
        return (
            statuses.groupBy(*PATIENT_KEY)
            .agg(*aggregates, latest)
            .select("*", "latest.*")
        )

    return for_each_batch(
        status_updates, _make_upsert_handler(table, merge_statuses), checkpoint, trigger
    )


def open_daily_report_table(folder: Folder) -> KeyedTable:
    """Open the table of visit, patient and late-arriving visit counts per site and day."""
    schema = "site_id bigint, visit_date date, facility string, n_visits bigint, n_patients bigint, n_late bigint"
    return KeyedTable(folder, schema, SITE_DAY_KEY)


def start_daily_report(
    visits: DataFrame,
    sites: DataFrame,
    facilities: DataFrame,
    table: KeyedTable,
    checkpoint: Folder,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start the daily report query for ``sites`` that have a facility name, updating past days as late rows arrive.

    Each row is exploded into a visit fact and a patient-day fact. Deduplicating these facts reduces both distinct
    counts to simple sums, and no single state entry has to hold all of a day's patients.
    """
    valid_visits = visits.filter(
        F.col("site_id").isNotNull() & F.col("event_ts").isNotNull()
    )
    is_late = (
        seconds_between(F.col("event_ts"), F.col("received_at"))
        > LATE_AFTER_HOURS * 3600
    )

    def build_fact(is_visit: bool, id_column: str, late_flag: Column) -> Column:
        return F.struct(
            F.lit(is_visit).alias("is_visit"),
            F.col(id_column).alias("subject"),
            late_flag.alias("late"),
        )

    fact_array = F.array(
        build_fact(True, "visit_id", is_late),
        build_fact(False, "patient_id", F.lit(False)),
    )
    facts = valid_visits.select(
        "site_id", truncate_to_date().alias("visit_date"), F.inline(fact_array)
    ).dropna(subset="subject")
    count_flags = zip(
        DAILY_COUNT_COLUMNS,
        (F.col("is_visit"), ~F.col("is_visit"), F.col("late")),
        strict=True,
    )
    increments = deduplicate_stream(facts, facts.columns).select(
        *SITE_DAY_KEY, *(flag.cast("int").alias(name) for name, flag in count_flags)
    )

    def merge_daily_counts(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy(*SITE_DAY_KEY).agg(
            *(F.sum(name).alias(name) for name in DAILY_COUNT_COLUMNS)
        )
        return with_facility_name(filter_by_sites(totals, sites), facilities).filter(
            F.col("facility").isNotNull()
        )

    return for_each_batch(
        increments, _make_upsert_handler(table, merge_daily_counts), checkpoint, trigger
    )


def _make_upsert_handler(
    table: KeyedTable, merge_fn: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """Return a batch handler that merges new and existing rows by key and upserts the result.

    The handler is idempotent: it reads the table snapshot from before the batch, so a replay is not double-counted.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing = table.lookup(batch_df, before=batch_id)
        table.upsert(
            batch_id, merge_fn(batch_df.unionByName(existing, allowMissingColumns=True))
        )

    return upsert_batch
