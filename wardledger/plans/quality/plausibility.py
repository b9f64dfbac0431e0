"""Plausibility checks for well-formed but incorrect records that silently distort the reports."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.dates import truncate_to_date, start_of_day
from wardledger.operators.care import union_care_records
from wardledger.operators.cleaning import (
    cast_ids_to_bigint,
    drop_incomplete_patient_keys,
)
from wardledger.schemas import PATIENT_KEY


def count_timestamp_anomalies(
    care_tables: Mapping[str, DataFrame], min_valid_date: date
) -> DataFrame:
    """Count event timestamps that are null, reset, later than receipt or truncated to midnight, per source and site.

    Reports filter on the event timestamp, so the first three anomalies put a record in the wrong window or in none.
    """
    event_ts = F.col("event_ts")
    anomaly_rules = {
        "n_undated": event_ts.isNull(),
        "n_reset": event_ts < start_of_day(min_valid_date),
        "n_after_arrival": event_ts > F.col("received_at"),
        "n_at_midnight": event_ts == truncate_to_date().cast("timestamp_ntz"),
    }
    first_anomaly = F.coalesce(
        *(F.when(condition, name) for name, condition in anomaly_rules.items())
    )
    records = union_care_records(care_tables, "site_id", "event_ts", "received_at")
    classified = records.select(
        "source_table", "site_id", "row_id", first_anomaly.alias("fault")
    ).distinct()
    return classified.groupBy("source_table", "site_id").agg(
        F.count("*").alias("n_records"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in anomaly_rules)
    )


def find_duplicate_dispensings(dispensings: DataFrame) -> DataFrame:
    """Find dispensings recorded under multiple IDs for the same patient, date, regimen and days supplied.

    Dropping exact duplicates does not catch these.
    """
    valid_dispensings = drop_incomplete_patient_keys(dispensings).filter(
        F.col("event_ts").isNotNull()
    )
    entry_counts = valid_dispensings.groupBy(
        *PATIENT_KEY, truncate_to_date().alias("event_date"), "regimen", "days_supplied"
    ).agg(
        F.count_distinct("dispensing_id").alias("n_entries"),
        F.min("dispensing_id").alias("first_dispensing_id"),
    )
    return entry_counts.filter(F.col("n_entries") > 1)


def find_care_after_death(
    care_tables: Mapping[str, DataFrame], outcomes: DataFrame
) -> DataFrame:
    """Find patients with care after their earliest recorded death date, indicating a wrong outcome or a reused ID.

    Care records are first deduplicated by patient and date, which limits the join fan-out to one row per day.
    """
    deaths = (
        outcomes.filter(F.col("outcome") == "died")
        .groupBy(*PATIENT_KEY)
        .agg(F.min(truncate_to_date()).alias("died_on"))
    )
    records = union_care_records(
        {name: cast_ids_to_bigint(df) for name, df in care_tables.items()},
        *PATIENT_KEY,
        "event_ts"
    )
    care_days = records.select(*PATIENT_KEY, truncate_to_date().alias("day")).distinct()
    return (
        care_days.join(deaths, PATIENT_KEY)
        .filter(F.col("day") > F.col("died_on"))
        .groupBy(*PATIENT_KEY, "died_on")
        .agg(F.count("*").alias("n_care_days"), F.max("day").alias("last_care_date"))
    )
