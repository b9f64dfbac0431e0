"""The patient line list underlying the treatment indicators, with one row per registered patient."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.functions.dates import truncate_to_date, start_of_day
from wardledger.operators.cleaning import (
    LATEST_RECORD_ORDER,
    fill_null_gender,
    cast_ids_to_bigint,
    drop_incomplete_patient_keys,
)
from wardledger.operators.supplies import GRACE_DAYS
from wardledger.schemas import PATIENT_KEY

EXIT_OUTCOMES = ("died", "stopped", "transferred_out")


def line_list(tables: Mapping[str, DataFrame], report_date: date) -> DataFrame:
    """Return each registered patient's latest visit, supply, viral load and status as of ``report_date``.

    A supply is open unless there is an exit on or after its dispensing date. The status is 'current' if an open supply
    covers the report date and 'interrupted' if all open supplies have expired. Otherwise it is the latest exit outcome,
    or 'never_supplied' if there is none. Every value derives from a per-patient maximum, so the five tables are
    unioned and aggregated once, with no joins.
    """

    def get_events_to_date(table_name: str) -> DataFrame:
        return tables[table_name].filter(
            F.col("event_ts") < start_of_day(report_date + timedelta(days=1))
        )

    def select_with_key(df: DataFrame, **columns: Column) -> DataFrame:
        return drop_incomplete_patient_keys(df).select(
            *PATIENT_KEY, *(column.alias(name) for name, column in columns.items())
        )

    covers_report_date = F.datediff(
        F.lit(report_date), truncate_to_date()
    ) - GRACE_DAYS <= F.col("days_supplied")
    supplies = get_events_to_date("dispensings").filter("days_supplied > 0")
    outcomes = get_events_to_date("outcomes")
    viral_load_tests = cast_ids_to_bigint(
        get_events_to_date("lab_results").filter(F.col("test_name") == "viral_load")
    )
    patient_details = F.struct(
        *LATEST_RECORD_ORDER, "gender", "birthdate", "treatment_start"
    )
    combined = select_with_key(
        fill_null_gender(tables["patients"]), record=patient_details
    )
    for events in (
        select_with_key(get_events_to_date("visits"), last_visit=truncate_to_date()),
        select_with_key(
            supplies,
            supply=F.struct("event_ts", "dispensing_id", "regimen"),
            covered_from=F.when(covers_report_date, truncate_to_date()),
        ),
        select_with_key(
            viral_load_tests, test=F.struct("event_ts", "lab_id", "result_text")
        ),
        select_with_key(
            outcomes.filter(F.col("outcome").isin(*EXIT_OUTCOMES)),
            exit=F.struct("event_ts", "outcome_id", "outcome"),
        ),
    ):
        combined = combined.unionByName(events, allowMissingColumns=True)
    latest = combined.groupBy(*PATIENT_KEY).agg(
        *(F.max(name).alias(name) for name in combined.drop(*PATIENT_KEY).columns)
    )

    def is_open(supply_date: Column) -> Column:
        return F.coalesce(
            supply_date > truncate_to_date("exit.event_ts"), supply_date.isNotNull()
        )

    supply_status = F.when(is_open(F.col("covered_from")), "current").when(
        is_open(truncate_to_date("supply.event_ts")), "interrupted"
    )
    return latest.filter(F.col("record").isNotNull()).select(
        *PATIENT_KEY,
        "record.gender",
        "record.birthdate",
        "record.treatment_start",
        "last_visit",
        truncate_to_date("supply.event_ts").alias("last_supply"),
        "supply.regimen",
        F.col("test.result_text").alias("viral_load"),
        F.coalesce(supply_status, "exit.outcome", F.lit("never_supplied")).alias(
            "status"
        ),
    )
