"""Treatment enrolment and cohort retention indicators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.functions.dates import ReportWindow, age_band, age_in_years
from wardledger.operators.cleaning import (
    LATEST_RECORD_ORDER,
    fill_null_gender,
    drop_incomplete_patient_keys,
)
from wardledger.operators.sites import filter_by_sites
from wardledger.operators.supplies import covers_day, get_supply_intervals
from wardledger.operators.survivors import deduplicate_by_max
from wardledger.schemas import PATIENT_KEY


def count_new_on_treatment(patients: DataFrame, sites: DataFrame) -> DataFrame:
    """Count patients who started treatment by site, start quarter, gender and age band at treatment start."""
    records = drop_incomplete_patient_keys(patients).select(
        *PATIENT_KEY, *LATEST_RECORD_ORDER, "gender", "birthdate", "treatment_start"
    )
    start_date = F.col("treatment_start")
    enrolled = fill_null_gender(
        deduplicate_by_max(records, PATIENT_KEY, LATEST_RECORD_ORDER)
    ).filter(start_date.isNotNull())
    grouped = enrolled.groupBy(
        "site_id",
        F.trunc(start_date, "quarter").alias("quarter_start"),
        "gender",
        age_band(age_in_years(F.col("birthdate"), start_date)).alias("age_band"),
    )
    return filter_by_sites(grouped.agg(F.count("*").alias("n_patients")), sites)


def compute_retention(
    patients: DataFrame,
    dispensings: DataFrame,
    period: ReportWindow,
    offsets: Sequence[int],
) -> DataFrame:
    """Compute retention per site and monthly cohort at each of ``offsets``, in days after treatment start.

    A patient is retained if a supply interval covers the checkpoint date. ``period`` is the date range with
    dispensing data; both the treatment start and the checkpoint date must fall within it.
    """
    start_dates = (
        drop_incomplete_patient_keys(patients)
        .groupBy(*PATIENT_KEY)
        .agg(F.min("treatment_start").alias("start"))
    )
    # Pre-aggregate to one supply per patient and day so that duplicate dispensings do not inflate the join.
    daily_supplies = (
        get_supply_intervals(dispensings)
        .groupBy(*PATIENT_KEY, "first_day")
        .agg(F.max("last_day").alias("last_day"))
    )

    def build_checkpoint(offset: int) -> Column:
        is_retained = F.bool_or(covers_day(F.date_add("start", offset)))
        return F.struct(
            F.lit(offset).alias("offset_days"), is_retained.alias("retained")
        )

    checkpoints = (
        start_dates.filter(F.col("start") >= period.start)
        .join(daily_supplies, PATIENT_KEY, "left")
        .groupBy(*PATIENT_KEY, "start")
        .agg(F.array(*map(build_checkpoint, offsets)).alias("checks"))
        .select("site_id", "start", F.inline("checks"))
        .filter(F.date_add("start", "offset_days") <= period.end)
    )
    return (
        checkpoints.groupBy(
            "site_id", F.trunc("start", "month").alias("cohort_month"), "offset_days"
        )
        .agg(
            F.count("*").alias("n_eligible"), F.count_if("retained").alias("n_retained")
        )
        .withColumn("retention_rate", F.col("n_retained") / F.col("n_eligible"))
    )
