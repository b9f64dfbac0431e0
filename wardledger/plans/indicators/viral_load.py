"""Treatment effectiveness indicators based on viral load results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.dates import ReportWindow, truncate_to_date
from wardledger.operators.cleaning import (
    cast_ids_to_bigint,
    drop_incomplete_patient_keys,
)
from wardledger.schemas import PATIENT_KEY

# Copies per millilitre.
SUPPRESSION_THRESHOLD = 1000

# Minimum days after a high result for a retest to show whether counselling has worked.
RETEST_AFTER_DAYS = 90

# Results are a number, a bound such as '<40' or '>200000', or LDL (lower than the detection limit).
NUMERIC_RESULT_PATTERN = r"\A[<>]?([0-9]{1,18})\z"
UNDETECTABLE_PATTERN = r"(?i)\ALDL\z"


def is_suppressed(result_text: Column) -> Column:
    """Return whether a result confirms a viral load below the threshold, or null if it cannot be parsed."""
    result = F.trim(result_text)
    copies_per_ml = F.regexp_extract(result, NUMERIC_RESULT_PATTERN, 1).try_cast(
        "bigint"
    )
    return (
        F.when(result.rlike(UNDETECTABLE_PATTERN), True)
        .when(result.startswith("<"), copies_per_ml <= SUPPRESSION_THRESHOLD)
        .when(
            copies_per_ml.isNotNull(),
            ~result.startswith(">") & (copies_per_ml < SUPPRESSION_THRESHOLD),
        )
    )


def compute_viral_suppression(
    lab_results: DataFrame, window: ReportWindow
) -> DataFrame:
    """Compute the suppression rate per site from each tested patient's latest parseable result in the window."""
    return (
        _parse_viral_load_tests(lab_results.filter(window.holds()))
        .groupBy(*PATIENT_KEY)
        .agg(F.max_by("suppressed", F.struct("event_ts", "lab_id")).alias("suppressed"))
        .groupBy("site_id")
        .agg(
            F.count("*").alias("n_tested"),
            F.count_if("suppressed").alias("n_suppressed"),
        )
        .withColumn("suppression_rate", F.col("n_suppressed") / F.col("n_tested"))
    )


def track_high_viral_load_follow_up(
    lab_results: DataFrame, dispensings: DataFrame
) -> DataFrame:
    """Track each patient from their first high viral load result through retest to regimen switch.

    ``stage`` is 'not_retested', 'resuppressed', 'not_switched' or 'switched'. Both inputs are pre-aggregated to
    daily rows per patient, so the number of days bounds the rows per window partition and join key.
    """
    day, event_ts = F.col("day"), F.col("event_ts")
    tests_by_day = _parse_viral_load_tests(
        lab_results.filter(event_ts.isNotNull())
    ).groupBy(*PATIENT_KEY, truncate_to_date().alias("day"))
    first_result = F.min_by("suppressed", F.struct("event_ts", "lab_id")).alias(
        "suppressed"
    )
    daily_results = tests_by_day.agg(
        first_result, F.bool_and("suppressed").alias("all_suppressed")
    )
    first_high_date = F.min(F.when(~F.col("all_suppressed"), day)).over(
        Window.partitionBy(*PATIENT_KEY)
    )
    retest = F.min(
        F.when(
            F.datediff(day, "high_date") >= RETEST_AFTER_DAYS,
            F.struct("day", "suppressed"),
        )
    )
    case_results = daily_results.withColumn("high_date", first_high_date).dropna(
        subset="high_date"
    )
    cases = case_results.groupBy(*PATIENT_KEY, "high_date").agg(retest.alias("retest"))

    valid_dispensings = drop_incomplete_patient_keys(dispensings).filter(
        event_ts.isNotNull() & F.col("regimen").isNotNull()
    )
    latest_dispensing = F.max(F.struct("event_ts", "dispensing_id")).alias("handout")
    daily_regimens = valid_dispensings.groupBy(
        *PATIENT_KEY, "regimen", truncate_to_date().alias("day")
    ).agg(latest_dispensing)
    case_regimens = (
        cases.join(daily_regimens, PATIENT_KEY, "left")
        .groupBy(*cases.columns, "regimen")
        .agg(
            F.max(F.when(day <= F.col("high_date"), F.col("handout"))).alias(
                "last_before"
            ),
            F.min(
                F.when(~F.col("retest.suppressed") & (day >= F.col("retest.day")), day)
            ).alias("first_after"),
        )
        .withColumn(
            "failing",
            F.max_by("regimen", "last_before").over(Window.partitionBy(*PATIENT_KEY)),
        )
    )
    switch_date = F.min(
        F.when(F.col("regimen") != F.col("failing"), F.col("first_after"))
    ).alias("switch_date")
    stage = (
        F.when(F.col("retest").isNull(), "not_retested")
        .when(F.col("retest.suppressed"), "resuppressed")
        .when(F.col("switch_date").isNotNull(), "switched")
        .otherwise("not_switched")
    )
    follow_ups = case_regimens.groupBy(*cases.columns, "failing").agg(switch_date)
    renamed_columns = F.col("failing").alias("regimen"), F.col("retest.day").alias(
        "retest_date"
    )
    return follow_ups.select(
        *PATIENT_KEY, "high_date", *renamed_columns, "switch_date", stage.alias("stage")
    )


def _parse_viral_load_tests(lab_results: DataFrame) -> DataFrame:
    tests = drop_incomplete_patient_keys(
        cast_ids_to_bigint(lab_results.filter(F.col("test_name") == "viral_load"))
    )
    return tests.withColumn("suppressed", is_suppressed(F.col("result_text"))).dropna(
        subset="suppressed"
    )
