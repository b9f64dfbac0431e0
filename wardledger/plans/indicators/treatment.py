"""Treatment coverage, movements and episodes derived from dispensing records."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.dates import ReportWindow, truncate_to_date
from wardledger.operators.cleaning import drop_incomplete_patient_keys
from wardledger.operators.supplies import covers_day, get_supply_intervals
from wardledger.schemas import PATIENT_KEY

# Outcomes that end treatment at a site. Untraceable patients count as on treatment until their supply runs out.
EXIT_OUTCOMES = ("died", "stopped", "transferred_out")


def count_current_on_treatment(
    dispensings: DataFrame, outcomes: DataFrame, sites: DataFrame, period: ReportWindow
) -> DataFrame:
    """Count patients covered by a dispensing with no subsequent exit from care, per site and month end.

    A patient qualifies if and only if their latest covering dispensing is later than their latest exit, so a single
    aggregation replaces a join between dispensings and exits.
    """
    month_ends = F.explode(F.lit(period.month_ends()).cast("array<date>"))
    month_end = F.col("month_end")
    covering_supplies = (
        get_supply_intervals(dispensings)
        .withColumn("month_end", month_ends)
        .filter(covers_day(month_end))
    )
    exits = drop_incomplete_patient_keys(outcomes).filter(
        F.col("outcome").isin(*EXIT_OUTCOMES)
    )
    exits_by_month = exits.select(
        *PATIENT_KEY,
        truncate_to_date().alias("exit_day"),
        month_ends.alias("month_end"),
    )
    counts = (
        covering_supplies.unionByName(
            exits_by_month.filter(F.col("exit_day") <= month_end),
            allowMissingColumns=True,
        )
        .groupBy(*PATIENT_KEY, "month_end")
        .agg(F.max("first_day").alias("supplied"), F.max("exit_day").alias("exited"))
        .filter(
            F.coalesce(
                F.col("supplied") > F.col("exited"), F.col("supplied").isNotNull()
            )
        )
        .groupBy("site_id", "month_end")
        .agg(F.count("*").alias("n_current"))
    )
    return (
        sites.withColumn("month_end", month_ends)
        .join(counts, ["site_id", "month_end"], "left")
        .fillna(0)
    )


def classify_treatment_movements(
    dispensings: DataFrame,
    outcomes: DataFrame,
    period: ReportWindow,
    reasons_from: ReportWindow,
) -> DataFrame:
    """Classify patients whose coverage changed over the period as 'new', 'returned' or 'left'.

    Coverage on the day before the period is compared with coverage on its last day. The reason for leaving is the
    patient's latest outcome within ``reasons_from``, or 'interrupted' if there is none.
    """
    previous_period_end = F.lit(period.start - timedelta(days=1))
    coverage = (
        get_supply_intervals(dispensings)
        .groupBy(*PATIENT_KEY)
        .agg(
            F.bool_or(covers_day(previous_period_end)).alias("was_covered"),
            F.bool_or(covers_day(F.lit(period.end))).alias("is_covered"),
            (F.min("first_day") <= previous_period_end).alias("treated_before"),
        )
    )
    latest_outcomes = (
        outcomes.filter(reasons_from.holds() & F.col("outcome").isNotNull())
        .groupBy(*PATIENT_KEY)
        .agg(F.max_by("outcome", F.struct("event_ts", "outcome_id")).alias("outcome"))
    )
    was_covered = F.col("was_covered")
    coverage_changes = coverage.filter(was_covered != F.col("is_covered")).join(
        latest_outcomes, PATIENT_KEY, "left"
    )
    return coverage_changes.select(
        *PATIENT_KEY,
        F.when(was_covered, "left")
        .when(F.col("treated_before"), "returned")
        .otherwise("new")
        .alias("movement"),
        F.when(was_covered, F.coalesce("outcome", F.lit("interrupted"))).alias(
            "reason"
        ),
    )


def build_treatment_episodes(dispensings: DataFrame) -> DataFrame:
    """Merge each patient's overlapping or adjacent supply intervals into episodes, with the gap in days between them.

    Supplies are pre-aggregated to one row per patient and day, which bounds the rows sorted in each window partition.
    """
    daily_supplies = (
        get_supply_intervals(dispensings)
        .groupBy(*PATIENT_KEY, "first_day")
        .agg(
            F.max("last_day").alias("last_day"),
            F.count_distinct("dispensing_id").alias("n_dispensings"),
        )
    )
    patient_window = Window.partitionBy(*PATIENT_KEY).orderBy("first_day")
    previous_coverage_end = F.max("last_day").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.col("gap")
    with_episode_no = daily_supplies.withColumn(
        "gap", F.datediff("first_day", previous_coverage_end) - 1
    ).withColumn(
        "episode_no", (F.count_if(gap > 0).over(patient_window) + 1).cast("int")
    )
    return with_episode_no.groupBy(*PATIENT_KEY, "episode_no").agg(
        F.min("first_day").alias("start_date"),
        F.max("last_day").alias("end_date"),
        F.sum("n_dispensings").alias("n_dispensings"),
        F.max(F.when(gap > 0, gap)).alias("gap_days"),
    )
