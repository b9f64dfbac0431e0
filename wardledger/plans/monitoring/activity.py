"""Visit and patient counts by site, area and time.

Each patient belongs to one site, so distinct patient counts are additive across sites. Every job here therefore
aggregates by site first and runs the remaining steps on that small result.
"""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.dates import ReportWindow, truncate_to_date, truncate_to_month
from wardledger.operators.frames import union_all
from wardledger.operators.graphs import find_ancestors
from wardledger.operators.sites import filter_by_sites
from wardledger.schemas import PATIENT_KEY

SITE_MONTH_KEY = ["site_id", "month_start"]


def with_site_month(visits: DataFrame) -> DataFrame:
    """Drop visits with a null site or timestamp and add a ``month_start`` column."""
    valid_visits = visits.filter(
        F.col("site_id").isNotNull() & F.col("event_ts").isNotNull()
    )
    return valid_visits.withColumn("month_start", truncate_to_month())


def count_visits(visits: DataFrame, *group_keys: str) -> DataFrame:
    """Count distinct visits and patients per group. ``group_keys`` must include ``site_id``."""
    per_patient = visits.groupBy(*group_keys, "patient_id").agg(
        F.count_distinct("visit_id").alias("n_visits")
    )
    return per_patient.groupBy(*group_keys).agg(
        F.sum("n_visits").alias("n_visits"), F.count("patient_id").alias("n_patients")
    )


def roll_up_visits_by_area(visits: DataFrame, facilities: DataFrame) -> DataFrame:
    """Roll up monthly visit and patient counts to each ``area_level``: site, district, province and overall."""
    site_counts = count_visits(with_site_month(visits), *SITE_MONTH_KEY).join(
        facilities, "site_id", "left"
    )
    group_keys = ["month_start", "province", "district", "site_id"]
    area_level = (
        F.when(F.grouping("province") == 1, "all")
        .when(F.grouping("district") == 1, "province")
        .when(F.grouping("site_id") == 1, "district")
        .otherwise("site")
    )
    totals = site_counts.groupingSets(
        [group_keys[:depth] for depth in range(1, len(group_keys) + 1)], *group_keys
    ).agg(
        area_level.alias("area_level"),
        F.sum("n_visits").alias("n_visits"),
        F.sum("n_patients").alias("n_patients"),
    )
    return totals.select(
        "month_start", "area_level", *group_keys[1:], "n_visits", "n_patients"
    )


def count_rolling_patients(
    visits: DataFrame, sites: DataFrame, window: ReportWindow, lookback_days: int = 90
) -> DataFrame:
    """Count each site's daily visits and its exact distinct patients over the trailing ``lookback_days``.

    Each patient visit day emits a +1 delta, then a -1 when it expires or the patient's next visit supersedes it.
    A running sum of the deltas gives the count without exploding each visit into every day that it affects.
    """
    extended_window = ReportWindow(
        window.start - timedelta(days=lookback_days - 1), window.end
    )
    report_date = F.col("report_date")
    visit_days = (
        visits.filter(extended_window.holds())
        .groupBy(*PATIENT_KEY, truncate_to_date().alias("report_date"))
        .agg(F.count_distinct("visit_id").alias("n_visits"))
        .withColumn(
            "next_day",
            F.lead(report_date).over(
                Window.partitionBy(*PATIENT_KEY).orderBy(report_date)
            ),
        )
    )

    def build_delta(effective_date: Column, n_visits: Column, sign: int) -> Column:
        patient_delta = F.when(F.col("patient_id").isNotNull(), sign)
        return F.struct(
            effective_date.alias("report_date"),
            n_visits.alias("n_visits"),
            patient_delta.alias("change"),
        )

    entry_delta = build_delta(report_date, F.col("n_visits"), 1)
    exit_delta = build_delta(
        F.least(F.date_add(report_date, lookback_days), "next_day"), F.lit(0), -1
    )
    daily_deltas = (
        visit_days.select("site_id", F.inline(F.array(entry_delta, exit_delta)))
        .groupBy("site_id", report_date)
        .agg(F.sum("n_visits").alias("n_visits"), F.sum("change").alias("change"))
    )
    date_spine = sites.withColumn("report_date", F.explode(extended_window.days()))
    site_days = date_spine.join(daily_deltas, ["site_id", "report_date"], "left")
    n_patients = F.sum("change").over(
        Window.partitionBy("site_id").orderBy(report_date)
    )
    rolling_counts = site_days.fillna(0).select(
        "site_id",
        report_date,
        "n_visits",
        n_patients.alias(f"n_patients_{lookback_days}d"),
    )
    return rolling_counts.filter(report_date >= window.start)


def find_activity_gaps(
    care_tables: Iterable[DataFrame],
    sites: DataFrame,
    window: ReportWindow,
    min_days: int = 7,
) -> DataFrame:
    """Find gaps of at least ``min_days`` days in which a site has no care records, which may indicate data loss."""
    active_days = union_all(
        df.filter(window.holds()).select("site_id", truncate_to_date().alias("day"))
        for df in care_tables
    ).distinct()
    # A sentinel active day just after the window closes each site's trailing gap.
    sentinel_days = sites.withColumn("day", F.lit(window.end + timedelta(days=1)))
    previous_active_day = F.lag("day").over(
        Window.partitionBy("site_id").orderBy("day")
    )
    gaps = union_all([filter_by_sites(active_days, sites), sentinel_days]).select(
        "site_id",
        F.coalesce(F.date_add(previous_active_day, 1), F.lit(window.start)).alias(
            "start_date"
        ),
        F.date_sub("day", 1).alias("end_date"),
    )
    gap_columns = {
        "n_days": F.datediff("end_date", "start_date") + 1,
        "ongoing": F.col("end_date") == window.end,
    }
    return gaps.withColumns(gap_columns).filter(F.col("n_days") >= min_days)


def compute_hierarchy_totals(facilities: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute totals over each facility and its descendants, and its ``depth`` (null if its ancestry has a cycle)."""
    nodes = facilities.select(
        F.col("site_id").alias("node"), F.col("parent_site_id").alias("parent")
    )
    edges = nodes.join(
        nodes.select(F.col("node").alias("parent")), "parent", "left_semi"
    )
    roots = nodes.join(edges, "node", "left_anti").select(
        F.col("node").alias("ancestor")
    )
    self_pairs = nodes.select(
        "node", F.col("node").alias("ancestor"), F.lit(0).alias("steps")
    )
    closure = self_pairs.unionByName(
        find_ancestors(edges).filter(F.col("node") != F.col("ancestor"))
    )

    depths = closure.join(roots, "ancestor").select(
        F.col("node").alias("site_id"), F.col("steps").alias("depth")
    )
    totals = (
        closure.join(
            count_visits(visits, "site_id").withColumnRenamed("site_id", "node"),
            "node",
            "left",
        )
        .groupBy(F.col("ancestor").alias("site_id"))
        .agg(
            F.count("*").alias("n_sites"),
            *(
                F.zeroifnull(F.sum(column)).alias(column)
                for column in ("n_visits", "n_patients")
            ),
        )
    )
    return depths.join(totals, "site_id", "right")
