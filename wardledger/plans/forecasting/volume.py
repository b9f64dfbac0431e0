"""Forecast daily visits per site, so that incomplete uploads show up as shortfalls.

Most sites are too small to fit their own trend, so the forecast is the product of network-wide weekly volume, the
site's share of that volume and the site's day-of-week seasonality. Observation weights decay exponentially with age.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.dates import ReportWindow, truncate_to_date
from wardledger.storage.scratch import materialize

HALF_LIFE_DAYS = 180

# Growth slows as a programme matures, so only this fraction of the fitted trend is extrapolated.
TREND_DAMPING = 0.5

# Smoothing prior: at this many recent visits, a site's weekly seasonality has the same weight as the network's.
SEASONALITY_PRIOR_VISITS = 150

# Cap daily training counts at this multiple of the site's 90th percentile, as backlogs get entered under one date.
OUTLIER_FACTOR = 3


def forecast_visits(
    visits: DataFrame, training_window: ReportWindow, horizon: ReportWindow
) -> DataFrame:
    """Return ``actual`` and ``expected`` visits and the ``shortfall`` per horizon day for each site seen in training."""
    if horizon.start <= training_window.end:
        raise ValueError("the horizon must begin after the training days")
    filtered_visits = visits.filter(
        F.col("site_id").isNotNull() & (training_window.holds() | horizon.holds())
    )
    daily_counts = materialize(
        filtered_visits.groupBy("site_id", truncate_to_date().alias("visit_date")).agg(
            F.count_distinct("visit_id").alias("actual")
        )
    )
    days_ahead = F.datediff("visit_date", F.lit(training_window.end))
    weekday = F.weekday("visit_date")
    site_p90 = F.percentile("actual", 0.9).over(Window.partitionBy("site_id"))
    training_df = daily_counts.filter(days_ahead <= 0).withColumn(
        "visits", F.least("actual", OUTLIER_FACTOR * site_p90)
    )

    network_counts = np.zeros(training_window.n_days)
    for days_ago, total in training_df.groupBy(-days_ahead).sum("visits").collect():
        network_counts[days_ago] = total
    level, slope = _fit_weekly_trend(network_counts)
    weighted_network_counts = network_counts * 0.5 ** (
        np.arange(training_window.n_days) / HALF_LIFE_DAYS
    )
    network_by_weekday = np.bincount(
        (training_window.end.weekday() - np.arange(training_window.n_days)) % 7,
        weighted_network_counts,
        minlength=7,
    )
    network_total = float(weighted_network_counts.sum()) or 1.0

    weighted_visits = F.col("visits") * F.pow(0.5, -days_ahead / HALF_LIFE_DAYS)
    weekday_prior = (
        SEASONALITY_PRIOR_VISITS * network_by_weekday / network_total
    ).tolist()
    site_by_weekday = [
        F.sum(F.when(weekday == day, weighted_visits).otherwise(0)) + weekday_prior[day]
        for day in range(7)
    ]
    site_totals = training_df.groupBy("site_id").agg(
        F.sum(weighted_visits).alias("total"),
        F.array(*site_by_weekday).alias("on_weekday"),
    )
    expected = (
        F.greatest(level + TREND_DAMPING * slope * days_ahead / 7, F.lit(0.0))
        * (F.col("total") / network_total)
        * (F.get("on_weekday", weekday) / (F.col("total") + SEASONALITY_PRIOR_VISITS))
    )
    actual = F.zeroifnull("actual")
    site_days = site_totals.withColumn("visit_date", F.explode(horizon.days())).join(
        daily_counts, ["site_id", "visit_date"], "left"
    )
    metrics = {"actual": actual, "expected": expected, "shortfall": expected - actual}
    return site_days.withColumns(metrics).select("site_id", "visit_date", *metrics)


def _fit_weekly_trend(daily_totals: np.ndarray) -> tuple[float, float]:
    """Fit a weighted linear trend to daily totals (newest first); return the latest week's level and weekly slope."""
    weekly_totals = (
        daily_totals[: len(daily_totals) // 7 * 7].reshape(-1, 7).sum(axis=1)
    )
    if len(weekly_totals) < 2:
        return float(daily_totals.mean() * 7), 0.0
    weeks_ago = np.arange(len(weekly_totals))
    slope, level = np.polyfit(
        -weeks_ago, weekly_totals, 1, w=np.sqrt(0.5 ** (weeks_ago * 7 / HALF_LIFE_DAYS))
    )
    return float(level), float(slope)
