"""Approximate aggregations using fixed-size sketches, for metrics that are expensive to compute exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.dates import seconds_between
from wardledger.operators.cleaning import drop_missing_patient_ids
from wardledger.plans.monitoring.activity import SITE_MONTH_KEY, with_site_month
from wardledger.schemas import PATIENT_KEY

# 2^14 registers give a standard error of 0.8% and use at most 16 kB.
SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
LAG_PERCENTILES = (50, 90, 99)


def patient_sketches(visits: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the patients seen per site and month."""
    sketch = F.hll_sketch_agg(F.xxhash64(*PATIENT_KEY), SKETCH_PRECISION)
    return (
        with_site_month(drop_missing_patient_ids(visits))
        .groupBy(*SITE_MONTH_KEY)
        .agg(sketch.alias("sketch"))
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients by month, year and 'all', per site and overall (null ``site_id``)."""
    periods = F.array(
        F.date_format("month_start", "yyyy-MM"),
        F.date_format("month_start", "yyyy"),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupingSets([["site_id", "period"], ["period"]], "site_id", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_patients"))
    )


def estimate_upload_lag_quantiles(visits: DataFrame) -> DataFrame:
    """Estimate percentiles of the visit-to-arrival lag in seconds, per site and overall (null ``site_id``)."""
    lag_seconds = F.floor(
        seconds_between(F.col("event_ts"), F.col("received_at"))
    ).cast("bigint")
    visit_lags = (
        with_site_month(visits)
        .select("visit_id", "site_id", lag_seconds.alias("lag"))
        .distinct()
    )
    quantiles = F.percentile_approx(
        "lag", [percentile / 100 for percentile in LAG_PERCENTILES], QUANTILE_ACCURACY
    )
    return visit_lags.rollup("site_id").agg(
        F.count("*").alias("n_visits"),
        *(
            quantiles[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(LAG_PERCENTILES)
        ),
    )
