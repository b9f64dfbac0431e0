"""Tests for the forecasting models, covering holdout performance and data leakage."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support.comparing import assert_same_rows, connect_duckdb
from wardledger.functions.dates import ReportWindow, truncate_to_date
from wardledger.plans.forecasting.appointments import (
    build_appointment_features,
    predict_missed,
)
from wardledger.plans.forecasting.queries import (
    missed_appointment_model,
    site_volume_forecast,
)
from wardledger.plans.forecasting.volume import forecast_visits
from wardledger.plans.periods import QUARTER
from wardledger.sources.tables import Tables

SCORED_APPOINTMENTS_SQL = """
SELECT DISTINCT visit_id, site_id, patient_id, next_appointment,
       NOT EXISTS (FROM visits later WHERE later.site_id = v.site_id AND later.patient_id = v.patient_id
                   AND later.event_ts::DATE > v.event_ts::DATE AND later.event_ts::DATE <= v.next_appointment + 28)
FROM visits v
WHERE site_id IS NOT NULL AND patient_id IS NOT NULL AND event_ts >= '2024-07-01'
  AND next_appointment > event_ts::DATE AND next_appointment <= '2024-11-30'
"""

DAILY_VISITS_AND_TRAINING_MEAN_SQL = """
SELECT site_id, visit_date, count(DISTINCT visit_id) AS actual, mean
FROM (SELECT site_id, count(DISTINCT visit_id) / 639 AS mean
      FROM visits WHERE site_id IS NOT NULL AND event_ts::DATE BETWEEN '2023-01-01' AND '2024-09-30' GROUP BY site_id)
JOIN (SELECT DATE '2024-10-01' + unnest(range(92))::INT AS visit_date) ON true
LEFT JOIN (SELECT site_id, event_ts::DATE AS visit_date, visit_id FROM visits) USING (site_id, visit_date)
GROUP BY ALL
"""


def test_appointments_have_correct_labels_and_valid_probabilities(spark, data_dir):
    scored = missed_appointment_model(spark, data_dir).collect()
    assert_same_rows(
        [row[:-1] for row in scored],
        connect_duckdb(data_dir).execute(SCORED_APPOINTMENTS_SQL).fetchall(),
    )
    assert all(0 <= row.risk <= 1 for row in scored)


def test_risk_model_meets_holdout_auc_and_calibration_thresholds(spark, sample_dir):
    scored = missed_appointment_model(spark, sample_dir).toArrow().to_pandas()
    n_missed = scored.missed.sum()
    n_attended = (~scored.missed).sum()
    roc_auc = (
        scored.risk.rank()[scored.missed].sum() - n_missed * (n_missed + 1) / 2
    ) / (n_missed * n_attended)
    assert roc_auc >= 0.6
    assert abs(scored.risk.mean() - scored.missed.mean()) <= 0.05


def test_future_visits_do_not_leak_into_appointment_features(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    cutoff = date(2024, 3, 1)
    full_history_df, point_in_time_df = (
        build_appointment_features(visits_df, tables["patients"])
        .where(F.col("day") <= cutoff)
        .drop("missed")
        for visits_df in (
            tables["visits"],
            tables["visits"].where(truncate_to_date() <= cutoff),
        )
    )
    assert_same_rows(full_history_df, point_in_time_df)


def test_rejects_training_labels_overlapping_scoring_period(spark):
    with pytest.raises(ValueError, match="training labels"):
        predict_missed(
            spark.range(0), date(2024, 6, 15), date(2024, 7, 1), date(2024, 11, 30)
        )


def test_each_site_and_day_has_actual_count_and_forecast(spark, data_dir):
    forecast = site_volume_forecast(spark, data_dir).collect()
    reference_rows = (
        connect_duckdb(data_dir).execute(DAILY_VISITS_AND_TRAINING_MEAN_SQL).fetchall()
    )
    assert_same_rows([row[:3] for row in forecast], [row[:3] for row in reference_rows])
    assert all(
        0 <= row.expected < 1e6 and row.shortfall == row.expected - row.actual
        for row in forecast
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_forecast_outperforms_site_mean_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    baseline_rows = (
        connect_duckdb(data_dir).execute(DAILY_VISITS_AND_TRAINING_MEAN_SQL).fetchall()
    )
    squared_error = sum(
        row.shortfall**2 for row in site_volume_forecast(spark, data_dir).collect()
    )
    assert squared_error < sum(
        (mean - actual) ** 2 for *_, actual, mean in baseline_rows
    )


def test_forecast_ignores_visits_after_training_window(spark, sample_dir):
    visits_df = Tables(spark, sample_dir)["visits"]
    train_window = ReportWindow.parse("2024-01-01", "2024-09-30")
    forecasts = (
        forecast_visits(df, train_window, QUARTER)
        for df in (visits_df, visits_df.where(train_window.holds()))
    )
    assert_same_rows(
        *(
            forecast_df.select("site_id", "visit_date", "expected")
            for forecast_df in forecasts
        )
    )
