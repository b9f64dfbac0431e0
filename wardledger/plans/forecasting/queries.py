"""Entry points that train and apply the forecasting models on a directory of tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardledger.functions.dates import ReportWindow
from wardledger.plans.forecasting.appointments import (
    build_appointment_features,
    predict_missed,
)
from wardledger.plans.forecasting.volume import forecast_visits
from wardledger.plans.periods import FULL_HISTORY, QUARTER
from wardledger.schemas import PATIENT_KEY
from wardledger.sources.tables import Tables


def missed_appointment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on appointments due through May 2024 and score the miss risk of those booked from July onward."""
    tables = Tables(spark, data_dir)
    predictions = predict_missed(
        build_appointment_features(tables["visits"], tables["patients"]),
        train_due_by=date(2024, 5, 31),
        booked_from=date(2024, 7, 1),
        due_by=date(2024, 11, 30),
    )
    return predictions.select(
        "visit_id", *PATIENT_KEY, "next_appointment", "missed", "risk"
    )


def site_volume_forecast(
    spark: SparkSession, data_dir: str, period: ReportWindow = QUARTER
) -> DataFrame:
    """Forecast each site's daily visits for ``period``, training on all earlier history."""
    training_window = ReportWindow(FULL_HISTORY.start, period.start - timedelta(days=1))
    return forecast_visits(Tables(spark, data_dir)["visits"], training_window, period)
