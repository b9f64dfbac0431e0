"""Predict missed-appointment risk from the information available at booking time."""

import operator
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.dates import age_in_years, truncate_to_date
from wardledger.functions.ids import trim_to_null
from wardledger.operators.cleaning import (
    LATEST_RECORD_ORDER,
    drop_incomplete_patient_keys,
)
from wardledger.operators.joins import join_dimension, join_splitting_hot_keys
from wardledger.operators.supplies import GRACE_DAYS
from wardledger.operators.survivors import deduplicate_by_max
from wardledger.schemas import PATIENT_KEY
from wardledger.storage.scratch import materialize

# Thresholds at which the modelled risk can change: age in years, and days from booking to appointment.
AGE_BIN_EDGES = (15, 20, 25, 30, 40, 50)
INTERVAL_BIN_EDGES = (45, 75, 135)

# Smoothing prior: at this many appointments, a site's miss rate has the same weight as the overall rate.
SITE_PRIOR_APPOINTMENTS = 200


def build_appointment_features(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Return each appointment with its ``missed`` label, patient details and attendance history as of booking.

    History is aggregated per visit day, so the date range bounds the rows sorted for each patient. An earlier
    appointment's outcome is determined by the next visit, which is no later than the current booking day.
    """
    dated_visits = (
        drop_incomplete_patient_keys(visits)
        .filter(F.col("event_ts").isNotNull())
        .withColumn("day", truncate_to_date())
    )
    patient_window = Window.partitionBy(*PATIENT_KEY).orderBy("day")
    preceding_window = patient_window.rowsBetween(Window.unboundedPreceding, -1)
    is_booking = F.col("next_appointment") > F.col("day")
    days_late = F.datediff("next_day", "due")
    attendance_history = (
        dated_visits.groupBy(*PATIENT_KEY, "day")
        .agg(F.max(F.when(is_booking, F.col("next_appointment"))).alias("due"))
        .withColumn("next_day", F.lead("day").over(patient_window))
        .withColumns(
            {
                "n_booked": F.count("due").over(preceding_window),
                "n_missed": F.count_if(days_late > GRACE_DAYS).over(preceding_window),
                "lateness": F.avg(F.tanh(days_late / GRACE_DAYS)).over(
                    preceding_window
                ),
            }
        )
    )
    patient_records = drop_incomplete_patient_keys(patients).select(
        *PATIENT_KEY, *LATEST_RECORD_ORDER, "birthdate", "phone", "treatment_start"
    )
    bookings = dated_visits.filter(is_booking).select(
        "visit_id", *PATIENT_KEY, "day", "next_appointment", "gender", "visit_type"
    )
    patient_features = attendance_history.join(
        deduplicate_by_max(patient_records, PATIENT_KEY, LATEST_RECORD_ORDER).drop(
            *LATEST_RECORD_ORDER
        ),
        PATIENT_KEY,
        "left",
    )
    is_missed = F.coalesce(
        F.datediff("next_day", "next_appointment") > GRACE_DAYS, F.lit(True)
    )
    enriched_bookings = join_splitting_hot_keys(
        bookings.distinct(), patient_features, [*PATIENT_KEY, "day"]
    )
    return enriched_bookings.withColumn("missed", is_missed).drop("next_day", "due")


def predict_missed(
    appointments: DataFrame, train_due_by: date, booked_from: date, due_by: date
) -> DataFrame:
    """Fit a logistic regression on earlier appointments and return the later ones with a ``risk`` score.

    ``appointments`` is the output of :func:`build_appointment_features`. The gap between ``train_due_by`` and
    ``booked_from`` must exceed the grace period, so that the scoring period does not leak into the training labels.
    """
    if (booked_from - train_due_by).days <= GRACE_DAYS:
        raise ValueError(
            f"training labels would depend on visits from {booked_from} on"
        )
    in_training_period = F.col("next_appointment") <= train_due_by
    in_scoring_period = (F.col("day") >= booked_from) & (
        F.col("next_appointment") <= due_by
    )
    appointments = materialize(
        appointments.filter(in_training_period | in_scoring_period)
    )
    training_df, scoring_df = appointments.filter(
        in_training_period
    ), appointments.filter(in_scoring_period)

    n_appointments, n_missed = training_df.agg(
        F.count("*"), F.count_if("missed")
    ).first()
    overall_rate = (n_missed + 0.5) / (n_appointments + 1)
    if n_missed in (0, n_appointments):
        return scoring_df.withColumn("risk", F.lit(overall_rate))
    site_totals = materialize(
        training_df.groupBy("site_id").agg(
            F.count("*").alias("site_booked"), F.count_if("missed").alias("site_missed")
        )
    )
    training_df, scoring_with_totals = (
        join_dimension(df, site_totals, ["site_id"], "left")
        for df in (training_df, scoring_df)
    )
    label = F.col("missed").cast("double")
    # Leave-one-out encoding: exclude each training row from its site's totals to prevent target leakage.
    training_df = training_df.withColumns(
        {
            "site_booked": F.col("site_booked") - 1,
            "site_missed": F.col("site_missed") - label,
        }
    )
    features = [
        F.coalesce(feature.cast("double"), F.lit(0.0))
        for feature in _build_feature_columns(overall_rate)
    ]
    labelled_df = training_df.select(
        array_to_vector(F.array(*features)).alias("features"), label.alias("label")
    )
    model = LogisticRegression(regParam=10 / n_appointments, tol=1e-4).fit(labelled_df)
    log_odds = model.intercept + sum(
        map(operator.mul, features, model.coefficients.toArray().tolist())
    )
    return scoring_with_totals.select(
        *scoring_df.columns, (1 / (1 + F.exp(-log_odds))).alias("risk")
    )


def _build_feature_columns(overall_rate: float) -> list[Column]:
    age = age_in_years(F.col("birthdate"), F.col("day"))
    gender = F.trim("gender")
    site_excess_misses = F.col("site_missed") - overall_rate * F.col("site_booked")
    return [
        site_excess_misses / (F.col("site_booked") + SITE_PRIOR_APPOINTMENTS),
        F.log1p("n_booked"),
        F.col("n_missed") / (F.col("n_booked") + 1),
        F.col("lateness"),
        F.abs("lateness"),
        age.isNull(),
        *(age >= edge for edge in AGE_BIN_EDGES),
        *(F.datediff("next_appointment", "day") >= edge for edge in INTERVAL_BIN_EDGES),
        gender.isin("M", "m"),
        gender.isin("F", "f"),
        F.col("visit_type").isin("enrolment", "Enrolment"),
        F.datediff("day", "treatment_start") < 180,
        trim_to_null(F.col("phone")).isNull(),
    ]
