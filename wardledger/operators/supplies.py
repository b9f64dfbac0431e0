"""Treatment coverage intervals derived from dispensing records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.functions.dates import truncate_to_date
from wardledger.operators.cleaning import drop_incomplete_patient_keys

# Days that a patient still counts as on treatment after their supply runs out or their appointment is due.
GRACE_DAYS = 28

# Dates are 32-bit day numbers. This cap stops an extreme days_supplied from overflowing and failing the job.
MAX_DAY_NUMBER = 2_000_000_000


def get_supply_intervals(dispensings: DataFrame) -> DataFrame:
    """Return the ``first_day`` and ``last_day`` covered by each valid dispensing. Duplicates are not removed."""
    valid_dispensings = drop_incomplete_patient_keys(dispensings).filter(
        F.col("event_ts").isNotNull() & (F.col("days_supplied") > 0)
    )
    last_day = F.least(
        F.unix_date(truncate_to_date())
        + F.col("days_supplied").cast("bigint")
        + GRACE_DAYS,
        F.lit(MAX_DAY_NUMBER),
    )
    return valid_dispensings.select(
        "site_id",
        "patient_id",
        "dispensing_id",
        truncate_to_date().alias("first_day"),
        F.date_from_unix_date(last_day.cast("int")).alias("last_day"),
    )


def covers_day(day: Column) -> Column:
    """Return whether an interval from :func:`get_supply_intervals` includes ``day``."""
    return day.between(F.col("first_day"), F.col("last_day"))
