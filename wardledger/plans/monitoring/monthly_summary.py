"""A published summary of monthly visit and patient counts per site, restated for late-arriving data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.dates import start_of_day
from wardledger.operators.joins import join_dimension
from wardledger.plans.monitoring.activity import (
    SITE_MONTH_KEY,
    count_visits,
    with_site_month,
)
from wardledger.sources.keyed_table import KeyedTable
from wardledger.storage.folders import Folder
from wardledger.storage.scratch import materialize


def get_summary_table(folder: Folder) -> KeyedTable:
    """Return the monthly summary table."""
    return KeyedTable(
        folder,
        "site_id bigint, month_start date, n_visits bigint, n_patients bigint",
        SITE_MONTH_KEY,
    )


def build_summary(visits: DataFrame, table: KeyedTable, received_before: date) -> None:
    """Publish the monthly counts as of the start of the ``received_before`` day."""
    received_visits = visits.filter(
        F.col("received_at") < start_of_day(received_before)
    )
    table.upsert(
        table.next_version(),
        count_visits(with_site_month(received_visits), *SITE_MONTH_KEY),
    )


def restate_summary(
    visits: DataFrame, table: KeyedTable, received_from: date
) -> DataFrame:
    """Upsert the site-months affected by late-arriving visits and return the table with each row's previous counts.

    Affected site-months are fully recomputed, because a late visit may belong to a patient who was already counted.
    """
    valid_visits = with_site_month(visits)
    affected_keys = materialize(
        valid_visits.filter(F.col("received_at") >= start_of_day(received_from))
        .select(SITE_MONTH_KEY)
        .distinct()
    )
    previous_summary = table.read().toDF(
        *SITE_MONTH_KEY, "visits_before", "patients_before"
    )
    affected_visits = join_dimension(
        valid_visits, affected_keys, SITE_MONTH_KEY, "left_semi"
    )
    table.upsert(table.next_version(), count_visits(affected_visits, *SITE_MONTH_KEY))
    visits_before = F.col("visits_before")
    state = (
        F.when(visits_before.isNull(), "new")
        .when(F.col("n_visits") > visits_before, "restated")
        .otherwise("unchanged")
    )
    return (
        table.read()
        .join(previous_summary, SITE_MONTH_KEY, "left")
        .withColumn("state", state)
    )
