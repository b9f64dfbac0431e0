"""Filter records to reporting sites and look up facility names."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.dates import ReportWindow, start_of_day
from wardledger.operators.joins import join_dimension


def get_synced_sites(site_syncs: DataFrame, since: date | None = None) -> DataFrame:
    """Return the distinct ``site_id`` values with a successful sync, on or after ``since`` if given."""
    if since is not None:
        site_syncs = site_syncs.filter(F.col("synced_at") >= start_of_day(since))
    return (
        site_syncs.filter(F.col("id").isNotNull())
        .select(F.col("id").alias("site_id"))
        .distinct()
    )


def filter_by_sites(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Keep the rows whose ``site_id`` is in ``sites``, preserving column order."""
    return join_dimension(df, sites.select("site_id"), ["site_id"], "left_semi").select(
        df.columns
    )


def filter_reportable_records(
    df: DataFrame, sites: DataFrame, window: ReportWindow
) -> DataFrame:
    """Filter care records to the report window and the given sites, in a single pass for all sites."""
    return filter_by_sites(df.filter(window.holds()), sites)


def with_facility_name(df: DataFrame, facilities: DataFrame) -> DataFrame:
    """Add the site name as ``facility``, or null if the site is missing from the registry."""
    return join_dimension(
        df, facilities.select("site_id", "facility"), ["site_id"], "left"
    )
