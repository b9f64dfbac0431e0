"""Helpers for sequencing, filtering and deduplicating a table's pulls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.operators.survivors import deduplicate_by_max
from wardledger.schemas import PATIENT_KEY
from wardledger.sources.pull_targets import PULL_NUMBER_COLUMN


def get_pull_sequence(pulls: DataFrame) -> DataFrame:
    """Return each pull number with its ``previous_pull`` and ``next_pull`` (null if none). Numbers may have gaps."""
    pull_window = Window.orderBy(PULL_NUMBER_COLUMN)
    adjacent_pulls = {
        "previous_pull": F.lag(PULL_NUMBER_COLUMN).over(pull_window),
        "next_pull": F.lead(PULL_NUMBER_COLUMN).over(pull_window),
    }
    return (
        pulls.select(PULL_NUMBER_COLUMN).dropna().distinct().withColumns(adjacent_pulls)
    )


def get_latest_pull_number(pulls: DataFrame) -> Column:
    """Return the highest pull number as a literal, so that filtering on it enables partition pruning."""
    return F.lit(pulls.agg(F.max(PULL_NUMBER_COLUMN)).first()[0]).cast("int")


def in_latest_pull(pulls: DataFrame) -> DataFrame:
    """Return the rows of the latest pull, without the pull number column."""
    return pulls.filter(
        F.col(PULL_NUMBER_COLUMN) == get_latest_pull_number(pulls)
    ).drop(PULL_NUMBER_COLUMN)


def deduplicate_pulls(pulls: DataFrame) -> DataFrame:
    """Return one row per pull and patient, keeping the highest ``record_id`` if a pull was written twice."""
    return deduplicate_by_max(pulls, [PULL_NUMBER_COLUMN, *PATIENT_KEY], ["record_id"])
