"""Analysis of reconciliation differences: their root causes and how they change across pulls."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.operators.cleaning import cast_patient_id_to_string
from wardledger.operators.frames import union_all
from wardledger.operators.joins import cross_join_dimensions
from wardledger.operators.sets import membership
from wardledger.operators.supplies import get_supply_intervals
from wardledger.plans.history.pulls import get_latest_pull_number
from wardledger.plans.reconciliation.compare import (
    at_answering_sites,
    side_of,
    stored_ids,
)
from wardledger.plans.reconciliation.responses import listed_ids
from wardledger.schemas import PATIENT_KEY
from wardledger.sources.pull_targets import PULL_NUMBER_COLUMN


def classify_load_impact(
    responses: DataFrame, old_pull: DataFrame, new_pull: DataFrame
) -> DataFrame:
    """Classify each API/database difference as 'resolved', 'introduced' or 'remaining' after a load."""
    presence = membership(
        PATIENT_KEY,
        in_api=listed_ids(responses),
        in_old=at_answering_sites(stored_ids(old_pull), responses),
        in_new=at_answering_sites(stored_ids(new_pull), responses),
    )
    old_mismatch = F.col("in_api") != F.col("in_old")
    new_mismatch = F.col("in_api") != F.col("in_new")
    state = (
        F.when(~new_mismatch, "resolved")
        .when(~old_mismatch, "introduced")
        .otherwise("remaining")
    )
    return presence.filter(old_mismatch | new_mismatch).withColumn("state", state)


def explain_missing_patients(
    responses: DataFrame, pulls: DataFrame, patients: DataFrame, visits: DataFrame
) -> DataFrame:
    """Assign a reason to each API-reported patient missing from the latest pull, based on where else the ID appears.

    'dropped': present in an earlier pull. 'awaiting_load': present in the source register. 'care_only': has
    visits but no register record. 'unknown': not found in any of these central tables.
    """
    ids_by_source = {
        "reported": listed_ids(responses),
        "registered": stored_ids(patients),
        "seen": stored_ids(visits),
    }
    tagged_ids = union_all(
        df.withColumn("place", F.lit(source)) for source, df in ids_by_source.items()
    )
    presence = (
        tagged_ids.unionByName(
            pulls.select(*PATIENT_KEY, PULL_NUMBER_COLUMN), allowMissingColumns=True
        )
        .groupBy(*PATIENT_KEY)
        .agg(
            F.max(PULL_NUMBER_COLUMN).alias("last_pull"),
            *(
                F.bool_or(F.col("place") == source).alias(source)
                for source in ids_by_source
            )
        )
    )
    reason = (
        F.when(F.col("last_pull").isNotNull(), "dropped")
        .when(F.col("registered"), "awaiting_load")
        .when(F.col("seen"), "care_only")
        .otherwise("unknown")
    )
    missing = presence.filter(
        F.col("reported")
        & F.coalesce(F.col("last_pull") < get_latest_pull_number(pulls), F.lit(True))
    )
    return missing.select(*PATIENT_KEY, reason.alias("reason"), "last_pull")


def compute_agreement_by_pull(responses: DataFrame, pulls: DataFrame) -> DataFrame:
    """Compute the Jaccard index of API and database IDs per responding site and pull, ranking sites worst first."""
    api_ids = listed_ids(responses).distinct()
    pull_ids = pulls.select(*PATIENT_KEY, PULL_NUMBER_COLUMN).distinct()
    pull_counts = (
        pull_ids.join(api_ids.withColumn("reported", F.lit(True)), PATIENT_KEY, "left")
        .groupBy("site_id", PULL_NUMBER_COLUMN)
        .agg(F.count("*").alias("n_db"), F.count("reported").alias("n_both"))
    )
    site_pull_pairs = cross_join_dimensions(
        responses.select("site_id").distinct(),
        pulls.select(PULL_NUMBER_COLUMN).distinct(),
    )
    api_counts = api_ids.groupBy("site_id").agg(F.count("*").alias("n_api"))
    counts = (
        site_pull_pairs.join(api_counts, "site_id", "left")
        .join(pull_counts, ["site_id", PULL_NUMBER_COLUMN], "left")
        .fillna(0)
    )

    n_api, n_db, n_both = map(F.col, ("n_api", "n_db", "n_both"))
    scores = counts.select(
        "site_id",
        PULL_NUMBER_COLUMN,
        n_both,
        (n_api - n_both).alias("api_only"),
        (n_db - n_both).alias("db_only"),
        F.coalesce(F.try_divide(n_both, n_api + n_db - n_both), F.lit(1.0)).alias(
            "agreement"
        ),
    )
    return scores.withColumn(
        "worst_rank",
        F.rank().over(Window.partitionBy(PULL_NUMBER_COLUMN).orderBy("agreement")),
    )


def find_cohort_differences(
    responses: DataFrame, dispensings: DataFrame, as_of_date: date
) -> DataFrame:
    """Find patients reported as on treatment with no dispensing covering ``as_of_date``, and vice versa.

    Each row includes the patient's coverage end date.
    """
    supply_intervals = at_answering_sites(
        get_supply_intervals(dispensings).filter(F.col("first_day") <= as_of_date),
        responses,
    )
    api_ids = listed_ids(responses).withColumn("reported", F.lit(True))
    coverage = (
        cast_patient_id_to_string(supply_intervals.select(*PATIENT_KEY, "last_day"))
        .unionByName(api_ids, allowMissingColumns=True)
        .groupBy(*PATIENT_KEY)
        .agg(
            (F.count("reported") > 0).alias("in_api"),
            F.max("last_day").alias("covered_until"),
        )
    )
    is_covered = F.coalesce(F.col("covered_until") >= as_of_date, F.lit(False))
    return coverage.filter(F.col("in_api") != is_covered).select(
        *PATIENT_KEY, side_of(F.col("in_api")), "covered_until"
    )
