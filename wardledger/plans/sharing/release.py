"""Release pseudonymised visits, generalising quasi-identifiers and suppressing small groups (k-anonymity)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.dates import truncate_to_month
from wardledger.operators.cleaning import (
    LATEST_RECORD_ORDER,
    UNKNOWN_GENDER,
    drop_incomplete_patient_keys,
)
from wardledger.operators.joins import join_dimension, join_splitting_hot_keys
from wardledger.operators.survivors import deduplicate_by_max
from wardledger.schemas import PATIENT_KEY
from wardledger.storage.folders import Folder
from wardledger.storage.scratch import materialize

QUASI_IDENTIFIER_COLUMNS = ("district", "gender", "birth_decade")


def release_visits(
    visits: DataFrame,
    patients: DataFrame,
    facilities: DataFrame,
    output: Folder,
    secret: str,
    min_group_size: int,
) -> DataFrame:
    """Write registered patients' dated visits to ``<output>/visits`` in pseudonymised form and return them.

    A patient is suppressed if fewer than ``min_group_size`` patients with visits share their district, gender and birth
    decade. Suppressed patient and visit counts are written to ``<output>/withheld``. Pseudonyms are deterministic for a
    given ``secret``. The secret is never written out here, but it appears in the query plan and thus in Spark's event logs.
    """
    dated_visits = (
        drop_incomplete_patient_keys(visits)
        .filter(F.col("event_ts").isNotNull())
        .withColumn("visit_month", truncate_to_month())
    )
    dated_visits = materialize(
        dated_visits.select(
            "visit_id", *PATIENT_KEY, "visit_month", "visit_type"
        ).distinct()
    )
    visit_counts = dated_visits.groupBy(*PATIENT_KEY).agg(
        F.count("*").alias("n_visits")
    )
    profiles = materialize(
        _build_patient_profiles(patients, facilities).join(visit_counts, PATIENT_KEY)
    )
    groups = profiles.groupBy("profile").agg(
        F.count("*").alias("n_patients"), F.sum("n_visits").alias("n_visits")
    )
    groups = materialize(groups)
    is_suppressed = F.col("n_patients") < min_group_size
    totals = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ("n_patients", "n_visits")
    )
    output.write("withheld", groups.filter(is_suppressed).agg(*totals))
    released_profiles = join_dimension(
        profiles, groups.filter(~is_suppressed), ["profile"], "left_semi"
    )
    pseudonymised_profiles = released_profiles.withColumn(
        "pseudonym", F.sha2(F.concat_ws(":", F.lit(secret), *PATIENT_KEY), 256)
    )
    released_visits = join_splitting_hot_keys(
        dated_visits, pseudonymised_profiles, PATIENT_KEY
    )
    return output.save(
        "visits",
        released_visits.select("pseudonym", "profile.*", "visit_month", "visit_type"),
    )


def _build_patient_profiles(patients: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return each patient's quasi-identifiers as a ``profile`` struct, so that null fields compare as equal."""
    details = drop_incomplete_patient_keys(patients).select(
        *PATIENT_KEY, *LATEST_RECORD_ORDER, "gender", "birthdate"
    )
    latest_df = deduplicate_by_max(details, PATIENT_KEY, LATEST_RECORD_ORDER)
    with_district_df = join_dimension(
        latest_df, facilities.select("site_id", "district"), ["site_id"], "left"
    )
    normalised_gender = F.upper(F.trim("gender"))
    birth_year = F.year("birthdate")
    gender = F.when(normalised_gender.isin("F", "M"), normalised_gender).otherwise(
        UNKNOWN_GENDER
    )
    generalised_df = with_district_df.withColumns(
        {"gender": gender, "birth_decade": birth_year - F.pmod(birth_year, F.lit(10))}
    )
    return generalised_df.select(
        *PATIENT_KEY, F.struct(*QUASI_IDENTIFIER_COLUMNS).alias("profile")
    )
