"""Fuzzy matching of likely duplicate patient records without relying on shared identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.ids import trim_to_null
from wardledger.operators.joins import join_splitting_hot_keys
from wardledger.operators.similarity import find_similar_text_pairs
from wardledger.storage.scratch import materialize


def find_near_duplicates(patients: DataFrame) -> DataFrame:
    """Find record pairs from different registrations with the same birthdate and names within edit distance 2.

    Distinct names are matched first, then expanded to registrations and finally to records. This keeps the cost of
    skewed keys (a very common birthdate, or a registration with many records) proportional to the pairs they produce.
    """
    full_name = F.lower(
        F.concat(
            trim_to_null(F.col("given_name")),
            F.lit(" "),
            trim_to_null(F.col("family_name")),
        )
    )
    # Treat a record with a null site_id or patient_id as a separate registration.
    registration_key = F.coalesce(
        F.concat("site_id", F.lit("/"), "patient_id"), F.col("record_id").cast("string")
    )
    projected = patients.select(
        F.col("birthdate").alias("block"),
        full_name.alias("text"),
        registration_key.alias("owner"),
        "site_id",
        "record_id",
    )
    records = materialize(projected.dropna(subset=["block", "text"]).distinct())
    distinct_names = records.groupBy("block", "text").agg(
        (F.min("owner") != F.max("owner")).alias("shared")
    )
    exact_matches = distinct_names.filter("shared").select(
        "block", "text", "text", F.lit(0)
    )
    pairs = find_similar_text_pairs(distinct_names.drop("shared")).union(exact_matches)

    pairs = _expand_pairs(
        pairs, records.select("block", "text", "owner").distinct(), ["text"]
    )
    registration_a = F.col("owner_a")
    registration_b = F.col("owner_b")
    pairs = pairs.filter(
        F.when(F.col("distance") == 0, registration_a < registration_b).otherwise(
            registration_a != registration_b
        )
    )
    return _expand_pairs(pairs, records, ["text", "owner"]).select(
        F.least("record_id_a", "record_id_b").alias("record_a"),
        F.greatest("record_id_a", "record_id_b").alias("record_b"),
        "distance",
        F.coalesce(F.col("site_id_a") == F.col("site_id_b"), F.lit(False)).alias(
            "same_site"
        ),
    )


def _expand_pairs(
    pairs: DataFrame, members: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join both sides of each pair to ``members``, suffixing the joined columns with ``_a`` or ``_b``."""
    for side in "ab":
        suffixed = members.withColumnsRenamed(
            {column: f"{column}_{side}" for column in members.drop("block").columns}
        )
        pairs = join_splitting_hot_keys(
            suffixed, pairs, ["block", *(f"{key}_{side}" for key in join_keys)]
        )
    return pairs
