"""Entry points that run the identity resolution queries on a data directory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.operators.frames import create_literal_df
from wardledger.plans.identity.clusters import build_identity_clusters
from wardledger.plans.identity.linkage import (
    COMPARISON_FIELDS,
    comparable_records,
    fit_linkage,
    link_people,
)
from wardledger.plans.identity.near_duplicates import find_near_duplicates
from wardledger.plans.identity.transfers import resolve_transfer_chains
from wardledger.sources.tables import Tables


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient records that are linked transitively by shared identifiers."""
    return build_identity_clusters(Tables(spark, data_dir)["patients"])


def transfer_chain_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each transferred patient to their final registration."""
    return resolve_transfer_chains(Tables(spark, data_dir)["outcomes"])


def near_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record pairs with the same birthdate and identical or similar names."""
    return find_near_duplicates(Tables(spark, data_dir)["patients"])


def probabilistic_patient_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linkage model, use it to link records and flag one record per treated person."""
    records = comparable_records(Tables(spark, data_dir)["patients"])
    return link_people(records, fit_linkage(records))


def linkage_field_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's fitted m and u probabilities and its agreement and disagreement weights in bits."""
    model = fit_linkage(comparable_records(Tables(spark, data_dir)["patients"]))
    rates = zip(
        COMPARISON_FIELDS,
        model.agree_if_same.tolist(),
        model.agree_by_chance.tolist(),
        strict=True,
    )
    return create_literal_df(
        spark,
        [
            (field, m, u, math.log2(m / u), math.log2((1 - m) / (1 - u)))
            for field, m, u in rates
        ],
        "field string, agree_if_same double, agree_by_chance double, agreement_bits double, disagreement_bits double",
    )


def treated_people_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people ever treated per site, split by whether the national total attributes them to that site."""
    treated = probabilistic_patient_linkage(spark, data_dir).filter(
        F.col("treatment_start").isNotNull()
    )
    counts = treated.groupBy("site_id").agg(
        F.count_distinct("person_id").alias("n_treated"),
        F.count_if("counted").alias("n_counted_here"),
    )
    return counts.withColumn(
        "n_counted_elsewhere", F.col("n_treated") - F.col("n_counted_here")
    )
