"""Deterministic clustering of records linked transitively by shared identifiers."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.functions.ids import trim_to_null
from wardledger.operators.frames import all_of
from wardledger.operators.graphs import group_by_shared_keys
from wardledger.operators.joins import join_splitting_hot_keys
from wardledger.schemas import PATIENT_KEY
from wardledger.storage.scratch import materialize

# Two records match under a rule if all of its expressions are non-null and equal between the records.
MatchRule = Sequence[Column]


def build_registration_rule() -> MatchRule:
    """Return the rule that matches records with the same site ID and patient ID."""
    return [F.col(column) for column in PATIENT_KEY]


def build_identifier_rules() -> list[MatchRule]:
    """Return rules matching on registration, national ID, or phone plus birthdate (since families share phones)."""
    national_id = F.translate(
        trim_to_null(F.col("national_id")), ascii_lowercase, ascii_uppercase
    )
    return [
        build_registration_rule(),
        [F.nullif(national_id, F.lit("UNKNOWN"))],
        [trim_to_null(F.col("phone")), F.col("birthdate")],
    ]


def build_match_keys(patients: DataFrame, rules: Sequence[MatchRule]) -> DataFrame:
    """Return ``(record_id, key)`` rows where two records share a key if and only if they match under some rule."""

    def build_key(rule_index: int, rule: MatchRule) -> Column:
        values = F.array(
            F.lit(str(rule_index)), *(value.cast("string") for value in rule)
        )
        return F.when(all_of(value.isNotNull() for value in rule), F.to_json(values))

    match_keys = F.array(
        *(build_key(rule_index, rule) for rule_index, rule in enumerate(rules))
    )
    return patients.select("record_id", F.explode(match_keys).alias("key")).dropna(
        subset="key"
    )


def cluster_records(
    patients: DataFrame,
    match_keys: DataFrame,
    columns: Sequence[str],
    *agg_exprs: Column
) -> DataFrame:
    """Return each distinct record with its ``columns`` and the cluster-level aggregates ``agg_exprs`` over them.

    A cluster is a connected component of records linked by shared ``match_keys``.
    """
    components = group_by_shared_keys(match_keys.toDF("node", "key")).withColumnRenamed(
        "node", "record_id"
    )
    records = (
        patients.select("record_id", *columns)
        .distinct()
        .join(components, "record_id", "left")
    )
    labelled = materialize(
        records.withColumn("component", F.coalesce("component", "record_id"))
    )
    cluster_stats = labelled.groupBy("component").agg(*agg_exprs)
    return join_splitting_hot_keys(labelled, cluster_stats, ["component"]).drop(
        "component"
    )


def build_identity_clusters(patients: DataFrame) -> DataFrame:
    """Return each record's cluster ID (the minimum record ID) and cluster size under :func:`build_identifier_rules`."""
    agg_exprs = [
        F.min("record_id").alias("cluster_id"),
        F.count("*").alias("n_records"),
        F.count_distinct("site_id").alias("n_sites"),
    ]
    return cluster_records(
        patients,
        build_match_keys(patients, build_identifier_rules()),
        ["site_id"],
        *agg_exprs
    ).drop("site_id")
