"""Unsupervised record linkage without national IDs, based on Fellegi and Sunter, "A theory for record linkage", 1969.

The model needs the number of registration pairs with each agreement pattern. These are counted without generating
pairs: n registrations that are equal on a set of fields form n(n-1)/2 pairs that agree on at least those fields, and
inclusion-exclusion converts these totals to exact pattern counts. Linking also avoids pairwise comparison by giving
each record a match key for every minimal set of its values with sufficient match weight. Null values never agree.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.functions.ids import trim_to_null
from wardledger.operators.cleaning import (
    LATEST_RECORD_ORDER,
    drop_incomplete_patient_keys,
)
from wardledger.operators.joins import join_splitting_hot_keys
from wardledger.operators.spelling import hash_deletion_variants, correct_typos
from wardledger.operators.survivors import deduplicate_by_max
from wardledger.plans.identity.clusters import (
    cluster_records,
    build_match_keys,
    build_registration_rule,
)
from wardledger.schemas import PATIENT_KEY
from wardledger.storage.scratch import materialize, storing_only_result

NAME_FIELDS = ("given_name", "family_name")
COMPARISON_FIELDS = (*NAME_FIELDS, "birthdate", "phone", "village")

# Row p flags the fields that agree in pattern p, where p is a bitmask over the comparison fields.
AGREEMENT_PATTERNS = np.array(
    [
        [pattern >> bit & 1 for bit in range(len(COMPARISON_FIELDS))]
        for pattern in range(2 ** len(COMPARISON_FIELDS))
    ],
    bool,
)

EM_ITERATIONS = 500
EPSILON = 1e-15


@dataclass(frozen=True)
class LinkageModel:
    """The prior match probability and per-field agreement probabilities for matches (m) and non-matches (u)."""

    match_share: float
    agree_if_same: np.ndarray
    agree_by_chance: np.ndarray

    def match_probability(self) -> np.ndarray:
        """Return the posterior match probability of each agreement pattern."""
        joint_match = self.match_share * _compute_pattern_likelihoods(
            self.agree_if_same
        )
        return joint_match / (
            joint_match
            + (1 - self.match_share)
            * _compute_pattern_likelihoods(self.agree_by_chance)
        )

    def evidence(self, field: str, term_frequency: Column) -> Column:
        """Return the increase in match log odds when ``field`` agrees on a value with the given relative frequency."""
        field_index = COMPARISON_FIELDS.index(field)
        m = self.agree_if_same[field_index]
        u = self.agree_by_chance[field_index]
        return F.log(float(m * (1 - u) / (1 - m)) / term_frequency)

    def evidence_needed(self, threshold: float) -> float:
        """Return the log-odds increase that takes a pair with no agreeing fields to match probability ``threshold``."""
        baseline_prob = self.match_probability()[0]
        return float(
            np.log(threshold / (1 - threshold) * (1 - baseline_prob) / baseline_prob)
        )


@storing_only_result
def comparable_records(patients: DataFrame) -> DataFrame:
    """Normalise records for comparison: lowercase, trim, convert empty strings to null and correct typos in names."""
    normalised_columns = (
        F.lower(trim_to_null(F.col(field).cast("string"))).alias(field)
        for field in COMPARISON_FIELDS
    )
    records = patients.select(
        *PATIENT_KEY, *LATEST_RECORD_ORDER, "treatment_start", *normalised_columns
    ).distinct()
    return correct_typos(records, NAME_FIELDS)


def count_patterns(records: DataFrame) -> list[int]:
    """Count the registration pairs with each exact agreement pattern, using the latest record per registration."""
    latest_values = deduplicate_by_max(
        drop_incomplete_patient_keys(records), PATIENT_KEY, LATEST_RECORD_ORDER
    ).select(*COMPARISON_FIELDS)
    group_size = F.col("count").cast("decimal(18,0)")
    ordered_pair_counts = (
        _explode_by_pattern(latest_values)
        .groupBy("pattern", F.xxhash64(*_mask_by_pattern(COMPARISON_FIELDS)))
        .count()
        .filter(F.col("count") > 1)
        .groupBy("pattern")
        .agg(F.sum(group_size * (group_size - 1)))
    )
    counts = [0] * len(AGREEMENT_PATTERNS)
    for pattern, n_ordered_pairs in ordered_pair_counts.collect():
        counts[pattern] = int(n_ordered_pairs) // 2
    for bit in range(len(COMPARISON_FIELDS)):
        for subpattern in np.flatnonzero(~AGREEMENT_PATTERNS[:, bit]):
            counts[subpattern] -= counts[subpattern | 1 << bit]
    return counts


def fit_linkage(records: DataFrame) -> LinkageModel:
    """Fit the model to the output of :func:`comparable_records` by expectation-maximisation.

    The initial prior assumes roughly one match per registration.
    """
    counts = np.array(count_patterns(records), float)
    n_pairs = max(counts.sum(), 1)
    model = LinkageModel(
        0.5 / np.sqrt(n_pairs),
        np.full(len(COMPARISON_FIELDS), 0.9),
        _estimate_agreement_rates(counts),
    )
    for _ in range(EM_ITERATIONS):
        expected_matches = counts * model.match_probability()
        prior = float(np.clip(expected_matches.sum() / n_pairs, EPSILON, 0.5))
        model = LinkageModel(
            prior,
            _estimate_agreement_rates(expected_matches),
            _estimate_agreement_rates(counts - expected_matches),
        )
    return model


def link_people(
    records: DataFrame, model: LinkageModel, threshold: float = 0.9
) -> DataFrame:
    """Assign each record from :func:`comparable_records` a ``person_id`` and that person's record and site counts.

    ``counted`` is true for exactly one record per treated person, the one with the latest treatment start.
    Counting these records gives the number of people ever treated, each attributed to the site where they last started.
    """
    match_keys = materialize(
        build_match_keys(records, [build_registration_rule()]).union(
            _build_confident_match_keys(records, model, threshold)
        )
    )
    start_sort_key = F.when(
        F.col("treatment_start").isNotNull(), F.struct("treatment_start", "record_id")
    )
    linked = cluster_records(
        records,
        match_keys,
        [*PATIENT_KEY, "treatment_start"],
        F.min("record_id").alias("person_id"),
        F.count("*").alias("n_records"),
        F.count_distinct("site_id").alias("n_sites"),
        F.max(start_sort_key)["record_id"].alias("last_began"),
    )
    is_latest_start = F.col("record_id").eqNullSafe(F.col("last_began"))
    return linked.withColumn("counted", is_latest_start).drop("last_began")


def _build_confident_match_keys(
    records: DataFrame, model: LinkageModel, threshold: float
) -> DataFrame:
    """Build a key for each minimal set of a record's values that meets the threshold even if all other fields differ.

    Twins can agree on every field except given name, so keys that omit it still require given names within one typo.
    """
    weights = _mask_by_pattern(f"{field}_evidence" for field in COMPARISON_FIELDS)
    margin = sum(map(F.zeroifnull, weights)) - model.evidence_needed(threshold)
    minimal_patterns = _explode_by_pattern(_with_match_weights(records, model)).filter(
        (margin >= 0) & (margin < F.least(*weights))
    )
    given_name, *other_fields = _mask_by_pattern(COMPARISON_FIELDS)
    name_variants = F.explode_outer(
        F.when(given_name.isNull(), hash_deletion_variants(F.col("given_name")))
    )
    match_key = F.to_json(
        F.array(given_name, *other_fields, F.col("similar_name").cast("string"))
    )
    return minimal_patterns.withColumn("similar_name", name_variants).select(
        "record_id", match_key.alias("key")
    )


def _with_match_weights(records: DataFrame, model: LinkageModel) -> DataFrame:
    """Add a ``<field>_evidence`` match weight for each field, adjusted for term frequency.

    Rare values weigh more than frequent ones such as a common name, a clinic's phone number or a 1 January birthdate.
    A value's frequency excludes the pair being compared and is smoothed towards the field's u probability.
    """
    n_records = records.count()
    field_values = records.unpivot(
        [], list(COMPARISON_FIELDS), "field", "value"
    ).dropna()
    frequent_values = materialize(
        field_values.groupBy("field", "value").count().filter(F.col("count") > 2)
    )
    for field, u in zip(COMPARISON_FIELDS, model.agree_by_chance.tolist(), strict=True):
        value_counts = frequent_values.filter(F.col("field") == field).select(
            F.col("value").alias(field), "count"
        )
        term_frequency = (F.zeroifnull(F.col("count") - 2) + 1) / (n_records + 1 / u)
        with_counts = join_splitting_hot_keys(records, value_counts, [field], "left")
        records = with_counts.withColumn(
            f"{field}_evidence", model.evidence(field, term_frequency)
        ).drop("count")
    return records


def _explode_by_pattern(records: DataFrame) -> DataFrame:
    """Explode each record into one row per ``pattern`` whose fields are all non-null in that record."""
    non_null_mask = sum(
        F.when(F.col(field).isNotNull(), 1 << bit).otherwise(0)
        for bit, field in enumerate(COMPARISON_FIELDS)
    )
    exploded = records.withColumn(
        "pattern", F.explode(F.sequence(F.lit(0), F.lit(len(AGREEMENT_PATTERNS) - 1)))
    )
    return exploded.filter(
        F.col("pattern").bitwiseAND(non_null_mask) == F.col("pattern")
    )


def _mask_by_pattern(columns: Iterable[str]) -> list[Column]:
    """Return one column per field, set to null unless the row's ``pattern`` includes that field."""
    return [
        F.when(F.col("pattern").bitwiseAND(1 << bit) > 0, F.col(name))
        for bit, name in enumerate(columns)
    ]


def _compute_pattern_likelihoods(agreement_rates: np.ndarray) -> np.ndarray:
    return np.where(AGREEMENT_PATTERNS, agreement_rates, 1 - agreement_rates).prod(
        axis=1
    )


def _estimate_agreement_rates(pair_counts: np.ndarray) -> np.ndarray:
    """Estimate each field's agreement rate, with additive smoothing of 0.5 so that no rate is 0 or 1."""
    return np.clip(
        (pair_counts @ AGREEMENT_PATTERNS + 0.5) / (pair_counts.sum() + 1),
        EPSILON,
        1 - EPSILON,
    )
