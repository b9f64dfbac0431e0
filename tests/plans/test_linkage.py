"""Tests for record linkage against brute-force comparison and held-out national IDs and transfers."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tests.support.comparing import assert_same_rows, connect_duckdb
from wardledger.plans.identity.linkage import (
    COMPARISON_FIELDS,
    comparable_records,
    count_patterns,
    fit_linkage,
    link_people,
)
from wardledger.plans.identity.queries import (
    linkage_field_weights,
    probabilistic_patient_linkage,
    treated_people_by_site,
)
from wardledger.sources.tables import Tables

REGISTRATIONS_SQL = """
SELECT record_id, (site_id, patient_id), nullif(nullif(upper(trim(national_id)), ''), 'UNKNOWN'),
       lower(trim(given_name) || '/' || trim(family_name)) || '/' || birthdate
FROM patients WHERE site_id IS NOT NULL AND patient_id IS NOT NULL
QUALIFY record_id = max(record_id) OVER (PARTITION BY site_id, patient_id)
"""

TRANSFERS_SQL = """
SELECT (site_id, patient_id), (to_site_id, to_patient_id) FROM outcomes WHERE COLUMNS('(site|patient)_id') IS NOT NULL
"""


def build_component_lookup(edges):
    """Return a function that maps each node to its connected component's root, using union-find."""
    parent = {}

    def find_root(node):
        while node in parent:
            node = parent[node]
        return node

    for a, b in edges:
        if find_root(a) != find_root(b):
            parent[find_root(a)] = find_root(b)
    return find_root


def count_pairs_within_clusters(labels):
    return sum(size * (size - 1) // 2 for size in Counter(labels).values())


def test_pattern_counts_match_brute_force_comparison(make):
    # The patient records are synthetic.
    rng = random.Random(4)
    pools = [
        ["ama", "eli", None],
        ["banda", "phiri"],
        ["1990-01-01", "1985-05-05", None],
        ["1", "2", None],
        ["a", "b"],
    ]
    people = [[rng.choice(pool) for pool in pools] for _ in range(60)]
    expected = Counter(
        sum(
            1 << bit
            for bit in range(len(COMPARISON_FIELDS))
            if a[bit] is not None and a[bit] == b[bit]
        )
        for a, b in combinations(people, 2)
    )
    rows = [
        (record_id, 1, record_id, *person) for record_id, person in enumerate(people)
    ]
    patients_df = make.table(
        "patients",
        " ".join(["record_id site_id patient_id", *COMPARISON_FIELDS]),
        rows * 2,
    )
    assert count_patterns(patients_df) == [
        expected[pattern] for pattern in range(2 ** len(COMPARISON_FIELDS))
    ]


def test_links_agree_with_national_ids_and_transfers(spark, large_sample_dir):
    conn = connect_duckdb(large_sample_dir)
    record_ids, keys, national_ids, demographics = zip(
        *set(conn.execute(REGISTRATIONS_SQL).fetchall()), strict=True
    )
    person_by_record = dict(
        probabilistic_patient_linkage(spark, large_sample_dir)
        .select("record_id", "person_id")
        .collect()
    )
    person_ids = [person_by_record[record_id] for record_id in record_ids]
    national_id_edges = [
        edge for edge in zip(keys, national_ids, strict=True) if edge[1]
    ]
    reference_labels = list(
        map(
            build_component_lookup(
                national_id_edges + conn.execute(TRANSFERS_SQL).fetchall()
            ),
            keys,
        )
    )

    def compute_pair_overlap(labels, other_labels):
        joint_labels = [
            pair
            for pair in zip(labels, other_labels, strict=True)
            if pair[0] is not None
        ]
        return count_pairs_within_clusters(joint_labels) / count_pairs_within_clusters(
            label for label, _ in joint_labels
        )

    assert compute_pair_overlap(national_ids, person_ids) >= 0.85
    # Many patients move without a transfer record or a shared national ID. Exact matches on full name and birthdate
    # are very unlikely by chance, so use them to estimate the fraction of true links the reference data can confirm.
    assert (
        compute_pair_overlap(person_ids, reference_labels)
        / compute_pair_overlap(demographics, reference_labels)
        >= 0.95
    )


def test_each_record_has_one_person_and_each_treated_person_counts_once(
    spark, data_dir
):
    linked = probabilistic_patient_linkage(spark, data_dir).collect()
    record_ids = (
        connect_duckdb(data_dir)
        .execute("SELECT DISTINCT record_id FROM patients")
        .fetchall()
    )
    assert_same_rows([(row.record_id,) for row in linked], record_ids)
    treated_ids = {row.person_id for row in linked if row.treatment_start}
    assert sorted(row.person_id for row in linked if row.counted) == sorted(treated_ids)
    assert sum(
        site.n_counted_here
        for site in treated_people_by_site(spark, data_dir).collect()
    ) == len(treated_ids)


def test_field_weights_favor_agreement_and_increase_with_rarity(spark, sample_dir):
    weights = {
        row.field: row for row in linkage_field_weights(spark, sample_dir).collect()
    }
    assert all(
        row.agreement_bits > 0 > row.disagreement_bits for row in weights.values()
    )
    assert weights["phone"].agreement_bits > weights["given_name"].agreement_bits


def test_common_placeholder_values_do_not_cause_overlinking(spark, sample_dir):
    # The placeholder phone number is synthetic.
    patients_df = Tables(spark, sample_dir)["patients"]
    model = fit_linkage(comparable_records(patients_df))
    placeholders = {"phone": F.lit("000"), "birthdate": F.lit("1900-01-01")}
    linked_df = link_people(
        comparable_records(patients_df.withColumns(placeholders)), model
    )
    assert linked_df.agg(F.max("n_records")).first()[0] < 30


def test_precision_and_recall_against_ground_truth(make):
    # The patients are synthetic. One in ten has a twin who matches on every field except the given name.
    rng = random.Random(7)
    names = ["".join(rng.choices("abdegiklmnoprstu", k=6)) for _ in range(240)]
    people = []
    for household_id in range(2_500):
        birthdate = (
            f"{rng.randint(1950, 2010)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
        )
        household = [
            rng.choice(names[100:]),
            birthdate,
            f"555{household_id:05}",
            f"village {rng.randrange(60)}",
        ]
        people += [
            [given, *household]
            for given in rng.sample(names[:100], 1 + (household_id % 10 == 0))
        ]
    registrations = list(enumerate(people))
    for person_id, (given, family, birthdate, phone, village) in rng.sample(
        registrations, 900
    ):
        noisy_names = [
            name[1:] if rng.random() < 0.05 else name for name in (given, family)
        ]
        contact_details = [
            None if rng.random() < 0.3 else phone,
            "elsewhere" if rng.random() < 0.3 else village,
        ]
        registrations.append((person_id, [*noisy_names, birthdate, *contact_details]))
    rows = [
        (record_id, 1, record_id, *demographics)
        for record_id, (_, demographics) in enumerate(registrations)
    ]
    records_df = comparable_records(
        make.table(
            "patients",
            " ".join(["record_id site_id patient_id", *COMPARISON_FIELDS]),
            rows,
        )
    )
    person_by_record = dict(
        link_people(records_df, fit_linkage(records_df))
        .select("record_id", "person_id")
        .collect()
    )
    true_ids = [person_id for person_id, _ in registrations]
    predicted_ids = [person_by_record[i] for i in range(len(rows))]
    true_positives = count_pairs_within_clusters(
        zip(true_ids, predicted_ids, strict=True)
    )
    assert true_positives / count_pairs_within_clusters(predicted_ids) >= 0.98
    assert true_positives / count_pairs_within_clusters(true_ids) >= 0.95
