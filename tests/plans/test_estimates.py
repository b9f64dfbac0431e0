"""Tests that approximate queries and samples stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

from tests.support.comparing import assert_same_rows, connect_duckdb
from wardledger.plans.monitoring.queries import (
    approx_patients_rollup,
    approx_upload_lag_quantiles,
)
from wardledger.plans.quality.queries import site_audit_sample
from wardledger.plans.quality.sampling import draw_audit_sample
from wardledger.plans.reconciliation.queries import approx_reconcile_screen
from wardledger.sources.tables import Tables

EXACT_PATIENT_COUNTS_SQL = """
SELECT site_id, period, count(DISTINCT patient)
FROM (SELECT site_id, (site_id, patient_id) AS patient,
             unnest([strftime(event_ts, '%Y-%m'), strftime(event_ts, '%Y'), 'all']) AS period
      FROM visits WHERE site_id IS NOT NULL AND patient_id IS NOT NULL AND event_ts IS NOT NULL)
GROUP BY period, ROLLUP (site_id)
"""

SORTED_LAGS_SQL = """
SELECT site_id, list_sort(list(floor((epoch_us(received_at) - epoch_us(event_ts)) / 1e6)))
FROM (SELECT DISTINCT * FROM visits WHERE site_id IS NOT NULL AND event_ts IS NOT NULL)
GROUP BY ROLLUP (site_id) HAVING count(*) > 0
"""

VISITED_PATIENTS_SQL = """
SELECT site_id, patient_id, count(DISTINCT visit_id),
       EXISTS (FROM patient_pulls p WHERE p.site_id = v.site_id AND p.patient_id = CAST(v.patient_id AS VARCHAR))
FROM visits v WHERE site_id IS NOT NULL AND patient_id IS NOT NULL GROUP BY site_id, patient_id
"""

POPULATIONS_SQL = """
SELECT site_id, list_sort(list(DISTINCT patient_id))
FROM patients WHERE site_id IS NOT NULL AND patient_id IS NOT NULL GROUP BY site_id
"""


def test_approx_patient_counts_are_within_tolerance(spark, data_dir):
    exact = {
        (site, period): count
        for site, period, count in connect_duckdb(data_dir)
        .execute(EXACT_PATIENT_COUNTS_SQL)
        .fetchall()
    }
    estimates = approx_patients_rollup(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in estimates], list(exact))
    for site, period, estimate in estimates:
        assert abs(estimate - exact[site, period]) <= max(2, 0.05 * exact[site, period])


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    lags_by_site = dict(connect_duckdb(data_dir).execute(SORTED_LAGS_SQL).fetchall())
    estimates = approx_upload_lag_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in estimates],
        [(site, len(lags)) for site, lags in lags_by_site.items()],
    )
    for site, n_visits, *quantiles in estimates:
        for probability, lag in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            lower_rank = bisect_left(lags_by_site[site], lag)
            upper_rank = bisect_right(lags_by_site[site], lag)
            assert lower_rank < upper_rank
            assert (
                lower_rank / n_visits - 0.005
                <= probability
                <= upper_rank / n_visits + 0.005
            )


def test_reconcile_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    is_loaded = {
        row[:3]: row[3]
        for row in connect_duckdb(data_dir).execute(VISITED_PATIENTS_SQL).fetchall()
    }
    screened = approx_reconcile_screen(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in screened], list(is_loaded))
    assert all(row.maybe_loaded for row in screened if is_loaded[row[:3]])
    false_positive_flags = [
        row.maybe_loaded for row in screened if not is_loaded[row[:3]]
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


def test_audit_sample_is_complete_weighted_and_unbiased(spark, data_dir):
    populations = dict(connect_duckdb(data_dir).execute(POPULATIONS_SQL).fetchall())
    draws_by_site, ranks = defaultdict(dict), []
    for site, draw_no, patient, n_population, weight in site_audit_sample(
        spark, data_dir
    ).collect():
        assert (n_population, weight) == (
            len(populations[site]),
            n_population / min(n_population, 10),
        )
        draws_by_site[site][patient] = draw_no
        ranks.append((populations[site].index(patient) + 0.5) / n_population)
    for site, patients in populations.items():
        assert sorted(draws_by_site[site].values()) == list(
            range(1, min(len(patients), 10) + 1)
        )
    assert abs(sum(ranks) - len(ranks) / 2) <= 1.5 * math.sqrt(len(ranks))


def test_audit_sample_ignores_row_order_and_duplicates(spark, sample_dir):
    patients_df = Tables(spark, sample_dir)["patients"]
    with_duplicates_df = patients_df.union(
        patients_df.filter("gender = 'F'")
    ).repartition(7)
    assert_same_rows(
        draw_audit_sample(with_duplicates_df, 3), draw_audit_sample(patients_df, 3)
    )
