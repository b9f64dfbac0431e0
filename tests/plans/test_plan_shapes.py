"""Tests for physical plan properties that query results on small tables cannot verify."""

import pytest

from tests.support.plans import get_physical_plan
from wardledger.catalog import discover_queries

QUERIES = discover_queries()


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        (
            "site_fanout_report",
            "GreaterThanOrEqual(event_ts,2024-10-01T00:00), LessThan(event_ts,2025-01-01T00:00)",
        ),
        ("clean_patients", "IsNotNull(patient_id)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, name, pushed):
    assert pushed in get_physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name", ["site_fanout_report", "requested_site_reports", "orphan_records"]
)
def test_unused_note_column_is_pruned(spark, sample_dir, name):
    assert "note" not in get_physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize("name", ["clean_patients", "first_visit_per_patient"])
def test_uses_partial_aggregation_and_single_shuffle(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert plan.count("hashpartitioning") == 1
    assert "partial_" in plan
