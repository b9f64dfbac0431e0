"""Tests for refreshing and reloading staging tables."""

import pytest

from tests.support.frames import column
from tests.support.plans import INJECTED_FAILURE_MESSAGE, inject_task_failure
from wardledger.errors import SchemaError
from wardledger.plans.periods import PREVIOUS_QUARTER, QUARTER
from wardledger.plans.staging.area import StagingArea
from wardledger.storage.scratch import scratch_database


@pytest.fixture
def catalog_database(spark):
    with scratch_database(spark) as name:
        yield name


def make_site_visits(make, visit_site_pairs):
    return make.table(
        "visits",
        "visit_id site_id event_ts",
        [(*visit, "2024-10-05") for visit in visit_site_pairs] * 2,
    )


def read_staged_ids(staging):
    return sorted(column(staging.read("visits").select("visit_id")))


def test_refresh_overwrites_all_previous_rows(spark, make, catalog_database):
    staging = StagingArea(spark, catalog_database)
    visits_df = make_site_visits(make, [(1, 1), (2, 9), (3, None)])
    staging.refresh({"visits": visits_df}, make.sites(1), QUARTER)
    assert read_staged_ids(staging) == [1]
    staging.refresh({"visits": visits_df}, make.sites(1), PREVIOUS_QUARTER)
    assert read_staged_ids(staging) == []
    assert staging.read("visits").dtypes == visits_df.dtypes


def test_reload_is_idempotent_and_overwrites_only_selected_sites(
    spark, make, catalog_database
):
    staging = StagingArea(spark, catalog_database, by_site=True)
    staging.refresh(
        {"visits": make_site_visits(make, [(1, 1), (2, 2), (3, 3)])},
        make.sites(1, 2, 3),
        QUARTER,
    )
    untouched_files = {
        path for path in staging.read("visits").inputFiles() if "site_id=1/" in path
    }
    new_visits_df = make_site_visits(make, [(11, 1), (12, 2)])

    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        staging.reload_sites(
            "visits", inject_task_failure(new_visits_df), make.sites(2, 3), QUARTER
        )
    assert read_staged_ids(staging) == [1, 2, 3]
    for _ in range(2):
        staging.reload_sites("visits", new_visits_df, make.sites(2, 3), QUARTER)
        assert read_staged_ids(staging) == [1, 12]
    assert untouched_files and untouched_files < set(
        staging.read("visits").inputFiles()
    )


def test_reload_rejects_table_not_partitioned_by_site(spark, make, catalog_database):
    staging = StagingArea(spark, catalog_database)
    visits_df = make_site_visits(make, [(1, 1), (2, 2)])
    staging.refresh({"visits": visits_df}, make.sites(1, 2), QUARTER)
    with pytest.raises(SchemaError, match="not partitioned by site"):
        staging.reload_sites("visits", visits_df, make.sites(2), QUARTER)
    assert read_staged_ids(staging) == [1, 2]
