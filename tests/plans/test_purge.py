"""Tests for purging withdrawn patients from a store."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.comparing import assert_same_rows
from wardledger.plans.history.purge import COUNT_COLUMNS, purge
from wardledger.plans.history.upkeep import compact
from wardledger.sources.stores import FolderStore

KEY_COLUMNS = "site_id patient_id"


@pytest.fixture
def register(make):
    """Return a register where patient 7 has withdrawn from site 1 and a different patient has ID 7 at site 2."""
    return make.table("patients", KEY_COLUMNS, [(1, 8), (2, 7), (None, 7), (1, None)])


@pytest.fixture
def store(make, folder):
    central_store = FolderStore(folder / "central")
    for pull_number, patients in (
        (1, [(1, "7"), (1, "8"), (2, "7"), (None, "9")]),
        (2, [(1, "7"), (1, "7"), (1, "08")]),
    ):
        pull_df = make.table("patient_pulls", KEY_COLUMNS, patients).drop("pull_number")
        central_store.target("patients").append(
            pull_df, pull_number, f"run {pull_number}"
        )
    visits = [(1, 7)] * 9 + [(1, 8), (1, 8), (1, None), (1, 99), (2, 7), (None, 7)]
    central_store.rewrite("visits", make.table("visits", KEY_COLUMNS, visits))
    central_store.rewrite(
        "lab_results",
        make.table(
            "lab_results", KEY_COLUMNS, [(1, 7.0), (1, 7.5), (1, math.nan), (1, 1e30)]
        ),
    )
    transfers = [(2, 7, 1, 7), (1, 8, 2, 7), (1, 7, 1, 7)]
    central_store.rewrite(
        "outcomes",
        make.table("outcomes", f"{KEY_COLUMNS} to_site_id to_patient_id", transfers),
    )
    return central_store


def files(store):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(store.folder.path).rglob("*")
        if path.is_file()
    }


def assert_patient_purged_from_files(store):
    for path in files(store):
        if path.suffix == ".parquet":
            rows = pq.ParquetFile(path).read(KEY_COLUMNS.split()).to_pylist()
            assert not [
                row
                for row in rows
                if row["site_id"] == 1 and row["patient_id"] in (7, "7")
            ], path


def test_purge_deletes_only_withdrawn_patients_and_is_idempotent(
    store, register, folder, as_if_large
):
    expected = [
        ("patients", 1, 5, 4, 1, 0, 2),
        ("patients", 2, 1, 0, 1, 0, 0),
        ("patients", None, 1, 0, 1, 0, 0),
        ("visits", 1, 13, 9, 4, 0, 1),
        ("visits", 2, 1, 0, 1, 0, 0),
        ("visits", None, 1, 0, 1, 0, 0),
        ("lab_results", 1, 4, 1, 3, 0, 1),
        ("outcomes", 1, 2, 1, 1, 0, 1),
        ("outcomes", 2, 1, 0, 1, 1, 0),
    ]
    assert_same_rows(
        purge(store, "patients", register, folder / "audit").collect(), expected
    )
    transfers_df = store.read("outcomes").select(
        "site_id", "to_site_id", "to_patient_id"
    )
    assert_same_rows(transfers_df.collect(), [(2, 1, None), (1, 2, 7)])
    assert_patient_purged_from_files(store)
    audit_df = folder.spark.read.parquet(
        folder.path_of(*folder.names("audit/*/totals"))
    )
    assert audit_df.columns == ["table_name", "site_id", *COUNT_COLUMNS]
    assert_same_rows(audit_df.collect(), expected)

    target = store.target("patients")
    assert (
        target.read_pull(2).isEmpty()
        and target.holds(2, "run 2")
        and target.next_pull() == 3
    )

    mtimes_before = files(store)
    assert (
        purge(store, "patients", register, folder / "audit")
        .filter("rows_before <> rows_after")
        .isEmpty()
    )
    assert files(store) == mtimes_before


def test_rerun_completes_interrupted_purge_and_leaves_no_stale_copies(
    store, register, folder, monkeypatch
):
    compact(
        store.target("patients"), FolderStore(folder / "archive").target("patients")
    )
    original_rewrite = FolderStore.rewrite

    def fail_at_outcomes(self, table, rows):
        if table == "outcomes":
            raise OSError("the disk is full")
        original_rewrite(self, table, rows)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FolderStore, "rewrite", fail_at_outcomes)
        purge(store, "patients", register, folder / "audit")
    counts = purge(store, "patients", register, folder / "audit").collect()
    assert {row.table_name for row in counts if row.rows_erased} == {
        "outcomes",
        "patients",
    }
    assert_patient_purged_from_files(store)
    audit_df = folder.spark.read.parquet(
        *map(folder.path_of, folder.names("audit/*/visits"))
    )
    assert sum(row.rows_erased for row in audit_df.collect()) == 9
