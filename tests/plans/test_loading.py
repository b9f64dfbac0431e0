"""Tests for exactly-once loading of numbered pulls into Parquet and database targets."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support.comparing import assert_same_rows
from tests.support.frames import column
from tests.support.plans import INJECTED_FAILURE_MESSAGE, crash
from wardledger.plans.history.upkeep import compact
from wardledger.plans.loading.quarantine import clean_with_quarantine
from wardledger.plans.loading.register import merge_register, get_register_table
from wardledger.plans.loading.table_list import read_load_audit, load_tables
from wardledger.sources.pull_targets import (
    PULL_NUMBER_COLUMN,
    DatabaseTarget,
    ParquetTarget,
)

SCHEMA = "patient_id bigint, site_id bigint, gender string"
CLEANED_ROWS = [("1", 7, "F"), ("2", None, "Unknown")]


@pytest.fixture
def source(make):
    return make.frame(
        SCHEMA, [(1, 7, "F"), (1, 7, "F"), (2, None, None), (None, 7, "M")]
    )


@pytest.fixture(params=["folder", "database"])
def target(request, folder, database):
    return (
        ParquetTarget(folder / "patients")
        if request.param == "folder"
        else DatabaseTarget(database, "patients")
    )


def pulls(*pull_numbers):
    return [(*row, pull_number) for pull_number in pull_numbers for row in CLEANED_ROWS]


def test_failures_are_isolated_per_table_and_rerun_skips_loaded_tables(source, folder):
    sources = {"good": source, "unfit": source.drop("gender"), "blocked": source}
    targets = {"good": ParquetTarget(folder / "good")}

    def run_load():
        audit_df = load_tables(
            ["absent", *sources],
            sources.__getitem__,
            targets.__getitem__,
            folder,
            run="nightly",
        )
        return dict(audit_df.select("table_name", "status").collect())

    statuses = {
        "absent": "extract_failed",
        "good": "loaded",
        "unfit": "invalid_schema",
        "blocked": "load_failed",
    }
    assert run_load() == statuses
    targets["blocked"] = ParquetTarget(folder / "blocked")
    assert run_load() == statuses | {"blocked": "loaded"}
    assert [target.pulls() for target in targets.values()] == [[1], [1]]
    assert read_load_audit(folder).filter("seconds >= 0").count() == 8


def test_rejected_rows_are_quarantined_unchanged(source, folder):
    result = clean_with_quarantine(source, folder, prefer=["gender"])
    assert_same_rows(result.clean, CLEANED_ROWS)
    assert_same_rows(
        result.quarantine, [(1, 7, "F", "duplicate"), (None, 7, "M", "null_id")]
    )


def test_merge_register_tracks_inserts_updates_and_deletes(make, folder):
    register, history = get_register_table(folder), []
    for phones in (["1"], ["1"], [None], [], ["2"]):
        merge_register(
            make.table(
                "patients", "record_id patient_id phone", [(1, 5, p) for p in phones]
            ),
            register,
        )
        history += register.read().select("phone", "action").collect()
    assert history == [
        ("1", "inserted"),
        ("1", "unchanged"),
        (None, "updated"),
        (None, "deleted"),
        ("2", "inserted"),
    ]


def test_compaction_recovers_without_data_loss_and_is_idempotent(
    make, folder, monkeypatch
):
    target = ParquetTarget(folder / "target")
    archive = ParquetTarget(folder / "archive")
    history = [
        (record_id, "5", pull_number)
        for pull_number in (1, 4, 6)
        for record_id in (1, 2)
    ]
    target.put_pulls(
        make.table(
            "patient_pulls", f"record_id patient_id {PULL_NUMBER_COLUMN}", history
        )
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(target, "retire", crash)
        compact(target, archive)
    compact(target, archive)
    compacted_files = target.read().inputFiles()
    compact(target, archive)
    assert target.read().inputFiles() == compacted_files
    assert (archive.pulls(), target.pulls(), target.next_pull()) == ([1], [4, 6], 7)
    assert column(archive.read().unionByName(target.read()).select("record_id")) == [
        2,
        2,
        2,
    ]


def test_compaction_deletes_obsolete_target_files(make, folder, tmp_path):
    target = ParquetTarget(folder / "target")
    history = [
        (record_id, str(record_id // 2), pull_number)
        for pull_number in (1, 2, 3)
        for record_id in range(200)
    ]
    target.put_pulls(
        make.table(
            "patient_pulls", f"record_id patient_id {PULL_NUMBER_COLUMN}", history
        )
    )
    compact(target, ParquetTarget(folder / "archive"))
    assert {path.name for path in (tmp_path / "target").rglob("*.parquet")} == {
        path.rpartition("/")[2] for path in target.read().inputFiles()
    }
    assert target.read().count() == 200


def test_corrupt_parquet_pages_are_reported_as_extract_failure(
    spark, make, folder, tmp_path
):
    folder.write(
        "source", make.frame(SCHEMA, [(n, n, str(n)) for n in range(2_000)]).coalesce(1)
    )
    (valid_file,) = (tmp_path / "source").glob("*.parquet")
    # Corrupt the data pages but leave the footer, which stores the row count, intact.
    (tmp_path / "damaged").write_bytes(
        b"PAR1" + b"\xff" * 4_000 + valid_file.read_bytes()[4_004:]
    )

    def read_source(name):
        return spark.read.parquet(folder.path_of(name))

    audit_df = load_tables(
        ["source", "damaged"],
        read_source,
        lambda name: ParquetTarget(folder / "to" / name),
        folder,
    )
    assert_same_rows(
        audit_df.select("status", "rows_read"),
        [("loaded", 2_000), ("extract_failed", None)],
    )
