"""Tests that outputs are written atomically and pre-existing data is never deleted."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.frames import column
from tests.support.plans import INJECTED_FAILURE_MESSAGE, crash, inject_task_failure
from wardledger.storage.folders import INCOMING_DIR, REPLACED_DIR, Folder
from wardledger.storage.scratch import (
    materialize,
    get_scratch_root,
    short_lived_copies,
    storing_only_result,
)
from wardledger.storage.shipping import ARCHIVE_NAME, ship_package


def test_overwrite_archives_previous_table_in_hidden_folder(spark, make, folder):
    folder.save("table", make.values("int", [1]))
    assert column(folder.save("table", make.values("int", [2]))) == [2]
    assert folder.names() == ["table"]
    (archived_name,) = folder.names(f"{REPLACED_DIR}/*")
    assert column(spark.read.parquet(folder.path_of(archived_name))) == [1]


def test_failed_save_preserves_table_and_leaves_no_temp_files(
    spark, make, folder, tmp_path
):
    folder.save("table", make.values("int", [1]))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        folder.save("table", inject_task_failure(make.values("int", [2])))
    assert column(spark.read.parquet(folder.path_of("table"))) == [1]
    assert [path.name for path in tmp_path.iterdir()] == ["table"]


def test_recover_completes_interrupted_replace(folder, monkeypatch):
    folder.write_text("current", "old")
    folder.write_text("next", "new")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Folder, "set_aside", crash)
        folder.replace("next", "current")
    folder.recover()
    assert (folder.names(), folder.read_text("current")) == (["current"], "new")


def test_interrupted_replace_does_not_overwrite_newer_output(folder):
    (folder / INCOMING_DIR).write_text("report", "left by a run that stopped")
    for name in ("newer", "other", "next"):
        folder.write_text(name, name)
    folder.replace("newer", "report")
    folder.replace("next", "other")
    folder.recover()
    assert folder.read_text("report") == "newer"


def test_rejects_path_traversal(folder):
    with pytest.raises(ValueError, match="leads out"):
        folder.set_aside("../neighbour")


def test_write_text_does_not_overwrite_existing_file(folder):
    folder.write_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.write_text("note", "second")
    assert folder.read_text("note") == "first"


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(fake_session)


def test_short_lived_copies_are_deleted_on_context_exit(spark, folder, tmp_path):
    with short_lived_copies(folder):
        assert all(
            folder.path in path for path in materialize(spark.range(3)).inputFiles()
        )
    assert list(tmp_path.iterdir()) == []


def test_nested_jobs_retain_only_outer_result(spark, folder, tmp_path):
    @storing_only_result
    def duplicate_rows(df):
        return materialize(df).union(materialize(df))

    with short_lived_copies(folder):
        result_df = storing_only_result(
            lambda: duplicate_rows(duplicate_rows(spark.range(3)))
        )()
        assert len(list(tmp_path.rglob("rows-*"))) == 1
        assert result_df.count() == 12


def test_package_is_shipped_to_executors_once(spark):
    for _ in range(2):
        ship_package(spark)
    assert (
        sum(path.endswith(ARCHIVE_NAME) for path in spark.sparkContext.listFiles) == 1
    )
