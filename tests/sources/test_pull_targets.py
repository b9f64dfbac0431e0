"""Tests for Parquet targets that store numbered pulls."""

from wardledger.sources.pull_targets import ParquetTarget


def test_stream_appends_to_same_pull_after_rewrite(make, folder):
    target = ParquetTarget(folder / "target")
    target.put_part(make.values("bigint", [1, 1]), "stream", "batch-0")
    target.put_pulls(target.read().distinct())
    target.put_part(make.values("bigint", [2]), "stream", "batch-1")
    assert sorted(target.read().collect()) == [(1, 1), (2, 1)]
