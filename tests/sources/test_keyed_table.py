"""Tests for the key-value semantics of KeyedTable and for log compaction."""

import random

from pyspark.sql import functions as F

from tests.support.comparing import assert_same_rows
from wardledger.sources.keyed_table import KeyedTable
from wardledger.sources.row_log import AppendOnlyLog
from wardledger.storage.folders import REPLACED_DIR

SCHEMA = "key int, value int"
KEYS = [None, *range(6)]


def test_upserts_and_deletes_persist_across_compactions(make, folder):
    table = KeyedTable(folder, SCHEMA, ["key"], fold_every=2)
    rng = random.Random(3)
    expected_states = [{}]
    for version in range(8):
        changes = {
            key: rng.choice([None, version, version]) for key in rng.sample(KEYS, 4)
        }
        table.upsert(
            table.next_version(),
            make.frame(SCHEMA, changes.items()),
            F.col("value").isNull(),
        )
        expected_states.append(
            {
                key: value
                for key, value in (expected_states[-1] | changes).items()
                if value is not None
            }
        )
        assert_same_rows(table.read(before=version), list(expected_states[-2].items()))
        assert_same_rows(table.read(), list(expected_states[-1].items()))

    assert folder.names("*-2-*")
    lookup_keys_df = make.values("int", KEYS[:4] * 2).toDF("key")
    assert_same_rows(
        table.lookup(lookup_keys_df),
        [item for item in expected_states[-1].items() if item[0] in KEYS[:4]],
    )


def test_rewriting_version_replaces_it(make, folder):
    table = KeyedTable(folder, SCHEMA, ["key"], fold_every=1)
    table.upsert(0, make.frame(SCHEMA, [(1, 1)]))
    table.upsert(1, make.frame(SCHEMA, [(2, 2)]))
    table.upsert(1, make.frame(SCHEMA, [(3, 3)]))
    assert_same_rows(table.read(), [(1, 1), (3, 3)])


def test_lookup_prunes_history_to_matching_bucket(make, folder):
    table = KeyedTable(folder, SCHEMA, ["key"], fold_every=2)
    for version in range(3):
        table.upsert(
            version, make.frame(SCHEMA, [(key, version) for key in range(version, 20)])
        )
    result_df = table.lookup(make.values("int", [1]).toDF("key"))
    assert result_df.collect() == [(1, 1)]
    assert (
        sum("bucket=" in path for path in result_df.inputFiles())
        == 1
        < len(folder.names("*/bucket=*"))
    )


def test_space_amplification_is_bounded(spark, make, folder, tmp_path):
    log = AppendOnlyLog(folder, SCHEMA, F.col("value"), fold_every=2)
    for version in range(10):
        log.append(version, make.frame(SCHEMA, [(key, version) for key in range(10)]))
        assert spark.read.parquet(
            *map(str, tmp_path.rglob("*.parquet"))
        ).count() <= 3 * 10 * (version + 1)
    assert (
        log.read().count(),
        log.read(buckets={3, 9}).count(),
        len(log.versions()),
    ) == (100, 20, 3)


def test_compacted_parts_from_previous_run_are_archived_not_deleted(make, folder):
    for version in range(4):
        AppendOnlyLog(folder / "log", SCHEMA, F.col("value"), fold_every=2).append(
            version, make.frame(SCHEMA, [(1, version)])
        )
    assert len(folder.names(f"log/{REPLACED_DIR}/*")) == 2
