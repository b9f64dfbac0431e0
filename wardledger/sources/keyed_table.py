"""Upserts on plain Parquet, which does not support ``MERGE``."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.operators.frames import all_of
from wardledger.operators.survivors import deduplicate_by_max
from wardledger.sources.buckets import collect_bucket_ids
from wardledger.sources.row_log import COMPACTION_THRESHOLD, AppendOnlyLog
from wardledger.storage.folders import Folder


class KeyedTable:
    """A merge-on-read table, stored as a change log that resolves to the latest row for each key.

    An upsert writes only the changed rows, regardless of table size. Rewriting a version replaces it, so replaying
    a streaming batch is idempotent. Older rows are bucketed by ``bucket_by``, which defaults to a hash of the key
    and must have the same value for all rows with the same key.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        fold_every: int = COMPACTION_THRESHOLD,
        bucket_by: Column | None = None,
    ) -> None:
        self.folder = folder
        self.keys = list(keys)
        key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
        self.bucket_by = key_hash if bucket_by is None else bucket_by
        log_schema = f"{schema}, _version bigint, _deleted boolean"
        self._log = AppendOnlyLog(
            folder, log_schema, self.bucket_by, fold_every, self._condensed
        )

    def next_version(self) -> int:
        """Return the latest stored version plus one, or 0 for a new table."""
        return max(self._log.versions(), default=-1) + 1

    def read(
        self, before: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one before the latest version, optionally limited to ``buckets``."""
        log_df = self._log.read(before, buckets)
        versions = self._log.versions(before)
        snapshot_df = log_df.filter(~F.col("_deleted"))
        if len(versions) > 1:
            # The oldest segment holds most rows; an anti join avoids shuffling it when there are few changes.
            is_change = F.col("_version") > versions[0]
            unchanged_df = self._by_key(
                snapshot_df.filter(~is_change), log_df.filter(is_change), "left_anti"
            )
            snapshot_df = unchanged_df.unionByName(
                self._newest(log_df.filter(is_change))
            )
        return snapshot_df.drop("_version", "_deleted")

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of :meth:`read` whose keys appear in ``keys_df``, scanning only their buckets."""
        log_df = self._log.read(before, collect_bucket_ids(keys_df, self.bucket_by))
        matched_df = self._by_key(
            log_df, keys_df.select(self.keys).distinct(), "left_semi"
        )
        return self._newest(matched_df).drop("_version", "_deleted")

    def upsert(
        self, version: int, df: DataFrame, delete_where: Column | None = None
    ) -> None:
        """Write ``df`` (at most one row per key) as a version. Rows matching ``delete_where`` delete their key."""
        is_deleted = F.lit(False) if delete_where is None else delete_where
        self._log.append(
            version,
            df.withColumns({"_version": F.lit(version), "_deleted": is_deleted}),
        )

    def _condensed(self, log_df: DataFrame, includes_oldest: bool) -> DataFrame:
        """Compact log rows to one per key, keeping tombstones as long as an older segment may contain their keys."""
        return (
            self._newest(log_df)
            if includes_oldest
            else deduplicate_by_max(log_df, self.keys, ["_version"])
        )

    def _newest(self, log_df: DataFrame) -> DataFrame:
        return deduplicate_by_max(log_df, self.keys, ["_version"]).filter(
            ~F.col("_deleted")
        )

    def _by_key(self, left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
        """Join on the key columns with null-safe equality, matching how grouping treats nulls."""
        join_condition = all_of(
            F.col(f"rows.{key}").eqNullSafe(F.col(f"other.{key}")) for key in self.keys
        )
        return left_df.alias("rows").join(right_df.alias("other"), join_condition, how)
