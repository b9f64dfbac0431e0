"""An append-only Parquet log with idempotent batch writes and tiered compaction."""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardledger.sources.buckets import (
    get_bucket_paths,
    in_buckets,
    read_parquet_paths,
    save_bucketed,
)
from wardledger.storage.folders import Folder

COMPACTION_THRESHOLD = 8


class LogSegment(NamedTuple):
    """A segment covering versions ``first`` through ``last`` that has been compacted ``tier`` times."""

    last: int
    tier: int
    first: int

    @property
    def name(self) -> str:
        """The segment's folder name."""
        return f"{self.last:012d}-{self.tier}-{self.first:012d}"


class AppendOnlyLog:
    """An append-only table written as one Parquet segment per version. Rewriting the latest version overwrites it.

    Every ``fold_every`` segments of a tier are compacted into one segment of the next tier, so write amplification is
    logarithmic. Compacted segments are bucketed by the integer expression ``bucket_by``, so a read of selected buckets
    scans only those buckets and the last few batches. ``condense(df, is_oldest)`` returns the rows to retain during
    compaction, where ``is_oldest`` indicates whether the input includes the oldest segment.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        bucket_by: Column,
        fold_every: int = COMPACTION_THRESHOLD,
        condense: Callable[[DataFrame, bool], DataFrame] = lambda df, _: df,
    ) -> None:
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.bucket_by = bucket_by
        self.fold_every = max(fold_every, 2)
        self.condense = condense

    def versions(self, before: int | None = None) -> list[int]:
        """Return the last version of each live segment, in ascending order."""
        return [segment.last for segment in self._live(before)]

    def read(
        self, before: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read all or selected buckets. ``before`` is an exclusive bound and must be the latest or next version."""
        df = self._scan(self._live(before), buckets)
        return df if buckets is None else df.filter(in_buckets(self.bucket_by, buckets))

    def read_newest(self, version: int) -> DataFrame:
        """Read the most recently appended version, which is never compacted."""
        return self._scan([LogSegment(version, 0, version)])

    def append(self, version: int, df: DataFrame) -> None:
        """Cast rows to the log's schema and write them as the next version, or overwrite the latest version."""
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        self.folder.write(LogSegment(version, 0, version).name, df.select(columns))
        # Superseded segments are retained for one version after compaction so that in-flight reads can finish.
        for superseded in set(self._parts()) - set(self._live()):
            self.folder.discard(superseded.name)
        # Compact only earlier versions, since the current one may still be rewritten.
        while (
            len(segments := self._live(version)[-self.fold_every :]) == self.fold_every
            and segments[0].tier == segments[-1].tier
        ):
            compacted_df = self.condense(
                self._scan(segments), segments[0] == self._live()[0]
            )
            save_bucketed(
                self.folder,
                LogSegment(
                    segments[-1].last, segments[0].tier + 1, segments[0].first
                ).name,
                compacted_df,
                self.bucket_by,
            )

    def _parts(self) -> list[LogSegment]:
        return sorted(
            LogSegment(*map(int, name.split("-")))
            for name in self.folder.names("[0-9]*-*")
        )

    def _live(self, before: int | None = None) -> list[LogSegment]:
        """Return the most compacted segments that cover each version exactly once, oldest first."""
        live_segments = []
        for segment in reversed(self._parts()):
            if before is None or segment.last < before:
                live_segments.insert(0, segment)
                before = segment.first
        return live_segments

    def _scan(
        self, segments: list[LogSegment], buckets: Collection[int] | None = None
    ) -> DataFrame:
        segment_paths = (
            get_bucket_paths(
                self.folder, segment.name, buckets if segment.tier else None
            )
            for segment in segments
        )
        return read_parquet_paths(
            self.folder.spark,
            self.schema,
            [path for paths in segment_paths for path in paths],
        )
