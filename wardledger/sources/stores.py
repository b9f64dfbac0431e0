"""Folder-backed and database-backed table stores, used as job sources and targets."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardledger.sources.jdbc import Database
from wardledger.sources.pull_targets import (
    PULL_NUMBER_COLUMN,
    DatabaseTarget,
    ParquetTarget,
)
from wardledger.storage.folders import SUPERSEDED_SUFFIX, Folder


@dataclass(frozen=True)
class FolderStore:
    """Tables stored as ``<folder>/<table>.parquet``."""

    folder: Folder

    def read(self, table: str) -> DataFrame:
        """Read a table with its current schema."""
        if self._has_pulls(table):
            return self.target(table).read()
        return self.folder.spark.read.parquet(self.folder.path_of(f"{table}.parquet"))

    def target(self, table: str) -> ParquetTarget:
        """Return the table as a load target for numbered pulls."""
        return ParquetTarget(self.folder / f"{table}.parquet")

    def has_table(self, table: str) -> bool:
        """Return whether a table exists."""
        return self.folder.exists(f"{table}.parquet")

    def rewrite(self, table: str, df: DataFrame) -> None:
        """Overwrite a table by swapping in a staged copy, preserving any partitioning by pull number."""
        with self.folder.draft() as staging_dir:
            if self._has_pulls(table):
                self.target(table).copy_with(df, self.folder / staging_dir)
            else:
                df.write.parquet(self.folder.path_of(staging_dir))
            self.folder.replace(staging_dir, f"{table}.parquet")

    def hand_over_old_copies(self, tables: Iterable[str]) -> None:
        """Move these tables' superseded data, from any job, out of the store to ``<folder>_superseded``."""
        for table in tables:
            self.target(table).folder.hand_over_replaced()
            self.folder.set_aside(f"{table}.parquet{SUPERSEDED_SUFFIX}")
        self.folder.hand_over_replaced()

    def _has_pulls(self, table: str) -> bool:
        return bool(self.target(table).folder.names(f"{PULL_NUMBER_COLUMN}=*"))


@dataclass(frozen=True)
class DatabaseStore:
    """Tables stored in a database, each read over ``readers`` connections."""

    database: Database
    readers: int = 1

    def read(self, table: str) -> DataFrame:
        """Read a table with its current schema, excluding any pull that is still being loaded."""
        return self.target(table).read()

    def target(self, table: str) -> DatabaseTarget:
        """Return the table as a load target for numbered pulls."""
        return DatabaseTarget(self.database, table, self.readers)


Store = FolderStore | DatabaseStore
