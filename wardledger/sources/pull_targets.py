"""Append-only target tables for numbered pulls, backed by Parquet or a database."""

import hashlib
import re
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardledger.errors import SchemaError
from wardledger.operators.frames import create_empty_df
from wardledger.sources.jdbc import Database, table_beside
from wardledger.storage.folders import Folder, write_and_count

PULL_NUMBER_COLUMN = "pull_number"
OWNER_PREFIX = "_owner-"


class PullTarget(ABC):
    """Interface for the target table of a load."""

    name: str

    @abstractmethod
    def latest_pull(self) -> int | None:
        """Return the highest pull number, or None if the table is empty or does not exist."""

    @abstractmethod
    def schema(self) -> StructType | None:
        """Return the table schema without the pull number column, or None if there is no schema yet."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all pulls."""

    @abstractmethod
    def append(self, df: DataFrame, pull_number: int, owner: str) -> int:
        """Atomically append ``df`` under ``pull_number`` for the run ``owner`` and return the number of rows written."""

    @abstractmethod
    def holds(self, pull_number: int, owner: str) -> bool:
        """Return whether the run ``owner`` has committed a pull with this number."""

    def next_pull(self) -> int:
        """Return the highest pull number plus one, or 1 for the first pull."""
        return (self.latest_pull() or 0) + 1

    def read_pull(self, pull_number: int | None) -> DataFrame:
        """Read one pull without scanning the others. Returns no rows if ``pull_number`` is None."""
        return self.read().filter(F.col(PULL_NUMBER_COLUMN) == F.lit(pull_number))


class ParquetTarget(PullTarget):
    """A Parquet table partitioned by pull number. Finding the latest pull lists one directory and reads no data.

    Each new pull is written with every column the table has ever had, so the latest pull defines the table schema
    and columns added later read as null in older pulls. ``initial_schema`` allows reading the table before its
    first pull. Each pull is committed with a marker file that identifies the run that owns it, so batch and
    streaming loads never mistake each other's pulls for their own.
    """

    def __init__(
        self, folder: Folder, initial_schema: StructType | None = None
    ) -> None:
        self.folder = folder
        self.name = folder.path.rpartition("/")[2].removesuffix(".parquet")
        self._schema_as_of: dict[int | None, StructType] = (
            {} if initial_schema is None else {None: initial_schema}
        )

    def pulls(self) -> list[int]:
        """Return the stored pull numbers in ascending order."""
        names = self.folder.names()
        if (
            unexpected_names := [
                name for name in names if not name.startswith(f"{PULL_NUMBER_COLUMN}=")
            ]
        ) or self.folder.is_file():
            raise SchemaError(
                f"{self.folder.path} is not partitioned by {PULL_NUMBER_COLUMN} {unexpected_names[:3]}; import it with put_pulls"
            )
        return sorted(int(name.partition("=")[2]) for name in names)

    def latest_pull(self) -> int | None:
        return max(self.pulls(), default=None)

    def next_pull(self) -> int:
        self.folder.recover()
        return super().next_pull()

    def schema(self) -> StructType | None:
        latest = self.latest_pull()
        if latest is not None and latest not in self._schema_as_of:
            reader = self.folder.spark.read.option("recursiveFileLookup", True)
            self._schema_as_of[latest] = reader.parquet(
                self.folder.path_of(f"{PULL_NUMBER_COLUMN}={latest}")
            ).schema
        return self._schema_as_of.get(latest)

    def read(self) -> DataFrame:
        table_schema = self.schema()
        if table_schema is None:
            raise FileNotFoundError(f"{self.folder.path} holds no pulls")
        spark = self.folder.spark
        read_schema = StructType(list(table_schema)).add(PULL_NUMBER_COLUMN, "integer")
        return (
            spark.read.schema(read_schema).parquet(self.folder.path)
            if self.pulls()
            else create_empty_df(spark, read_schema)
        )

    def holds(self, pull_number: int, owner: str) -> bool:
        return self.folder.exists(
            f"{PULL_NUMBER_COLUMN}={pull_number}/{_get_owner_marker(owner)}"
        )

    def append(self, df: DataFrame, pull_number: int, owner: str) -> int:
        df = self._with_table_columns(df)
        with self.folder.draft() as temp_dir:
            n_rows = write_and_count(df, self.folder.path_of(temp_dir))
            if n_rows:
                self._open(temp_dir, pull_number, owner)
        self._schema_as_of[self.latest_pull()] = df.schema
        return n_rows

    def put_part(self, df: DataFrame, owner: str, part_name: str) -> None:
        """Write one named part of an incrementally loaded pull, overwriting any part with the same name.

        The owner's first part allocates the next pull number.
        """
        df = self._with_table_columns(df)
        for pull_number in reversed(self.pulls()):
            if self.holds(pull_number, owner):
                (self.folder / f"{PULL_NUMBER_COLUMN}={pull_number}").write(
                    part_name, df
                )
                return
        with self.folder.draft() as temp_dir:
            df.write.parquet(self.folder.path_of(f"{temp_dir}/{part_name}"))
            self._open(temp_dir, self.next_pull(), owner)

    def put_pulls(self, df: DataFrame) -> None:
        """Write rows that already have a pull number, overwriting only the pulls present in ``df``.

        Use this to import another table's history or to repair existing pulls. Owner markers are preserved.
        """
        df = self._with_table_columns(df)
        with self.folder.draft() as temp_dir:
            df.write.partitionBy(PULL_NUMBER_COLUMN).parquet(
                self.folder.path_of(temp_dir)
            )
            for name in (self.folder / temp_dir).names():
                self._copy_owner(name, self.folder / temp_dir)
                self.folder.replace(f"{temp_dir}/{name}", name)
        self._schema_as_of[self.latest_pull()] = df.drop(PULL_NUMBER_COLUMN).schema

    def copy_with(self, df: DataFrame, destination: Folder) -> None:
        """Copy the table to a new folder with ``df`` as its data. Every pull keeps its number and owner, even if empty."""
        df.write.partitionBy(PULL_NUMBER_COLUMN).parquet(destination.path)
        for name in self.folder.names():
            if not destination.exists(name):
                create_empty_df(
                    destination.spark, df.drop(PULL_NUMBER_COLUMN).schema
                ).write.parquet(destination.path_of(name))
            self._copy_owner(name, destination)

    def retire(self, pull_number: int) -> None:
        """Remove a pull from the table."""
        self.folder.set_aside(f"{PULL_NUMBER_COLUMN}={pull_number}")

    def _copy_owner(self, partition_name: str, destination: Folder) -> None:
        for marker in self.folder.names(
            f"{partition_name}/{OWNER_PREFIX}*", hidden=True
        ):
            destination.write_text(marker, self.folder.read_text(marker))

    def _open(self, temp_dir: str, pull_number: int, owner: str) -> None:
        (self.folder / temp_dir).write_text(_get_owner_marker(owner), owner)
        self.folder.move(temp_dir, f"{PULL_NUMBER_COLUMN}={pull_number}")

    def _with_table_columns(self, df: DataFrame) -> DataFrame:
        table_schema = self.schema()
        if table_schema is None:
            return df
        stored_types = {
            column.name.lower(): column.dataType.simpleString()
            for column in table_schema
        }
        for column in df.schema:
            stored_type = stored_types.get(column.name.lower())
            incoming_type = column.dataType.simpleString()
            if stored_type not in (None, incoming_type):
                raise SchemaError(
                    f"{self.name}.{column.name} is stored as {stored_type} but arrived as {incoming_type}"
                )
        return create_empty_df(df.sparkSession, table_schema).unionByName(
            df, allowMissingColumns=True
        )


def _get_owner_marker(owner: str) -> str:
    return f"{OWNER_PREFIX}{hashlib.sha256(owner.encode()).hexdigest()[:32]}"


class DatabaseTarget(PullTarget):
    """A database table, created on first use. New source columns must be added by the table's owner.

    A pull is committed in chunks. Until the last chunk commits, its number is recorded in ``unfinished_<table>``,
    which hides it from reads through this class. The next load deletes any partial pull left by an interrupted load.
    """

    def __init__(self, database: Database, table: str, readers: int = 1) -> None:
        self.database = database
        self.name = table
        self.readers = readers
        self._unfinished = table_beside(
            table, "unfinished_" + re.sub(r"\W", "", table.rpartition(".")[2])
        )
        self._pull = database.quote(PULL_NUMBER_COLUMN)

    def latest_pull(self) -> int | None:
        if not self.database.has_table(self.name):
            return None
        max_pull_query = f"SELECT MAX({self._pull}) FROM {self.name}"
        # Query the maximum first, so a pull that starts between the two queries is not treated as finished.
        latest = self.database.number(max_pull_query)
        unfinished = self._unfinished_pull()
        return (
            latest
            if unfinished is None
            else self.database.number(
                f"{max_pull_query} WHERE {self._pull} < {unfinished}"
            )
        )

    def schema(self) -> StructType | None:
        return (
            self.database.read(self.name).drop(PULL_NUMBER_COLUMN).schema
            if self.database.has_table(self.name)
            else None
        )

    def read(self, where: str | None = None) -> DataFrame:
        """Read the pulls finished at call time, optionally filtered by a predicate in the database's SQL dialect.

        If no load has written to the table, it is read without filtering by pull number.
        """
        df = self.database.read(self.name, self.readers, where=where)
        if not self.database.has_table(self._unfinished):
            return df
        return df.filter(
            F.col(PULL_NUMBER_COLUMN).isNull()
            | (F.col(PULL_NUMBER_COLUMN) <= F.lit(self.latest_pull()))
        )

    def holds(self, pull_number: int, owner: str) -> bool:
        """Return whether this pull or a later one has been committed.

        ``owner`` is ignored because only batch loads write here, and they resolve each other's unfinished runs first.
        """
        return self.next_pull() > pull_number

    def append(self, df: DataFrame, pull_number: int, owner: str) -> int:
        if self.holds(pull_number, owner):
            raise ValueError(
                f"{self.name} already has pull {pull_number} or a later one"
            )
        self._take_out_unfinished()
        self.database.execute(
            f"INSERT INTO {self._unfinished} VALUES ({pull_number:d})"
        )
        n_rows = self.database.append_once(
            df.withColumn(PULL_NUMBER_COLUMN, F.lit(pull_number)), self.name
        )
        self.database.execute(f"DELETE FROM {self._unfinished}")
        return n_rows

    def _unfinished_pull(self) -> int | None:
        if not self.database.has_table(self._unfinished):
            return None
        return self.database.number(f"SELECT MIN({self._pull}) FROM {self._unfinished}")

    def _take_out_unfinished(self) -> None:
        """Delete any unfinished pull and ensure that the tracking table exists and is empty."""
        if not self.database.has_table(self._unfinished):
            self.database.execute(
                f"CREATE TABLE {self._unfinished} ({self._pull} INTEGER NOT NULL PRIMARY KEY)"
            )
        elif (interrupted_pull := self._unfinished_pull()) is not None:
            if self.database.has_table(self.name):
                self.database.delete(self.name, f"{self._pull} = {interrupted_pull}")
            self.database.execute(f"DELETE FROM {self._unfinished}")
