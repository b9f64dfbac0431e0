"""Folder operations with all-or-nothing writes on any Hadoop-compatible file system.

Output is written to a hidden staging path and then renamed. Any data it replaces is archived under ``_replaced``,
so a write to the wrong path or a bad run can be rolled back. Only data written by the current run is ever deleted.
Spark's readers skip names that begin with an underscore. Each output assumes a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

REPLACED_DIR = "_replaced"
INCOMING_DIR = "_incoming"
SUPERSEDED_SUFFIX = "_superseded"
MAX_CONCURRENT_RENAMES = 8


def generate_unique_token() -> str:
    """Return a random token for building names that are unique across runs."""
    return uuid.uuid4().hex[:16]


def write_and_count(rows: DataFrame, path: str) -> int:
    """Write Parquet to a path that must not exist yet and return the row count observed during the write."""
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows")).write.parquet(path)
    return observation.get["rows"]


class Folder:
    """A handle to a folder that may not exist yet. Methods take names relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._written: set[str] = set()

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        """Return the full path of an entry. Names may come from data, so path traversal is rejected."""
        if ".." in name.split("/"):
            raise ValueError(f"{name!r} leads out of {self.path}")
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether the entry exists. Check the folder itself if no name is given."""
        return self._fs.exists(self._at(name))

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._fs.isFile(self._at(""))

    def create(self, name: str = "") -> None:
        """Create a subfolder, or the folder itself if no name is given, along with any missing parents."""
        self._fs.mkdirs(self._at(name))

    def names(self, pattern: str = "*", hidden: bool = False) -> list[str]:
        """Return the sorted relative names matching a glob. Include hidden entries only if ``hidden`` is true."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._at(pattern)) or []
        paths = (status.getPath().toString().split("/")[-depth:] for status in statuses)
        return sorted(
            "/".join(parts)
            for parts in paths
            if hidden or not parts[-1].startswith(("_", "."))
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        staging_file = f"_draft-{generate_unique_token()}"
        stream = self._fs.create(self._at(staging_file), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(staging_file, name)

    def move(self, source: str, name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.exists(name):
            raise FileExistsError(self.path_of(name))
        self._rename(source, name)

    def move_all(self, names_by_source: Mapping[str, str]) -> None:
        """:meth:`move` entries to the folder's top level concurrently, since each rename may be slow."""
        if conflicts := set(self.names()) & set(names_by_source.values()):
            raise FileExistsError(self.path_of(min(conflicts)))
        with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(self._rename, names_by_source, names_by_source.values()))

    def replace(self, source: str, name: str) -> None:
        """Rename an entry, first archiving any existing entry at the destination."""
        self._finish_replacing(name)
        if not self.exists(name):
            self._rename(source, name)
            return
        self.create(INCOMING_DIR)
        self._rename(source, f"{INCOMING_DIR}/{name}")
        self._finish_replacing(name)

    def recover(self) -> None:
        """Complete any replacement interrupted between archiving the old entry and moving the new one into place."""
        for name in (self / INCOMING_DIR).names():
            self._finish_replacing(name)

    def set_aside(self, name: str) -> None:
        """Archive an entry under ``_replaced`` if it exists."""
        if self.exists(name):
            self.create(REPLACED_DIR)
            self._rename(
                name,
                f"{REPLACED_DIR}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{generate_unique_token()}-{name}",
            )

    def hand_over_replaced(self) -> None:
        """Move all archived entries to ``<folder>_superseded``, whose owner is responsible for their retention."""
        superseded_folder = Folder(self.spark, self.path + SUPERSEDED_SUFFIX)
        for name in (self / REPLACED_DIR).names():
            superseded_folder.create()
            if not self._fs.rename(
                self._at(f"{REPLACED_DIR}/{name}"), superseded_folder._at(name)
            ):
                raise OSError(
                    f"could not move {name} from {self.path} to {superseded_folder.path}"
                )

    def discard(self, name: str) -> None:
        """Delete a table if this instance wrote it; otherwise archive it."""
        if name in self._written:
            self._written.remove(name)
            self._fs.delete(self._at(name), True)
        else:
            self.set_aside(name)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique name for a hidden staging subfolder. Anything left there is deleted on exit."""
        name = f"_draft-{generate_unique_token()}"
        try:
            yield name
        finally:
            self._fs.delete(self._at(name), True)

    def temporary(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the Spark application ends."""
        name = f"{prefix}-{generate_unique_token()}"
        self.create(name)
        self._fs.deleteOnExit(self._at(name))
        return self / name

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write rows as the Parquet table ``name``, replacing any existing table."""
        with self.draft() as staging_dir:
            rows.write.partitionBy(*partition_by).parquet(self.path_of(staging_dir))
            self.replace(staging_dir, name)
        self._written.add(name)

    def save(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """:meth:`write` rows and return a DataFrame backed by the written files."""
        self.write(name, rows, partition_by)
        return (
            self.spark.read.schema(rows.schema)
            .parquet(self.path_of(name))
            .select(rows.columns)
        )

    def _finish_replacing(self, name: str) -> None:
        if self.exists(f"{INCOMING_DIR}/{name}"):
            self.set_aside(name)
            self._rename(f"{INCOMING_DIR}/{name}", name)

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(self.path_of(name))

    def _rename(self, source: str, name: str) -> None:
        if not self._fs.rename(self._at(source), self._at(name)):
            raise OSError(
                f"could not move {self.path_of(source)} to {self.path_of(name)}"
            )
