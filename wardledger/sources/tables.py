"""Read the central store's tables from a folder."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from wardledger.schemas import SCHEMAS


class Tables(Mapping[str, DataFrame]):
    """A read-only mapping of the tables stored as ``<data_dir>/<name>.parquet``.

    Jobs that read several tables accept any mapping from name to DataFrame, so a plain ``dict`` of database or
    catalog tables also works.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        """Read a known table with its declared schema, avoiding a schema inference job."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def as_stored(self, name: str) -> DataFrame:
        """Read any table with its inferred schema, for jobs that must detect schema drift."""
        return self.spark.read.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
