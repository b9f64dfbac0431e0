"""Full refreshes and per-site reloads of staging tables."""

from collections.abc import Mapping
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.errors import SchemaError
from wardledger.functions.dates import ReportWindow
from wardledger.operators.sites import filter_reportable_records
from wardledger.schemas import CARE_TABLE_ID_COLUMNS
from wardledger.session import session_settings, run_concurrently
from wardledger.storage.scratch import materialize

PARTITIONS_PER_STATEMENT = 500


class StagingArea:
    """Manages the ``<database>.staged_<source>`` tables, each created on first use with its source's schema.

    ``by_site`` partitions new tables by site, as :meth:`reload_sites` requires. Unpartitioned tables have fewer,
    larger files, which suits runs that always read all sites.
    """

    def __init__(
        self, spark: SparkSession, database: str, by_site: bool = False
    ) -> None:
        self.spark = spark
        self.database = database
        self.by_site = by_site

    def read(self, name: str) -> DataFrame:
        """Read the staging table for a source."""
        return self.spark.table(self._table(name))

    def refresh(
        self, sources: Mapping[str, DataFrame], sites: DataFrame, window: ReportWindow
    ) -> None:
        """Truncate each source's staging table, then load the deduplicated rows for the given sites and window.

        All tables are truncated before any is loaded, so a failed refresh never leaves a mix of two windows.
        """
        storage_clause = (
            "USING parquet PARTITIONED BY (site_id)"
            if self.by_site
            else "USING parquet"
        )
        for name, source in sources.items():
            self._run(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({source.schema.toDDL()}) {storage_clause}",
                name,
            )
            self._run("TRUNCATE TABLE IDENTIFIER(:table)", name)

        def load_table(name: str) -> None:
            self._rows_to_stage(name, sources[name], sites, window).write.insertInto(
                self._table(name)
            )

        run_concurrently(self.spark, load_table, sources)

    def reload_sites(
        self, name: str, source: DataFrame, sites: DataFrame, window: ReportWindow
    ) -> None:
        """Overwrite the partitions of the given sites, leaving other sites' files untouched.

        Overwriting instead of appending makes the reload idempotent and safe to retry.
        """
        columns = self.spark.catalog.listColumns(self._table(name))
        if [column.name for column in columns if column.isPartition] != ["site_id"]:
            raise SchemaError(
                f"{self._table(name)} is not partitioned by site; it can only be refreshed as a whole"
            )
        staged_df = materialize(self._rows_to_stage(name, source, sites, window))
        with session_settings(
            self.spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            self._laid_out(staged_df).write.insertInto(
                self._table(name), overwrite=True
            )
        # Dynamic overwrite skips partitions that receive no rows, so drop those stale partitions explicitly.
        empty_sites = (
            sites.select("site_id")
            .dropna()
            .subtract(staged_df.select("site_id").distinct())
        )
        for site_batch in batched(
            empty_sites.toLocalIterator(), PARTITIONS_PER_STATEMENT
        ):
            partitions = ", ".join(
                f"PARTITION (site_id = {site.site_id:d})" for site in site_batch
            )
            self._run(
                f"ALTER TABLE IDENTIFIER(:table) DROP IF EXISTS {partitions}", name
            )

    def _rows_to_stage(
        self, name: str, source: DataFrame, sites: DataFrame, window: ReportWindow
    ) -> DataFrame:
        """Filter and deduplicate a source. Care records with the same ID are exact duplicates, so only IDs are compared."""
        dedup_columns = (
            [CARE_TABLE_ID_COLUMNS[name]]
            if name in CARE_TABLE_ID_COLUMNS
            else source.columns
        )
        return (
            filter_reportable_records(source, sites, window)
            .dropDuplicates(dedup_columns)
            .select(self.read(name).columns)
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        if not self.by_site:
            return df
        # Range partitioning keeps a small site in one file and splits a large site across many tasks.
        return df.repartitionByRange("site_id", F.xxhash64(*df.columns))

    def _table(self, name: str) -> str:
        return f"{self.database}.staged_{name}"

    def _run(self, statement: str, name: str) -> None:
        self.spark.sql(statement, {"table": self._table(name)})
