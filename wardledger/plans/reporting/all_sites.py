"""Run single-site SQL across all sites at once.

Statements use the ``{site_id}``, ``{start_date}`` and ``{end_date}`` placeholders, quoted or unquoted. Running them
site by site would scan every table once per site. Instead, each query becomes a lateral subquery on the site list,
which Spark decorrelates into single scans grouped by site. Each statement completes for all sites before the next
starts, so a statement that reads a staging table sees every site's rows and must filter by site. Temporary views
are always scoped to the current site.
"""

import logging
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from functools import partial
from itertools import batched
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.errors import UsageError, format_error_message
from wardledger.functions.dates import ReportWindow
from wardledger.operators.frames import union_all
from wardledger.plans.reporting.site_scope import (
    SITE,
    SITES,
    replace_summaries,
    site_carried_inwards,
    site_columns_outside,
    with_views,
)
from wardledger.sources.sql_files import fill, run_statement, sql_scope
from wardledger.storage.folders import generate_unique_token
from wardledger.storage.journal import Journal
from wardledger.storage.scratch import (
    materialize,
    materialize_and_count,
    create_scratch_folder,
)

log = logging.getLogger(__name__)

SITE_PLACEHOLDER = "{site_id}"
INSERT_FROM_QUERY_PATTERN = re.compile(
    r"(INSERT\s+INTO\s+(?:TABLE\s+)?[\w.`]+\s*(?:\([\w\s,`]*\))?)\s*(\(?\s*(?:SELECT|WITH)\b.*)",
    re.DOTALL | re.IGNORECASE,
)
TEMPORARY_VIEW_PATTERN = re.compile(
    r"CREATE\s+(?:OR\s+REPLACE\s+)?TEMP(?:ORARY)?\s+(?:VIEW|TABLE)\s+`?(\w+)`?\s*(\([\w\s,`]*\))?\s*AS\b(.*)",
    re.DOTALL | re.IGNORECASE,
)
SPARK_ERRORS = (PySparkException, Py4JJavaError)

# Number of sites batched into one Spark job when a query falls back to per-site execution.
SITES_PER_JOB = 32

type SiteId = int | str


class SiteResults(NamedTuple):
    """Materialized rows for the sites where a query succeeded, and the ``site_id`` and ``error`` of each failure."""

    rows: DataFrame
    failures: DataFrame


class MultiSiteRunner:
    """Runs SQL statements for a table's distinct ``site_id`` values over one reporting window."""

    def __init__(
        self,
        sites_df: DataFrame,
        window: ReportWindow,
        views: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = sites_df.sparkSession
        self.sites = sites_df
        self.window = window
        self.dates = {"start_date": window.start, "end_date": window.end}
        self.views = dict(views or {})

    def execute(self, statement: str) -> None:
        """Execute a statement once if it is an INSERT ... SELECT or has no site placeholder, otherwise per site."""
        insert_match = INSERT_FROM_QUERY_PATTERN.fullmatch(statement)
        if view_match := TEMPORARY_VIEW_PATTERN.fullmatch(statement):
            self.views[view_match[1].lower()] = (
                f"{view_match[1]} {view_match[2] or ''} AS ({with_views(view_match[3], self.views)})"
            )
        elif insert_match and SITE_PLACEHOLDER in with_views(
            insert_match[2], self.views
        ):
            self.spark.sql(
                insert_match[1] + " SELECT * FROM {rows}",
                rows=self.query(insert_match[2]).drop(SITE),
            )
        elif insert_match:
            run_statement(
                self.spark,
                f"{insert_match[1]} {with_views(insert_match[2], self.views)}",
                self.dates,
            )
        elif SITE_PLACEHOLDER not in statement:
            run_statement(self.spark, statement, self.dates)
        else:
            for site_id in self._site_ids():
                run_statement(self.spark, statement, {**self.dates, "site_id": site_id})

    def query(self, query: str) -> DataFrame:
        """Return the query's results for all sites: ``_site``, followed by its columns as ``c1``, ``c2``, ..."""
        empty_df = self.no_rows(query)
        substitutions = {"site_id": SITE, **{name: f":{name}" for name in self.dates}}
        base_sql = fill(with_views(query, self.views), substitutions)
        with sql_scope(
            self.spark, {SITES: self.sites.select(F.col("site_id").alias(SITE))}
        ):
            for candidate_sql in (
                base_sql,
                site_carried_inwards(site_columns_outside(base_sql)),
                site_carried_inwards(base_sql),
            ):
                with suppress(*SPARK_ERRORS):
                    result_df = _with_positional_column_names(
                        self.spark.sql(
                            f"SELECT * FROM {SITES} JOIN LATERAL ({candidate_sql})",
                            self.dates,
                        )
                    )
                    # Spark only rejects some candidates during plan optimization, which inputFiles() triggers.
                    result_df.inputFiles()
                    return result_df
        log.warning(
            "Spark cannot run this query for all sites at once, so it runs once per site:\n%s",
            query,
        )
        path = create_scratch_folder(self.spark, "site-rows").path
        for site_ids in batched(self._site_ids(), SITES_PER_JOB):
            union_all(
                self._for_site(query, site_id) for site_id in site_ids
            ).write.parquet(path, mode="append")
        return self.spark.read.schema(empty_df.schema).parquet(path)

    def no_rows(self, query: str) -> DataFrame:
        """Return an empty DataFrame with the :meth:`query` schema. Fails fast on SQL that is invalid for all sites."""
        if SITE_PLACEHOLDER not in with_views(query, self.views):
            raise UsageError(
                f"a query without {SITE_PLACEHOLDER} would give every site the rows of all sites"
            )
        return self._for_site(query, 0).limit(0)

    def query_isolating_failures(self, query: str) -> SiteResults:
        """Run a query, isolating data errors to the sites that cause them.

        All sites are tried together first. A failing range of sites is bisected, so each bad site costs only a few
        jobs. Retries read materialized results of the query's aggregate subqueries instead of recomputing them, but
        a site is only marked as failed once the original query has failed for it.
        """
        schema = self.no_rows(query).schema
        scratch_folder = create_scratch_folder(self.spark, "site-results")
        failure_journal = Journal(scratch_folder / "failures")
        site_id_col = F.col("site_id")

        def try_write(
            build_df: Callable[[], DataFrame], site_id: SiteId | None = None
        ) -> bool:
            try:
                with scratch_folder.draft() as temp_name:
                    build_df().write.parquet(scratch_folder.path_of(temp_name))
                    scratch_folder.move(temp_name, f"rows/{generate_unique_token()}")
            except SPARK_ERRORS as error:
                if site_id is not None:
                    failure_journal.append(
                        {"site_id": site_id, "error": format_error_message(error)}
                    )
                return False
            return True

        def try_single_site(site_id: SiteId) -> bool:
            return try_write(lambda: self._for_site(query, site_id), site_id=site_id)

        def retry_range(rewritten_query: str | None, low: SiteId, high: SiteId) -> bool:
            range_sites_df = self.sites.filter(site_id_col.between(low, high))
            if rewritten_query:
                succeeded = try_write(
                    lambda: MultiSiteRunner(range_sites_df, self.window).query(
                        rewritten_query
                    )
                )
            else:
                succeeded = low != high and try_write(
                    lambda: MultiSiteRunner(
                        range_sites_df, self.window, self.views
                    ).query(query)
                )
            return succeeded or (low == high and try_single_site(low))

        scratch_folder.create("rows")
        scratch_folder.create("failures")
        min_site_id, max_site_id = self.sites.agg(
            F.min(site_id_col), F.max(site_id_col)
        ).first()
        if min_site_id == max_site_id and min_site_id is not None:
            try_single_site(min_site_id)
        elif not try_write(lambda: self.query(query)) and min_site_id != max_site_id:
            site_ids_df, n_sites = materialize_and_count(
                self.sites.select(site_id_col).dropna().distinct()
            )
            rewritten_query, aggregate_views = MultiSiteRunner(
                site_ids_df, self.window
            )._store_summaries(with_views(query, self.views))
            with sql_scope(self.spark, aggregate_views):
                _bisect_and_retry(
                    site_ids_df,
                    min_site_id,
                    max_site_id,
                    n_sites,
                    partial(retry_range, rewritten_query),
                )
        failure_schema = (
            f"{self.sites.select(site_id_col).schema.toDDL()}, error string"
        )
        return SiteResults(
            self.spark.read.schema(schema).parquet(
                scratch_folder.path_of("rows"), recursiveFileLookup=True
            ),
            self.spark.read.schema(failure_schema).json(failure_journal.folder.path),
        )

    def _store_summaries(self, query: str) -> tuple[str | None, dict[str, DataFrame]]:
        """Materialize aggregate subqueries for all sites. Return the rewritten query, if any, and its views."""
        aggregate_views = {}

        def materialize_subquery(subquery: str) -> str | None:
            view_name = f"_summary_{generate_unique_token()}"
            try:
                aggregate_views[view_name] = materialize(
                    self.query(subquery).withColumnRenamed(SITE, "_owner")
                )
            except (*SPARK_ERRORS, UsageError):
                # The subquery has no site placeholder, depends on the outer query, or is the cause of the failure.
                return None
            escaped_names = (
                name.replace("`", "``") for name in self._bound(subquery, 0).columns
            )
            select_list = ", ".join(
                f"c{position} AS `{name}`"
                for position, name in enumerate(escaped_names, 1)
            )
            return f"SELECT {select_list} FROM {view_name} WHERE _owner = {SITE_PLACEHOLDER}"

        rewritten_query = replace_summaries(query, materialize_subquery)
        return (rewritten_query if aggregate_views else None), aggregate_views

    def _site_ids(self) -> Iterator[SiteId]:
        return (row.site_id for row in self.sites.toLocalIterator())

    def _for_site(self, query: str, site_id: SiteId) -> DataFrame:
        site_id_col = F.lit(site_id).cast(dict(self.sites.dtypes)["site_id"])
        return _with_positional_column_names(
            self._bound(query, site_id).select(site_id_col, "*")
        )

    def _bound(self, query: str, site_id: SiteId) -> DataFrame:
        site_id_type = dict(self.sites.dtypes)["site_id"]
        substitutions = {
            "site_id": f"CAST(:site_id AS {site_id_type})",
            **{name: f":{name}" for name in self.dates},
        }
        return self.spark.sql(
            fill(with_views(query, self.views), substitutions),
            {**self.dates, "site_id": site_id},
        )


def _bisect_and_retry(
    sites_df: DataFrame,
    low: SiteId,
    high: SiteId,
    n_sites: int,
    retry_range: Callable[[SiteId, SiteId], bool],
) -> None:
    """Bisect and retry a failed range of ``n_sites`` distinct sites until each subrange succeeds or has one site."""
    if n_sites == 1:
        return
    n_lower = n_sites // 2
    n_upper = n_sites - n_sites // 2
    sorted_sites_df = sites_df.filter(F.col("site_id").between(low, high)).orderBy(
        "site_id"
    )
    lower_end, upper_start = (
        row.site_id for row in sorted_sites_df.offset(n_lower - 1).take(2)
    )
    if not (lower_succeeded := retry_range(low, lower_end)):
        _bisect_and_retry(sites_df, low, lower_end, n_lower, retry_range)
    # If the lower half succeeded, the failure must be in the upper half, so bisect it without retrying it first.
    if (lower_succeeded and n_upper > 1) or not retry_range(upper_start, high):
        _bisect_and_retry(sites_df, upper_start, high, n_upper, retry_range)


def _with_positional_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(SITE, *(f"c{position}" for position in range(1, len(df.columns))))
