"""Read and write the CSV files of a reporting run."""

import re
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardledger.functions.report_text import (
    SITE_ID_PATTERN,
    REPORT_NAMES,
    TYPED_SCHEMA,
    report_columns_by_position,
    site_file_pattern,
    split_csv_fields,
)
from wardledger.operators.frames import union_all
from wardledger.session import session_settings
from wardledger.storage.folders import Folder

# Keep part files small enough to open in a spreadsheet.
ROWS_PER_PART = 500_000

# File creation overhead dominates small writes, so keep even small outputs spread across the cores.
SMALL_OUTPUT_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"}

# Comma-delimited and double-quoted, with embedded quotes doubled and whitespace preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "lineSep": "\n",
    "maxRecordsPerFile": str(ROWS_PER_PART),
}

# Null is written as an empty field and an empty string as "". Spark reads both as null unless nullValue is
# overridden, so use a sentinel that no report contains. Headers are validated against the schema, not skipped.
READ_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "enforceSchema": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "nullValue": "\0null\0",
    "mode": "FAILFAST",
}

# Split on line feeds only, so a stray carriage return inside a field does not split the row.
TEXT_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def write_site_files(
    df: DataFrame,
    folder: Folder,
    reports: Sequence[str],
    rows_per_part: int = ROWS_PER_PART,
    even_if_empty: DataFrame | None = None,
) -> None:
    """Write report rows as sorted CSV part files with headers, in one directory per ``file_name``.

    Large outputs are split across tasks. Any ``file_name`` in ``even_if_empty`` with no rows gets a header-only file.
    Previous outputs for the same reports are unpublished, including those of sites that no longer have rows.
    """
    columns = df.drop("file_name").columns
    options = {**WRITE_OPTIONS, "maxRecordsPerFile": rows_per_part}
    sorted_df = df.hint("rebalance", "file_name").sortWithinPartitions(
        "file_name", *columns
    )
    with folder.draft() as temp_dir, session_settings(
        folder.spark, SMALL_OUTPUT_SETTINGS
    ):
        sorted_df.write.partitionBy("file_name").options(**options).csv(
            folder.path_of(temp_dir)
        )
        if even_if_empty is not None:
            empty_files = even_if_empty.distinct().subtract(
                df.select("file_name").distinct()
            )
            header_writer = empty_files.withColumns(
                {column: F.lit(column) for column in columns}
            ).write.partitionBy("file_name")
            header_writer.options(**options).csv(
                folder.path_of(temp_dir), mode="append", header=False
            )
        unpublish_site_files(folder, reports)
        publish_partitions(folder, temp_dir)


def unpublish_site_files(folder: Folder, reports: Sequence[str]) -> None:
    """Remove the given reports' site files from the published output."""
    for name in site_file_names(folder, reports):
        folder.set_aside(name)


def publish_partitions(folder: Folder, temp_dir: str) -> None:
    """Move each ``file_name`` partition from ``temp_dir`` into ``folder``, named after its partition value."""
    folder.move_all(
        {
            path: path.partition("=")[2]
            for path in folder.names(f"{temp_dir}/file_name=*")
        }
    )


def site_file_names(folder: Folder, reports: Sequence[str] = REPORT_NAMES) -> list[str]:
    """List the site files in a folder for the given reports."""
    return [
        name
        for name in folder.names()
        if re.fullmatch(site_file_pattern(reports, SITE_ID_PATTERN), name)
    ]


def read_site_files(
    folder: Folder,
    reports: Sequence[str] = REPORT_NAMES,
    schema: StructType | str = TYPED_SCHEMA,
) -> DataFrame:
    """Read :func:`write_site_files` output, adding ``file_name``. Fails on a mismatched header or malformed value."""
    with _limit_listing_parallelism(folder):
        df = (
            folder.spark.read.schema(schema)
            .options(**READ_OPTIONS, recursiveFileLookup=True)
            .csv(folder.path)
        )
    return _with_site_file_name(df, site_file_pattern(reports, SITE_ID_PATTERN))


def read_site_lines(folder: Folder, reports: Sequence[str] = REPORT_NAMES) -> DataFrame:
    """Read site files from any producer as positional string columns, adding ``file_name``. Headers are kept as rows."""
    with _limit_listing_parallelism(folder):
        return parse_site_lines(
            folder.spark.read.text(folder.path, **TEXT_READ_OPTIONS), reports
        )


def _limit_listing_parallelism(folder: Folder) -> AbstractContextManager:
    """Limit file listing to one task per core, which is as fast as Spark's default of one per site directory."""
    cores = str(folder.spark.sparkContext.defaultParallelism)
    return session_settings(
        folder.spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores},
    )


def parse_site_lines(
    text_df: DataFrame, reports: Sequence[str] = REPORT_NAMES
) -> DataFrame:
    """Parse a batch or streaming scan of text files into the columns that :func:`read_site_lines` returns."""
    lines = _with_site_file_name(text_df, site_file_pattern(reports))
    return lines.select("file_name", split_csv_fields(_line_text())).select(
        "file_name", *report_columns_by_position()
    )


def read_report_lines(results_folder: Folder, *run_names: str) -> DataFrame:
    """Read every line of every file in the given run folders as ``(folder, file_name, line_no, line_text)``.

    A file may be split across tasks, so ``line_no`` is a sort key rather than a sequential line number. It orders
    lines by part file, split offset and read order within the split.
    """

    def read_run_lines(run_name: str) -> DataFrame:
        name = F.col("_metadata.file_name")
        parent = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
        # Spark returns URI-encoded names in which "+" is literal, so escape it before URL decoding.
        encoded_name = F.replace(
            F.when(name.startswith("part-"), parent).otherwise(name),
            F.lit("+"),
            F.lit("%2B"),
        )
        sort_key = F.struct(
            name, "_metadata.file_block_start", F.monotonically_increasing_id()
        )
        return results_folder.spark.read.text(
            results_folder.path_of(run_name), **TEXT_READ_OPTIONS
        ).select(
            F.lit(run_name).alias("folder"),
            F.url_decode(encoded_name).alias("file_name"),
            sort_key.alias("line_no"),
            _line_text().alias("line_text"),
        )

    return union_all(map(read_run_lines, run_names))


def _line_text() -> Column:
    """Strip the trailing carriage returns left by CRLF line endings."""
    return F.rtrim("value", F.lit("\r"))


def _with_site_file_name(df: DataFrame, name_pattern: str) -> DataFrame:
    """Filter to site files and add ``file_name``. The filter uses only the path, so Spark never opens other files."""
    path: Column = F.col("_metadata.file_path")
    path_pattern = rf"/({name_pattern})(?:/part-[^/]*)?\z"
    return df.filter(path.rlike(path_pattern)).select(
        F.regexp_extract(path, path_pattern, 1).alias("file_name"), "*"
    )


def merged_name(report: str) -> str:
    """Return the output name of a report merged across all sites."""
    return f"{report}_amalgamated.csv"


def write_merged_reports(
    batches: Sequence[DataFrame], folder: Folder, reports: Sequence[str]
) -> list[DataFrame]:
    """Publish one CSV output with headers per ``report`` value and return the published rows of each batch.

    Each batch contains all reports that share a schema and is written in a single pass. Previous merged reports are
    unpublished, including those with no rows in this run.
    """
    folder.recover()
    with folder.draft() as temp_dir:
        batch_index_by_report = {}
        for batch_index, df in enumerate(batches):
            df.write.partitionBy("report").options(**WRITE_OPTIONS).csv(
                folder.path_of(f"{temp_dir}/{batch_index}")
            )
            batch_index_by_report |= {
                report: batch_index
                for report in reports
                if folder.exists(f"{temp_dir}/{batch_index}/report={report}")
            }
        for stale_name in set(folder.names(merged_name("*"))) - set(
            map(merged_name, batch_index_by_report)
        ):
            folder.set_aside(stale_name)
        for report, batch_index in batch_index_by_report.items():
            folder.replace(
                f"{temp_dir}/{batch_index}/report={report}", merged_name(report)
            )
    published_dfs = [df.limit(0) for df in batches]
    for report, batch_index in batch_index_by_report.items():
        reader = folder.spark.read.schema(
            batches[batch_index].drop("report").schema
        ).options(**READ_OPTIONS)
        merged_df = reader.csv(folder.path_of(merged_name(report))).withColumn(
            "report", F.lit(report)
        )
        published_dfs[batch_index] = published_dfs[batch_index].unionByName(merged_df)
    return published_dfs
