"""Header detection and strict parsing of report file lines.

All functions take lines as ``(folder, file_name, line_no, line_text)``. No step shuffles a whole file to one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.functions.dates import ISO_DATE_PATTERN, parse_date
from wardledger.functions.report_text import (
    REPORT_COLUMNS,
    REPORT_TYPES,
    report_columns_by_position,
    get_csv_field,
    is_site_file,
    split_csv_fields,
)
from wardledger.operators.joins import join_dimension
from wardledger.storage.folders import Folder
from wardledger.storage.scratch import materialize

FILE_KEY = ["folder", "file_name"]
UNSIGNED_INTEGER_PATTERN = r"\A[0-9]{1,18}\z"


def filter_site_file_lines(lines: DataFrame, *folders: str) -> DataFrame:
    """Return the lines of the standard reports' site files, restricted to ``folders`` if any are given."""
    site_lines = lines.filter(is_site_file(F.col("file_name")))
    return site_lines.filter(F.col("folder").isin(*folders)) if folders else site_lines


def get_file_headers(lines: DataFrame) -> DataFrame:
    """Return the first line of each file as ``header``."""
    return lines.groupBy(*FILE_KEY).agg(
        F.min_by("line_text", "line_no").alias("header")
    )


def filter_data_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Join lines to ``headers`` and drop those that are empty or equal to their file's header."""
    with_header = join_dimension(
        lines, get_file_headers(lines) if headers is None else headers, FILE_KEY
    )
    return with_header.filter(
        (F.col("line_text") != "") & (F.col("line_text") != F.col("header"))
    )


def parse_by_position(lines: DataFrame) -> DataFrame:
    """Return each line's file key and first six fields as strings, regardless of the file's header."""
    return lines.select(*FILE_KEY, split_csv_fields(F.col("line_text"))).select(
        *FILE_KEY, *report_columns_by_position()
    )


def parse_with_quarantine(lines: DataFrame, output: Folder) -> DataFrame:
    """Parse lines into typed report rows with ``file_name``, resolving fields by name from each file's header.

    Malformed lines are written to ``<output>/quarantine`` with a reason: 'bad_header', 'wrong_width' or 'bad_<column>'.
    """
    with_fields = filter_data_lines(lines, _resolve_column_positions(lines)).select(
        "*", split_csv_fields(F.col("line_text"))
    )
    parsed = with_fields.withColumns(
        {name: _parse_named_field(name) for name in REPORT_COLUMNS}
    )
    reason = F.coalesce(
        F.when(F.col("places").isNull(), "bad_header"),
        F.when(F.size("fields") != len(REPORT_COLUMNS), "wrong_width"),
        *(
            F.when(F.col(name).isNull(), f"bad_{name}")
            for name in REPORT_COLUMNS
            if REPORT_TYPES[name] != "string"
        ),
    )
    # Parsing is expensive, so materialize it once for both outputs. Only rejected lines keep their raw text.
    is_rejected = F.col("reason").isNotNull()
    rejected_text = F.when(is_rejected, F.col("line_text")).alias("line_text")
    with_reason = parsed.withColumn("reason", reason)
    validated = materialize(
        with_reason.select(
            *FILE_KEY, "line_no", rejected_text, "reason", *REPORT_COLUMNS
        )
    )
    output.save("quarantine", validated.filter(is_rejected).drop(*REPORT_COLUMNS))
    return validated.filter(~is_rejected).select("file_name", *REPORT_COLUMNS)


def _resolve_column_positions(lines: DataFrame) -> DataFrame:
    """Return each file's header with the positions of the report columns as ``places``.

    ``places`` is null unless the header contains exactly the report columns, in any order.
    """
    header_names = F.array(*REPORT_COLUMNS)
    has_expected_field_count = F.size("fields") == len(REPORT_COLUMNS)
    has_expected_names = F.sort_array(header_names) == F.lit(sorted(REPORT_COLUMNS))
    positions = F.struct(
        *(
            F.array_position(header_names, name).cast("int").alias(name)
            for name in REPORT_COLUMNS
        )
    )
    headers = (
        get_file_headers(lines)
        .select("*", split_csv_fields(F.col("header")))
        .select("*", *report_columns_by_position())
    )
    return headers.select(
        *FILE_KEY,
        "header",
        F.when(has_expected_field_count & has_expected_names, positions).alias(
            "places"
        ),
    )


def _parse_named_field(name: str) -> Column:
    """Look up a field by its header name and parse it as its declared type, returning null if it is invalid."""
    text = get_csv_field(F.col("places")[name] - 1)
    match REPORT_TYPES[name]:
        case "date":
            return parse_date(text, ISO_DATE_PATTERN)
        case "bigint":
            return F.when(text.rlike(UNSIGNED_INTEGER_PATTERN), text.try_cast("bigint"))
        case _:
            return text
