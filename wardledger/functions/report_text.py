"""File naming and line parsing for the per-site CSV files."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_NAMES = ("REPORT_1", "REPORT_2", "REPORT_3", "REPORT_4")

# The six columns of every standard report, in file order.
REPORT_TYPES = {
    "facility": "string",
    "site_id": "bigint",
    "patient_id": "bigint",
    "category": "string",
    "n_records": "bigint",
    "last_date": "date",
}
REPORT_COLUMNS = tuple(REPORT_TYPES)
TYPED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in REPORT_TYPES.items()
)
TEXT_SCHEMA = ", ".join(f"{name} string" for name in REPORT_COLUMNS)

# Matches a double-quoted field (inner quotes escaped by doubling), or else everything up to the next comma.
CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Site ID in a file name: digits only for files of arbitrary origin, any bigint for exported files.
DIGITS_PATTERN = "[0-9]+"
SITE_ID_PATTERN = "-?[0-9]+"

SITE_FILE_FORMAT = "%s_%s.results.csv"
SITE_FILE_NAME_PATTERN = r"(?s)\A(REPORT_[0-9]+)_(.+)\.results\.csv\z"


def site_file_name(report: Column, site_id: Column) -> Column:
    """Build the file name for a given report and site."""
    return F.format_string(SITE_FILE_FORMAT, report, site_id)


def extract_report_name(file_name: Column) -> Column:
    """Extract the report name from a site file name, or return null if the name doesn't match."""
    return F.nullif(F.regexp_extract(file_name, SITE_FILE_NAME_PATTERN, 1), F.lit(""))


def extract_site_text(file_name: Column) -> Column:
    """Extract the raw site string from a site file name, or return null if the name doesn't match."""
    return F.nullif(F.regexp_extract(file_name, SITE_FILE_NAME_PATTERN, 2), F.lit(""))


def site_file_pattern(
    reports: Sequence[str], site_pattern: str = DIGITS_PATTERN
) -> str:
    """Build a regex for the site files of the given reports. REPORT_1 does not match REPORT_10 or backup copies."""
    return rf"(?:{'|'.join(map(re.escape, reports))})_{site_pattern}\.results\.csv"


def is_site_file(file_name: Column, reports: Sequence[str] = REPORT_NAMES) -> Column:
    """Return whether the name fully matches the site file pattern for one of the reports."""
    return file_name.rlike(rf"\A{site_file_pattern(reports)}\z")


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into a ``fields`` array column, preserving quotes.

    ``from_csv`` would fail the whole job on a single line with too many fields. Wrapping the split in a generator
    also prevents downstream filters from re-evaluating it.
    """
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1
    )
    return F.explode(
        F.array(
            F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))
        )
    ).alias("fields")


def get_csv_field(index: Column | int) -> Column:
    """Return the unquoted :func:`split_csv_fields` field at a zero-based index, or null if it is missing or empty."""
    field = F.get("fields", index)
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"') & field.endswith('"'), unquoted)
        .otherwise(field)
    )


def report_columns_by_position() -> list[Column]:
    """Map the first six fields from :func:`split_csv_fields` to the report columns, as strings."""
    return [
        get_csv_field(index).alias(name) for index, name in enumerate(REPORT_COLUMNS)
    ]


def passes_header_filter(facility: Column) -> Column:
    """Return the filter that drops header rows from published reports: the facility must not contain 'facility'.

    It also drops rows with a null facility and real facilities such as a 'mobile facility'.
    """
    return facility.isNotNull() & ~facility.contains("facility")
