"""Tests for site file name matching and CSV line parsing."""

import csv

from pyspark.sql import functions as F

from tests.support.awkward import CSV_LINES
from tests.support.frames import column
from wardledger.functions.report_text import (
    report_columns_by_position,
    is_site_file,
    passes_header_filter,
    split_csv_fields,
)


def test_site_file_filter_excludes_longer_report_numbers_and_backups(make):
    file_names = [
        "REPORT_1_12.results.csv",
        "REPORT_10_2.results.csv",
        "REPORT_1_12.results.csv.bak",
        "REPORT_1_.csv",
    ]
    assert (
        column(make.values("string", file_names).filter(is_site_file(F.col("value"))))
        == file_names[:1]
    )


def test_header_filter_uses_case_sensitive_substring_match(make):
    facilities_df = make.values(
        "string", ["A", "", "Facility B", None, "facility", "mobile facility"]
    )
    assert column(facilities_df.filter(passes_header_filter(F.col("value")))) == [
        "A",
        "",
        "Facility B",
    ]


def test_csv_splitting_matches_stdlib_reader(make):
    lines = [line for line in CSV_LINES if line]
    split_df = make.values("string", lines).select(split_csv_fields(F.col("value")))
    parsed_rows = split_df.select(
        *report_columns_by_position(), F.size("fields")
    ).collect()
    for (*fields, field_count), expected in zip(
        parsed_rows, csv.reader(lines), strict=True
    ):
        assert field_count == len(expected)
        assert fields == [field or None for field in (expected + [""] * 6)[:6]]
