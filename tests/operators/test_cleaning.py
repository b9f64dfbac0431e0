"""Tests for the table and report cleaning operators."""

import math

import pytest

from tests.support.comparing import assert_same_rows
from wardledger.errors import SchemaError
from wardledger.operators.cleaning import (
    clean_and_deduplicate,
    drop_rows_with_nulls,
    rename_columns_by_position,
)

SCHEMA = "patient_id double, site_id int, gender string, edit int, village string"
ROWS = [
    (1.0, 1, "F", 1, "old"),
    (1.0, 1, None, 2, None),
    (1.0, 2, "", None, "elsewhere"),
    (1.0, None, "m", None, "first"),
    (1.0, None, "M", 1, "second"),
    (None, 1, "F", 1, "no id"),
    (math.nan, 1, "F", 1, "no id"),
]


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_same_row_regardless_of_partitioning(make, partitions):
    cleaned_df = clean_and_deduplicate(
        make.frame(SCHEMA, ROWS * 2).repartition(partitions), prefer=["edit"]
    )
    expected = [
        ("1", 1, "Unknown", 2, None),
        ("1", 2, "", None, "elsewhere"),
        ("1", None, "M", 1, "second"),
    ]
    assert_same_rows(cleaned_df, expected)


def test_cleaning_is_idempotent(make):
    cleaned_df = clean_and_deduplicate(make.frame(SCHEMA, ROWS))
    assert_same_rows(clean_and_deduplicate(cleaned_df), cleaned_df)


def test_supports_mixed_case_and_special_characters_in_column_names(make):
    source_df = make.frame(SCHEMA, ROWS[:2]).toDF(
        "PATIENT_ID", "Site_Id", "GENDER", "edit.no", "home village"
    )
    assert clean_and_deduplicate(source_df).select(
        "`edit.no`", "home village"
    ).collect() == [(1, "old")]


@pytest.mark.parametrize(
    "schema", ["patient_id int, site_id int", "patient_id int, site_id int, gender int"]
)
def test_rejects_missing_or_non_string_gender_column(make, schema):
    with pytest.raises(SchemaError, match="gender"):
        clean_and_deduplicate(make.frame(schema, []))


def test_drop_rows_with_nulls_keeps_nan_and_empty_strings(make):
    rows = [(math.nan, "a"), (1.0, ""), (None, "a"), (1.0, None)]
    assert_same_rows(
        drop_rows_with_nulls(make.frame("x double, y string", rows)), rows[:2]
    )


def test_rename_by_position_requires_matching_column_count(make):
    report_df = make.frame("x int, y int", [])
    assert rename_columns_by_position(report_df, ["y", "x"]).columns == ["y", "x"]
    with pytest.raises(SchemaError, match="expected 3 columns"):
        rename_columns_by_position(report_df, ["a", "b", "c"])
