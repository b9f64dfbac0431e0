"""Tests for reading and writing per-site report files."""

import csv

import pytest

from tests.support.awkward import FREE_TEXT
from tests.support.comparing import assert_same_rows
from tests.support.frames import column
from wardledger.plans.report_checks.lines import get_file_headers
from wardledger.session import session_settings
from wardledger.sources.report_files import (
    read_report_lines,
    read_site_files,
    write_site_files,
)

SCHEMA = "site_id bigint, text string"
SMALL = "REPORT_1_1.results.csv"
LARGE = "REPORT_1_2.results.csv"


def write(make, folder, rows, reports=("REPORT_1",)):
    write_site_files(
        make.frame(f"file_name string, {SCHEMA}", rows),
        folder,
        reports,
        rows_per_part=50,
    )


def test_round_trip_preserves_free_text_and_site_ids(make, folder):
    rows = [
        (f"REPORT_1_{site}.results.csv", site, text)
        for site in (1, -4)
        for text in FREE_TEXT
    ]
    write(make, folder, rows)
    assert_same_rows(read_site_files(folder, schema=SCHEMA), rows)


def test_output_is_folder_of_part_files_regardless_of_size(make, folder):
    write(
        make,
        folder,
        [(SMALL, 1, 'a "b", c'), *((LARGE, 2, str(number)) for number in range(500))],
    )
    (part_file,) = folder.names(f"{SMALL}/part-*")
    assert list(csv.reader(folder.read_text(part_file).splitlines())) == [
        ["site_id", "text"],
        ["1", 'a "b", c'],
    ]
    assert len(folder.names(f"{LARGE}/part-*")) > 1
    assert read_site_files(folder, schema=SCHEMA).count() == 501


def test_rewriting_report_removes_only_its_stale_site_files(make, folder):
    other_report_file = "REPORT_10_1.results.csv"
    write(
        make,
        folder,
        [(SMALL, 1, "a"), (LARGE, 2, "b"), (other_report_file, 1, "c")],
        ["REPORT_1", "REPORT_10"],
    )
    write(make, folder, [(SMALL, 1, "d")])
    assert folder.names() == [other_report_file, SMALL]


def test_typed_read_fails_on_column_order_mismatch(folder, tmp_path):
    (tmp_path / SMALL).write_text("text,site_id\n5,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_site_files(folder, schema=SCHEMA).collect()


def test_line_order_is_preserved_across_input_splits(spark, folder, tmp_path):
    lines = ["header", *(f"line {number}" for number in range(300))]
    (tmp_path / "run").mkdir()
    (tmp_path / "run" / LARGE).write_text("\n".join(lines))
    (tmp_path / "run" / "notes [1].txt").write_text("first\nsecond\n")
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = read_report_lines(folder, "run")
        assert (
            column(
                lines_df.filter(lines_df.file_name == LARGE)
                .orderBy("line_no")
                .select("line_text")
            )
            == lines
        )
        assert_same_rows(
            get_file_headers(lines_df),
            [("run", LARGE, "header"), ("run", "notes [1].txt", "first")],
        )
