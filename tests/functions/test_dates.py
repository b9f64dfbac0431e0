"""Tests for date parsing, report windows, ages and durations."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.frames import column
from wardledger.functions import dates
from wardledger.functions.dates import ReportWindow

VALID_DATES = {
    "2024-01-05": date(2024, 1, 5),
    "2024-1-5": date(2024, 1, 5),
    "2024-02-29": date(2024, 2, 29),
}
INVALID_DATES = [
    "",
    "2023-02-29",
    "2024-13-01",
    "0000-01-01",
    " 2024-01-05",
    "2024-01-05\n",
    "2024-01-05 10:00",
    "2024-01",
]


def test_column_and_parameter_parsers_accept_same_dates(make):
    parsed_df = make.values("string", [*VALID_DATES, *INVALID_DATES]).select(
        dates.parse_date(F.col("value"))
    )
    assert column(parsed_df) == [*VALID_DATES.values(), *[None] * len(INVALID_DATES)]
    assert [dates.parse_date_parameter(text) for text in VALID_DATES] == list(
        VALID_DATES.values()
    )


@pytest.mark.parametrize("start", [*INVALID_DATES, "2025-01-01"])
def test_window_rejects_invalid_start_or_start_after_end(start):
    with pytest.raises(ValueError):
        ReportWindow.parse(start, "2024-12-31")


def test_window_includes_full_start_and_end_days(make):
    timestamps = [
        "2024-09-30 23:59:59.999999",
        "2024-10-01",
        "2024-12-31 23:59:59.999999",
        "2025-01-01",
        None,
    ]
    in_window_df = make.values("timestamp_ntz", timestamps).select(
        ReportWindow.parse("2024-10-01", "2024-12-31").holds("value")
    )
    assert column(in_window_df) == [False, True, True, False, None]


def test_month_ends_include_leap_day_and_exclude_incomplete_final_month():
    assert ReportWindow.parse("2024-01-31", "2024-03-30").month_ends() == [
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(make):
    dates_df = make.values(
        "date", ["2023-02-28", "2023-03-01", "2024-02-29", "2007-01-01", None]
    )
    age = dates.age_in_years(F.lit(date(2008, 2, 29)), F.col("value"))
    assert dates_df.select(age, dates.age_band(age)).collect() == [
        (14, "0-14"),
        (15, "15-24"),
        (16, "15-24"),
        (-2, "unknown"),
        (None, "unknown"),
    ]


def test_durations_ignore_dst_and_do_not_carry_rounded_seconds(make):
    interval_df = make.frame(
        "a timestamp_ntz, b timestamp_ntz",
        [("2024-03-10 01:00:00", "2024-03-11 04:02:59.999")],
    )
    elapsed = dates.split_duration(dates.seconds_between(F.col("a"), F.col("b")))
    assert interval_df.select(elapsed).first() == (27, 2, Decimal("60.00"))


def test_time_bucket_starts_exactly_on_boundary(make):
    timestamps = [
        "1969-12-31 23:59:59.5",
        "1970-01-01",
        "1970-01-01 00:29:59.999999",
        "1970-01-01 00:30",
    ]
    buckets = column(
        make.values("timestamp_ntz", timestamps).select(
            dates.time_bucket(F.col("value"), 1800)
        )
    )
    assert [bucket - buckets[0] for bucket in buckets] == [0, 1, 1, 2]
