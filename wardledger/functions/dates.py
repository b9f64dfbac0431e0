"""Date parsing, report windows, ages and durations. Nothing here depends on the session time zone."""

import re
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardledger.errors import UsageError

# Year-month-day patterns. Only the ISO pattern requires a zero-padded month and day.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Age bands for the treatment indicators, keyed by inclusive lower bound.
AGE_BANDS = {0: "0-14", 15: "15-24", 25: "25-49", 50: "50+"}


def parse_date(text: Column, pattern: str = DATE_PATTERN) -> Column:
    """Parse a date that fully matches ``pattern``, else null. A plain cast would also accept whitespace and a time."""
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast("date"))


def parse_date_parameter(text: str) -> date:
    """Parse a job parameter with the same rules as :func:`parse_date`, raising ``ValueError`` if it is invalid."""
    if not re.fullmatch(DATE_PATTERN, text):
        raise ValueError(f"{text!r} is not a date of the form year-month-day")
    try:
        return date(*map(int, text.split("-")))
    except ValueError as error:
        raise ValueError(f"{text!r} is not a date: {error}") from None


@dataclass(frozen=True)
class ReportWindow:
    """A date range, inclusive of both ends."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise UsageError(
                f"the window starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> Self:
        """Build a window from date strings, raising ``ValueError`` if they are invalid or reversed."""
        return cls(parse_date_parameter(start), parse_date_parameter(end))

    @property
    def n_days(self) -> int:
        """The number of days in the window."""
        return (self.end - self.start).days + 1

    def holds(self, column: str = "event_ts") -> Column:
        """Return whether a timestamp is in the window, as a range predicate that can be pushed down to the scan."""
        end_exclusive = start_of_day(self.end) + F.expr("INTERVAL 1 DAY")
        return (F.col(column) >= start_of_day(self.start)) & (
            F.col(column) < end_exclusive
        )

    def days(self) -> Column:
        """Return an array column of all dates in the window."""
        return F.sequence(F.lit(self.start), F.lit(self.end))

    def month_ends(self) -> list[date]:
        """Return the month-end dates in the window."""
        next_day_ordinals = range(self.start.toordinal() + 1, self.end.toordinal() + 2)
        return [
            date.fromordinal(day - 1)
            for day in next_day_ordinals
            if date.fromordinal(day).day == 1
        ]


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def truncate_to_date(column: str = "event_ts") -> Column:
    """Truncate a wall-clock timestamp to its date."""
    return F.col(column).cast("date")


def truncate_to_month(column: str = "event_ts") -> Column:
    """Truncate a wall-clock timestamp to the first day of its month."""
    return F.trunc(truncate_to_date(column), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock difference in seconds, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a wall-clock timestamp."""
    return F.floor((timestamp - start_of_day(date.min)).cast("bigint") / bucket_seconds)


def split_duration(seconds: Column) -> list[Column]:
    """Split a duration into ``hours``, ``minutes`` and ``seconds``. Seconds round to two decimals without carrying."""
    whole_seconds = F.floor(seconds).cast("bigint")
    return [
        F.floor(whole_seconds / 3600).alias("hours"),
        F.floor(whole_seconds % 3600 / 60).cast("int").alias("minutes"),
        (seconds % 60).cast("decimal(4,2)").alias("seconds"),
    ]


def age_in_years(birthdate: Column, as_of: Column) -> Column:
    """Return the age in completed years on a date. In non-leap years, a 29 February birthday falls on 1 March."""

    def month_day(value: Column) -> Column:
        return F.month(value) * 100 + F.dayofmonth(value)

    return (
        F.year(as_of)
        - F.year(birthdate)
        - (month_day(as_of) < month_day(birthdate)).cast("int")
    )


def age_band(age: Column) -> Column:
    """Map an age to its indicator band, or 'unknown' if it is null or negative."""
    return F.coalesce(
        *(
            F.when(age >= min_age, band)
            for min_age, band in reversed(AGE_BANDS.items())
        ),
        F.lit("unknown"),
    )
