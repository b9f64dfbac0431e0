"""Parse the log lines written by reporting runs.

Each line is matched against its regex once. Its fields are then extracted by position, which is far cheaper than
running the regex again for each field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardledger.functions.dates import ISO_DATE_PATTERN

# Patterns for lines like '2024-05-14 03:34:10,046 - INFO - message' and for per-site task messages.
LOG_LINE_PATTERN = rf"\A{ISO_DATE_PATTERN} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9],[0-9]{{3}} - [A-Z]+ - "
TASK_MESSAGE_PATTERN = (
    r"\A(?:begin|done|fail) step=[A-Za-z0-9_]+ site=[0-9]{1,18}(?: errno=[0-9]+)?\z"
)
TIMESTAMP_LENGTH = len("2024-05-14 03:34:10,046")
SEPARATOR = " - "

# MySQL's error number for a deadlock.
DEADLOCK_ERRNO = 1213


def parse_log_line(line: Column) -> list[Column]:
    """Parse a ``LOG_LINE_PATTERN`` line into ``logged_at`` (null for an invalid date), ``level`` and ``message``."""
    timestamp = F.replace(
        F.substring(line, 1, TIMESTAMP_LENGTH), F.lit(","), F.lit(".")
    )
    timestamp_and_level = F.substring_index(line, SEPARATOR, 2)
    return [
        timestamp.try_cast("timestamp_ntz").alias("logged_at"),
        F.substring_index(timestamp_and_level, SEPARATOR, -1).alias("level"),
        F.substr(line, F.length(timestamp_and_level) + len(SEPARATOR) + 1).alias(
            "message"
        ),
    ]


def parse_task_message(message: Column) -> list[Column]:
    """Parse a ``TASK_MESSAGE_PATTERN`` message into ``event``, ``step``, ``site_id`` and ``is_deadlock``."""

    def extract_value(position: int) -> Column:
        return F.substring_index(F.substring_index(message, " ", position), "=", -1)

    return [
        extract_value(1).alias("event"),
        extract_value(2).alias("step"),
        extract_value(3).try_cast("bigint").alias("site_id"),
        (
            message.startswith("fail ") & message.endswith(f" errno={DEADLOCK_ERRNO}")
        ).alias("is_deadlock"),
    ]
