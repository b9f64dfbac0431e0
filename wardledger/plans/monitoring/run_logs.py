"""Run summaries and per-site task audits parsed from the logs of reporting runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.dates import split_duration, seconds_between
from wardledger.functions.log_lines import (
    TASK_MESSAGE_PATTERN,
    LOG_LINE_PATTERN,
    parse_task_message,
    parse_log_line,
)


def task_audit(run_log: DataFrame) -> DataFrame:
    """Return the attempt count, deadlock count, final status and elapsed time per run, step and site."""
    task_lines = _parse_log_lines(run_log).filter(
        F.col("message").rlike(TASK_MESSAGE_PATTERN)
    )
    events = task_lines.select(
        "log_id", "run_id", "logged_at", *parse_task_message(F.col("message"))
    ).distinct()
    last_event = F.max_by("event", F.struct("logged_at", "log_id"))
    status = (
        F.when(last_event == "done", "succeeded")
        .when(last_event == "fail", "failed")
        .otherwise("unfinished")
    )
    return events.groupBy("run_id", "step", "site_id").agg(
        F.count_if(F.col("event") == "begin").alias("n_attempts"),
        F.count_if("is_deadlock").alias("n_deadlocks"),
        status.alias("status"),
        F.min("logged_at").alias("started_at"),
        (seconds_between(F.min("logged_at"), F.max("logged_at")) * 1000)
        .cast("bigint")
        .alias("elapsed_ms"),
    )


def summarize_runs(run_log: DataFrame) -> DataFrame:
    """Return each run's start time, duration, error count and whether it finished."""
    flags = (F.col("level") == "ERROR").alias("is_error"), (
        F.col("message") == "run closed"
    ).alias("closes")
    lines = (
        _parse_log_lines(run_log)
        .select("log_id", "run_id", "logged_at", *flags)
        .distinct()
    )
    return lines.groupBy("run_id").agg(
        F.min("logged_at").alias("started_at"),
        *split_duration(seconds_between(F.min("logged_at"), F.max("logged_at"))),
        F.count_if("is_error").alias("n_errors"),
        F.bool_or("closes").alias("finished"),
    )


def _parse_log_lines(run_log: DataFrame) -> DataFrame:
    """Parse lines that match the log format, keeping duplicates and dropping stack traces and truncated lines."""
    line = F.col("line_text")
    parsed = run_log.filter(line.rlike(LOG_LINE_PATTERN)).select(
        "log_id", "run_id", *parse_log_line(line)
    )
    return parsed.filter(F.col("logged_at").isNotNull())
