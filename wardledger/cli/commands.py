"""Shared constants, types and argument helpers for the command modules."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import date

from wardledger.cli.settings import Settings
from wardledger.functions.dates import parse_date_parameter

# Exit codes: success; the command ran but something needs attention; the command could not start.
OK, NEEDS_ATTENTION, BAD_USAGE = 0, 1, 2

PREVIEW_ROWS = 50

Command = Callable[[Settings, Namespace], int]

# Registers a command under a name and returns the parser for its arguments.
AddCommand = Callable[[str, Command], ArgumentParser]


def day(text: str) -> date:
    """Parse a date argument, rejecting invalid values before Spark starts."""
    try:
        return parse_date_parameter(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from None


def add_window_arguments(parser: ArgumentParser) -> None:
    """Add the ``start`` and ``end`` arguments for a report window."""
    parser.add_argument("start", type=day, help="the first day, as year-month-day")
    parser.add_argument("end", type=day, help="the last day, which is included")
