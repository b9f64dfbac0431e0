"""Argument parsing and command dispatch."""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

import wardledger
from wardledger.cli import loading, queries, reconciling, reporting, sharing, streams
from wardledger.cli.commands import BAD_USAGE, Command
from wardledger.cli.settings import Settings
from wardledger.errors import SchemaError, UsageError
from wardledger.session import build_session

log = logging.getLogger("wardledger")


def build_parser() -> ArgumentParser:
    """Build the parser for all commands, using each command function's docstring as its help text."""
    parser = ArgumentParser(prog="wardledger", description=wardledger.__doc__)
    parser.add_argument(
        "--settings",
        default="settings.toml",
        help="the settings file (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command) -> ArgumentParser:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        return subparser

    for module in (loading, reporting, reconciling, sharing, streams, queries):
        module.register(add_command)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    if "start" in arguments and arguments.start > arguments.end:
        parser.error("the window starts after its end")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        return arguments.command(
            Settings(spark or build_session(), arguments.settings), arguments
        )
    except (UsageError, SchemaError) as error:
        log.error("%s", error)
        return BAD_USAGE
