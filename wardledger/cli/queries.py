"""Command for running a built-in query. No settings file is required."""

import inspect
from argparse import Namespace, RawDescriptionHelpFormatter
from functools import partial

from wardledger.catalog import Query, discover_queries
from wardledger.cli.commands import OK, PREVIEW_ROWS, AddCommand, day
from wardledger.cli.settings import Settings
from wardledger.errors import UsageError
from wardledger.functions.dates import ReportWindow
from wardledger.storage.folders import Folder


def register(add_command: AddCommand) -> None:
    """Register the ``query`` command and list the available queries in its help text."""
    queries = discover_queries()
    parser = add_command("query", run_query)
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(map(_describe, queries.values()))
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    parser.add_argument(
        "data_dir", help="a folder that holds the tables as <table>.parquet"
    )
    parser.add_argument(
        "--period",
        nargs=2,
        type=day,
        metavar=("START", "END"),
        help="the days to report on",
    )
    parser.add_argument(
        "--output", help="a folder to save the whole result in, as <name>.parquet"
    )


def run_query(settings: Settings, arguments: Namespace) -> int:
    """Run a built-in query on a folder of tables and show the first rows."""
    query = discover_queries()[arguments.name]
    if arguments.period:
        if _get_default_period(query) is None:
            raise UsageError(f"{arguments.name} takes no period")
        query = partial(query, period=ReportWindow(*arguments.period))
    result_df = query(settings.spark, arguments.data_dir)
    if arguments.output:
        result_df = Folder(settings.spark, arguments.output).save(
            f"{arguments.name}.parquet", result_df
        )
    result_df.show(PREVIEW_ROWS)
    return OK


def _get_default_period(query: Query) -> ReportWindow | None:
    parameter = inspect.signature(query).parameters.get("period")
    return parameter.default if parameter else None


def _describe(query: Query) -> str:
    period = _get_default_period(query)
    heading = (
        f"{query.__name__} (--period {period.start} {period.end})"
        if period
        else query.__name__
    )
    return f"{heading}\n    {inspect.getdoc(query)}"
