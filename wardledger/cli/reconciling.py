"""Commands that fetch patient IDs from the site APIs and reconcile them against a table."""

import re
from argparse import Namespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.cli.commands import (
    NEEDS_ATTENTION,
    OK,
    PREVIEW_ROWS,
    AddCommand,
    add_window_arguments,
)
from wardledger.cli.settings import Settings
from wardledger.functions.dates import ReportWindow
from wardledger.operators.sites import get_synced_sites
from wardledger.plans.reconciliation.compare import (
    NOTHING_MISSING,
    reconcile,
    reconcile_site,
)
from wardledger.plans.reconciliation.responses import answers_to, open_calls
from wardledger.sources.site_api import land_responses, read_landed_responses
from wardledger.sources.stores import DatabaseStore


def register(add_command: AddCommand) -> None:
    """Register the reconciliation commands."""
    parser = add_command("fetch", fetch)
    parser.add_argument("indicator", help="such as tx_ever, tx_new or tx_curr")
    add_window_arguments(parser)

    parser = add_command("reconcile", compare)
    parser.add_argument("table", help="a table with site_id and patient_id")
    parser.add_argument("indicator", help="such as tx_ever, tx_new or tx_curr")
    add_window_arguments(parser)
    parser.add_argument(
        "--site",
        type=_parse_site,
        help="compare only the site with this number or code",
    )


def fetch(settings: Settings, arguments: Namespace) -> int:
    """Call the API of every synced site that has no successful response yet for an indicator and period.

    The exit code is 1 if any requests are still pending; rerunning the command retries only those.
    """
    landing = settings.folder("api.responses")
    sites_df = get_synced_sites(settings.site_syncs())
    request_params = arguments.indicator, ReportWindow(arguments.start, arguments.end)
    pending_df = open_calls(read_landed_responses(landing), sites_df, *request_params)
    land_responses(
        pending_df, settings.get("api.url"), landing, **settings.get("api.options", {})
    )
    remaining_count = open_calls(
        read_landed_responses(landing), sites_df, *request_params
    ).count()
    print(f"{remaining_count} sites have not answered")
    return NEEDS_ATTENTION if remaining_count else OK


def compare(settings: Settings, arguments: Namespace) -> int:
    """Reconcile the fetched patient IDs against a table and save the differences.

    The exit code is 1 if there are differences, or if there was nothing to compare.
    """
    differences_df = _compute_differences(settings, arguments)
    if differences_df is None:
        print(
            "Nothing was compared: there is no successful response, or the table can't be read"
        )
        return NEEDS_ATTENTION
    saved_df = settings.folder("reconciliation.output").save(
        "differences", differences_df
    )
    counts = dict(saved_df.groupBy("side").count().collect())
    for side, message in NOTHING_MISSING.items():
        print(f"{counts[side]} patients {side}" if side in counts else message)
    if not counts:
        return OK
    saved_df.groupBy("site_id", "side").count().orderBy(F.desc("count")).show(
        PREVIEW_ROWS
    )
    return NEEDS_ATTENTION


def _parse_site(text: str) -> int | str:
    """Parse a site as an integer ID, or keep it as a string code if it has leading zeros or is not an integer."""
    return int(text) if re.fullmatch(r"0|-?[1-9][0-9]*", text) else text


def _compute_differences(settings: Settings, arguments: Namespace) -> DataFrame | None:
    store = settings.store("reconciliation.store")
    responses_df = read_landed_responses(settings.folder("api.responses"))
    request_params = arguments.indicator, str(arguments.start), str(arguments.end)
    if arguments.site is not None:
        if isinstance(store, DatabaseStore):
            return reconcile_site(
                responses_df,
                store.database,
                arguments.table,
                arguments.site,
                *request_params,
                store.readers,
            )
        responses_df = responses_df.filter(
            F.col("site_id").cast("string") == str(arguments.site)
        )
    if answers_to(
        responses_df, arguments.indicator, ReportWindow(arguments.start, arguments.end)
    ).isEmpty():
        return None
    return reconcile(
        responses_df, store.read(arguments.table), *request_params
    ).differences
