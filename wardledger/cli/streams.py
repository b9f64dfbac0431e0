"""CLI command that runs a streaming job on the landing folders."""

from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardledger.cli.commands import OK, AddCommand
from wardledger.cli.settings import Settings
from wardledger.operators.sites import get_synced_sites
from wardledger.plans.reconciliation.responses import EVER_ON_TREATMENT
from wardledger.storage.folders import Folder
from wardledger.streaming import (
    loading,
    reconciliation,
    unserved_visits,
    upload_sessions,
    visit_summaries,
)
from wardledger.streaming.batches import Trigger
from wardledger.streaming.feeds import read_site_file_stream, read_table_stream

# Starts a streaming query, given a checkpoint folder and a trigger.
Job = Callable[[Folder, Trigger], StreamingQuery]


def register(add_command: AddCommand) -> None:
    """Register the ``stream`` command."""
    parser = add_command("stream", stream)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running, with a batch this often",
    )


def stream(settings: Settings, arguments: Namespace) -> int:
    """Incrementally update a live table with the files that have landed since the job last ran."""
    start_query = JOBS[arguments.job](
        settings, settings.folder("streaming.output") / arguments.job
    )
    trigger = (
        {"processingTime": f"{arguments.every} seconds"}
        if arguments.every
        else {"availableNow": True}
    )
    start_query(
        settings.folder("streaming.checkpoints") / arguments.job, trigger
    ).awaitTermination()
    return OK


def _read_table_stream(settings: Settings, table: str) -> DataFrame:
    return read_table_stream(settings.folder("streaming.landing") / table, table)


def _build_clean_load_job(settings: Settings, output: Folder) -> Job:
    target = settings.folder_store("load.target").target("patients")
    return partial(
        loading.start_clean_load, _read_table_stream(settings, "patients"), target
    )


def _build_report_ingest_job(settings: Settings, output: Folder) -> Job:
    site_rows = read_site_file_stream(
        settings.folder("streaming.landing") / "site_files"
    )
    return partial(loading.start_report_ingest, site_rows, output)


def _build_patient_status_job(settings: Settings, output: Folder) -> Job:
    table = visit_summaries.open_patient_status_table(output)
    return partial(
        visit_summaries.start_patient_status,
        _read_table_stream(settings, "visits"),
        table,
    )


def _build_daily_report_job(settings: Settings, output: Folder) -> Job:
    sites = get_synced_sites(settings.site_syncs())
    facilities = settings.store("reporting.source").read("facilities")
    table = visit_summaries.open_daily_report_table(output)
    return partial(
        visit_summaries.start_daily_report,
        _read_table_stream(settings, "visits"),
        sites,
        facilities,
        table,
    )


def _build_reconciliation_job(settings: Settings, output: Folder) -> Job:
    responses = _read_table_stream(settings, "api_responses")
    patients = settings.store("reconciliation.store").read("patients")
    table = reconciliation.open_differences_table(output)
    return partial(
        reconciliation.start_reconciliation,
        responses,
        patients,
        EVER_ON_TREATMENT,
        table,
    )


def _build_unserved_visits_job(settings: Settings, output: Folder) -> Job:
    streams = _read_table_stream(settings, "visits"), _read_table_stream(
        settings, "dispensings"
    )
    return partial(
        unserved_visits.start_unserved_visits,
        *streams,
        unserved_visits.open_unserved_visits_table(output),
    )


def _build_upload_sessions_job(settings: Settings, output: Folder) -> Job:
    table = upload_sessions.open_upload_sessions_table(output)
    return partial(
        upload_sessions.start_upload_sessions,
        _read_table_stream(settings, "visits"),
        table,
    )


JOBS = {
    "clean-load": _build_clean_load_job,
    "report-ingest": _build_report_ingest_job,
    "patient-status": _build_patient_status_job,
    "daily-report": _build_daily_report_job,
    "open-differences": _build_reconciliation_job,
    "unserved-visits": _build_unserved_visits_job,
    "upload-sessions": _build_upload_sessions_job,
}
