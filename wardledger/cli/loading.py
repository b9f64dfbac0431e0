"""Commands that load tables from the source store into the target store."""

from argparse import Namespace

from pyspark.sql import functions as F

from wardledger.cli.commands import NEEDS_ATTENTION, OK, AddCommand, day
from wardledger.cli.settings import Settings
from wardledger.errors import SettingsError, UsageError
from wardledger.plans.history.purge import purge
from wardledger.plans.history.upkeep import compact
from wardledger.plans.loading.extract import extract_table
from wardledger.plans.loading.pulls import load_new_arrivals
from wardledger.plans.loading.register import merge_register, get_register_table
from wardledger.plans.loading.table_list import (
    STATUS_LOADED,
    load_tables,
    get_table_journal,
)
from wardledger.sources.stores import DatabaseStore
from wardledger.storage.folders import SUPERSEDED_SUFFIX, Folder


def register(add_command: AddCommand) -> None:
    """Register the loading commands."""
    parser = add_command("load", load)
    parser.add_argument(
        "tables", nargs="*", help="the tables to load (default: load.tables)"
    )
    parser.add_argument(
        "--run",
        help="a name for this run; started again, it loads only what it has not loaded yet",
    )

    parser = add_command("load-new", load_new)
    parser.add_argument("table")
    parser.add_argument(
        "--row-id", required=True, help="the column that identifies a row"
    )
    parser.add_argument(
        "--arrival",
        default="received_at",
        help="the arrival time column (default: %(default)s)",
    )
    parser.add_argument(
        "--before", type=day, help="leave what arrived from this day on to a later run"
    )

    add_command("merge-register", merge)

    parser = add_command("extract", extract)
    parser.add_argument("table")
    parser.add_argument("output", help="the folder to save <table>.parquet in")
    parser.add_argument(
        "--split-by",
        help="an indexed whole-number column by which the readers share the table",
    )

    parser = add_command("compact", compact_table)
    parser.add_argument("table")
    parser.add_argument(
        "--keep",
        type=int,
        default=2,
        help="how many pulls stay in the target (default: %(default)s)",
    )

    parser = add_command("purge", purge_store)
    parser.add_argument(
        "--archive",
        action="store_true",
        help="purge load.archive instead of load.target",
    )


def load(settings: Settings, arguments: Namespace) -> int:
    """Clean each source table and append it to the target as its next numbered pull.

    If a table fails, the remaining tables are still loaded and the exit code is 1.
    """
    table_names = arguments.tables or settings.get("load.tables")
    source = settings.store("load.source")
    target = settings.store("load.target")
    audit_df = load_tables(
        table_names,
        source.read,
        target.target,
        settings.folder("load.state"),
        arguments.run,
    )
    summary_df = audit_df.select(
        "table_name", "status", "pull_number", "rows_read", "rows_loaded", "seconds"
    )
    summary_df.orderBy("table_name").show(len(table_names), truncate=False)
    return (
        OK
        if audit_df.filter(F.col("status") != STATUS_LOADED).isEmpty()
        else NEEDS_ATTENTION
    )


def load_new(settings: Settings, arguments: Namespace) -> int:
    """Append only the rows that have arrived since the table's last incremental load."""
    load_new_arrivals(
        settings.store("load.source").read(arguments.table),
        settings.store("load.target").target(arguments.table),
        get_table_journal(settings.folder("load.state"), arguments.table),
        arguments.row_id,
        arguments.arrival,
        arguments.before,
    )
    return OK


def merge(settings: Settings, arguments: Namespace) -> int:
    """Upsert source patients into the register, one row per patient, and flag those no longer in the source."""
    table = get_register_table(settings.folder("load.register"))
    merge_register(settings.store("load.source").read("patients"), table)
    table.read().groupBy("action").count().show()
    return OK


def extract(settings: Settings, arguments: Namespace) -> int:
    """Extract a table from the source database to a folder without transforming it."""
    source = settings.store("load.source")
    if not isinstance(source, DatabaseStore):
        raise SettingsError(
            "for this command, load.source must name a store that has a url"
        )
    output = Folder(settings.spark, arguments.output)
    extract_table(
        source.database, arguments.table, output, source.readers, arguments.split_by
    )
    return OK


def compact_table(settings: Settings, arguments: Namespace) -> int:
    """Deduplicate a target table and move its older pulls to the archive."""
    target, archive = (
        settings.folder_store(key).target(arguments.table)
        for key in ("load.target", "load.archive")
    )
    compact(target, archive, arguments.keep)
    return OK


def purge_store(settings: Settings, arguments: Namespace) -> int:
    """Purge patients who are no longer in the source register from the stored pulls and care tables.

    Superseded files are moved out of the store but not deleted. The exit code is 1 for as long as they exist.
    """
    patients_df = settings.store("load.source").read("patients")
    if patients_df.isEmpty():
        raise UsageError(
            "the source register is empty, so every patient would be erased"
        )
    store = settings.folder_store(
        "load.archive" if arguments.archive else "load.target"
    )
    counts_df = purge(
        store, "patients", patients_df, settings.folder("load.state") / "purge_audit"
    )
    counts_df.drop("site_id").groupBy("table_name").sum().orderBy("table_name").show()
    superseded_folder = Folder(settings.spark, store.folder.path + SUPERSEDED_SUFFIX)
    if not superseded_folder.names():
        return OK
    print(f"To complete the erasure, destroy {superseded_folder.path}")
    return NEEDS_ATTENTION
