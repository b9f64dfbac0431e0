"""Load a configured list of tables, isolating failures so that one table does not block the others."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.errors import SchemaError, format_error_message
from wardledger.operators.cleaning import LATEST_RECORD_ORDER, require_patient_columns
from wardledger.plans.loading.pulls import load_pull
from wardledger.session import run_concurrently
from wardledger.sources.pull_targets import PullTarget
from wardledger.storage.audit import AuditLogger, read_audit_trail
from wardledger.storage.folders import Folder
from wardledger.storage.journal import Entry, Journal

log = logging.getLogger(__name__)

STATUS_LOADED = "loaded"


def load_tables(
    table_names: Sequence[str],
    open_source: Callable[[str], DataFrame],
    open_target: Callable[[str], PullTarget],
    state_folder: Folder,
    run: str | None = None,
    max_workers: int = 4,
) -> DataFrame:
    """Load each table as its target's next pull and return this attempt's rows from :func:`read_load_audit`.

    ``status`` is 'loaded', 'extract_failed', 'invalid_schema' or 'load_failed'. ``state_folder`` stores the
    journals and the audit trail. Rerunning with the same ``run`` name skips the tables that run already loaded.
    """
    audit_logger = AuditLogger(state_folder / "audit", run=run)

    def try_load_table(table_name: str) -> Entry:
        source = None
        try:
            source = open_source(table_name)
            require_patient_columns(source)
            order_columns = [
                column for column in LATEST_RECORD_ORDER if column in source.columns
            ]
            result = load_pull(
                source,
                open_target(table_name),
                get_table_journal(state_folder, table_name),
                run,
                order_columns,
            )
        except Exception as error:
            status = (
                "invalid_schema"
                if isinstance(error, SchemaError)
                else _classify_load_failure(source)
            )
            log.error("%s: %s: %s", table_name, status, format_error_message(error))
            return {"status": status, "error": format_error_message(error)}
        row_counts = {"rows_read": result.rows_read, "rows_loaded": result.rows_loaded}
        return {
            "status": STATUS_LOADED,
            "pull_number": result.pull_number,
            **row_counts,
        }

    def load_and_audit(table_name: str) -> None:
        with audit_logger.step(table_name) as record:
            record.update(try_load_table(table_name))

    run_concurrently(
        state_folder.spark, load_and_audit, dict.fromkeys(table_names), max_workers
    )
    return read_load_audit(state_folder).filter(
        F.col("attempt") == audit_logger.attempt
    )


def _classify_load_failure(source: DataFrame | None) -> str:
    """Distinguish extract from load failures by re-reading the source, since the read and write run as one job."""
    if source is None:
        return "extract_failed"
    try:
        source.write.format("noop").mode("append").save()
    except Exception:
        return "extract_failed"
    return "load_failed"


def get_table_journal(state_folder: Folder, table_name: str) -> Journal:
    """Return the load journal for a table."""
    return Journal(state_folder / "loads" / table_name)


def read_load_audit(state_folder: Folder) -> DataFrame:
    """Read the per-table audit records of all load attempts."""
    records = read_audit_trail(
        state_folder / "audit",
        "run string, pull_number int, rows_read bigint, rows_loaded bigint",
    )
    return records.withColumnRenamed("step", "table_name")
