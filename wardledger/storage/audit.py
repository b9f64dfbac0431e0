"""A persistent audit log of the outcome and duration of each step in a run."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from wardledger.errors import format_error_message
from wardledger.storage.folders import Folder, generate_unique_token
from wardledger.storage.journal import Entry, Journal

log = logging.getLogger(__name__)

STEP_SCHEMA = "attempt string, step string, status string, seconds double, error string, recorded_at timestamp"


class AuditLogger:
    """Audit logger for one run attempt. ``metadata`` is added to every record; steps may run concurrently."""

    def __init__(self, folder: Folder, **metadata: object) -> None:
        self.folder = folder
        self.attempt = generate_unique_token()
        self.facts = metadata
        folder.create()

    @contextmanager
    def step(self, name: str) -> Iterator[Entry]:
        """Record a step as 'succeeded' or 'failed'. Callers may add metrics or a custom status to the record."""
        record: Entry = {
            "attempt": self.attempt,
            "step": name,
            "status": "succeeded",
            **self.facts,
        }
        start_time = time.monotonic()
        try:
            yield record
        except BaseException as error:
            record.update(status="failed", error=format_error_message(error))
            raise
        finally:
            record["seconds"] = round(time.monotonic() - start_time, 3)
            Journal(self.folder / name).append(record)
            log.info(
                "%s: %s after %.1f seconds", name, record["status"], record["seconds"]
            )


def read_audit_trail(folder: Folder, extra_schema: str) -> DataFrame:
    """Read the audit records of all attempts. ``extra_schema`` declares the job-specific fields as DDL."""
    return folder.spark.read.schema(f"{STEP_SCHEMA}, {extra_schema}").json(
        folder.path, recursiveFileLookup=True
    )
