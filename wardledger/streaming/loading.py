"""Streaming ingestion of patient records and site report files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardledger.functions.report_text import (
    TEXT_SCHEMA,
    passes_header_filter,
    extract_report_name,
)
from wardledger.operators.cleaning import (
    LATEST_RECORD_ORDER,
    require_patient_columns,
    standardize,
    drop_missing_patient_ids,
)
from wardledger.schemas import PATIENT_KEY
from wardledger.sources.pull_targets import ParquetTarget
from wardledger.storage.folders import Folder, generate_unique_token
from wardledger.storage.journal import Journal
from wardledger.streaming.batches import (
    Trigger,
    deduplicate_stream,
    for_each_batch,
    start,
)


def _get_or_create_stream_name(checkpoint: Folder) -> str:
    """Return the owner name for the stream's pull. It is generated on first start and stored with the checkpoint."""
    journal = Journal(checkpoint / "owner")
    return (
        journal.entries()
        or [journal.append({"name": f"stream-{generate_unique_token()}"})]
    )[0]["name"]


def start_clean_load(
    patients: DataFrame,
    target: ParquetTarget,
    checkpoint: Folder,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Clean patient records and append them to the stream's own pull, dropping duplicates however late they arrive."""
    require_patient_columns(patients)
    owner = _get_or_create_stream_name(checkpoint)
    latest_record = F.max_by(
        F.struct(*patients.columns), F.struct(*LATEST_RECORD_ORDER)
    ).alias("survivor")
    new_patients_df = deduplicate_stream(
        drop_missing_patient_ids(patients), PATIENT_KEY, latest_record
    ).select("survivor.*")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.put_part(batch_df, owner, f"batch-{batch_id:09d}")

    return for_each_batch(
        standardize(new_patients_df), append_batch, checkpoint, trigger
    )


def start_report_ingest(
    site_rows: DataFrame, merged: Folder, checkpoint: Folder, trigger: Trigger = None
) -> StreamingQuery:
    """Append rows from incoming site files, excluding headers, to a table partitioned by report."""
    reports_df = site_rows.filter(passes_header_filter(F.col("facility"))).withColumn(
        "report", extract_report_name(F.col("file_name"))
    )
    writer = (
        reports_df.writeStream.format("parquet")
        .partitionBy("report")
        .option("path", merged.path)
    )
    return start(writer, checkpoint, trigger)


def read_ingested_reports(merged: Folder) -> DataFrame:
    """Read the table written by :func:`start_report_ingest`. Only committed batches are visible."""
    reports_df = merged.spark.read.schema(
        f"file_name string, {TEXT_SCHEMA}, report string"
    ).parquet(merged.path)
    return reports_df.select("report", *reports_df.drop("report").columns)
