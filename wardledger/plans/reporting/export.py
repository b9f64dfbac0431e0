"""Export reports as one CSV output per report and site."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.report_text import (
    REPORT_COLUMNS,
    extract_report_name,
    site_file_name,
)
from wardledger.operators.cleaning import (
    drop_rows_with_nulls,
    rename_columns_by_position,
)
from wardledger.operators.frames import union_all
from wardledger.sources.report_files import read_site_files, write_site_files
from wardledger.storage.folders import Folder
from wardledger.storage.journal import Journal


def export_reports(
    reports: Mapping[str, DataFrame],
    output_folder: Folder,
    columns: Sequence[str] = REPORT_COLUMNS,
) -> None:
    """Write all reports in a single Spark job. No file is written for a site with no rows.

    Each report's columns are renamed by position to ``columns``, which must include ``site_id``. A report with a
    different column count is rejected before anything is written. Rows containing nulls are dropped.
    """

    def prepare_report(report_name: str) -> DataFrame:
        cleaned_df = drop_rows_with_nulls(
            rename_columns_by_position(reports[report_name], columns)
        )
        return cleaned_df.withColumn(
            "file_name", site_file_name(F.lit(report_name), F.col("site_id"))
        )

    write_site_files(
        union_all(map(prepare_report, reports)), output_folder, list(reports)
    )


def export_resumably(
    reports: Mapping[str, DataFrame], output_folder: Folder, state_folder: Folder
) -> DataFrame:
    """Export standard reports one at a time, skipping those already recorded as finished in ``state_folder``.

    A partially exported report is rewritten in full. Returns the manifest, which is computed from the output files
    and saved in ``state_folder``: the row count, source record count and attempt number for each report and site.
    """
    journal = Journal(state_folder / "progress")
    entries = journal.entries()
    attempt = 1 + max((entry["attempt"] for entry in entries), default=0)
    attempt_by_report = {
        entry["finished"]: entry["attempt"] for entry in entries if "finished" in entry
    }
    journal.append({"attempt": attempt})
    for name, report_df in reports.items():
        if name not in attempt_by_report:
            export_reports({name: report_df}, output_folder)
            journal.append({"attempt": attempt, "finished": name})
            attempt_by_report[name] = attempt

    grouped_by_file = read_site_files(output_folder, list(reports)).groupBy(
        "file_name", "site_id"
    )
    counts_df = grouped_by_file.agg(
        F.count("*").alias("n_rows"), F.sum("n_records").alias("n_records")
    )
    report_col = extract_report_name(F.col("file_name"))
    attempt_col = F.coalesce(
        *(
            F.when(report_col == name, attempt_number)
            for name, attempt_number in attempt_by_report.items()
        )
    )
    manifest_df = counts_df.select(
        report_col.alias("report"),
        "site_id",
        "n_rows",
        "n_records",
        attempt_col.alias("attempt"),
    )
    return state_folder.save("manifest", manifest_df)
