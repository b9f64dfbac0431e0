"""Streaming tests. Each query is restarted per batch, and its last batch is replayed to simulate a crash before commit."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.comparing import assert_same_rows
from tests.support.frames import make_arrow_table, column
from tests.support.plans import written_plans
from wardledger.schemas import SCHEMAS
from wardledger.sources.pull_targets import PULL_NUMBER_COLUMN, ParquetTarget
from wardledger.storage.folders import generate_unique_token
from wardledger.streaming import (
    loading,
    unserved_visits,
    upload_sessions,
    visit_summaries,
)
from wardledger.streaming.feeds import read_site_file_stream, read_table_stream


class StreamHarness:
    """Manage the landing folders and checkpoint for a streaming query under test."""

    def __init__(self, folder):
        self.folder = folder

    def feed(self, table_name):
        self.folder.create(table_name)
        return read_table_stream(self.folder / table_name, table_name)

    def land(self, table_name, columns, rows):
        pq.write_table(
            make_arrow_table(SCHEMAS[table_name], rows, columns),
            self.folder.path_of(f"{table_name}/{generate_unique_token()}"),
        )

    def run(self, job):
        job(self.folder / "checkpoint", {"availableNow": True}).awaitTermination()

    def run_twice(self, job):
        self.run(job)
        last_commit = max(
            Path(self.folder.path, "checkpoint/query/commits").glob("[0-9]")
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        self.run(job)
        assert last_commit.exists()


@pytest.fixture
def stage(folder):
    return StreamHarness(folder)


def test_patients_are_deduplicated_across_batches(make, folder, stage):
    target = ParquetTarget(folder / "target")
    target.put_pulls(
        make.table(
            "patient_pulls",
            f"record_id patient_id gender {PULL_NUMBER_COLUMN}",
            [(0, "5", "F", 3)],
        )
    )
    job = partial(loading.start_clean_load, stage.feed("patients"), target)
    stage.land("patients", "record_id patient_id site_id", [(1, 5, None), (2, None, 1)])
    stage.run(job)
    stage.land(
        "patients", "record_id patient_id site_id", [(3, 5, None), (4, 5, 1), (4, 5, 1)]
    )
    stage.run_twice(job)
    stored_df = (
        ParquetTarget(target.folder)
        .read()
        .select("record_id", "gender", PULL_NUMBER_COLUMN)
    )
    assert_same_rows(stored_df, [(0, "F", 3), (1, "Unknown", 4), (4, "Unknown", 4)])


def test_out_of_order_visit_is_counted_without_replacing_latest(folder, stage):
    table = visit_summaries.open_patient_status_table(folder / "status")
    columns = "visit_id site_id patient_id event_ts"
    job = partial(visit_summaries.start_patient_status, stage.feed("visits"), table)
    stage.land("visits", columns, [(1, 1, 5, "2024-06-01")])
    stage.run(job)
    stage.land(
        "visits",
        columns,
        [(1, 1, 5, "2024-06-01"), (2, 1, 5, "2023-01-01"), (3, 1, 5, None)],
    )
    stage.run_twice(job)
    assert table.read().collect() == [
        (1, 5, 2, datetime(2023, 1, 1), 1, datetime(2024, 6, 1), None, None)
    ]


def test_late_row_updates_daily_report_without_double_counting_patient(
    make, folder, stage
):
    table = visit_summaries.open_daily_report_table(folder / "daily")
    facilities_df = make.table(
        "facilities", "site_id facility", [(1, "Hilltop"), (2, "Never synced")]
    )
    job = partial(
        visit_summaries.start_daily_report,
        stage.feed("visits"),
        make.sites(1),
        facilities_df,
        table,
    )
    columns = "visit_id site_id patient_id event_ts received_at"
    on_time_row = (5, 1, 5, "2024-06-01", "2024-06-08")
    stage.land("visits", columns, [on_time_row, (6, 2, 5, "2024-06-01", "2024-06-01")])
    stage.run(job)
    stage.land(
        "visits", columns, [on_time_row, (7, 1, 5, "2024-06-01", "2024-06-08 00:00:01")]
    )
    stage.run_twice(job)
    assert table.read().collect() == [(1, date(2024, 6, 1), "Hilltop", 2, 1, 1)]


def test_dispensing_matches_visit_regardless_of_arrival_order(folder, stage):
    table = unserved_visits.open_unserved_visits_table(folder / "unserved")
    job = partial(
        unserved_visits.start_unserved_visits,
        stage.feed("visits"),
        stage.feed("dispensings"),
        table,
    )

    def land_batch(patient_ids, dispensings):
        visits = [
            (patient_id, 1, patient_id, "2024-06-01 10:00", "refill")
            for patient_id in patient_ids
        ]
        stage.land("visits", "visit_id site_id patient_id event_ts visit_type", visits)
        stage.land(
            "dispensings",
            "site_id patient_id event_ts",
            [
                (1, patient_id, f"2024-06-01 {event_time}")
                for patient_id, event_time in dispensings
            ],
        )

    land_batch([1, 3, 4], [(2, "10:00"), (3, "09:59:59")])
    stage.run(job)
    assert sorted(column(table.read())) == [1, 3, 4]
    land_batch([1, 2, 3], [(1, "16:00"), (4, "16:00:00.000001")])
    stage.run_twice(job)
    assert sorted(column(table.read())) == [3, 4]


def test_new_and_stored_visits_are_matched_in_one_join_despite_duplicates_and_nulls(
    folder, stage, as_if_large
):
    table = unserved_visits.open_unserved_visits_table(folder / "unserved")
    job = partial(
        unserved_visits.start_unserved_visits,
        stage.feed("visits"),
        stage.feed("dispensings"),
        table,
    )
    # These timestamps span a week boundary.
    sunday = "2024-06-02 23:00"
    monday = "2024-06-03 05:00"
    rows_with_nulls = [(None, 3, sunday), (1, None, sunday), (1, 3, None)]

    def process_batch(run_job, visits, dispensings):
        stage.land(
            "visits",
            "visit_id site_id patient_id event_ts visit_type",
            [(*row, "refill") for row in visits],
        )
        stage.land("dispensings", "site_id patient_id event_ts", dispensings)
        run_job(job)
        return sorted(column(table.read()))

    initial_visits = [
        (1, 1, 1, sunday),
        *[(3, 1, 3, sunday)] * 9,
        *((n, *row) for n, row in enumerate(rows_with_nulls, 7)),
    ]
    assert process_batch(stage.run_twice, initial_visits, []) == [1, 3]
    assert process_batch(
        stage.run, [], [(1, 2, monday), (1, 2, monday), *rows_with_nulls]
    ) == [1, 3]
    with written_plans() as plans:
        assert process_batch(
            stage.run, [(n, 1, n, sunday) for n in (1, 2, 3, 4)] * 9, [(1, 1, monday)]
        ) == [3, 4]
    assert (
        sum(
            plan.count("Join type: LeftOuter")
            for plan in plans
            if "last_in_slot" in plan
        )
        == 1
    )
    assert not any("last_in_slot" in plan and "LeftAnti" in plan for plan in plans)


def test_sessions_span_batches_and_out_of_order_row_merges_two_sessions(folder, stage):
    table = upload_sessions.open_upload_sessions_table(folder / "sessions")
    job = partial(upload_sessions.start_upload_sessions, stage.feed("visits"), table)
    received_times = {1: "20:00", 2: "20:30", 3: "21:00", 4: "21:30:01"}
    for run_job, visit_ids in ((stage.run, [1, 3]), (stage.run_twice, [2, 3, 4])):
        stage.land(
            "visits",
            "visit_id site_id received_at",
            [
                (visit_id, 1, f"2024-06-01 {received_times[visit_id]}")
                for visit_id in visit_ids
            ],
        )
        run_job(job)
    expected = [
        (datetime(2024, 6, 1, 20), 4, 3),
        (datetime(2024, 6, 1, 21, 30, 1), 1, 1),
    ]
    assert_same_rows(
        table.read().select("session_start", "n_rows", "n_visits"), expected
    )


def test_each_site_file_is_ingested_exactly_once(folder, stage):
    landing_folder = folder / "landing"
    merged_folder = folder / "merged"
    landing_folder.create()
    job = partial(
        loading.start_report_ingest,
        read_site_file_stream(landing_folder),
        merged_folder,
    )
    for run_job, name in (
        (stage.run, "REPORT_1_1.results.csv"),
        (stage.run_twice, "REPORT_2_1.results.csv"),
    ):
        for file_name in (name, f"{name}.bak"):
            landing_folder.write_text(
                file_name, "facility,site_id\nHilltop,1\nHilltop,1\n"
            )
        run_job(job)
    assert sorted(column(loading.read_ingested_reports(merged_folder))) == [
        "REPORT_1",
        "REPORT_1",
        "REPORT_2",
        "REPORT_2",
    ]
