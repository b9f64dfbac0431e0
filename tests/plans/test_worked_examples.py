"""Small test cases with hand-calculated expected results. All records are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from tests.support.comparing import assert_same_rows
from wardledger.functions.dates import ReportWindow
from wardledger.plans.history.changes import build_change_feed, build_version_history
from wardledger.plans.history.upkeep import audit_pull_integrity
from wardledger.plans.indicators.enrolment import count_new_on_treatment
from wardledger.plans.indicators.line_list import line_list
from wardledger.plans.indicators.treatment import build_treatment_episodes
from wardledger.plans.indicators.viral_load import (
    track_high_viral_load_follow_up,
    compute_viral_suppression,
)
from wardledger.plans.monitoring.activity import find_activity_gaps
from wardledger.plans.monitoring.run_logs import summarize_runs
from wardledger.plans.periods import YEAR
from wardledger.plans.quality.consistency import find_orphan_records
from wardledger.plans.sharing.release import release_visits
from wardledger.schemas import SCHEMAS

DISPENSING_COLUMNS = "dispensing_id site_id patient_id event_ts days_supplied"


def make_viral_loads(make, *results):
    rows = [(lab_id, 1, "viral_load", *result) for lab_id, result in enumerate(results)]
    return make.table(
        "lab_results", "lab_id site_id test_name patient_id event_ts result_text", rows
    )


def test_history_tracks_update_delete_and_reinsert_across_non_consecutive_pulls(make):
    rows = [
        (1, "5", "a"),
        (2, "5", "b"),
        (7, "5", "b"),
        *((pull_number, "6", "c") for pull_number in (1, 2, 4, 7, 7)),
    ]
    pulls_df = make.table(
        "patient_pulls",
        "site_id pull_number patient_id phone",
        [(1, *row) for row in rows],
    )
    expected_changes = [
        (2, 1, 1, "5", "update", "phone"),
        (4, 2, 1, "5", "delete", None),
        (7, 4, 1, "5", "insert", None),
    ]
    assert_same_rows(build_change_feed(pulls_df, ["phone"]), expected_changes)
    expected_versions = [
        ("5", 1, "a", 1, 1, False),
        ("5", 2, "b", 2, 2, False),
        ("5", 3, "b", 7, 7, True),
    ]
    assert_same_rows(
        build_version_history(pulls_df, ["phone"]).drop("site_id"),
        [*expected_versions, ("6", 1, "c", 1, 7, True)],
    )
    expected_audit = [
        (1, 2, 2, None, "ok"),
        (2, 2, 2, 2, "ok"),
        (4, 1, 1, 2, "short"),
        (7, 3, 2, 1, "doubled"),
    ]
    assert_same_rows(audit_pull_integrity(pulls_df).drop("site_id"), expected_audit)


def test_contiguous_supplies_form_one_episode_and_one_day_gap_starts_another(make):
    dispensings = [
        (1, 1, 5, "2024-01-01", 2),
        (2, 1, 5, "2024-02-01", 1),
        (3, 1, 5, "2024-03-03", 1),
    ]
    expected = [
        (1, date(2024, 1, 1), date(2024, 3, 1), 2, None),
        (2, date(2024, 3, 3), date(2024, 4, 1), 1, 1),
    ]
    assert_same_rows(
        build_treatment_episodes(
            make.table("dispensings", DISPENSING_COLUMNS, dispensings * 2)
        ).drop("site_id", "patient_id"),
        expected,
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_year(make):
    rows = [
        (1, 1, 1, "2008-02-29", "2023-02-28"),
        (2, 1, 2, "2008-02-29", "2023-03-01"),
        (3, 9, 3, None, "2023-03-01"),
    ]
    patients_df = make.table(
        "patients", "record_id site_id patient_id birthdate treatment_start", rows
    )
    expected = [
        (1, date(2023, 1, 1), "Unknown", age_band, 1) for age_band in ("0-14", "15-24")
    ]
    assert_same_rows(count_new_on_treatment(patients_df, make.sites(1)), expected)


def test_viral_suppression_uses_latest_parseable_result(make):
    first_patient_results = [
        (1.0, "2024-01-01", "5000"),
        (1.0, "2024-02-01", " ldl "),
        (1.0, "2024-03-01", "lost"),
    ]
    viral_loads_df = make_viral_loads(
        make,
        *first_patient_results,
        (2.0, "2024-01-01", "1000"),
        (2.5, "2024-01-01", "0")
    )
    assert_same_rows(compute_viral_suppression(viral_loads_df, YEAR), [(1, 2, 1, 0.5)])


def test_follow_up_requires_ninety_days_before_retest_then_checks_regimen_switch(make):
    retests = [(1.0, "2024-03-30", "0"), (2.0, "2024-03-31", "<40")]
    retests += [(3.0, "2024-03-31", ">9"), (4.0, "2024-03-31", "1000")]
    viral_loads_df = make_viral_loads(
        make,
        *((patient_id, "2024-01-01", "5000") for patient_id in (1.0, 2.0, 3.0, 4.0)),
        *retests
    )
    dispensings = [
        (3, "2024-01-01 23:00", "A"),
        (3, "2024-04-02", "B"),
        (4, "2023-12-01", "A"),
        (4, "2024-03-30", "B"),
    ]
    dispensings_df = make.table(
        "dispensings",
        "site_id patient_id event_ts regimen",
        [(1, *row) for row in dispensings],
    )
    expected = [
        (1, "not_retested"),
        (2, "resuppressed"),
        (3, "switched"),
        (4, "not_switched"),
    ]
    assert_same_rows(
        track_high_viral_load_follow_up(viral_loads_df, dispensings_df).select(
            "patient_id", "stage"
        ),
        expected,
    )


def test_exit_outcome_ends_supplies_dispensed_on_or_before_exit_date(make):
    dispensings = [
        (1, 1, 1, "2024-12-02", 1),
        (2, 1, 2, "2024-12-01", 1),
        (3, 1, 3, "2024-12-20 15:00", 30),
    ]
    exit_outcomes = [
        (1, 1, "2024-12-01", "stopped"),
        (1, 3, "2024-12-20", "died"),
        (1, 4, "2025-01-01", "died"),
    ]
    tables = {
        name: make.frame(SCHEMAS[name], []) for name in ("visits", "lab_results")
    } | {
        "patients": make.table(
            "patients",
            "site_id patient_id",
            [(1, patient_id) for patient_id in (1, 2, 3, 4)],
        ),
        "dispensings": make.table("dispensings", DISPENSING_COLUMNS, dispensings),
        "outcomes": make.table(
            "outcomes", "site_id patient_id event_ts outcome", exit_outcomes
        ),
    }
    statuses_df = line_list(tables, date(2024, 12, 31)).select("patient_id", "status")
    assert_same_rows(
        statuses_df,
        [(1, "current"), (2, "interrupted"), (3, "died"), (4, "never_supplied")],
    )


def test_activity_gap_requires_at_least_seven_inactive_days(make):
    visits_df = make.table(
        "visits", "site_id event_ts", [(1, "2024-01-07"), (1, "2024-01-15"), (1, None)]
    )
    gaps_df = find_activity_gaps(
        [visits_df], make.sites(1, 2), ReportWindow.parse("2024-01-01", "2024-01-20")
    )
    start_date = date(2024, 1, 1)
    end_date = date(2024, 1, 20)
    assert_same_rows(
        gaps_df,
        [
            (1, date(2024, 1, 8), date(2024, 1, 14), 7, False),
            (2, start_date, end_date, 20, True),
        ],
    )


def test_elapsed_seconds_round_without_carrying(make):
    lines = [
        "2024-05-14 03:00:00,000 - ERROR - oops",
        "  a trace line",
        "2024-05-15 04:02:59,999 - INFO - run closed",
    ]
    log_df = make.table(
        "run_log",
        "run_id log_id line_text",
        [(1, *line) for line in enumerate(lines)] * 2,
    )
    assert_same_rows(
        summarize_runs(log_df),
        [(1, datetime(2024, 5, 14, 3), 25, 2, Decimal("60.00"), 1, True)],
    )


def test_orphan_check_does_not_match_patient_id_across_sites(make):
    visits_df = make.table(
        "visits",
        "visit_id site_id patient_id",
        [(1, 1, 5), (2, 2, 5), (3, None, 5), (4, None, None)],
    )
    orphans_df = find_orphan_records(
        {"visits": visits_df},
        make.table("patients", "site_id patient_id", [(1, 5), (None, 5)]),
    )
    assert_same_rows(
        orphans_df.select("row_id", "reason"),
        [(2, "not_registered"), (3, "null_site"), (4, "null_patient")],
    )


def test_patient_with_rare_profile_is_withheld_and_counted(spark, make, folder):
    patient_rows = [(1, 1, "F"), (1, 2, " f"), (1, 3, "M"), (1, 4, "M")]
    patients_df = make.table("patients", "site_id patient_id gender", patient_rows)
    visit_rows = [
        (visit_id, 1, patient_id, "2024-05-14")
        for visit_id, patient_id in enumerate((1, 2, 3, 3))
    ]
    visits_df = make.table("visits", "visit_id site_id patient_id event_ts", visit_rows)
    released_df = release_visits(
        visits_df,
        patients_df,
        make.frame(SCHEMAS["facilities"], []),
        folder,
        "made up",
        2,
    )
    assert_same_rows(
        released_df.drop("pseudonym"), [(None, "F", None, date(2024, 5, 1), None)] * 2
    )
    assert spark.read.parquet(folder.path_of("withheld")).collect() == [(1, 2)]
