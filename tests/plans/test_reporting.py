"""Tests for the reporting run, its output files and user-supplied SQL."""

from datetime import date

import pytest

from tests.support.comparing import assert_same_rows
from tests.support.frames import column
from tests.support.plans import (
    INJECTED_FAILURE_MESSAGE,
    inject_task_failure,
    get_physical_plan,
)
from wardledger.errors import SchemaError, UsageError
from wardledger.functions.report_text import REPORT_COLUMNS, TYPED_SCHEMA
from wardledger.plans.periods import QUARTER
from wardledger.plans.report_checks.audits import check_stored_run_completeness
from wardledger.plans.report_checks.lines import parse_with_quarantine
from wardledger.plans.reporting.all_sites import MultiSiteRunner
from wardledger.plans.reporting.export import export_reports, export_resumably
from wardledger.plans.reporting.results import (
    BUNDLE_NAME,
    CURRENT_FOLDER,
    PUBLISHED_FOLDER,
    merge_and_publish_site_files,
    rotate,
    list_stored_runs,
)
from wardledger.plans.reporting.run import run_audit, run_reporting, run_sql_reporting
from wardledger.plans.reporting.site_sql import SqlJob
from wardledger.plans.staging.area import StagingArea
from wardledger.sources.sql_files import run_statement, sql_scope
from wardledger.sources.tables import Tables
from wardledger.storage.scratch import materialize, scratch_database

HEADER = ",".join(REPORT_COLUMNS)
ROW = ("Hilltop", 1, 2, "refill", 3, "2024-10-05")
CSV_LINE = ",".join(map(str, ROW))
RUN_DATE = date(2025, 1, 2)


def test_rerun_publishes_same_bundle_and_failed_run_preserves_it(
    spark, awkward_dir, folder
):
    tables = dict(Tables(spark, awkward_dir))
    dates = ("2024-10-1", "2024-12-31", RUN_DATE)
    with scratch_database(spark) as database:
        staging = StagingArea(spark, database)
        first_run_rows = run_reporting(tables, staging, folder, *dates).bundle.collect()
        assert_same_rows(
            run_reporting(tables, staging, folder, *dates).bundle, first_run_rows
        )
        assert list_stored_runs(folder) == [
            CURRENT_FOLDER,
            f"{CURRENT_FOLDER}_prev_2025-01-02",
        ]
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            run_reporting(
                tables | {"visits": inject_task_failure(tables["visits"])},
                staging,
                folder,
                *dates,
            )
    assert (
        spark.read.parquet(folder.path_of(BUNDLE_NAME)).count()
        == len(first_run_rows)
        > 0
    )
    assert column(run_audit(folder).filter("status = 'failed'").select("step")) == [
        "stage"
    ]


def test_invalid_dates_fail_run_without_side_effects(spark, folder):
    folder.create(CURRENT_FOLDER)
    with pytest.raises(ValueError, match="not a date"):
        run_reporting(
            {},
            StagingArea(spark, "unused"),
            folder,
            "2024-10-01",
            "31/12/2024",
            RUN_DATE,
        )
    assert folder.names() == [CURRENT_FOLDER]


def test_wrong_column_count_fails_export_before_writing_files(make, folder):
    report_df = make.frame(TYPED_SCHEMA, [ROW])
    with pytest.raises(SchemaError):
        export_reports(
            {"REPORT_1": report_df, "REPORT_2": report_df.drop("last_date")}, folder
        )
    assert folder.names() == []


def test_resumed_export_skips_completed_reports(make, folder):
    report_df = make.frame(TYPED_SCHEMA, [ROW, (None, 2, *ROW[2:])])
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        export_resumably(
            {"REPORT_1": report_df, "REPORT_2": inject_task_failure(report_df)},
            folder / "out",
            folder,
        )
    manifest_df = export_resumably(
        {"REPORT_1": inject_task_failure(report_df), "REPORT_2": report_df},
        folder / "out",
        folder,
    )
    assert_same_rows(manifest_df, [("REPORT_1", 1, 1, 3, 1), ("REPORT_2", 1, 1, 3, 2)])


def test_publish_removes_stale_report_without_site_files(folder):
    for report in ("REPORT_1", "REPORT_2"):
        rotate(folder, RUN_DATE)
        (folder / CURRENT_FOLDER).write_text(
            f"{report}_1.results.csv", f"{HEADER}\n{CSV_LINE}\r\n{HEADER}\n"
        )
        publication = merge_and_publish_site_files(folder)
    assert publication.without_files == ["REPORT_1", "REPORT_3", "REPORT_4"]
    assert (folder / PUBLISHED_FOLDER).names() == ["REPORT_2_amalgamated.csv"]
    assert publication.bundle.collect() == [("REPORT_2", *CSV_LINE.split(","))]


def test_strict_parse_quarantines_malformed_lines_with_reason(spark, make, folder):
    # These lines are intentionally malformed.
    raw_lines = [
        HEADER,
        CSV_LINE,
        f"{CSV_LINE},extra",
        CSV_LINE.replace(",3,", ",n/a,"),
        CSV_LINE.replace("10-05", "02-30"),
    ]
    rows = [
        *(("run", "a", *line) for line in enumerate(raw_lines)),
        ("run", "b", 0, "rows follow"),
        ("run", "b", 1, CSV_LINE),
    ]
    assert (
        parse_with_quarantine(
            make.table("report_lines", "folder file_name line_no line_text", rows),
            folder,
        ).count()
        == 1
    )
    assert_same_rows(
        spark.read.parquet(folder.path_of("quarantine")).select(
            "file_name", "line_no", "reason"
        ),
        [
            ("a", 2, "wrong_width"),
            ("a", 3, "bad_n_records"),
            ("a", 4, "bad_last_date"),
            ("b", 1, "bad_header"),
        ],
    )


@pytest.fixture
def visits_view(spark, make):
    rows = [
        (1, 1, "2024-10-01"),
        (2, 1, "2024-11-01"),
        (3, 2, "2024-01-01"),
        (4, 9, "2024-11-01"),
    ]
    with sql_scope(
        spark,
        {
            "visits": materialize(
                make.table("visits", "visit_id site_id event_ts", rows)
            )
        },
    ):
        yield


SITE_VISITS_CLAUSE = "FROM visits WHERE site_id = {site_id}"
SINGLE_PASS_QUERIES = [
    "SELECT count(*), max(visit_id) FROM visits WHERE site_id = '{site_id}' AND event_ts >= '{start_date}'",
    "SELECT count_if(site_id = {site_id}) / count(*) FROM visits",
    f"SELECT {{site_id}}, visit_id {SITE_VISITS_CLAUSE} ORDER BY visit_id DESC LIMIT 1",
    f"WITH own AS (SELECT * {SITE_VISITS_CLAUSE}) SELECT visit_id, visit_id FROM own",
    f"SELECT * {SITE_VISITS_CLAUSE} AND visit_id IN (SELECT max(visit_id) {SITE_VISITS_CLAUSE})",
    f"SELECT count(*) {SITE_VISITS_CLAUSE} AND visit_id NOT IN (SELECT visit_id + 1 {SITE_VISITS_CLAUSE})",
    f"SELECT visit_id FROM visits v WHERE site_id = {{site_id}} AND EXISTS (SELECT 1 {SITE_VISITS_CLAUSE} AND visit_id > v.visit_id)",
    f"SELECT (SELECT count(*) {SITE_VISITS_CLAUSE}), 'Site {{site_id}}'",
    f"SELECT (SELECT min(visit_id) {SITE_VISITS_CLAUSE}) AS first_visit, {{site_id}}, count(*) {SITE_VISITS_CLAUSE}",
    f"SELECT {{site_id}} AS s, gender, count(*) {SITE_VISITS_CLAUSE} GROUP BY gender",
    f"SELECT {{site_id}} + 1, gender {SITE_VISITS_CLAUSE} GROUP BY 2 HAVING count(*) > 1 UNION ALL SELECT {{site_id}}, 'all'",
    f"SELECT visit_id {SITE_VISITS_CLAUSE} AND visit_id IN (SELECT visit_id {SITE_VISITS_CLAUSE} AND visit_id > (SELECT avg(visit_id) {SITE_VISITS_CLAUSE}))",
]


@pytest.mark.parametrize(
    "query",
    [
        *SINGLE_PASS_QUERIES,
        f"SELECT sum({{site_id}}), gender {SITE_VISITS_CLAUSE} GROUP BY gender WITH ROLLUP",
    ],
)
def test_multi_site_query_matches_per_site_results(spark, make, visits_view, query):
    runner = MultiSiteRunner(make.sites(1, 2, 3), QUARTER)
    per_site_rows = [
        (site_id, *row)
        for site_id in (1, 2, 3)
        for row in run_statement(
            spark, query, {**runner.dates, "site_id": site_id}
        ).collect()
    ]
    assert_same_rows(runner.query(query), per_site_rows)


@pytest.mark.parametrize("query", SINGLE_PASS_QUERIES)
def test_scan_count_is_independent_of_site_count(make, visits_view, query, caplog):
    few_sites_plan, many_sites_plan = (
        get_physical_plan(MultiSiteRunner(make.sites(*range(n)), QUARTER).query(query))
        for n in (2, 40)
    )
    assert "once per site" not in caplog.text
    assert 0 < few_sites_plan.count("ReadSchema") == many_sites_plan.count("ReadSchema")


def test_multi_site_query_scans_table_once(make, visits_view):
    query = (
        "SELECT gender, count(*) FROM visits WHERE site_id = {site_id} GROUP BY gender"
    )
    assert (
        get_physical_plan(
            MultiSiteRunner(make.sites(*range(500)), QUARTER).query(query)
        ).count("ReadSchema")
        == 1
    )


@pytest.mark.parametrize(
    "names",
    [
        ["report_curr_1.sql", "report_new_1.sql"],
        ["report_1.sql", "report_2_visits.sql"],
    ],
)
def test_rejects_conflicting_and_unrecognised_report_files(folder, names):
    for name in names:
        folder.write_text(name, "SELECT {site_id}")
    with pytest.raises(UsageError, match=names[1]):
        SqlJob.in_folder(folder.path, ["site"])


def test_failures_are_isolated_per_report_and_site(spark, make, folder):
    sql_files = {
        "report_1.sql": "CREATE TEMP VIEW own AS SELECT {site_id} AS n; SELECT n, 6 div (n - 2) FROM own",
        "report_2.sql": "SELECT {site_id} FROM absent",
        "report_3.sql": "SELECT nullif({site_id}, 1) WHERE {site_id} < 3",
    }
    for name, sql in sql_files.items():
        (folder / "sql").write_text(name, sql)
    job = SqlJob.in_folder(
        folder.path_of("sql"),
        {"REPORT_1": ["site", "ratio"], "REPORT_2": ["n"], "REPORT_3": ["n"]},
    )
    tables = {"site_syncs": make.table("site_syncs", "id", [(1,), (2,), (3,)])}
    publication = run_sql_reporting(
        job, tables, "default", folder, "2024-10-01", "2024-12-31", RUN_DATE
    )
    tasks = sorted(publication.tasks.collect())
    assert [task.status for task in tasks] == [
        "saved",
        "failed",
        "saved",
        *["failed"] * 3,
        "saved",
        "saved",
        "no_data",
    ]
    assert "DIVIDE_BY_ZERO" in tasks[1].error and "absent" in tasks[3].error
    expected = [
        ("REPORT_1", "1", "-6", None),
        ("REPORT_1", "3", "6", None),
        ("REPORT_3", None, None, "2"),
    ]
    assert_same_rows(publication.bundle, expected)
    assert column(
        spark.read.text(folder.path_of(f"{CURRENT_FOLDER}/REPORT_3_1.results.csv"))
    ) == ["n"]


def test_failure_isolation_does_not_rescan_source_on_every_retry(spark, make):
    rows_read = spark.sparkContext.accumulator(0)

    def make_visit_row(site_id):
        rows_read.add(1)
        return site_id, site_id, None

    source_rdd = spark.sparkContext.range(16, numSlices=1).map(make_visit_row)
    visits_df = spark.createDataFrame(
        source_rdd, "visit_id bigint, site_id bigint, gender string"
    )
    query = f"SELECT 60 div (latest - 5) FROM (SELECT max(visit_id) AS latest {SITE_VISITS_CLAUSE} GROUP BY gender)"
    with sql_scope(spark, {"visits": visits_df}):
        result_df, failures_df = MultiSiteRunner(
            make.sites(*range(16)), QUARTER
        ).query_isolating_failures(query)
    assert (result_df.count(), column(failures_df)) == (15, [5])
    assert rows_read.value <= 3 * 16


COUNT_BY_GENDER_SQL = (
    f"SELECT gender, count(*) AS n {SITE_VISITS_CLAUSE} GROUP BY gender"
)
QUERIES_FAILING_AT_ONE_SITE = [
    f"SELECT 6 div (count(*) - 2) {SITE_VISITS_CLAUSE}",
    f"SELECT *, 6 div (`count(1)` - 2) FROM (SELECT gender AS c2, 7 AS `a``b`, count(*) {SITE_VISITS_CLAUSE} GROUP BY gender)",
    f"SELECT * FROM (SELECT 6 div (sum(n) - 2) FROM ({COUNT_BY_GENDER_SQL}) GROUP BY gender)",
    f"WITH visits AS (SELECT * FROM visits WHERE visit_id < 2) SELECT 6 div (n - 1) FROM ({COUNT_BY_GENDER_SQL})",
    "SELECT 6 div (coalesce(sum(total), 0) - 2) FROM own",
]


@pytest.mark.parametrize("query", QUERIES_FAILING_AT_ONE_SITE)
def test_retries_match_rows_and_errors_of_single_site_runs(make, visits_view, query):
    def run_for_sites(*site_ids):
        runner = MultiSiteRunner(make.sites(*site_ids), QUARTER)
        runner.execute(f"CREATE TEMP VIEW own (gender, total) AS {COUNT_BY_GENDER_SQL}")
        return runner.query_isolating_failures(query)

    multi_site_result = run_for_sites(None, 1, 1, 2, 3)
    per_site_results = [run_for_sites(site_id) for site_id in (1, 2, 3)]
    assert column(multi_site_result.failures) == [1]
    assert (
        multi_site_result.failures.collect() == per_site_results[0].failures.collect()
    )
    assert_same_rows(
        multi_site_result.rows,
        [row for result in per_site_results for row in result.rows.collect()],
    )
    assert run_for_sites().rows.collect() == []


def test_superseded_snapshot_is_moved_out_of_results_folder(folder, tmp_path):
    results_folder = folder / "results"
    for month in ("october", "november"):
        (results_folder / CURRENT_FOLDER).write_text(month, month)
        rotate(results_folder, RUN_DATE)
    assert [path.name for path in (tmp_path / "results").rglob("[a-z]*ber")] == [
        "november"
    ]
    assert len(folder.names("results_superseded/*/october")) == 1
    assert merge_and_publish_site_files(results_folder).bundle.collect() == []


def test_completeness_check_detects_zero_byte_files(make, folder):
    expected = {"REPORT_1_1.results.csv": "empty", "stray": "unexpected"}
    for name in expected:
        (folder / CURRENT_FOLDER).write_text(name, "")
    statuses_df = check_stored_run_completeness(
        folder, CURRENT_FOLDER, make.sites(1)
    ).filter("status <> 'missing'")
    assert dict(statuses_df.select("file_name", "status").collect()) == expected


def test_custom_scripts_run_in_order_and_blank_report_is_listed_without_files(
    spark, make, folder
):
    sql_files = {
        "prepare.sql": "CREATE TABLE staged (site BIGINT, day DATE); TRUNCATE TABLE staged;",
        "fill.sql": "INSERT INTO staged VALUES ({site_id}, '{end_date}');",
        "report_1.sql": "SELECT 'Site {site_id}', day FROM staged WHERE site = {site_id};",
        "report_no3.sql": "\n",
    }
    for name, sql in sql_files.items():
        (folder / "sql").write_text(name, sql)
    job = SqlJob.in_folder(
        folder.path_of("sql"), ["facility", "day"], ["prepare.sql", "fill.sql"]
    )
    tables = {"site_syncs": make.table("site_syncs", "id", [(1,), (2,), (2,), (None,)])}
    with scratch_database(spark) as database:
        publication = run_sql_reporting(
            job, tables, database, folder, "2024-10-01", "2024-12-31", RUN_DATE
        )
    assert_same_rows(
        publication.bundle,
        [("REPORT_1", f"Site {site}", "2024-12-31") for site in (1, 2)],
    )
    assert publication.without_files == ["REPORT_3"]
