"""Expected results of the reporting queries, written in DuckDB SQL."""

from wardledger.plans.loading.expected import LAB_PATIENT_ID_AS_BIGINT
from wardledger.plans.staging.expected import (
    IN_QUARTER_PREDICATE,
    REPORTABLE_PREDICATE,
    SYNCED_SITES,
)

_RECORDS = f"""
SELECT * FROM (
    SELECT 'REPORT_1' AS report, visit_id, site_id, patient_id, visit_type AS category, event_ts FROM visits
    UNION SELECT 'REPORT_2', dispensing_id, site_id, patient_id, regimen, event_ts FROM dispensings
    UNION SELECT 'REPORT_3', lab_id, site_id, {LAB_PATIENT_ID_AS_BIGINT}, test_name, event_ts FROM lab_results
    UNION SELECT 'REPORT_4', outcome_id, site_id, patient_id, outcome, event_ts FROM outcomes
) WHERE {REPORTABLE_PREDICATE}
"""

_FILE_NAME = "report || '_' || site_id || '.results.csv' AS file_name"

SITE_FANOUT_REPORT = f"""
SELECT report, facility, site_id, patient_id, category, count(*) AS n_records, CAST(max(event_ts) AS DATE) AS last_date
FROM ({_RECORDS}) LEFT JOIN facilities USING (site_id) GROUP BY ALL
"""

COMPLETE_REPORT_ROWS = (
    f"SELECT * FROM ({SITE_FANOUT_REPORT}) WHERE COLUMNS(*) IS NOT NULL"
)

REPORTING_RUN = (
    f"SELECT * FROM ({COMPLETE_REPORT_ROWS}) WHERE NOT contains(facility, 'facility')"
)

SITE_REPORT_EXPORT = (
    f"SELECT {_FILE_NAME}, * EXCLUDE (report) FROM ({COMPLETE_REPORT_ROWS})"
)

SQL_FILE_REPORT_RUN = f"""
SELECT {_FILE_NAME}, facility, site_id, if(report = 'REPORT_1', lower(r.category), r.category) AS category,
       count(DISTINCT patient_id) AS n_patients, count(*) AS n_records, CAST(max(event_ts) AS DATE) AS last_date
FROM ({_RECORDS}) r JOIN facilities USING (site_id)
WHERE facility IS NOT NULL AND r.category IS NOT NULL GROUP BY ALL
"""

REPORT_NULL_LOSSES = f"""
SELECT report, site_id, count(*) AS n_rows, count(*) FILTER (cause = 1) AS n_null_facility,
       count(*) FILTER (cause = 2) AS n_null_patient, count(*) FILTER (cause = 3) AS n_null_category,
       count(*) FILTER (cause = 0) AS n_kept, CAST(sum(if(cause = 0, 0, n_records)) AS BIGINT) AS n_records_lost
FROM (SELECT *, CASE WHEN facility IS NULL THEN 1 WHEN patient_id IS NULL THEN 2 WHEN category IS NULL THEN 3
                     ELSE 0 END AS cause
      FROM ({SITE_FANOUT_REPORT}))
GROUP BY ALL
"""

REPORT_SITE_MATRIX = f"""
SELECT site_id, facility,
       count(DISTINCT patient_id) FILTER (report = 'REPORT_1') AS n_visited,
       count(DISTINCT patient_id) FILTER (report = 'REPORT_2') AS n_supplied,
       count(DISTINCT patient_id) FILTER (report = 'REPORT_3') AS n_tested,
       count(DISTINCT patient_id) FILTER (report = 'REPORT_4') AS n_exited,
       count(DISTINCT patient_id) AS n_any
FROM ({SYNCED_SITES}) LEFT JOIN facilities USING (site_id) LEFT JOIN ({_RECORDS}) USING (site_id) GROUP BY ALL
"""

REPORT_SNAPSHOT_ROTATE = """
SELECT folder, site_id, CAST(event_ts AS DATE) AS visit_date, count(DISTINCT visit_id) AS n_visits
FROM visits
JOIN (VALUES ('2024-09', 'final_pull_prev_2024-11-01'), ('2024-11', 'final_pull_prev_2025-01-02'),
             ('2024-12', 'final_pull')) kept(period, folder) ON strftime(event_ts, '%Y-%m') = period
WHERE site_id IS NOT NULL GROUP BY ALL
"""

_PARSE_DATE_TEMPLATE = r"""
    CASE WHEN regexp_full_match({0}, '\d{{4}}-\d\d?-\d\d?') AND {0} NOT LIKE '0000%' THEN TRY_CAST({0} AS DATE) END"""

_REQUESTS = f"""
SELECT request_id, site_id, {_PARSE_DATE_TEMPLATE.format("start_date")} AS start_day, {_PARSE_DATE_TEMPLATE.format("end_date")} AS end_day
FROM report_requests
"""

REPORT_WINDOW_VALIDATION = f"""
SELECT request_id, start_day, end_day,
       CASE WHEN start_day IS NULL THEN 'bad_start' WHEN end_day IS NULL THEN 'bad_end'
            WHEN start_day > end_day THEN 'reversed' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN CAST(end_day - start_day + 1 AS INT) END AS n_days
FROM ({_REQUESTS})
"""

REQUESTED_SITE_REPORTS = f"""
SELECT request_id, facility, site_id, gender, count(DISTINCT visit_id) AS n_visits,
       count(DISTINCT patient_id) AS n_patients, max(event_ts) AS last_ts
FROM ({_REQUESTS}) JOIN visits USING (site_id) JOIN facilities USING (site_id)
WHERE CAST(event_ts AS DATE) BETWEEN start_day AND end_day AND facility IS NOT NULL AND gender IS NOT NULL
GROUP BY ALL
"""

DROPNA_ANY = "SELECT * FROM lab_results WHERE COLUMNS(*) IS NOT NULL"

SITE_SCRIPT_FREQUENT_VISITORS = f"""
WITH visitors AS (
    SELECT site_id, patient_id, count(DISTINCT visit_id) AS n_visits, CAST(max(event_ts) AS DATE) AS last_date
    FROM visits SEMI JOIN (SELECT site_id, patient_id FROM dispensings WHERE {IN_QUARTER_PREDICATE}) USING (site_id, patient_id)
    WHERE {REPORTABLE_PREDICATE} GROUP BY ALL
),
frequent AS (
    SELECT *, count(*) OVER (PARTITION BY site_id) AS site_patients FROM visitors
    QUALIFY n_visits * site_patients > sum(n_visits) OVER (PARTITION BY site_id)
)
SELECT facility, frequent.* FROM frequent ANTI JOIN outcomes USING (site_id, patient_id) JOIN facilities USING (site_id)
WHERE facility IS NOT NULL
"""
