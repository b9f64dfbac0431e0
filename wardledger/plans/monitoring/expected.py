"""DuckDB reference SQL for the expected results of the exact (non-approximate) monitoring queries."""

from wardledger.plans.staging.expected import SYNCED_SITES
from wardledger.schemas import CARE_TABLE_ID_COLUMNS

_PARSED_LOG_LINES = r"""
SELECT DISTINCT log_id, run_id, try_strptime(line_text[:23], '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
       split_part(line_text, ' - ', 2) AS level, line_text[30 + length(level):] AS message
FROM run_log
WHERE regexp_full_match(line_text, '(?s)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - [A-Z]+ - .*') AND year(logged_at) > 0
"""

_SITE_DAYS = f"""
SELECT site_id, DATE '2024-01-01' + CAST(unnest(range(366)) AS INT) AS report_date FROM ({SYNCED_SITES})
"""

_SITE_MONTH_VISITS = """
SELECT DISTINCT *, CAST(date_trunc('month', event_ts) AS DATE) AS month_start FROM visits
WHERE site_id IS NOT NULL AND event_ts IS NOT NULL
"""

TASK_AUDIT_FROM_LOG = rf"""
SELECT run_id, regexp_extract(message, 'step=(\w+)', 1) AS step,
       CAST(regexp_extract(message, ' site=(\d+)', 1) AS BIGINT) AS site_id,
       count(*) FILTER (message LIKE 'begin%') AS n_attempts,
       count(*) FILTER (message LIKE 'fail%errno=1213') AS n_deadlocks,
       CASE last(message[:4] ORDER BY logged_at, log_id) WHEN 'done' THEN 'succeeded' WHEN 'fail' THEN 'failed'
            ELSE 'unfinished' END AS status,
       min(logged_at) AS started_at, epoch_ms(max(logged_at)) - epoch_ms(min(logged_at)) AS elapsed_ms
FROM ({_PARSED_LOG_LINES}) WHERE regexp_full_match(message, '(begin|done|fail) step=\w+ site=\d{{1,18}}( errno=\d+)?')
GROUP BY 1, 2, 3
"""

RUN_ELAPSED_TIMES = f"""
SELECT run_id, started_at, ms // 3600000 AS hours, CAST(ms // 60000 % 60 AS INT) AS minutes,
       CAST((ms % 60000 + 5) // 10 * 0.01 AS DECIMAL(4, 2)) AS seconds, n_errors, finished
FROM (SELECT run_id, min(logged_at) AS started_at, epoch_ms(max(logged_at)) - epoch_ms(min(logged_at)) AS ms,
             count(*) FILTER (level = 'ERROR') AS n_errors, bool_or(message = 'run closed') AS finished
      FROM ({_PARSED_LOG_LINES}) GROUP BY run_id)
"""

VISITS_AREA_ROLLUP = f"""
SELECT month_start,
       CASE grouping(province, district, site_id) WHEN 0 THEN 'site' WHEN 1 THEN 'district' WHEN 3 THEN 'province'
            ELSE 'all' END AS area_level,
       province, district, site_id, count(*) AS n_visits,
       count(DISTINCT (site_id, patient_id)) FILTER (patient_id IS NOT NULL) AS n_patients
FROM ({_SITE_MONTH_VISITS}) LEFT JOIN facilities USING (site_id)
GROUP BY month_start, ROLLUP (province, district, site_id)
"""

SITE_ROLLING_PATIENTS = f"""
WITH reaching AS (
    SELECT *, event_day + CAST(unnest(range(90)) AS INT) AS report_date
    FROM (SELECT site_id, patient_id, CAST(event_ts AS DATE) AS event_day, count(DISTINCT visit_id) AS n
          FROM visits GROUP BY ALL)
)
SELECT site_id, report_date, CAST(sum(if(event_day = report_date, n, 0)) AS BIGINT) AS n_visits,
       count(DISTINCT patient_id) AS n_patients_90d
FROM ({_SITE_DAYS}) LEFT JOIN reaching USING (site_id, report_date) GROUP BY ALL
"""

_ACTIVE_DAYS = " UNION ".join(
    f"SELECT site_id, CAST(event_ts AS DATE) FROM {table}"
    for table in CARE_TABLE_ID_COLUMNS
)

SITE_SILENT_SPELLS = f"""
SELECT site_id, min(report_date) AS start_date, max(report_date) AS end_date, CAST(count(*) AS INT) AS n_days,
       end_date = '2024-12-31' AS ongoing
FROM (SELECT *, dayofyear(report_date) - row_number() OVER (PARTITION BY site_id ORDER BY report_date) AS spell
      FROM ({_SITE_DAYS} EXCEPT ({_ACTIVE_DAYS})))
GROUP BY site_id, spell HAVING n_days >= 7
"""

FACILITY_HIERARCHY_TOTALS = """
WITH RECURSIVE climb AS (
    SELECT site_id AS member, site_id, parent_site_id, [site_id] AS path FROM facilities
    UNION ALL
    SELECT member, f.site_id, f.parent_site_id, list_append(path, f.site_id)
    FROM climb JOIN facilities f ON f.site_id = climb.parent_site_id WHERE NOT list_contains(path, f.site_id)
),
depths AS (
    SELECT member AS site_id, CAST(len(path) - 1 AS INT) AS depth
    FROM climb ANTI JOIN facilities f ON f.site_id = climb.parent_site_id
)
SELECT climb.site_id, depth, count(DISTINCT member) AS n_sites, count(DISTINCT visit_id) AS n_visits,
       count(DISTINCT (member, patient_id)) FILTER (patient_id IS NOT NULL) AS n_patients
FROM climb LEFT JOIN depths USING (site_id) LEFT JOIN visits v ON v.site_id = member GROUP BY ALL
"""

LATE_ARRIVAL_RESTATEMENT = f"""
SELECT site_id, month_start, count(*) AS n_visits, count(DISTINCT patient_id) AS n_patients,
       nullif(count(*) FILTER (received_at < '2024-10-02'), 0) AS visits_before,
       if(visits_before IS NULL, NULL, count(DISTINCT patient_id) FILTER (received_at < '2024-10-02'))
           AS patients_before,
       CASE WHEN visits_before IS NULL THEN 'new' WHEN n_visits > visits_before THEN 'restated'
            ELSE 'unchanged' END AS state
FROM ({_SITE_MONTH_VISITS}) GROUP BY site_id, month_start
"""
