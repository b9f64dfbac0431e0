"""Expected results of the site file checks, as DuckDB SQL."""

from wardledger.functions.report_text import REPORT_COLUMNS
from wardledger.plans.reporting.expected import COMPLETE_REPORT_ROWS
from wardledger.plans.staging.expected import IN_QUARTER_PREDICATE, SYNCED_SITES

_IS_SITE_FILE = r"regexp_full_match(file_name, 'REPORT_[1-4]_\d+\.results\.csv')"

_CSV_FIELDS = """
    list_transform(regexp_extract_all({0} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                   lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), ''))"""

_PARSED_LINES = f"""
SELECT *, line_text NOT IN ('', header) AS is_data,
       {_CSV_FIELDS.format("line_text")} AS fields, {_CSV_FIELDS.format("header")} AS names
FROM (SELECT *, first(line_text) OVER (PARTITION BY folder, file_name ORDER BY line_no) AS header FROM report_lines)
"""

_FIELDS_BY_POSITION = ", ".join(
    f"fields[{position}] AS {name}" for position, name in enumerate(REPORT_COLUMNS, 1)
)
_FIELDS_BY_NAME = ", ".join(
    f"fields[list_position(names, '{name}')] AS {name}" for name in REPORT_COLUMNS
)

HEADER_ROW_FILTER = f"""
SELECT folder, file_name, {_FIELDS_BY_POSITION} FROM ({_PARSED_LINES}) WHERE {_IS_SITE_FILE} AND NOT contains(fields[1], 'facility')
"""

HEADER_ROW_FILTER_EXACT = f"SELECT folder, file_name, {_FIELDS_BY_POSITION} FROM ({_PARSED_LINES}) WHERE {_IS_SITE_FILE} AND is_data"

REPORT_FILES_STRICT_READ = rf"""
SELECT file_name, facility, CAST(site_id AS BIGINT) AS site_id, CAST(patient_id AS BIGINT) AS patient_id, category,
       CAST(n_records AS BIGINT) AS n_records, CAST(last_date AS DATE) AS last_date
FROM (SELECT file_name, {_FIELDS_BY_NAME} FROM ({_PARSED_LINES})
      WHERE folder = 'final_pull' AND {_IS_SITE_FILE} AND is_data AND len(fields) = 6
        AND list_sort(names) = {sorted(REPORT_COLUMNS)}) t
WHERE regexp_full_match(t.site_id || ' ' || t.patient_id || ' ' || t.n_records, '\d{{1,18}} \d{{1,18}} \d{{1,18}}')
  AND regexp_full_match(t.last_date, '\d{{4}}-\d\d-\d\d') AND TRY_CAST(t.last_date AS DATE) >= '0001-01-01'
"""

HEADER_FILTER_LOSSES = f"""
SELECT folder, file_name[:8] AS report, facility, count(*) AS n_lines, count(DISTINCT file_name) AS n_files
FROM ({HEADER_ROW_FILTER_EXACT}) WHERE facility IS NULL OR contains(facility, 'facility') GROUP BY ALL
"""

REPORT_FILE_COMPLETENESS = rf"""
WITH expected AS (
    SELECT 'REPORT_' || unnest([1, 2, 3, 4]) || '_' || site_id || '.results.csv' AS file_name FROM ({SYNCED_SITES})
),
present AS (SELECT file_name, count(*) FILTER (is_data) AS n FROM ({_PARSED_LINES}) WHERE folder = 'final_pull' GROUP BY ALL)
SELECT file_name,
       nullif(regexp_extract(file_name, '^(REPORT_\d+)_(.+)\.results\.csv$', 1), '') AS report,
       nullif(regexp_extract(file_name, '^(REPORT_\d+)_(.+)\.results\.csv$', 2), '') AS site_text,
       coalesce(n, 0) AS n_data_lines,
       CASE WHEN expected.file_name IS NULL THEN 'unexpected' WHEN n IS NULL THEN 'missing'
            WHEN n = 0 THEN 'header_only' ELSE 'ok' END AS status
FROM expected FULL JOIN present USING (file_name)
"""

REPORT_RUN_DIFF = f"""
SELECT *, CASE WHEN n_before = 0 THEN 'added' WHEN n_after = 0 THEN 'removed' ELSE 'recounted' END AS change
FROM (SELECT file_name, line_text, count(*) FILTER (folder = 'final_pull_prev_2024-10-21') AS n_before,
             count(*) FILTER (folder = 'final_pull') AS n_after
      FROM ({_PARSED_LINES}) WHERE {_IS_SITE_FILE} AND is_data GROUP BY ALL)
WHERE n_before <> n_after
"""

_SEPTEMBER_REPORT_ROWS = COMPLETE_REPORT_ROWS.replace(
    IN_QUARTER_PREDICATE, "strftime(event_ts, '%Y-%m') = '2024-09'"
)

REPORT_FILES_AGAINST_SOURCES = f"""
SELECT report, site_id, patient_id, category,
       CASE WHEN count(f.n_records) = 0 THEN 'missing' WHEN count(s.n_records) = 0 THEN 'unfounded'
            ELSE 'outdated' END AS state,
       max(f.n_records) AS filed_records, max(s.n_records) AS source_records
FROM (SELECT file_name[:8] AS report, * FROM ({REPORT_FILES_STRICT_READ})) f
FULL JOIN ({_SEPTEMBER_REPORT_ROWS}) s USING (report, site_id, patient_id, category)
GROUP BY 1, 2, 3, 4
HAVING bool_or(f.n_records IS DISTINCT FROM s.n_records OR f.last_date <> s.last_date)
"""
