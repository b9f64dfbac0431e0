"""DuckDB SQL for the expected results of the staging queries."""

from wardledger.schemas import CARE_TABLE_ID_COLUMNS

IN_QUARTER_PREDICATE = "CAST(event_ts AS DATE) BETWEEN '2024-10-01' AND '2024-12-31'"
REPORTABLE_PREDICATE = (
    f"site_id IN (SELECT id FROM site_syncs) AND {IN_QUARTER_PREDICATE}"
)

SYNCED_SITES = "SELECT DISTINCT id AS site_id FROM site_syncs WHERE id IS NOT NULL"

DISTINCT_SITES = f"""
SELECT site_id, site_id IN ({SYNCED_SITES}) AS synced,
       EXISTS (FROM patients p WHERE p.site_id = s.site_id) AS has_patients,
       EXISTS (FROM visits v WHERE v.site_id = s.site_id) AS has_visits
FROM ({SYNCED_SITES} UNION SELECT site_id FROM patients UNION SELECT site_id FROM visits) s WHERE site_id IS NOT NULL
"""

FILTER_REPORT_WINDOW = f"SELECT * FROM dispensings WHERE {REPORTABLE_PREDICATE}"

STAGING_REFRESH = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table, site_id, count(*) AS n_rows, min(event_ts) AS first_ts, max(event_ts) AS last_ts
    FROM (SELECT DISTINCT * FROM {table} WHERE {REPORTABLE_PREDICATE}) GROUP BY site_id
    """ for table in CARE_TABLE_ID_COLUMNS)

STAGING_REBUILD_SCRIPT = f"""
SELECT v.*,
       (SELECT CAST(coalesce(sum(days_supplied), 0) AS BIGINT) FROM (SELECT DISTINCT * FROM dispensings) d
        WHERE d.site_id = v.site_id AND d.patient_id = v.patient_id AND {IN_QUARTER_PREDICATE}) AS days_supplied,
       (SELECT count(*) FROM outcomes o
        WHERE o.site_id = v.site_id AND o.patient_id = v.patient_id AND {IN_QUARTER_PREDICATE}) AS n_outcomes
FROM (SELECT site_id, patient_id, count(DISTINCT visit_id) AS n_visits
      FROM visits WHERE patient_id IS NOT NULL AND {REPORTABLE_PREDICATE} GROUP BY ALL) v
"""

STAGING_ROW_ACCOUNTING = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table, site_id, count(*) AS rows_read, count(*) - count(event_ts) AS n_undated,
           count(*) FILTER (NOT {IN_QUARTER_PREDICATE}) AS n_outside_window,
           count(*) FILTER ({IN_QUARTER_PREDICATE} AND staged IS NULL) AS n_unsynced,
           count(staged) - count(DISTINCT staged) AS n_copies, count(DISTINCT staged) AS n_staged
    FROM (SELECT *, CASE WHEN {REPORTABLE_PREDICATE} THEN {id_column} END AS staged FROM {table}) GROUP BY site_id
    """ for table, id_column in CARE_TABLE_ID_COLUMNS.items())
