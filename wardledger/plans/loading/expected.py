"""DuckDB reference SQL for the expected results of the load queries."""

LATEST_RECORD_RANK = """
    row_number() OVER (PARTITION BY site_id, patient_id ORDER BY updated_at DESC NULLS LAST, record_id DESC)"""

NEXT_PULL_NUMBER = (
    "(SELECT CAST(coalesce(max(pull_number), 0) + 1 AS INT) FROM patient_pulls)"
)

LAB_PATIENT_ID_AS_BIGINT = (
    "CASE WHEN patient_id = floor(patient_id) THEN TRY_CAST(patient_id AS BIGINT) END"
)

DEDUP_KEYS = f"SELECT * FROM patients QUALIFY {LATEST_RECORD_RANK} = 1"

CLEAN_PATIENTS = f"""
SELECT * REPLACE (CAST(patient_id AS VARCHAR) AS patient_id, coalesce(gender, 'Unknown') AS gender)
FROM ({DEDUP_KEYS}) WHERE patient_id IS NOT NULL
"""

DROPNA_KEY = "SELECT * FROM lab_results WHERE NOT isnan(patient_id)"

FILLNA_DEFAULT = (
    "SELECT * REPLACE (coalesce(gender, 'Unknown') AS gender) FROM patients"
)

CAST_KEY_STRING = f"""
SELECT lab_id, site_id,
       CASE WHEN isinf(patient_id) THEN replace(CAST(patient_id AS VARCHAR), 'inf', 'Infinity')
            WHEN patient_id = floor(patient_id) THEN CAST(CAST(CAST(patient_id AS VARCHAR) AS HUGEINT) AS VARCHAR)
            ELSE CAST(patient_id AS VARCHAR) END AS patient_id
FROM ({DROPNA_KEY})
"""

INCREMENTAL_PULL_LOAD = (
    f"SELECT *, {NEXT_PULL_NUMBER} AS pull_number FROM ({CLEAN_PATIENTS})"
)

UNION_PULLS = f"SELECT * FROM patient_pulls UNION ALL {INCREMENTAL_PULL_LOAD}"

_LOAD_AUDIT_ROW_TEMPLATE = """
SELECT '{table}' AS table_name, 'loaded' AS status, {pull} AS pull_number, count(*) AS rows_read,
       count(DISTINCT (site_id, patient_id)) FILTER (NOT isnan(patient_id)) AS rows_loaded
FROM {table}"""

MULTI_TABLE_LOAD = f"""
{_LOAD_AUDIT_ROW_TEMPLATE.format(table="patients", pull=NEXT_PULL_NUMBER)}
UNION ALL {_LOAD_AUDIT_ROW_TEMPLATE.format(table="visits", pull=1)}
UNION ALL {_LOAD_AUDIT_ROW_TEMPLATE.format(table="lab_results", pull=1)}
UNION ALL VALUES ('referrals', 'extract_failed', NULL, NULL, NULL), ('outcomes', 'invalid_schema', NULL, NULL, NULL)
"""

DELTA_PULL_LOAD = """
SELECT visit_id, CAST(patient_id AS VARCHAR) AS patient_id, site_id, coalesce(gender, 'Unknown') AS gender,
       event_ts, received_at,
       CAST(dense_rank() OVER (ORDER BY received_at >= '2024-07-01', received_at >= '2024-10-01') AS INT) AS pull_number
FROM (SELECT DISTINCT * FROM visits WHERE patient_id IS NOT NULL)
"""

LOAD_QUARANTINE_AUDIT = f"""
SELECT site_id, count(*) AS rows_read, count(*) FILTER (place IS NULL) AS n_null_id,
       count(*) FILTER (place > 1) AS n_duplicate, count(*) FILTER (place = 1) AS n_kept,
       count(*) FILTER (place = 1 AND gender IS NULL) AS n_gender_filled
FROM (SELECT *, CASE WHEN patient_id IS NOT NULL THEN {LATEST_RECORD_RANK} END AS place FROM patients)
GROUP BY site_id
"""

PATIENT_UPSERT = f"""
WITH incoming AS ({CLEAN_PATIENTS}),
held AS (
    SELECT * EXCLUDE (pull_number) FROM patient_pulls WHERE pull_number = (SELECT max(pull_number) FROM patient_pulls)
    QUALIFY row_number() OVER (PARTITION BY site_id, patient_id ORDER BY record_id DESC) = 1
)
SELECT i.*, CASE WHEN h.patient_id IS NULL THEN 'inserted' WHEN i IS DISTINCT FROM h THEN 'updated'
                 ELSE 'unchanged' END AS action
FROM incoming i LEFT JOIN held h ON i.patient_id = h.patient_id AND i.site_id IS NOT DISTINCT FROM h.site_id
UNION ALL
SELECT h.*, 'deleted'
FROM held h ANTI JOIN incoming i ON i.patient_id = h.patient_id AND i.site_id IS NOT DISTINCT FROM h.site_id
"""

FIRST_VISIT_PER_PATIENT = """
SELECT CAST(patient_id AS VARCHAR) AS patient_id, site_id, visit_id, coalesce(gender, 'Unknown') AS gender,
       event_ts, visit_type, next_appointment, note
FROM visits WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, patient_id ORDER BY event_ts NULLS FIRST, visit_id) = 1
"""
