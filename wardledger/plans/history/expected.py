"""DuckDB reference SQL for the expected results of the pull history queries."""

from wardledger.schemas import PATIENT_DETAIL_COLUMNS

_SNAPSHOTS = """
steps AS (
    SELECT pull_number, lag(pull_number) OVER (ORDER BY pull_number) AS previous_pull,
           row_number() OVER (ORDER BY pull_number DESC) AS age
    FROM (SELECT DISTINCT pull_number FROM patient_pulls)
),
snapshots AS (
    SELECT * FROM patient_pulls
    QUALIFY row_number() OVER (PARTITION BY pull_number, site_id, patient_id ORDER BY record_id DESC) = 1
)"""

LATEST_KNOWN_PATIENTS = f"""
WITH {_SNAPSHOTS}
SELECT site_id, patient_id, record_id, gender, birthdate, phone, village, treatment_start,
       min(pull_number) OVER patient AS first_pull, pull_number AS last_pull, count(*) OVER patient AS n_pulls,
       age = 1 AS in_latest_pull
FROM snapshots JOIN steps USING (pull_number)
WINDOW patient AS (PARTITION BY site_id, patient_id)
QUALIFY pull_number = max(pull_number) OVER patient
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END"
    for c in sorted(PATIENT_DETAIL_COLUMNS)
)

PULL_CHANGE_FEED = f"""
WITH {_SNAPSHOTS},
later AS (SELECT * FROM snapshots JOIN steps USING (pull_number) WHERE previous_pull IS NOT NULL),
earlier AS (SELECT s.* EXCLUDE (pull_number), steps.* FROM snapshots s JOIN steps ON s.pull_number = previous_pull),
paired AS (
    SELECT coalesce(n.pull_number, o.pull_number) AS pull_number,
           coalesce(n.previous_pull, o.previous_pull) AS previous_pull,
           coalesce(n.site_id, o.site_id) AS site_id, coalesce(n.patient_id, o.patient_id) AS patient_id,
           CASE WHEN o.patient_id IS NULL THEN 'insert' WHEN n.patient_id IS NULL THEN 'delete'
                ELSE 'update' END AS change,
           CASE WHEN n.patient_id = o.patient_id THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns
    FROM later n FULL JOIN earlier o
      ON n.pull_number = o.pull_number AND n.patient_id = o.patient_id AND n.site_id IS NOT DISTINCT FROM o.site_id
)
SELECT * FROM paired WHERE changed_columns IS DISTINCT FROM ''
"""

PATIENT_VERSION_HISTORY = f"""
WITH {_SNAPSHOTS},
marked AS (
    SELECT *, age + row_number() OVER (PARTITION BY site_id, patient_id, gender, birthdate, phone, village
                                       ORDER BY pull_number) AS stretch
    FROM snapshots JOIN steps USING (pull_number)
)
SELECT site_id, patient_id,
       CAST(row_number() OVER (PARTITION BY site_id, patient_id ORDER BY min(pull_number)) AS INT) AS version_no,
       gender, birthdate, phone, village, min(pull_number) AS from_pull, max(pull_number) AS to_pull,
       min(age) = 1 AS is_current
FROM marked GROUP BY site_id, patient_id, gender, birthdate, phone, village, stretch
"""

PULL_INTEGRITY_AUDIT = """
WITH grid AS (
    SELECT unnest((SELECT list(DISTINCT pull_number) FROM patient_pulls)) AS pull_number, site_id
    FROM (SELECT DISTINCT site_id FROM patient_pulls)
),
counted AS (
    SELECT g.*, count(p.patient_id) AS n_rows, count(DISTINCT p.patient_id) AS n_patients
    FROM grid g LEFT JOIN patient_pulls p ON p.pull_number = g.pull_number AND p.site_id IS NOT DISTINCT FROM g.site_id
    GROUP BY ALL
)
SELECT *, CASE WHEN n_rows = 0 THEN 'missing' WHEN n_patients < 0.9 * previous_patients THEN 'short'
               WHEN n_rows > n_patients THEN 'doubled' ELSE 'ok' END AS status
FROM (SELECT *, lag(n_patients) OVER (PARTITION BY site_id ORDER BY pull_number) AS previous_patients FROM counted)
"""

PULL_HISTORY_COMPACTION = f"""
WITH {_SNAPSHOTS}
SELECT pull_number, site_id, patient_id, record_id, gender, updated_at,
       CASE WHEN age <= 2 THEN 'target' ELSE 'archive' END AS store
FROM snapshots JOIN steps USING (pull_number)
"""

WITHDRAWN_PATIENT_PURGE = """
WITH withdrawn AS (
    SELECT site_id, patient_id FROM patient_pulls WHERE site_id IS NOT NULL AND patient_id IS NOT NULL
    EXCEPT SELECT site_id, patient_id::VARCHAR FROM patients
), stored AS (
    SELECT 'outcomes' AS table_name, site_id, patient_id::VARCHAR AS patient_id, to_site_id, to_patient_id FROM outcomes
    UNION ALL SELECT 'patient_pulls', site_id, patient_id, NULL, NULL FROM patient_pulls
    UNION ALL SELECT 'visits', site_id, patient_id::VARCHAR, NULL, NULL FROM visits
    UNION ALL SELECT 'dispensings', site_id, patient_id::VARCHAR, NULL, NULL FROM dispensings
    UNION ALL SELECT 'lab_results', site_id,
                     CASE WHEN patient_id = floor(patient_id) THEN TRY_CAST(patient_id AS BIGINT)::VARCHAR END,
                     NULL, NULL
              FROM lab_results
)
SELECT table_name, s.site_id, count(*) AS rows_before, count(w.patient_id) AS rows_erased,
       count(*) - count(w.patient_id) AS rows_after,
       count(t.patient_id) FILTER (w.patient_id IS NULL) AS rows_unlinked, count(DISTINCT w.patient_id) AS n_patients
FROM stored s
LEFT JOIN withdrawn w ON w.site_id = s.site_id AND w.patient_id = s.patient_id
LEFT JOIN withdrawn t ON t.site_id = s.to_site_id AND t.patient_id = s.to_patient_id::VARCHAR
GROUP BY ALL
"""
