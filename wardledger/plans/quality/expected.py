"""Expected results of the data quality checks, as DuckDB SQL."""

from wardledger.plans.loading.expected import LAB_PATIENT_ID_AS_BIGINT
from wardledger.schemas import (
    CARE_TABLE_ID_COLUMNS,
    PATIENT_DETAIL_COLUMNS,
    PATIENT_KEY,
)

SOURCE_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS n_rows,
           (SELECT count(*) FROM {table}) - count(cell) AS n_null,
           count(*) FILTER (if(column_type = 'DOUBLE', contains(cell, 'nan'), trim(cell, ' ') = '')) AS n_blank,
           count(DISTINCT if(column_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell)) AS n_distinct,
           CAST(max(length(cell)) FILTER (column_type = 'VARCHAR') AS INT) AS max_length
    FROM (DESCRIBE {table})
    LEFT JOIN (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE cell)
        USING (column_name)
    GROUP BY column_name
    """ for table in ("patients", *CARE_TABLE_ID_COLUMNS))

DUPLICATE_KEY_CONFLICTS = " UNION ALL ".join(f"""
    SELECT site_id, patient_id, '{column}' AS column_name,
           count(DISTINCT {column}) + CAST(bool_or({column} IS NULL) AS INT) AS n_values,
           count(DISTINCT record_id) AS n_records, bool_or({column} IS NULL) AS has_null
    FROM patients WHERE patient_id IS NOT NULL GROUP BY site_id, patient_id HAVING n_values > 1
    """ for column in PATIENT_DETAIL_COLUMNS)

SOURCE_TARGET_VALUE_DIFF = " UNION ALL ".join(f"""
    SELECT record_id, '{column}' AS column_name, CAST(s.{column} AS VARCHAR) AS source_value,
           CAST(t.{column} AS VARCHAR) AS target_value
    FROM (SELECT DISTINCT * REPLACE (coalesce(gender, 'Unknown') AS gender) FROM patients) s
    JOIN (SELECT DISTINCT * FROM patient_pulls WHERE pull_number = (SELECT max(pull_number) FROM patient_pulls)) t
        USING (record_id)
    WHERE source_value IS DISTINCT FROM target_value
    """ for column in (*PATIENT_KEY, *PATIENT_DETAIL_COLUMNS))

ORPHAN_RECORDS = """
SELECT *, CASE WHEN patient_id IS NULL THEN 'null_patient' WHEN site_id IS NULL THEN 'null_site'
               ELSE 'not_registered' END AS reason
FROM (SELECT 'visits' AS source_table, visit_id AS row_id, site_id, patient_id FROM visits
      UNION SELECT 'dispensings', dispensing_id, site_id, patient_id FROM dispensings
      UNION SELECT 'outcomes', outcome_id, site_id, patient_id FROM outcomes)
ANTI JOIN patients USING (site_id, patient_id)
"""

FLOAT_KEY_TO_TEXT = f"""
SELECT lab_id, site_id, patient_id,
       CASE WHEN patient_id IS NULL THEN 'bad_id' WHEN p.site_id IS NULL THEN 'unmatched' ELSE 'matched' END AS status
FROM (SELECT DISTINCT lab_id, site_id, CAST({LAB_PATIENT_ID_AS_BIGINT} AS VARCHAR) AS patient_id
      FROM lab_results WHERE NOT isnan(lab_results.patient_id))
LEFT JOIN (SELECT DISTINCT site_id, patient_id FROM patient_pulls) p USING (site_id, patient_id)
"""

SITE_CLOCK_FAULTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table, site_id, count(*) AS n_records, count(*) - count(event_ts) AS n_undated,
           count(*) FILTER (event_ts < '2023-01-01') AS n_reset,
           count(*) FILTER (event_ts >= '2023-01-01' AND event_ts > received_at) AS n_after_arrival,
           count(*) FILTER (event_ts BETWEEN '2023-01-01' AND received_at AND event_ts = date_trunc('day', event_ts))
               AS n_at_midnight
    FROM (SELECT DISTINCT * FROM {table}) GROUP BY site_id
    """ for table in CARE_TABLE_ID_COLUMNS)

DOUBLE_ENTERED_DISPENSINGS = """
SELECT site_id, patient_id, CAST(event_ts AS DATE) AS event_date, regimen, days_supplied,
       count(DISTINCT dispensing_id) AS n_entries, min(dispensing_id) AS first_dispensing_id
FROM dispensings WHERE site_id IS NOT NULL AND patient_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY ALL HAVING n_entries > 1
"""

CARE_AFTER_DEATH = f"""
SELECT site_id, patient_id, died_on, count(DISTINCT CAST(event_ts AS DATE)) AS n_care_days,
       CAST(max(event_ts) AS DATE) AS last_care_date
FROM (SELECT site_id, patient_id, event_ts FROM visits
      UNION ALL SELECT site_id, patient_id, event_ts FROM dispensings
      UNION ALL SELECT site_id, {LAB_PATIENT_ID_AS_BIGINT}, event_ts FROM lab_results)
JOIN (SELECT site_id, patient_id, CAST(min(event_ts) AS DATE) AS died_on
      FROM outcomes WHERE outcome = 'died' GROUP BY ALL) USING (site_id, patient_id)
WHERE CAST(event_ts AS DATE) > died_on GROUP BY ALL
"""
