"""DuckDB reference SQL for the treatment indicators."""

from wardledger.plans.loading.expected import CLEAN_PATIENTS, LAB_PATIENT_ID_AS_BIGINT
from wardledger.plans.staging.expected import SYNCED_SITES

SUPPLY_INTERVALS = """
SELECT DISTINCT site_id, patient_id, dispensing_id, CAST(event_ts AS DATE) AS first_day,
       first_day + days_supplied + 28 AS last_day
FROM dispensings WHERE site_id IS NOT NULL AND patient_id IS NOT NULL AND event_ts IS NOT NULL AND days_supplied > 0
"""

INDICATOR_NEW_ON_TREATMENT = f"""
SELECT site_id, CAST(date_trunc('quarter', treatment_start) AS DATE) AS quarter_start, gender,
       CASE WHEN years IS NULL OR birthdate > treatment_start THEN 'unknown' WHEN years < 15 THEN '0-14'
            WHEN years < 25 THEN '15-24' WHEN years < 50 THEN '25-49' ELSE '50+' END AS age_band,
       count(*) AS n_patients
FROM (SELECT *, (CAST(strftime(treatment_start, '%Y%m%d') AS INT) - CAST(strftime(birthdate, '%Y%m%d') AS INT))
                // 10000 AS years
      FROM ({CLEAN_PATIENTS}) WHERE treatment_start IS NOT NULL AND site_id IN (SELECT id FROM site_syncs))
GROUP BY ALL
"""

INDICATOR_CURRENT_ON_TREATMENT = f"""
WITH grid AS (SELECT site_id, last_day(make_date(2024, unnest(range(1, 13)), 1)) AS month_end FROM ({SYNCED_SITES})),
exits AS (
    SELECT DISTINCT site_id, patient_id, CAST(event_ts AS DATE) AS exit_day FROM outcomes
    WHERE outcome IN ('died', 'stopped', 'transferred_out')
),
treated AS (
    SELECT site_id, patient_id, month_end FROM grid JOIN ({SUPPLY_INTERVALS}) s USING (site_id)
    WHERE month_end BETWEEN first_day AND last_day
      AND NOT EXISTS (FROM exits e WHERE e.site_id = s.site_id AND e.patient_id = s.patient_id
                                     AND exit_day BETWEEN first_day AND month_end)
)
SELECT site_id, month_end, count(DISTINCT patient_id) AS n_current
FROM grid LEFT JOIN treated USING (site_id, month_end) GROUP BY ALL
"""

INDICATOR_TREATMENT_MOVEMENTS = f"""
WITH moved AS (
    SELECT site_id, patient_id,
           CASE WHEN bool_or('2024-09-30' BETWEEN first_day AND last_day) THEN 'left'
                WHEN min(first_day) <= '2024-09-30' THEN 'returned' ELSE 'new' END AS movement
    FROM ({SUPPLY_INTERVALS}) GROUP BY site_id, patient_id
    HAVING bool_or('2024-09-30' BETWEEN first_day AND last_day) <> bool_or('2024-12-31' BETWEEN first_day AND last_day)
),
reasons AS (
    SELECT site_id, patient_id, outcome FROM outcomes WHERE outcome IS NOT NULL AND year(event_ts) = 2024
    QUALIFY row_number() OVER (PARTITION BY site_id, patient_id ORDER BY event_ts DESC, outcome_id DESC) = 1
)
SELECT moved.*, CASE WHEN movement = 'left' THEN coalesce(outcome, 'interrupted') END AS reason
FROM moved LEFT JOIN reasons USING (site_id, patient_id)
"""

INDICATOR_VIRAL_SUPPRESSION = rf"""
WITH latest AS (
    SELECT site_id, {LAB_PATIENT_ID_AS_BIGINT} AS patient, trim(result_text, ' ') AS result FROM lab_results
    WHERE test_name = 'viral_load' AND year(event_ts) = 2024 AND site_id IS NOT NULL AND patient IS NOT NULL
      AND regexp_full_match(result, '(?i)ldl|[<>]?\d{{1,18}}')
    QUALIFY row_number() OVER (PARTITION BY site_id, patient ORDER BY event_ts DESC, lab_id DESC) = 1
)
SELECT site_id, count(*) AS n_tested,
       count(*) FILTER (upper(result) = 'LDL' OR TRY_CAST(result AS BIGINT) < 1000
                        OR result[1] = '<' AND TRY_CAST(result[2:] AS BIGINT) <= 1000) AS n_suppressed,
       n_suppressed / n_tested AS suppression_rate
FROM latest GROUP BY site_id
"""

TREATMENT_EPISODES = f"""
WITH days AS (
    SELECT DISTINCT site_id, patient_id, first_day + CAST(unnest(range(last_day - first_day + 1)) AS INT) AS covered
    FROM (SELECT DISTINCT site_id, patient_id, first_day, last_day FROM ({SUPPLY_INTERVALS}))
),
runs AS (
    SELECT site_id, patient_id, min(covered) AS start_date, max(covered) AS end_date
    FROM (SELECT *, covered - CAST(row_number() OVER (PARTITION BY site_id, patient_id ORDER BY covered) AS INT) AS run
          FROM days)
    GROUP BY site_id, patient_id, run
)
SELECT site_id, patient_id, CAST(row_number() OVER timeline AS INT) AS episode_no, start_date, end_date,
       count(*) AS n_dispensings, CAST(start_date - lag(end_date) OVER timeline - 1 AS INT) AS gap_days
FROM runs JOIN ({SUPPLY_INTERVALS}) USING (site_id, patient_id) WHERE first_day BETWEEN start_date AND end_date
GROUP BY site_id, patient_id, start_date, end_date
WINDOW timeline AS (PARTITION BY site_id, patient_id ORDER BY start_date)
"""

COHORT_RETENTION = f"""
WITH checks AS (
    SELECT *, unnest([90, 180, 365]) AS offset_days
    FROM (SELECT site_id, patient_id, min(treatment_start) AS started FROM patients
          WHERE site_id IS NOT NULL AND patient_id IS NOT NULL GROUP BY ALL HAVING started >= '2023-01-01')
)
SELECT site_id, CAST(date_trunc('month', started) AS DATE) AS cohort_month, offset_days,
       count(DISTINCT patient_id) AS n_eligible,
       count(DISTINCT patient_id) FILTER (started + offset_days BETWEEN first_day AND last_day) AS n_retained,
       n_retained / n_eligible AS retention_rate
FROM checks LEFT JOIN ({SUPPLY_INTERVALS}) USING (site_id, patient_id)
WHERE started + offset_days <= '2024-12-31' GROUP BY 1, 2, 3
"""

_PATIENT_EVENT_FILTER = (
    "site_id = p.site_id AND patient_id = p.patient_id AND event_ts < '2025-01-01'"
)

PATIENT_LINE_LIST = f"""
WITH tests AS (SELECT * REPLACE ({LAB_PATIENT_ID_AS_BIGINT} AS patient_id) FROM lab_results WHERE test_name = 'viral_load'),
exits AS (FROM outcomes WHERE outcome IN ('died', 'stopped', 'transferred_out')),
supplies AS (SELECT *, CAST(event_ts AS DATE) AS day FROM dispensings WHERE days_supplied > 0),
unclosed AS (FROM supplies p WHERE NOT EXISTS (FROM exits WHERE {_PATIENT_EVENT_FILTER} AND event_ts >= p.day)),
registered AS (
    FROM patients WHERE site_id IS NOT NULL AND patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id, patient_id ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1
)
SELECT site_id, patient_id, coalesce(gender, 'Unknown') AS gender, birthdate, treatment_start,
       (SELECT CAST(max(event_ts) AS DATE) FROM visits WHERE {_PATIENT_EVENT_FILTER}) AS last_visit,
       (SELECT max(day) FROM supplies WHERE {_PATIENT_EVENT_FILTER}) AS last_supply,
       (SELECT last(regimen ORDER BY event_ts, dispensing_id) FROM supplies WHERE {_PATIENT_EVENT_FILTER}) AS regimen,
       (SELECT last(result_text ORDER BY event_ts, lab_id) FROM tests WHERE {_PATIENT_EVENT_FILTER}) AS viral_load,
       coalesce((SELECT min(if(DATE '2024-12-31' - day - 28 <= days_supplied, 'current', 'interrupted'))
                 FROM unclosed WHERE {_PATIENT_EVENT_FILTER}),
                (SELECT last(outcome ORDER BY event_ts, outcome_id) FROM exits WHERE {_PATIENT_EVENT_FILTER}),
                'never_supplied') AS status
FROM registered p
"""

HIGH_VIRAL_LOAD_FOLLOW_UP = rf"""
WITH tests AS (
    SELECT site_id, {LAB_PATIENT_ID_AS_BIGINT} AS patient, event_ts, lab_id, CAST(event_ts AS DATE) AS day,
           trim(result_text, ' ') AS result,
           coalesce(upper(result) = 'LDL' OR TRY_CAST(result AS BIGINT) < 1000
                    OR result[1] = '<' AND TRY_CAST(result[2:] AS BIGINT) <= 1000, false) AS suppressed
    FROM lab_results
    WHERE test_name = 'viral_load' AND event_ts IS NOT NULL AND site_id IS NOT NULL AND patient IS NOT NULL
      AND regexp_full_match(result, '(?i)ldl|[<>]?\d{{1,18}}')
),
handouts AS (SELECT *, CAST(event_ts AS DATE) AS day FROM dispensings WHERE regimen IS NOT NULL),
retested AS (
    SELECT *, (SELECT last(regimen ORDER BY event_ts, dispensing_id) FROM handouts
               WHERE site_id = p.site_id AND patient_id = p.patient AND day <= high_date) AS failing,
           (SELECT first({{'day': day, 'suppressed': suppressed}} ORDER BY event_ts, lab_id) FROM tests
            WHERE site_id = p.site_id AND patient = p.patient AND day >= high_date + 90) AS retest
    FROM (SELECT site_id, patient, min(day) AS high_date FROM tests WHERE NOT suppressed GROUP BY ALL) p
),
switched AS (
    SELECT *, (SELECT min(day) FROM handouts WHERE site_id = p.site_id AND patient_id = p.patient
               AND regimen <> failing AND day >= p.retest.day AND NOT p.retest.suppressed) AS switch_date
    FROM retested p
)
SELECT site_id, patient AS patient_id, high_date, failing AS regimen, retest.day AS retest_date, switch_date,
       CASE WHEN retest IS NULL THEN 'not_retested' WHEN retest.suppressed THEN 'resuppressed'
            WHEN switch_date IS NULL THEN 'not_switched' ELSE 'switched' END AS stage
FROM switched
"""
