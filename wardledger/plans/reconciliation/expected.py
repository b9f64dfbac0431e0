"""Expected results of the reconciliation queries, as DuckDB SQL."""

from wardledger.plans.indicators.expected import SUPPLY_INTERVALS
from wardledger.plans.staging.expected import SYNCED_SITES

_CALL_KEY = "site_id, tx_indicator, start_date, end_date"

PATIENT_ID_MENTIONS = rf"""
SELECT * EXCLUDE (item), regexp_replace(item, '^\s*0*(\d+)\s*$', '\1') AS patient_id
FROM (SELECT * EXCLUDE (ids), unnest(string_split(ids, ',')) AS item
      FROM (SELECT {_CALL_KEY}, status_code, response_id,
                   unnest(regexp_extract_all(payload, '\[(\s*\d+\s*(?:,\s*\d+\s*)*)\]', 1)) AS ids
            FROM api_responses WHERE status_code = 200))
"""

_RESPONSE_FILTER_TEMPLATE = "status_code = 200 AND tx_indicator = '{0}' AND start_date = '2024-10-01' AND end_date = '2024-12-31'"
TX_EVER_RESPONSE_FILTER = _RESPONSE_FILTER_TEMPLATE.format("tx_ever")

_EVER_TREATED = f"""
answering AS (SELECT DISTINCT site_id FROM api_responses WHERE {TX_EVER_RESPONSE_FILTER}),
api AS (SELECT DISTINCT site_id, patient_id FROM ({PATIENT_ID_MENTIONS}) WHERE {TX_EVER_RESPONSE_FILTER})"""

REGISTERED_PATIENTS = """
SELECT DISTINCT site_id, CAST(patient_id AS VARCHAR) AS patient_id FROM patients WHERE patient_id IS NOT NULL
"""

SYMMETRIC_DIFFERENCE = """
SELECT *, 'in_api_not_in_db' AS side FROM (FROM api EXCEPT FROM db)
UNION ALL SELECT *, 'in_db_not_in_api' FROM (FROM db EXCEPT FROM api)
"""

_LATEST_PULL = """
SELECT site_id, patient_id FROM patient_pulls WHERE pull_number = (SELECT max(pull_number) FROM patient_pulls)
"""

DISTINCT_PATIENT_IDS = "SELECT DISTINCT site_id, patient_id FROM patient_pulls"

RECONCILE_FACILITIES = f"""
WITH {_EVER_TREATED}, db AS ({DISTINCT_PATIENT_IDS} SEMI JOIN answering USING (site_id))
{SYMMETRIC_DIFFERENCE}
"""

RECONCILE_SUMMARY = f"""
WITH calls AS (SELECT {_CALL_KEY}, count(*) FILTER (status_code = 200) > 0 AS compared FROM api_responses GROUP BY ALL),
paired AS (
    SELECT {_CALL_KEY}, api.patient_id AS api_id, db.patient_id AS db_id
    FROM (SELECT DISTINCT {_CALL_KEY}, patient_id FROM ({PATIENT_ID_MENTIONS})) api
    FULL JOIN (FROM calls JOIN ({REGISTERED_PATIENTS}) USING (site_id)) db USING ({_CALL_KEY}, patient_id)
),
counted AS (
    SELECT {_CALL_KEY}, count(api_id) AS n_api, count(db_id) AS n_db, count(api_id) FILTER (db_id IS NULL) AS api_only,
           count(db_id) FILTER (api_id IS NULL) AS db_only, coalesce(max(n_unnumbered), 0) AS n_null_ids
    FROM calls LEFT JOIN paired USING ({_CALL_KEY})
    LEFT JOIN (SELECT site_id, count(DISTINCT record_id) AS n_unnumbered FROM patients
               WHERE patient_id IS NULL GROUP BY ALL) USING (site_id)
    WHERE compared GROUP BY ALL
)
SELECT *, CASE WHEN api_only = 0 THEN 'No patients missing from DB' END AS db_message,
       CASE WHEN db_only = 0 THEN 'No patients missing from API' END AS api_message
FROM calls LEFT JOIN counted USING ({_CALL_KEY})
"""

LOAD_THEN_RECONCILE = f"""
WITH {_EVER_TREATED},
found AS (
    SELECT site_id, patient_id, bool_or(side = 1) AS in_api, bool_or(side = 2) AS in_old, bool_or(side = 3) AS in_new
    FROM (SELECT *, 1 AS side FROM api UNION SELECT *, 2 FROM ({_LATEST_PULL}) UNION SELECT *, 3 FROM ({REGISTERED_PATIENTS}))
    SEMI JOIN answering USING (site_id) GROUP BY ALL
)
SELECT *, CASE WHEN in_old = in_new THEN 'remaining' WHEN in_api = in_new THEN 'resolved' ELSE 'introduced' END AS state
FROM found WHERE in_api <> in_old OR in_api <> in_new
"""

RECONCILE_EXPLAIN_MISSING = f"""
WITH {_EVER_TREATED}
SELECT site_id, patient_id,
       CASE WHEN last_pull IS NOT NULL THEN 'dropped' WHEN r.site_id IS NOT NULL THEN 'awaiting_load'
            WHEN v.site_id IS NOT NULL THEN 'care_only' ELSE 'unknown' END AS reason, last_pull
FROM (FROM api EXCEPT {_LATEST_PULL})
LEFT JOIN (SELECT site_id, patient_id, max(pull_number) AS last_pull FROM patient_pulls GROUP BY ALL)
    USING (site_id, patient_id)
LEFT JOIN ({REGISTERED_PATIENTS}) r USING (site_id, patient_id)
LEFT JOIN (SELECT DISTINCT site_id, CAST(patient_id AS VARCHAR) AS patient_id FROM visits) v USING (site_id, patient_id)
"""

RECONCILE_BY_PULL = f"""
WITH {_EVER_TREATED},
grid AS (SELECT site_id, unnest((SELECT list(DISTINCT pull_number) FROM patient_pulls)) AS pull_number FROM answering),
paired AS (
    SELECT site_id, pull_number, a.patient_id IS NOT NULL AS in_api, d.patient_id IS NOT NULL AS in_db
    FROM (FROM grid JOIN api USING (site_id)) a
    FULL JOIN (SELECT DISTINCT site_id, pull_number, patient_id FROM patient_pulls) d
        USING (site_id, pull_number, patient_id)
),
scored AS (
    SELECT site_id, pull_number, count(*) FILTER (in_api AND in_db) AS n_both, count(*) FILTER (NOT in_db) AS api_only,
           count(*) FILTER (NOT in_api) AS db_only, if(count(in_api) = 0, 1, n_both / count(in_api)) AS agreement
    FROM grid LEFT JOIN paired USING (site_id, pull_number) GROUP BY site_id, pull_number
)
SELECT *, CAST(rank() OVER (PARTITION BY pull_number ORDER BY agreement) AS INT) AS worst_rank FROM scored
"""

RECONCILE_TREATMENT_COHORT = f"""
WITH api AS (SELECT site_id, patient_id FROM ({PATIENT_ID_MENTIONS}) WHERE {_RESPONSE_FILTER_TEMPLATE.format("tx_curr")}),
cover AS (
    SELECT site_id, CAST(patient_id AS VARCHAR) AS patient_id, max(last_day) AS covered_until FROM ({SUPPLY_INTERVALS})
    WHERE first_day <= '2024-12-31'
      AND site_id IN (SELECT site_id FROM api_responses WHERE {_RESPONSE_FILTER_TEMPLATE.format("tx_curr")})
    GROUP BY ALL
),
db AS (SELECT site_id, patient_id FROM cover WHERE covered_until >= '2024-12-31')
SELECT * FROM ({SYMMETRIC_DIFFERENCE}) LEFT JOIN cover USING (site_id, patient_id)
"""

PAYLOAD_PATIENT_IDS = f"""
SELECT {_CALL_KEY}, patient_id, count(*) AS n_mentions, count(DISTINCT response_id) AS n_responses
FROM ({PATIENT_ID_MENTIONS}) GROUP BY ALL
"""

PAYLOAD_GROUP_COUNTS = rf"""
WITH bodies AS (
    SELECT {_CALL_KEY}, response_id, json_extract(if(json_valid(payload), payload, NULL), '$.groups') AS bands
    FROM api_responses WHERE status_code = 200
),
bands AS (
    SELECT b.* EXCLUDE (bands), e.key AS age_band, e.value AS genders
    FROM bodies b, json_each(b.bands) e WHERE json_type(b.bands) = 'OBJECT'
),
lists AS (SELECT b.* EXCLUDE (genders), e.key AS gender, e.value AS ids FROM bands b, json_each(b.genders) e),
misshapen AS (
    SELECT response_id FROM bands WHERE json_type(genders) <> 'OBJECT'
    UNION SELECT response_id FROM lists
    WHERE NOT regexp_full_match(ids, '\[[-\d,]*\]') OR list_count(TRY_CAST(ids AS BIGINT[])) <> json_array_length(ids)
)
SELECT {_CALL_KEY}, age_band, gender, count(DISTINCT id) AS n_patients
FROM (SELECT *, unnest(TRY_CAST(ids AS BIGINT[])) AS id FROM lists ANTI JOIN misshapen USING (response_id))
GROUP BY ALL
"""

SITE_PAYLOAD_EXPORT = """
SELECT site_id, page, CAST(count(*) AS INT) AS n_ids,
       printf('{"site_id":%d,"page":%d,"ids":[%s]}', site_id, page, string_agg(patient_id, ',' ORDER BY patient_id))
           AS payload
FROM (SELECT *, CAST((row_number() OVER (PARTITION BY site_id ORDER BY patient_id) + 499) // 500 AS INT) AS page
      FROM (SELECT DISTINCT site_id, patient_id FROM patients WHERE site_id IS NOT NULL AND patient_id IS NOT NULL))
GROUP BY site_id, page
"""

API_CALL_COVERAGE = f"""
WITH due AS (
    SELECT site_id, unnest((SELECT list(DISTINCT struct_pack(tx_indicator, start_date, end_date)) FROM api_responses),
                           recursive := true)
    FROM ({SYNCED_SITES} UNION SELECT site_id FROM api_responses)
)
SELECT {_CALL_KEY}, site_id IN ({SYNCED_SITES}) AS listed, count(response_id) AS n_responses,
       count(*) FILTER (status_code = 200) AS n_ok,
       last(status_code ORDER BY fetched_at, response_id) AS last_status, max(fetched_at) AS last_fetched_at,
       CASE WHEN n_responses = 0 THEN 'never_called' WHEN n_ok = 0 THEN 'failed' ELSE 'ok' END AS state
FROM due LEFT JOIN api_responses USING ({_CALL_KEY}) GROUP BY {_CALL_KEY}
"""
