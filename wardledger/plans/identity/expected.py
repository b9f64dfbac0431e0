"""DuckDB reference SQL for the deterministic identity queries. Brute force, so suitable for test-sized tables only."""

PATIENT_IDENTITY_CLUSTERS = """
WITH RECURSIVE identifiers AS (
    SELECT DISTINCT record_id, unnest([
        'r' || site_id || '/' || patient_id,
        'n' || nullif(nullif(translate(trim(national_id, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ''), 'UNKNOWN'),
        'p' || birthdate || nullif(trim(phone, ' '), '')]) AS identifier
    FROM patients
),
spokes AS (
    SELECT record_id AS a, min(record_id) OVER (PARTITION BY identifier) AS b
    FROM identifiers WHERE identifier IS NOT NULL
),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached AS (
    SELECT record_id, record_id AS origin FROM patients
    UNION SELECT b, origin FROM reached JOIN links ON a = record_id WHERE origin < b
),
labelled AS (SELECT record_id, min(origin) AS cluster_id FROM reached GROUP BY record_id)
SELECT record_id, cluster_id, n_records, n_sites
FROM labelled
JOIN (SELECT cluster_id, count(DISTINCT record_id) AS n_records, count(DISTINCT site_id) AS n_sites
      FROM labelled JOIN patients USING (record_id) GROUP BY cluster_id) USING (cluster_id)
"""

TRANSFER_CHAIN_ENDS = """
WITH RECURSIVE moves AS (
    SELECT [site_id, patient_id] AS origin, [to_site_id, to_patient_id] AS destination FROM outcomes
    WHERE outcome = 'transferred_out' AND list_count([site_id, patient_id, to_site_id, to_patient_id]) = 4
    QUALIFY row_number() OVER (PARTITION BY site_id, patient_id ORDER BY event_ts DESC NULLS LAST, outcome_id DESC) = 1
),
walk AS (
    SELECT origin, destination, [origin] AS passed FROM moves
    UNION ALL
    SELECT walk.origin, moves.destination, list_append(passed, moves.origin)
    FROM walk JOIN moves ON moves.origin = walk.destination WHERE NOT list_contains(passed, moves.origin)
),
ended AS (FROM walk ANTI JOIN moves ON moves.origin = walk.destination)
SELECT origin[1] AS site_id, origin[2] AS patient_id, ended.destination[1] AS final_site_id,
       ended.destination[2] AS final_patient_id, CAST(len(passed) AS INT) AS n_hops, passed IS NULL AS loops
FROM moves LEFT JOIN ended USING (origin)
"""

# DuckDB computes edit distance on bytes, so each pair's characters are first mapped to single bytes.
NEAR_DUPLICATE_PATIENTS = """
WITH named AS (
    SELECT DISTINCT record_id, site_id, patient_id, birthdate,
           lower(nullif(trim(given_name, ' '), '') || ' ' || nullif(trim(family_name, ' '), '')) AS name
    FROM patients
),
compared AS (
    SELECT a.record_id AS record_a, b.record_id AS record_b, coalesce(a.site_id = b.site_id, false) AS same_site,
           array_to_string(list_sort(list_distinct(string_split(a.name || b.name, ''))), '') AS letters,
           array_to_string(list_transform(range(1, 128), lambda code: chr(CAST(code AS INT))), '') AS bytes,
           levenshtein(translate(a.name, letters, bytes), translate(b.name, letters, bytes)) AS edits
    FROM named a JOIN named b ON a.birthdate = b.birthdate AND a.record_id < b.record_id
    WHERE (a.site_id = b.site_id AND a.patient_id = b.patient_id) IS NOT TRUE AND levenshtein(a.name, b.name) <= 8
)
SELECT record_a, record_b, CAST(edits AS INT) AS distance, same_site FROM compared WHERE edits <= 2
"""
