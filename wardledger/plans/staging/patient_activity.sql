-- Rebuilds four staging tables that sum up each patient's care from {start_date} through {end_date}.
-- Every source is reduced to one row per patient before it is joined, so a patient with very many rows is no burden.

DROP TABLE IF EXISTS patient_visits;
CREATE TABLE patient_visits (site_id BIGINT, patient_id BIGINT, n_visits BIGINT) USING parquet;

DROP TABLE IF EXISTS patient_supplies;
CREATE TABLE patient_supplies (site_id BIGINT, patient_id BIGINT, days_supplied BIGINT) USING parquet;

DROP TABLE IF EXISTS patient_outcomes;
CREATE TABLE patient_outcomes (site_id BIGINT, patient_id BIGINT, n_outcomes BIGINT) USING parquet;

DROP TABLE IF EXISTS patient_activity;
CREATE TABLE patient_activity (
    site_id BIGINT, patient_id BIGINT, n_visits BIGINT, days_supplied BIGINT, n_outcomes BIGINT
) USING parquet;

INSERT INTO patient_visits
SELECT *
FROM (
    SELECT site_id, patient_id, count(DISTINCT visit_id)
    FROM visits
    WHERE event_ts >= {start_date} AND event_ts < date_add({end_date}, 1) AND patient_id IS NOT NULL
    GROUP BY site_id, patient_id
)
WHERE site_id IN (SELECT id FROM site_syncs);

INSERT INTO patient_supplies
SELECT *
FROM (
    SELECT site_id, patient_id, sum(days_supplied)
    FROM (
        SELECT DISTINCT dispensing_id, site_id, patient_id, days_supplied
        FROM dispensings
        WHERE event_ts >= {start_date} AND event_ts < date_add({end_date}, 1)
    )
    GROUP BY site_id, patient_id
)
LEFT SEMI JOIN patient_visits USING (site_id, patient_id);

INSERT INTO patient_outcomes
SELECT *
FROM (
    SELECT site_id, patient_id, count(*)
    FROM outcomes
    WHERE event_ts >= {start_date} AND event_ts < date_add({end_date}, 1)
    GROUP BY site_id, patient_id
)
LEFT SEMI JOIN patient_visits USING (site_id, patient_id);

INSERT INTO patient_activity
SELECT site_id, patient_id, n_visits, coalesce(days_supplied, 0), coalesce(n_outcomes, 0)
FROM patient_visits
LEFT JOIN patient_supplies USING (site_id, patient_id)
LEFT JOIN patient_outcomes USING (site_id, patient_id);
