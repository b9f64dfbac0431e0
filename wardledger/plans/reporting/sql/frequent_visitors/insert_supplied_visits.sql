CREATE TABLE IF NOT EXISTS supplied_visits (site_id BIGINT, visit_id BIGINT, patient_id BIGINT, day DATE) USING parquet;
TRUNCATE TABLE supplied_visits;

-- Stages one site's visits in the period, each once, by the patients who were handed medicine there in the period.
INSERT INTO supplied_visits
SELECT DISTINCT {site_id}, visit_id, patient_id, date(event_ts)
FROM visits
WHERE site_id = {site_id} AND event_ts >= '{start_date}' AND event_ts < date_add('{end_date}', 1)
  AND patient_id IN (
      SELECT DISTINCT patient_id FROM dispensings
      WHERE site_id = {site_id} AND event_ts >= '{start_date}' AND event_ts < date_add('{end_date}', 1)
  );
