-- Stages one site's care records for the period, each record once.
INSERT INTO site_visits
SELECT site_id, patient_id, lower(visit_type), date(event_ts)
FROM (SELECT DISTINCT visit_id, site_id, patient_id, visit_type, event_ts FROM visits)
WHERE site_id = {site_id} AND event_ts >= '{start_date}' AND event_ts < date_add('{end_date}', 1);

INSERT INTO site_handouts
SELECT site_id, patient_id, regimen, date(event_ts)
FROM (SELECT DISTINCT dispensing_id, site_id, patient_id, regimen, event_ts FROM dispensings)
WHERE site_id = {site_id} AND event_ts >= '{start_date}' AND event_ts < date_add('{end_date}', 1);

INSERT INTO site_tests
SELECT site_id, if(patient_id = rint(patient_id) AND patient_id < pow(2, 63), try_cast(patient_id AS BIGINT), NULL),
       test_name, date(event_ts)
FROM (SELECT DISTINCT lab_id, site_id, patient_id, test_name, event_ts FROM lab_results)
WHERE site_id = {site_id} AND event_ts >= '{start_date}' AND event_ts < date_add('{end_date}', 1);

INSERT INTO site_exits
SELECT site_id, patient_id, outcome, date(event_ts)
FROM outcomes
WHERE site_id = {site_id} AND event_ts >= '{start_date}' AND event_ts < date_add('{end_date}', 1);
