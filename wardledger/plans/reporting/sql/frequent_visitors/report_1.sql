CREATE OR REPLACE TEMPORARY VIEW visitors AS
SELECT patient_id, count(*) AS n_visits, max(day) AS last_date
FROM supplied_visits
WHERE site_id = {site_id}
GROUP BY patient_id;

-- One site's patients who came more often than its average and have never left care.
SELECT (SELECT max(facility) FROM facilities WHERE site_id = {site_id}),
       {site_id}, patient_id, n_visits, last_date,
       (SELECT count(*) FROM visitors)
FROM visitors v
WHERE n_visits > (SELECT avg(n_visits) FROM visitors)
  AND NOT EXISTS (SELECT 1 FROM outcomes o WHERE o.site_id = {site_id} AND o.patient_id = v.patient_id);
