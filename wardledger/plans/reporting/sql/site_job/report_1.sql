-- One site's visits, by type of visit.
SELECT facility, site_id, visit_type, n_patients, n_records, last_day
FROM (
    SELECT site_id, visit_type, count(DISTINCT patient_id) AS n_patients, count(*) AS n_records, max(day) AS last_day
    FROM site_visits
    WHERE site_id = {site_id}
    GROUP BY site_id, visit_type
)
JOIN facilities USING (site_id);
