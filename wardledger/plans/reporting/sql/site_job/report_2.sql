-- One site's handouts of medicine, by regimen.
SELECT facility, site_id, regimen, n_patients, n_records, last_day
FROM (
    SELECT site_id, regimen, count(DISTINCT patient_id) AS n_patients, count(*) AS n_records, max(day) AS last_day
    FROM site_handouts
    WHERE site_id = {site_id}
    GROUP BY site_id, regimen
)
JOIN facilities USING (site_id);
