-- One site's exits from care, by outcome.
SELECT facility, site_id, outcome, n_patients, n_records, last_day
FROM (
    SELECT site_id, outcome, count(DISTINCT patient_id) AS n_patients, count(*) AS n_records, max(day) AS last_day
    FROM site_exits
    WHERE site_id = {site_id}
    GROUP BY site_id, outcome
)
JOIN facilities USING (site_id);
