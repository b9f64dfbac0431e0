-- One site's lab results, by test.
SELECT facility, site_id, test_name, n_patients, n_records, last_day
FROM (
    SELECT site_id, test_name, count(DISTINCT patient_id) AS n_patients, count(*) AS n_records, max(day) AS last_day
    FROM site_tests
    WHERE site_id = {site_id}
    GROUP BY site_id, test_name
)
JOIN facilities USING (site_id);
