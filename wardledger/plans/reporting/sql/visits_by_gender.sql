-- The visits and patients of a requested site and period, by the gender recorded at the visit.
SELECT request_id,
       {site_id} AS site_id,
       gender,
       count(*) AS n_visits,
       count(DISTINCT patient_id) AS n_patients,
       max(event_ts) AS last_ts
FROM visits
WHERE CAST(event_ts AS DATE) BETWEEN {start_date} AND {end_date}
GROUP BY request_id, site_id, gender;
