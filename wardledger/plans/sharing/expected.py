"""DuckDB SQL for the expected results of the pseudonymised visit release."""

PSEUDONYMISED_VISIT_RELEASE = """
WITH dated AS (SELECT DISTINCT * FROM visits WHERE event_ts IS NOT NULL),
profiles AS (
    SELECT site_id, patient_id, district, CAST(floor(year(birthdate) / 10) * 10 AS INT) AS birth_decade,
           if(upper(trim(gender, ' ')) IN ('F', 'M'), upper(trim(gender, ' ')), 'Unknown') AS sex
    FROM patients SEMI JOIN dated USING (site_id, patient_id) LEFT JOIN facilities USING (site_id)
    QUALIFY row_number() OVER (PARTITION BY site_id, patient_id ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1
)
SELECT sha256(concat_ws(':', 'example-release', site_id, patient_id)) AS pseudonym, district, sex AS gender,
       birth_decade, CAST(date_trunc('month', event_ts) AS DATE) AS visit_month, visit_type
FROM (FROM profiles QUALIFY count(*) OVER (PARTITION BY district, sex, birth_decade) >= 5)
JOIN dated USING (site_id, patient_id)
"""
