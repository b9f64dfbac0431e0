-- Runs once: makes sure that the staging tables exist and are empty.
CREATE TABLE IF NOT EXISTS site_visits (site_id BIGINT, patient_id BIGINT, visit_type STRING, day DATE) USING parquet;
CREATE TABLE IF NOT EXISTS site_handouts (site_id BIGINT, patient_id BIGINT, regimen STRING, day DATE) USING parquet;
CREATE TABLE IF NOT EXISTS site_tests (site_id BIGINT, patient_id BIGINT, test_name STRING, day DATE) USING parquet;
CREATE TABLE IF NOT EXISTS site_exits (site_id BIGINT, patient_id BIGINT, outcome STRING, day DATE) USING parquet;

TRUNCATE TABLE site_visits;
TRUNCATE TABLE site_handouts;
TRUNCATE TABLE site_tests;
TRUNCATE TABLE site_exits;
