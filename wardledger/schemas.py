"""Keys and schemas of the tables in the central store."""

# Patient IDs are only unique within a site, so a composite key is required.
PATIENT_KEY = ["site_id", "patient_id"]

# Patient attributes stored in the register.
PATIENT_DETAIL_COLUMNS = (
    "gender",
    "birthdate",
    "given_name",
    "family_name",
    "national_id",
    "phone",
    "village",
    "treatment_start",
)

# The ID column of each care table. Rows with the same ID are exact duplicates.
CARE_TABLE_ID_COLUMNS = {
    "visits": "visit_id",
    "dispensings": "dispensing_id",
    "lab_results": "lab_id",
    "outcomes": "outcome_id",
}

# Parameters and key of a site API request. Pagination and retries can produce multiple responses per request.
REQUEST_PARAM_COLUMNS = ["tx_indicator", "start_date", "end_date"]
REQUEST_KEY = ["site_id", *REQUEST_PARAM_COLUMNS]

_REGISTER_DETAILS_SCHEMA = """site_id bigint, gender string, birthdate date, given_name string, family_name string,
    national_id string, phone string, village string, treatment_start date, updated_at timestamp_ntz"""

LOADED_REGISTER_SCHEMA = (
    f"record_id bigint, patient_id string, {_REGISTER_DETAILS_SCHEMA}"
)

SCHEMAS = {
    "facilities": """site_id bigint, facility string, facility_type string, district string, province string,
        parent_site_id bigint""",
    "site_syncs": "id bigint, synced_at timestamp_ntz, software_version string",
    "report_requests": "request_id bigint, site_id bigint, start_date string, end_date string",
    "patients": f"record_id bigint, patient_id bigint, {_REGISTER_DETAILS_SCHEMA}",
    "patient_pulls": f"{LOADED_REGISTER_SCHEMA}, pull_number int",
    "visits": """visit_id bigint, patient_id bigint, site_id bigint, gender string, event_ts timestamp_ntz,
        visit_type string, weight_kg double, next_appointment date, note string, received_at timestamp_ntz""",
    "dispensings": """dispensing_id bigint, patient_id bigint, site_id bigint, event_ts timestamp_ntz,
        regimen string, days_supplied int, received_at timestamp_ntz""",
    "lab_results": """lab_id bigint, patient_id double, site_id bigint, gender string, event_ts timestamp_ntz,
        test_name string, result_text string, received_at timestamp_ntz""",
    "outcomes": """outcome_id bigint, patient_id bigint, site_id bigint, event_ts timestamp_ntz, outcome string,
        to_site_id bigint, to_patient_id bigint, received_at timestamp_ntz""",
    "api_responses": """response_id bigint, site_id bigint, tx_indicator string, start_date string,
        end_date string, status_code int, fetched_at timestamp_ntz, payload string""",
    "report_lines": "folder string, file_name string, line_no bigint, line_text string",
    "run_log": "log_id bigint, run_id bigint, line_text string",
}
