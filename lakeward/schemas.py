"""Schemas of the tables and message payloads used by the jobs."""

MESSAGES_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, partition_no int, msg_offset bigint, "
    "msg_ts timestamp, ts_type int"
)
# Within a topic, messages with the same partition and offset are duplicates.
POSITION_COLUMNS = ("partition_no", "msg_offset")
MESSAGE_ORDER = ("msg_ts", *POSITION_COLUMNS)

RESPONSES_SCHEMA = "response_id bigint, url string, params string, status int, body string, fetched_at timestamp"
PEOPLE_SCHEMA = (
    "person_id bigint, account_code string, full_name string, email string, ssn string, "
    "phone string, address string, postal_code string, branch string, birth_date date, "
    "salary decimal(12,2), is_active boolean, notes string, updated_at timestamp"
)
RUN_METRICS_SCHEMA = (
    "run_id bigint, job_name string, metric string, value double, logged_at timestamp"
)
LINEAGE_LOG_SCHEMA = (
    "entry_id bigint, run_id bigint, logged_at timestamp, operation string, "
    "column_names array<string>, row_count bigint, metadata map<string,string>"
)

TABLE_SCHEMAS = {
    "api_responses": RESPONSES_SCHEMA,
    "batch_records": "id string, ts string, value double, category string, is_active boolean",
    "broker_messages": MESSAGES_SCHEMA,
    "csv_lines": "file_id bigint, line_no int, line_text string",
    "erasure_requests": "request_id bigint, person_id bigint, requested_at timestamp",
    "lineage_log": LINEAGE_LOG_SCHEMA,
    "metric_thresholds": "metric string, min_value double, max_value double",
    "people": PEOPLE_SCHEMA,
    "people_updates": f"update_id bigint, batch_no int, {PEOPLE_SCHEMA}",
    "quality_rules": (
        "rule_id bigint, suite string, kind string, column_name string, min_value double, "
        "max_value double, allowed_values array<string>, regex string, tolerated_percent int"
    ),
    "role_grants": "role_name string, column_name string",
    "run_metrics": RUN_METRICS_SCHEMA,
}

# A record is one observation of an account. Its event time is "timestamp" in source payloads and "ts" in the lake.
RECORD_JSON_SCHEMA = (
    "id string, timestamp string, value double, category string, is_active boolean"
)
RECORD_CSV_SCHEMA = (
    "id string, timestamp timestamp, value double, category string, is_active boolean"
)
RECORD_COLUMNS = ("id", "ts", "value", "category", "is_active")
VALID_ID_PATTERN = r"^[A-Z0-9]{10}\z"
MIN_VALUE, MAX_VALUE = 0, 100
CATEGORIES = ("A", "B", "C", "D")
PROFILE_JSON_SCHEMA = "person_id bigint, full_name string, email string"

RECORD_TOPIC = "data-ingestion-topic"
PROFILE_TOPIC = "profile-changes"
PAYLOAD_SCHEMAS = {RECORD_TOPIC: RECORD_JSON_SCHEMA, PROFILE_TOPIC: PROFILE_JSON_SCHEMA}
