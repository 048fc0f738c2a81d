"""Input table schemas and decimal types for monetary values."""

MONEY_TYPE = "decimal(18,6)"
MONEY_TOTAL_TYPE = "decimal(28,6)"

# Boolean tombstone column that marks keys for deletion in a change set.
DELETED_COLUMN = "_deleted"

EVENT_TYPES = {
    "event_id": "string",
    "event_ts": "timestamp",
    "user_id": "string",
    "session_id": "string",
    "event_name": "string",
    "properties": "string",
    "experiment_key": "string",
    "variant": "string",
}
EVENT_COLUMNS = tuple(EVENT_TYPES)
REQUIRED_COLUMNS = (
    "event_id",
    "event_ts",
    "user_id",
    "session_id",
    "event_name",
    "properties",
)

EVENTS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in EVENT_TYPES.items()
)
FEED_SCHEMA = f"delivery_id bigint, received_at timestamp, {EVENTS_SCHEMA}"
CSV_LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"
TRACKING_PLAN_SCHEMA = (
    "event_name string, property string, value_type string, is_required boolean, "
    "allowed_values array<string>"
)
NAME_FIXES_SCHEMA = "seen_name string, fixed_name string"
CAMPAIGN_MAP_SCHEMA = (
    "mapping_id bigint, utm_campaign string, promo_id string, valid_from timestamp, "
    "valid_to timestamp"
)
RUN_LOG_SCHEMA = (
    "run_id string, started_at timestamp, ended_at timestamp, status string, rows_loaded bigint, "
    "max_event_ts timestamp, build_state string, notes string"
)
ALERT_LOG_SCHEMA = (
    "alert_id string, run_id string, created_at timestamp, alert_type string, severity string, "
    "message string, details string"
)
