"""Input table schemas. Timestamps are timezone-naive and interpreted as UTC."""

from gearpulse.functions.readings import CHANNELS

CHANNELS_DDL = ", ".join(f"{name} double" for name in CHANNELS)

SAMPLES_SCHEMA = f"id bigint, {CHANNELS_DDL}, reading_type string"

# IDs are only unique within a class, so labelled samples need a composite key.
SAMPLE_KEY = ("reading_type", "id")

FLEET_READINGS_SCHEMA = (
    "reading_id bigint, asset_id bigint, ts timestamp_ntz, sent_at timestamp_ntz, "
    f"{CHANNELS_DDL}, reading_type string"
)

LABEL_REVIEWS_SCHEMA = (
    "review_id bigint, reading_id bigint, reviewed_at timestamp_ntz, reading_type string, "
    "review_note string"
)

UPLOAD_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
LINE_KEY = ("file_name", "line_no")

GATEWAY_MESSAGES_SCHEMA = "message_id bigint, received_at timestamp_ntz, payload string"

ASSET_RECORDS_SCHEMA = (
    "record_id bigint, asset_id bigint, modified_at timestamp_ntz, record_json string"
)

SERVICE_LOG_SCHEMA = (
    "event_id bigint, asset_id bigint, event_at timestamp_ntz, event_type string"
)

MODEL_TREES_SCHEMA = (
    "tree_id bigint, model_name string, model_kind string, tree_weight double, "
    "nodes array<struct<node_no: int, channel: string, threshold: double, "
    "left_no: int, right_no: int, leaf_value: double>>"
)

TABLE_SCHEMAS = {
    "healthy_readings": SAMPLES_SCHEMA,
    "damaged_readings": SAMPLES_SCHEMA,
    "fleet_readings": FLEET_READINGS_SCHEMA,
    "label_reviews": LABEL_REVIEWS_SCHEMA,
    "upload_lines": UPLOAD_LINES_SCHEMA,
    "gateway_messages": GATEWAY_MESSAGES_SCHEMA,
    "asset_records": ASSET_RECORDS_SCHEMA,
    "service_log": SERVICE_LOG_SCHEMA,
    "model_trees": MODEL_TREES_SCHEMA,
}
