"""Schemas of the records shared between jobs. All timestamps are epoch milliseconds."""

MESSAGE_SCHEMA = "msg_offset bigint, msg_partition bigint, arrival_ms bigint, msg_key string, payload string"
EVENT_SCHEMA = "entity_id string, amount double, event_type int, event_ms bigint"
FEATURE_SCHEMA = (
    "entity_id string, total_amount double, event_type int, feature_timestamp bigint"
)
WINDOW_SCHEMA = "entity_id string, window_start bigint, total_amount double, event_type int, feature_timestamp bigint"
UPDATE_SCHEMA = f"write_seq bigint, {FEATURE_SCHEMA}, emitted_ms bigint"
HASH_SCHEMA = "store_key string, hash_fields map<string,string>"
LABEL_SCHEMA = "entity_id string, label_ts bigint, label bigint"
TRAINING_SCHEMA = (
    f"{LABEL_SCHEMA}, total_amount double, event_type int, feature_timestamp bigint"
)
SINGLE_REQUEST_SCHEMA = "request_id bigint, request_ms bigint, entity_id string"
BATCH_REQUEST_SCHEMA = (
    "request_id bigint, request_ms bigint, entity_ids array<string>, pipelined boolean"
)
TIMING_SCHEMA = (
    "trial_id bigint, pipelined boolean, call_no bigint, warm_up boolean, batch_size int, "
    "started_ms bigint, latency_ns bigint"
)

ENTITY_KEY_COLUMNS = ("entity_id",)
MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")
EVENT_COLUMNS = ("entity_id", "amount", "event_type", "event_ms")
FEATURE_VALUE_COLUMNS = ("total_amount", "event_type", "feature_timestamp")
FEATURE_COLUMNS = ("entity_id", *FEATURE_VALUE_COLUMNS)
LABEL_COLUMNS = ("entity_id", "label_ts", "label")
TRAINING_COLUMNS = (*LABEL_COLUMNS, *FEATURE_VALUE_COLUMNS)

# Sort order that determines an entity's latest feature row: timestamp first, with values as tie-breakers.
RECENCY_ORDER_COLUMNS = ("feature_timestamp", "total_amount", "event_type")
