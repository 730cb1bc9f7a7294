"""DuckDB SQL fragments shared by the reference queries.

They favor simplicity over scalability so that they provide an independent check of the Spark plans.
"""

# ``members`` holds the last value of each top-level JSON field. ``judged`` adds the decoded values and the rejection
# reason to every message, and ``events`` keeps only the valid messages.
VALIDATION_CTES = """
members AS (
    SELECT msg_partition, msg_offset, m.key AS name, m.value ->> '$' AS text,
           CASE WHEN m.type IN ('BIGINT', 'UBIGINT') AND try_cast(m.value AS INT) IS NOT NULL THEN 'int32'
                WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN m.type = 'VARCHAR' THEN 'string'
                ELSE lower(m.type) END AS kind
    FROM event_messages, json_each(CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload ELSE '{}' END) AS m
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset, m.key ORDER BY m.id DESC) = 1
),
decoded AS (
    SELECT msg_partition, msg_offset,
           max(CASE WHEN name = 'schemaVersion' AND kind = 'int32' THEN text END)::INT AS schema_version,
           max(CASE WHEN name = 'entityId' AND kind = 'string' THEN text END) AS entity_id,
           max(CASE WHEN name = 'amount' AND kind IN ('int32', 'number') THEN text END)::DOUBLE AS amount,
           max(CASE WHEN name = 'amt' AND kind IN ('int32', 'number') THEN text END)::DOUBLE AS amt,
           max(CASE WHEN name = 'eventType' AND kind = 'int32' THEN text END)::INT AS event_type,
           max(CASE WHEN name = 'timestamp' AND kind IN ('int32', 'number') THEN text END)::DOUBLE AS sent_time,
           max(CASE WHEN name = 'amount' THEN kind END) AS amount_kind,
           max(CASE WHEN name = 'unit' THEN kind END) AS unit_kind
    FROM members GROUP BY msg_partition, msg_offset
),
judged AS (
    SELECT *,
           coalesce(json_valid(payload) OR regexp_full_match(payload, '\\s*'), false) AS parsed,
           CASE WHEN sent_time >= -62135596800000 AND sent_time < 253402300800000
                THEN trunc(sent_time)::BIGINT END AS event_ms,
           CASE WHEN NOT parsed THEN 'malformed JSON'
                WHEN schema_version IS NULL THEN 'missing/invalid schemaVersion' END AS envelope_fault,
           CASE WHEN entity_id IS NULL THEN 'missing/non-string entityId'
                WHEN amount IS NULL THEN 'missing/non-numeric amount'
                WHEN event_type IS NULL THEN 'missing/non-int eventType'
                WHEN event_ms IS NULL THEN 'missing/non-numeric timestamp' END AS member_fault,
           CASE WHEN schema_version <> 1
                THEN 'unknown schemaVersion ' || schema_version || ' (this job speaks v1)' END AS version_fault,
           coalesce(envelope_fault, version_fault, member_fault) AS reason
    FROM event_messages LEFT JOIN decoded USING (msg_partition, msg_offset)
),
events AS (SELECT * FROM judged WHERE reason IS NULL)
"""

# Must follow ``VALIDATION_CTES``. Unions the valid events with those repaired by using ``amt`` for a missing ``amount``.
REPLAYED_CTE = """
replayed AS (
    SELECT entity_id, arrival_ms, amount, event_type, event_ms, false AS repaired FROM events
    UNION ALL
    SELECT entity_id, arrival_ms, amt, event_type, event_ms, true FROM judged
    WHERE reason = 'missing/non-numeric amount' AND amount_kind IS NULL
      AND amt IS NOT NULL AND event_type IS NOT NULL AND event_ms IS NOT NULL
)
"""

# ``store`` holds each entity's decoded hash.
STORE_CTES = """
hash_texts AS (
    SELECT substr(store_key, 10) AS entity_id, hash_fields['totalAmount'] AS amount_text,
           hash_fields['eventType'] AS type_text, hash_fields['timestamp'] AS time_text
    FROM online_hashes WHERE starts_with(store_key, 'features:')
),
hash_numbers AS (
    SELECT entity_id, 3 - list_count([amount_text, type_text, time_text])::INT AS missing_fields,
           CASE WHEN amount_text IS NULL THEN 0
                WHEN regexp_full_match(amount_text, ' *[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)? *')
                     AND isfinite(try_cast(amount_text AS DOUBLE)) THEN try_cast(amount_text AS DOUBLE) END AS a,
           CASE WHEN type_text IS NULL THEN 0
                WHEN regexp_full_match(type_text, '[+-]?\\d+') THEN try_cast(type_text AS INT) END AS y,
           CASE WHEN time_text IS NULL THEN 0
                WHEN regexp_full_match(time_text, '[+-]?\\d+') THEN try_cast(time_text AS BIGINT) END AS t,
           a IS NULL OR y IS NULL OR t IS NULL AS unreadable
    FROM hash_texts
),
store AS (
    SELECT entity_id, if(unreadable, NULL, a) AS total_amount, if(unreadable, NULL, y) AS event_type,
           if(unreadable, NULL, t) AS feature_timestamp, missing_fields, unreadable
    FROM hash_numbers
)
"""

# Lookup response columns for a row left-joined to ``store``. Unmatched rows default to zeros.
SERVED_COLUMNS = """
if(unreadable IS NULL, 0, total_amount) AS total_amount, if(unreadable IS NULL, 0, event_type) AS event_type,
if(unreadable IS NULL, 0, feature_timestamp) AS feature_timestamp
"""

FEATURE_ROW = "entity_id, total_amount, event_type, feature_timestamp"
EVENT_FEATURES = "sum(amount) AS total_amount, max(event_type) AS event_type, max(event_ms) AS feature_timestamp"
ALL_FEATURES = f"(SELECT {FEATURE_ROW} FROM feature_history UNION ALL SELECT {FEATURE_ROW} FROM feature_updates)"
LAST_WRITES = f"""
(SELECT {FEATURE_ROW} FROM feature_updates QUALIFY write_seq = max(write_seq) OVER (PARTITION BY entity_id))
"""
REQUESTED_IDS = """
(SELECT request_id, request_ms, pipelined, unnest(entity_ids) AS entity_id,
        (generate_subscripts(entity_ids, 1) - 1)::INT AS pos FROM batch_requests)
"""


def period_start(time_col: str, length_ms: int = 30_000) -> str:
    """Return SQL that floors a timestamp to the start of its epoch-aligned period."""
    return f"({time_col} - ({time_col} % {length_ms} + {length_ms}) % {length_ms})"


def utc_date_of(time_col: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC date."""
    return (
        f"(DATE '1970-01-01' + ({period_start(time_col, 86_400_000)} // 86400000)::INT)"
    )


def nearest_rank(value: str, percentile: int) -> str:
    """Return a SQL aggregate for the nearest-rank percentile: the value at ascending rank ceil(percentile * n / 100)."""
    return f"list({value} ORDER BY {value} NULLS LAST)[({percentile} * count({value}) + 99) // 100]"


def decimal_text(value: str) -> str:
    """Return SQL for a double's shortest decimal string, with an exponent for nonzero magnitudes outside [1e-3, 1e7)."""
    digits = f"trim(replace(split_part(abs({value})::VARCHAR, 'e', 1), '.', ''), '0')"
    exponent = f"split_part(printf('%.16e', {value}), 'e', 2)::INT"
    return f"""
    CASE WHEN {value} = 0 OR (abs({value}) >= 1e-3 AND abs({value}) < 1e7) THEN {value}::VARCHAR
         ELSE if({value} < 0, '-', '') || left({digits}, 1) || '.' || coalesce(nullif(substr({digits}, 2), ''), '0')
              || 'E' || {exponent} END
    """


def windowed_features(events: str, time_col: str) -> str:
    """Return a subquery that aggregates events per entity into 30-second tumbling windows."""
    return f"""
    (SELECT entity_id, {period_start(time_col)} AS window_start, count(*) AS event_count, {EVENT_FEATURES}
     FROM {events} WHERE entity_id IS NOT NULL GROUP BY 1, 2)
    """


def newest(features: str) -> str:
    """Return a subquery that selects the latest feature row for each entity."""
    return f"""
    (SELECT {FEATURE_ROW} FROM {features} QUALIFY 1 = row_number() OVER (
        PARTITION BY entity_id ORDER BY feature_timestamp DESC, total_amount DESC, event_type DESC))
    """


def as_of(labels: str, features: str) -> str:
    """Return an as-of join subquery that matches each label to the latest feature row at or before label time."""
    return f"""
    (SELECT l.entity_id, label_ts, label, total_amount, event_type, feature_timestamp
     FROM (SELECT *, row_number() OVER () AS label_no FROM {labels}) l
     LEFT JOIN {features} f ON f.entity_id = l.entity_id AND feature_timestamp <= label_ts
     QUALIFY 1 = row_number() OVER (
         PARTITION BY label_no ORDER BY feature_timestamp DESC, total_amount DESC, event_type DESC))
    """


def select_with_feature_date(features: str) -> str:
    """Return a query that selects feature rows with ``feature_date``, matching the history's read schema."""
    return f"SELECT {FEATURE_ROW}, {utc_date_of('feature_timestamp')} AS feature_date FROM {features}"


LOG_LINE = f"""
'user=' || entity_id || ' totalAmount=' || {decimal_text("total_amount")} || ' eventType=' || event_type
|| ' timestamp=' || feature_timestamp AS log_line
"""
