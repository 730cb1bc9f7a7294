"""DuckDB SQL equivalents of the queries in :mod:`tidemark.plans.messages`."""

from tidemark.plans.shared_sql import (
    EVENT_FEATURES,
    VALIDATION_CTES,
    REPLAYED_CTE,
    decimal_text,
    nearest_rank,
    period_start,
)

_REJECT_NUMBER = "row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS rejected_so_far"
_ONLY_AMOUNT_INVALID = "reason = 'missing/non-numeric amount' AND event_type IS NOT NULL AND event_ms IS NOT NULL"

CONTRACT_VALIDATE = (
    f"WITH {VALIDATION_CTES} SELECT msg_partition, msg_offset, reason FROM judged"
)

CONTRACT_VERSION_CHECK = f"""
WITH {VALIDATION_CTES}
SELECT msg_partition, msg_offset, schema_version, coalesce(envelope_fault, version_fault) AS reason FROM judged
"""

CONTRACT_FIELD_CHECKS = f"""
WITH {VALIDATION_CTES}
SELECT msg_partition, msg_offset, parsed, schema_version IS NOT DISTINCT FROM 1 AS version_ok,
       entity_id IS NOT NULL AS entity_ok, amount IS NOT NULL AS amount_ok,
       event_type IS NOT NULL AS type_ok, event_ms IS NOT NULL AS time_ok
FROM judged
"""

CONTRACT_BUMP_DRY_RUN = f"""
WITH {VALIDATION_CTES}
SELECT coalesce(reason, 'valid') AS current_verdict,
       coalesce(envelope_fault,
                CASE WHEN schema_version <> 2
                     THEN 'unknown schemaVersion ' || schema_version || ' (this job speaks v2)' END,
                member_fault,
                if(unit_kind = 'string', 'valid', 'missing/non-string unit')) AS proposed_verdict,
       count(*) AS messages
FROM judged GROUP BY 1, 2
"""

FILTER_VALID_EVENTS = f"WITH {VALIDATION_CTES} SELECT msg_offset, msg_partition, arrival_ms, msg_key, payload FROM events"

JSON_DECODE_EVENTS = f"""
WITH {VALIDATION_CTES} SELECT msg_partition, msg_offset, entity_id, amount, event_type, event_ms FROM judged
"""

DECODE_VALID_EVENTS = f"""
WITH {VALIDATION_CTES} SELECT msg_partition, msg_offset, entity_id, amount, event_type, event_ms FROM events
"""

JSON_ENCODE_EVENTS = f"""
SELECT entity_id AS msg_key,
       '{{"schemaVersion":1,"entityId":' || coalesce(to_json(entity_id)::VARCHAR, 'null')
       || ',"amount":' || {decimal_text("amount")} || ',"eventType":' || event_type
       || ',"timestamp":' || event_ms || '}}' AS payload
FROM entity_events
"""

PUBLISH_EVENTS_JOB = JSON_ENCODE_EVENTS

SINK_EVENT_STREAM = "SELECT entity_id, amount, event_type, event_ms FROM entity_events WHERE entity_id IS NOT NULL"

REJECT_COUNTS = f"""
WITH {VALIDATION_CTES},
counts AS (
    SELECT reason, count(*) AS rejected FROM judged WHERE reason IS NOT NULL GROUP BY reason
    UNION ALL SELECT 'total', count(reason) FROM judged
)
SELECT *, rejected / nullif((SELECT count(*) FROM event_messages), 0) AS share FROM counts
"""

REJECT_RUNNING_COUNT = f"""
WITH {VALIDATION_CTES} SELECT msg_partition, msg_offset, reason, {_REJECT_NUMBER} FROM judged WHERE reason IS NOT NULL
"""

SINK_REJECTS = f"""
WITH {VALIDATION_CTES}
SELECT msg_partition, msg_offset, arrival_ms, 1 AS contract_version, reason, payload
FROM judged WHERE reason IS NOT NULL
"""

REJECT_QUARANTINE = f"""
SELECT msg_partition, msg_offset, contract_version, reason, payload, {_REJECT_NUMBER} FROM ({SINK_REJECTS})
"""

REJECT_REPAIR_REPLAY = f"""
WITH {VALIDATION_CTES}, {REPLAYED_CTE}
SELECT entity_id, {period_start("arrival_ms")} AS window_start, count(*) FILTER (repaired) AS repaired_events,
       {EVENT_FEATURES}, sum(amount) FILTER (NOT repaired) AS previous_amount
FROM replayed GROUP BY 1, 2 HAVING bool_or(repaired)
"""

SCHEMA_DRIFT_PROFILE = f"""
WITH {VALIDATION_CTES}
SELECT name AS member_name, kind AS json_type, count(*) AS messages, count(reason) AS rejected,
       min(arrival_ms) AS first_seen_ms, max(arrival_ms) AS last_seen_ms
FROM members JOIN judged USING (msg_partition, msg_offset) GROUP BY 1, 2
"""

SCHEMA_BREAK_INCIDENTS = f"""
WITH {VALIDATION_CTES},
counts AS (SELECT {period_start("arrival_ms", 900_000)} AS slot, reason, count(*) AS n FROM judged GROUP BY 1, 2),
broken AS (
    SELECT *, sum(n) OVER (PARTITION BY slot) AS traffic FROM counts
    QUALIFY reason IS NOT NULL AND n >= 3 AND 10 * n >= traffic
),
marked AS (
    SELECT *, lag(slot) OVER (PARTITION BY reason ORDER BY slot) IS DISTINCT FROM slot - 900000 AS opens FROM broken
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY reason ORDER BY slot) AS incident FROM marked)
SELECT reason, min(slot) AS start_ms, max(slot) + 900000 AS end_ms,
       sum(n)::BIGINT AS rejected, sum(traffic)::BIGINT AS messages
FROM numbered GROUP BY reason, incident
"""

SILENT_DEFAULT_AUDIT = f"""
WITH {VALIDATION_CTES},
windows AS (
    SELECT entity_id, {period_start("arrival_ms")} AS window_start, count(reason) AS defaulted, sum(amount) AS amount
    FROM judged WHERE reason IS NULL OR ({_ONLY_AMOUNT_INVALID} AND coalesce(amount_kind, 'null') = 'null')
    GROUP BY 1, 2
)
SELECT entity_id, sum(defaulted)::BIGINT AS defaulted_events, count(*) - count(amount) AS false_zero_rows,
       arg_max(coalesce(amount, 0), window_start) AS unchecked_amount,
       arg_max(amount, window_start) FILTER (amount IS NOT NULL) AS checked_amount
FROM windows GROUP BY entity_id HAVING sum(defaulted) > 0
"""

INGEST_RECONCILIATION = f"""
WITH {VALIDATION_CTES}
SELECT msg_partition, count(*) AS messages, count(*) - count(reason) AS accepted, count(reason) AS rejected,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing_offsets,
       count(*) - count(msg_key) AS null_keys,
       count(*) FILTER (reason IS NULL AND msg_key <> entity_id) AS wrong_keys
FROM judged GROUP BY msg_partition
"""

EVENT_LATENESS_PROFILE = f"""
WITH {VALIDATION_CTES}, delays AS (SELECT *, arrival_ms - event_ms AS delay FROM events)
SELECT {period_start("arrival_ms", 3_600_000)} AS hour_start, count(*) AS event_count,
       count(*) FILTER (delay < 0) AS early_events,
       count(*) FILTER (arrival_ms >= {period_start("event_ms")} + 30000) AS late_events,
       {nearest_rank("delay", 50)} AS p50_delay_ms, {nearest_rank("delay", 99)} AS p99_delay_ms,
       max(delay) AS max_delay_ms
FROM delays GROUP BY 1
"""

GRACE_PERIOD_TRADEOFF = f"""
WITH {VALIDATION_CTES},
graces AS (SELECT unnest([0, 10000, 60000, 600000, 3600000, 86400000])::BIGINT AS grace_ms),
windows AS (
    SELECT grace_ms, count(*) AS n, count(*) FILTER (arrival_ms >= {period_start("event_ms")} + 30000 + grace_ms) AS late
    FROM events, graces GROUP BY grace_ms, entity_id, {period_start("event_ms")}
)
SELECT grace_ms, coalesce(sum(late), 0)::BIGINT AS late_events, sum(late) / sum(n) AS late_share,
       count(*) FILTER (late > 0) AS short_windows, count(*) FILTER (late = n) AS lost_windows
FROM graces LEFT JOIN windows USING (grace_ms) GROUP BY grace_ms
"""

WINDOW_CLOCK_COMPARISON = f"""
WITH {VALIDATION_CTES},
live AS (SELECT msg_partition, msg_offset, entity_id, {period_start("arrival_ms")} AS window_start, amount FROM events),
replay AS (SELECT msg_partition, msg_offset, entity_id, {period_start("event_ms")} AS window_start, amount FROM events)
SELECT entity_id, window_start, count(live.amount) AS live_events, sum(live.amount) AS live_amount,
       count(replay.amount) AS replay_events, sum(replay.amount) AS replay_amount,
       count(live.amount + replay.amount) AS shared_events
FROM live FULL JOIN replay USING (msg_partition, msg_offset, entity_id, window_start)
GROUP BY 1, 2 HAVING shared_events < count(*)
"""

RESENT_MESSAGE_IMPACT = f"""
WITH {VALIDATION_CTES},
extra AS (
    SELECT entity_id, amount, row_number() OVER copies AS copy_no, arrival_ms - first(arrival_ms) OVER copies AS wait
    FROM events WINDOW copies AS (PARTITION BY entity_id, amount, event_type, event_ms ORDER BY arrival_ms)
    QUALIFY copy_no > 1
)
SELECT entity_id, count(*) FILTER (copy_no = 2) AS resent_events, count(*) AS extra_messages,
       sum(amount) AS extra_amount, max(wait) AS longest_resend_ms
FROM extra GROUP BY entity_id
"""
