"""DuckDB reference queries for :mod:`tidemark.plans.serving`."""

from tidemark.plans.shared_sql import (
    LAST_WRITES,
    LOG_LINE,
    REQUESTED_IDS,
    SERVED_COLUMNS,
    STORE_CTES,
    decimal_text,
    nearest_rank,
    newest,
    period_start,
)

_HOUR = period_start("request_ms", 3_600_000)
_REBUILT_STORE = (
    f"store AS (SELECT *, false AS unreadable FROM {newest('feature_history')})"
)
_LOOKUP_STATUS_COLUMNS = (
    "unreadable IS NOT NULL AS in_store, unreadable IS TRUE AS failed"
)
_FIELDS = f"""
unnest(['totalAmount', 'eventType', 'timestamp']) AS field_name,
unnest([{decimal_text("total_amount")}, event_type::VARCHAR, feature_timestamp::VARCHAR]) AS field_value
"""
_SINGLE_RESPONSES = f"""
SELECT DISTINCT request_id, entity_id, {SERVED_COLUMNS}, unreadable IS TRUE AS failed
FROM single_requests LEFT JOIN store USING (entity_id)
"""
_ELEMENT_RESPONSES = f"""
SELECT request_id, pos, entity_id, {SERVED_COLUMNS}, {_LOOKUP_STATUS_COLUMNS} FROM {REQUESTED_IDS} LEFT JOIN store USING (entity_id)
"""
_BATCH_RESPONSES = f"""
SELECT request_id, CASE WHEN any_failed IS NOT TRUE THEN coalesce(records, []) END AS features,
       any_failed IS TRUE AS failed
FROM batch_requests LEFT JOIN (
    SELECT request_id, bool_or(failed) AS any_failed,
           list(struct_pack(entity_id, total_amount, event_type, feature_timestamp) ORDER BY pos) AS records
    FROM ({_ELEMENT_RESPONSES}) GROUP BY request_id
) USING (request_id)
"""


def _upsert_fields(existing_fields_sql: str) -> str:
    return f"""
    WITH written AS (SELECT 'features:' || entity_id AS store_key, {_FIELDS} FROM {LAST_WRITES})
    SELECT * FROM written UNION ALL SELECT * FROM ({existing_fields_sql}) ANTI JOIN written USING (store_key, field_name)
    """


SINGLE_LOOKUP_JOB = f"WITH {STORE_CTES} {_SINGLE_RESPONSES}"

BATCH_LOOKUP_JOB = f"WITH {STORE_CTES} {_BATCH_RESPONSES}"

POINT_LOOKUP_JOB = f"""
WITH {STORE_CTES},
updated AS (
    SELECT *, false AS unreadable FROM {LAST_WRITES}
    UNION ALL SELECT * EXCLUDE (missing_fields) FROM store ANTI JOIN feature_updates USING (entity_id)
),
answers AS (
    SELECT pos, entity_id, {SERVED_COLUMNS}, bool_or(unreadable IS TRUE) OVER () AS failed
    FROM {REQUESTED_IDS} LEFT JOIN updated USING (entity_id)
    WHERE request_id = (SELECT max(request_id) FROM batch_requests WHERE len(entity_ids) = 50)
)
SELECT pos, entity_id, if(failed, NULL, total_amount) AS total_amount, if(failed, NULL, event_type) AS event_type,
       if(failed, NULL, feature_timestamp) AS feature_timestamp, failed
FROM answers
"""

LOOKUP_FEATURES = (
    f"WITH {_REBUILT_STORE} SELECT * EXCLUDE (failed) FROM ({_SINGLE_RESPONSES})"
)

COLLECT_IN_REQUEST_ORDER = (
    f"WITH {_REBUILT_STORE} SELECT request_id, features FROM ({_BATCH_RESPONSES})"
)

LOOKUP_FEATURES_BATCH = f"WITH {STORE_CTES} {_ELEMENT_RESPONSES}"

FILL_FEATURE_DEFAULTS = f"""
WITH {STORE_CTES}
SELECT entity_id, {SERVED_COLUMNS}, {_LOOKUP_STATUS_COLUMNS}
FROM (SELECT DISTINCT entity_id FROM feature_history) LEFT JOIN store USING (entity_id)
"""

ONLINE_STORE_EXPORT = f"SELECT 'features:' || entity_id AS store_key, {_FIELDS} FROM {newest('feature_history')}"

ONLINE_STORE_UPSERT = _upsert_fields("""
    SELECT store_key, unnest(map_keys(hash_fields)) AS field_name, unnest(map_values(hash_fields)) AS field_value
    FROM online_hashes
    """)

SINK_KV_EXPORT = _upsert_fields(ONLINE_STORE_EXPORT)

ONLINE_STORE_DECODE = f"WITH {STORE_CTES} SELECT * FROM store"

KV_DECODE = f"WITH {STORE_CTES} SELECT * EXCLUDE (missing_fields, unreadable) FROM store WHERE NOT unreadable"

KV_KEY = "SELECT write_seq, 'features:' || entity_id AS store_key FROM feature_updates"

KV_ENCODE = f"SELECT write_seq, {_FIELDS} FROM feature_updates"

FEATURE_LOG_LINES = f"SELECT write_seq, {LOG_LINE} FROM feature_updates"

ONLINE_OFFLINE_CONSISTENCY = f"""
WITH {STORE_CTES}
SELECT coalesce(s.entity_id, h.entity_id) AS entity_id,
       CASE WHEN s.entity_id IS NULL THEN 'offline_only'
            WHEN unreadable THEN 'unreadable'
            WHEN h.entity_id IS NULL THEN 'online_only'
            WHEN s.feature_timestamp < h.feature_timestamp THEN 'online_behind'
            WHEN s.feature_timestamp > h.feature_timestamp THEN 'online_ahead'
            WHEN s.total_amount <> h.total_amount OR s.event_type <> h.event_type THEN 'values_differ'
            ELSE 'consistent' END AS status,
       s.total_amount AS online_amount, s.feature_timestamp AS online_timestamp,
       h.total_amount AS offline_amount, h.feature_timestamp AS offline_timestamp
FROM store s FULL JOIN {newest("feature_history")} h ON s.entity_id = h.entity_id
"""

ONLINE_STORE_REPAIR = f"""
WITH {STORE_CTES},
both_stores AS (
    SELECT * EXCLUDE (missing_fields), true AS online FROM store
    UNION ALL SELECT *, false, false FROM {newest("feature_history")}
)
SELECT * EXCLUDE (online) FROM both_stores
QUALIFY 1 = row_number() OVER (PARTITION BY entity_id ORDER BY feature_timestamp DESC NULLS LAST, online DESC)
"""

STALE_OVERWRITE_AUDIT = """
SELECT write_seq, entity_id, feature_timestamp,
       max(feature_timestamp) OVER (writes ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen,
       lead(emitted_ms) OVER writes - emitted_ms AS served_for_ms
FROM feature_updates WINDOW writes AS (PARTITION BY entity_id ORDER BY write_seq)
QUALIFY newest_seen > feature_timestamp
"""

TRAINING_SERVING_SKEW = """
SELECT request_id, served.*, training.*,
       served_amount IS DISTINCT FROM training_amount OR served_timestamp IS DISTINCT FROM training_timestamp AS skewed
FROM (SELECT DISTINCT * FROM single_requests) r
LEFT JOIN LATERAL (
    SELECT total_amount AS served_amount, feature_timestamp AS served_timestamp FROM feature_updates u
    WHERE u.entity_id = r.entity_id AND emitted_ms <= request_ms ORDER BY write_seq DESC LIMIT 1
) served ON true
LEFT JOIN LATERAL (
    SELECT total_amount AS training_amount, feature_timestamp AS training_timestamp FROM feature_updates u
    WHERE u.entity_id = r.entity_id AND feature_timestamp <= request_ms ORDER BY 2 DESC, 1 DESC LIMIT 1
) training ON true
"""

LOOKUP_TRAFFIC_REPORT = f"""
WITH {STORE_CTES},
missed AS (SELECT request_id, count(*) AS n FROM {REQUESTED_IDS} ANTI JOIN store USING (entity_id) GROUP BY 1)
SELECT {_HOUR} AS hour_start, pipelined, count(*) AS requests, sum(len(entity_ids))::BIGINT AS ids_requested,
       sum(len(entity_ids) - len(list_distinct(entity_ids)))::BIGINT AS repeated_ids,
       sum(coalesce(n, 0))::BIGINT AS misses,
       sum(if(pipelined, least(len(entity_ids), 1), len(entity_ids)))::BIGINT AS round_trips
FROM batch_requests LEFT JOIN missed USING (request_id) GROUP BY 1, 2
"""

SERVED_FEATURE_AGE = f"""
WITH ages AS (
    SELECT request_id, pos, request_ms, request_ms - arg_max(feature_timestamp, write_seq) AS age
    FROM {REQUESTED_IDS} r LEFT JOIN feature_updates u ON u.entity_id = r.entity_id AND emitted_ms <= request_ms
    GROUP BY 1, 2, 3
)
SELECT {_HOUR} AS hour_start, count(*) AS lookups, count(*) - count(age) AS cold_lookups,
       {nearest_rank("age", 50)} AS p50_age_ms, {nearest_rank("age", 99)} AS p99_age_ms, max(age) AS max_age_ms
FROM ages GROUP BY 1
"""

MOST_REQUESTED_ENTITIES = f"""
WITH {STORE_CTES},
asked AS (
    SELECT entity_id FROM (SELECT DISTINCT * FROM single_requests) UNION ALL SELECT entity_id FROM {REQUESTED_IDS}
)
SELECT entity_id, row_number() OVER (ORDER BY count(*) DESC, entity_id)::INT AS rank_no, count(*) AS lookups,
       entity_id IN (SELECT entity_id FROM store) AS in_store
FROM asked GROUP BY entity_id QUALIFY rank_no <= 100
"""
