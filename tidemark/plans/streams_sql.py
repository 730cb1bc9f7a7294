"""DuckDB reference queries for :mod:`tidemark.plans.streams`."""

from tidemark.plans.serving_sql import LOOKUP_FEATURES_BATCH
from tidemark.plans.shared_sql import (
    ALL_FEATURES,
    VALIDATION_CTES,
    as_of,
    newest,
    period_start,
    windowed_features,
)

STREAM_KEYED_REDUCE = f"SELECT * FROM {windowed_features('entity_events', 'event_ms')}"

STREAM_EVENT_TIME_WINDOWS = f"WITH {VALIDATION_CTES} SELECT * EXCLUDE (event_count) FROM {windowed_features('events', 'event_ms')}"

STREAM_RESEND_FREE_WINDOWS = f"""
WITH {VALIDATION_CTES}, distinct_events AS (SELECT DISTINCT entity_id, amount, event_type, event_ms FROM events)
SELECT * FROM {windowed_features("distinct_events", "event_ms")}
"""

STREAM_LATE_EVENT_ROUTING = f"""
WITH {VALIDATION_CTES},
placed AS (SELECT *, {period_start("event_ms")} AS window_start, arrival_ms < window_start + 90000 AS on_time FROM events)
SELECT entity_id, window_start, count(*) FILTER (on_time) AS on_time_events,
       count(*) FILTER (NOT on_time) AS late_events, sum(amount) FILTER (on_time) AS total_amount,
       max(event_type) FILTER (on_time) AS event_type, max(event_ms) FILTER (on_time) AS feature_timestamp
FROM placed GROUP BY 1, 2
"""

STREAM_REJECT_COUNTER = f"""
WITH {VALIDATION_CTES},
periods AS (
    SELECT {period_start("arrival_ms", 300_000)} AS period_start, count(*) AS messages, count(reason) AS rejected
    FROM judged GROUP BY 1
)
SELECT *, (sum(rejected) OVER (ORDER BY period_start))::BIGINT AS rejected_so_far FROM periods
"""

STREAM_NEWEST_UPSERT = f"SELECT * FROM {newest(ALL_FEATURES)}"

STREAM_BATCH_LOOKUPS = f"""
SELECT * EXCLUDE (failed) FROM ({LOOKUP_FEATURES_BATCH}) QUALIFY NOT bool_or(failed) OVER (PARTITION BY request_id)
"""

STREAM_LABEL_ASOF_JOIN = f"SELECT * FROM {as_of('entity_labels', 'feature_updates')}"
