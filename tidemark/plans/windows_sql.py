"""DuckDB reference queries for :mod:`tidemark.plans.windows`."""

from tidemark.plans.shared_sql import FEATURE_ROW, period_start, windowed_features

_WINDOWS = windowed_features("entity_events", "event_ms")

TUMBLING_WINDOW_FEATURES = f"""
SELECT entity_id, window_start, window_start + 30000 AS window_end, total_amount, event_type, feature_timestamp
FROM {_WINDOWS}
"""

CUSTOM_WINDOW_FEATURES = f"""
SELECT entity_id, event_type, {period_start("event_ms", 86_400_000)} AS window_start, count(*) AS event_count,
       sum(amount) AS total_amount, min(amount) AS min_amount, max(amount) AS max_amount,
       max(event_ms) AS feature_timestamp
FROM entity_events WHERE entity_id IS NOT NULL GROUP BY 1, 2, 3
"""

AGG_TOTAL_AMOUNT = f"SELECT entity_id, window_start, total_amount FROM {_WINDOWS}"

AGG_MAX_EVENT_TYPE = f"SELECT entity_id, window_start, event_type FROM {_WINDOWS}"

AGG_FEATURE_TIMESTAMP = (
    f"SELECT entity_id, window_start, feature_timestamp FROM {_WINDOWS}"
)

PROJECT_HISTORY_RECORD = f"SELECT {FEATURE_ROW} FROM {_WINDOWS}"
