"""DuckDB SQL equivalents of the queries in :mod:`tidemark.plans.ingest`."""

from tidemark.plans.shared_sql import (
    ALL_FEATURES,
    FEATURE_ROW,
    VALIDATION_CTES,
    LAST_WRITES,
    LOG_LINE,
    REPLAYED_CTE,
    SERVED_COLUMNS,
    STORE_CTES,
    as_of,
    select_with_feature_date,
    utc_date_of,
    windowed_features,
)

_INGESTED_CTES = (
    f"{VALIDATION_CTES}, ingested AS {windowed_features('events', 'arrival_ms')}"
)


def _store_totals(features: str, write_order: str) -> str:
    return f"""
    SELECT {FEATURE_ROW}, count(*) OVER entity AS history_rows, sum(total_amount) OVER entity AS history_amount
    FROM {features} WINDOW entity AS (PARTITION BY entity_id) QUALIFY {write_order} = max({write_order}) OVER entity
    """


FEATURE_INGEST_JOB = f"WITH {_INGESTED_CTES} {select_with_feature_date('ingested')}"

FEATURE_INGEST_RESTART_JOB = (
    f"WITH {_INGESTED_CTES} {_store_totals('ingested', 'window_start')}"
)

EVENTS_TO_STORES = _store_totals(
    windowed_features("entity_events", "event_ms"), "window_start"
)

QUARANTINE_REPLAY_JOB = f"""
WITH {VALIDATION_CTES}, {REPLAYED_CTE}
SELECT * FROM ({_store_totals(windowed_features("replayed", "arrival_ms"), "window_start")})
JOIN (SELECT entity_id, count(*) FILTER (repaired) AS replayed_events FROM replayed GROUP BY 1) USING (entity_id)
"""

HISTORY_WRITE_REPORT_JOB = f"""
WITH {_INGESTED_CTES},
written AS (
    SELECT writer, {utc_date_of("feature_timestamp")} AS feature_date, count(*) AS rows_written
    FROM (SELECT 'append' AS writer, feature_timestamp FROM feature_history
          UNION ALL SELECT 'ingest', feature_timestamp FROM ingested
          UNION ALL SELECT 'land', feature_timestamp FROM feature_updates)
    GROUP BY 1, 2
)
SELECT *, (sum(rows_written) OVER (PARTITION BY feature_date))::BIGINT AS rows_stored FROM written
"""

MESSAGES_TO_TRAINING_JOB = f"""
WITH {_INGESTED_CTES},
history AS (SELECT {FEATURE_ROW} FROM feature_history UNION ALL SELECT {FEATURE_ROW} FROM ingested)
SELECT * FROM {as_of("entity_labels", "history")}
"""

MESSAGES_TO_SERVING_JOB = f"""
WITH {_INGESTED_CTES}, {STORE_CTES},
updated AS (
    SELECT {FEATURE_ROW}, false AS unreadable FROM ingested
    QUALIFY window_start = max(window_start) OVER (PARTITION BY entity_id)
    UNION ALL SELECT {FEATURE_ROW}, unreadable FROM store ANTI JOIN ingested USING (entity_id)
)
SELECT DISTINCT request_id, entity_id, {SERVED_COLUMNS}, unreadable IS TRUE AS failed
FROM single_requests LEFT JOIN updated USING (entity_id)
"""

SOURCE_EVENT_STREAM = (
    "SELECT msg_offset, msg_partition, arrival_ms, msg_key, payload FROM event_messages"
)

STREAM_FANOUT = _store_totals("feature_updates", "write_seq")

STREAM_FANOUT_RECOVERY = STREAM_FANOUT

SINK_HISTORY_STREAM = select_with_feature_date("feature_updates")

STREAM_HISTORY_SINK = select_with_feature_date(ALL_FEATURES)

SINK_LATEST_UPSERT = f"SELECT * FROM {LAST_WRITES}"

FEATURE_LOG = f"SELECT {LOG_LINE} FROM feature_updates"
