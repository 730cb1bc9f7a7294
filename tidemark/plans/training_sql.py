"""DuckDB reference queries for :mod:`tidemark.plans.training`."""

from tidemark.plans.shared_sql import (
    ALL_FEATURES,
    as_of,
    utc_date_of,
    nearest_rank,
    newest,
    period_start,
    windowed_features,
)


def _midpoint_labels(features: str) -> str:
    return f"""
    (SELECT entity_id, floor((min(feature_timestamp) + max(feature_timestamp)) / 2)::BIGINT AS label_ts,
            1::BIGINT AS label
     FROM {features} GROUP BY entity_id)
    """


def _leakage_audit(labels: str, features: str) -> str:
    return f"""
    (SELECT entity_id, label_ts, matched.total_amount AS asof_value, latest.total_amount AS naive_value,
            (asof_value = naive_value) IS NOT TRUE AS leaked,
            matched.feature_timestamp AS asof_time, latest.feature_timestamp AS latest_time
     FROM {as_of(labels, features)} matched LEFT JOIN {newest(features)} latest USING (entity_id))
    """


def _join_last_closed_window(suffix: str, length_ms: int) -> str:
    return f"""
    LEFT JOIN LATERAL (
        SELECT sum(amount) AS amount_{suffix}, {period_start("event_ms", length_ms)} + {length_ms} AS end_{suffix}
        FROM entity_events e WHERE e.entity_id = l.entity_id AND end_{suffix} <= l.label_ts
        GROUP BY 2 ORDER BY 2 DESC LIMIT 1
    ) ON true
    """


_AUDIT_COLUMNS = "entity_id, label_ts, asof_value, naive_value, leaked"
_EVENT_WINDOWS = windowed_features("entity_events", "event_ms")

ASOF_JOIN = f"SELECT * FROM {as_of('entity_labels', 'feature_history')}"

FRESH_TRAINING_SET = f"""
WITH matched AS (SELECT *, label_ts - feature_timestamp <= 86400000 AS fresh FROM ({ASOF_JOIN}))
SELECT entity_id, label_ts, label, if(fresh, total_amount, NULL) AS total_amount,
       if(fresh, event_type, NULL) AS event_type, if(fresh, feature_timestamp, NULL) AS feature_timestamp
FROM matched
"""

LABELED_TRAINING_SET_JOB = ASOF_JOIN

SINK_TRAINING_PARQUET = ASOF_JOIN

SORT_BY_TIME = f"{ASOF_JOIN} ORDER BY label_ts, entity_id, label"

TRAINING_ROWS_TIME_ORDERED = f"""
SELECT row_number() OVER (ORDER BY label_ts NULLS LAST, entity_id NULLS LAST, label NULLS LAST) AS row_no, *
FROM ({ASOF_JOIN})
"""

PROJECT_TRAINING_COLUMNS = f"SELECT * FROM {as_of('entity_labels', 'feature_updates')}"

LATEST_VALUE_JOIN = f"""
SELECT *, feature_timestamp > label_ts AS from_future
FROM entity_labels LEFT JOIN {newest("feature_history")} USING (entity_id)
"""

CLOSED_WINDOW_TRAINING_SET = f"""
SELECT * FROM entity_labels l
{_join_last_closed_window("30s", 30_000)} {_join_last_closed_window("1h", 3_600_000)} {_join_last_closed_window("1d", 86_400_000)}
"""

TRAILING_FEATURES_JOB = """
SELECT l.entity_id, label_ts, label, count(event_ms) AS event_count, sum(amount) AS total_amount,
       max(event_type) AS event_type, max(event_ms) AS feature_timestamp
FROM (SELECT *, row_number() OVER () AS label_no FROM entity_labels) l
LEFT JOIN entity_events e ON e.entity_id = l.entity_id AND event_ms > label_ts - 604800000 AND event_ms <= label_ts
GROUP BY label_no, l.entity_id, label_ts, label
"""

MIDPOINT_TIMESTAMP = """
SELECT entity_id, min(feature_timestamp) AS first_timestamp, max(feature_timestamp) AS last_timestamp,
       floor((first_timestamp + last_timestamp) / 2)::BIGINT AS midpoint_ms
FROM feature_history GROUP BY entity_id
"""

MIDPOINT_LABELS = f"SELECT * FROM {_midpoint_labels('feature_history')}"

MIDPOINT_TRAINING_SET_JOB = (
    f"SELECT * FROM {as_of(_midpoint_labels('feature_history'), 'feature_history')}"
)

TRAINING_SET = (
    f"SELECT * FROM {as_of(_midpoint_labels(_EVENT_WINDOWS), _EVENT_WINDOWS)}"
)

TRAINING_SET_REFRESH = f"""
WITH old_set AS (SELECT DISTINCT * EXCLUDE (label) FROM ({ASOF_JOIN}))
SELECT n.*, n.feature_timestamp IS DISTINCT FROM o.feature_timestamp OR n.total_amount IS DISTINCT FROM o.total_amount
            OR n.event_type IS DISTINCT FROM o.event_type AS changed
FROM {as_of("entity_labels", ALL_FEATURES)} n LEFT JOIN old_set o USING (entity_id, label_ts)
"""

LEAKAGE_AUDIT_JOB = (
    f"SELECT {_AUDIT_COLUMNS} FROM {_leakage_audit('entity_labels', 'feature_history')}"
)

LEAKAGE_AUDIT = f"SELECT {_AUDIT_COLUMNS} FROM {_leakage_audit(_midpoint_labels('feature_history'), 'feature_history')}"

LEAK_FLAG = f"SELECT entity_id, label_ts, leaked FROM {_leakage_audit('entity_labels', ALL_FEATURES)}"

LEAKAGE_BY_DAY = f"""
SELECT {utc_date_of("label_ts")} AS label_date, count(*) AS label_rows, count(*) - count(asof_value) AS unmatched,
       count(*) FILTER (leaked) AS leaked, count(*) FILTER (latest_time > label_ts) AS from_future,
       avg(abs(asof_value - naive_value)) AS mean_abs_gap
FROM {_leakage_audit("entity_labels", "feature_history")} WHERE label_ts IS NOT NULL GROUP BY 1
"""

LABEL_FEATURE_AGE = f"""
WITH ages AS (
    SELECT *, label_ts - asof_time AS age FROM {_leakage_audit("entity_labels", "feature_history")}
    WHERE label_ts IS NOT NULL AND entity_id IS NOT NULL
)
SELECT {utc_date_of("label_ts")} AS label_date, count(age) AS with_features,
       count(*) FILTER (age IS NULL AND latest_time IS NOT NULL) AS too_early,
       count(*) FILTER (latest_time IS NULL) AS unknown_entity,
       {nearest_rank("age", 50)} AS p50_age_ms, {nearest_rank("age", 99)} AS p99_age_ms, max(age) AS max_age_ms
FROM ages GROUP BY 1
"""

UNPUBLISHED_FEATURE_LEAKS = """
WITH pairs AS (
    SELECT *, row_number() OVER (
        PARTITION BY label_no ORDER BY feature_timestamp DESC, total_amount DESC, event_type DESC, emitted_ms) AS place
    FROM (SELECT *, row_number() OVER () AS label_no FROM entity_labels) JOIN feature_updates USING (entity_id)
    WHERE feature_timestamp <= label_ts
)
SELECT entity_id, label_ts, total_amount, feature_timestamp, emitted_ms,
       arg_min(total_amount, place) FILTER (emitted_ms <= label_ts) OVER (PARTITION BY label_no) AS safe_amount
FROM pairs QUALIFY place = 1 AND emitted_ms > label_ts
"""
