"""DuckDB SQL equivalents of the queries in :mod:`tidemark.plans.history`."""

from tidemark.plans.shared_sql import (
    FEATURE_ROW,
    LOG_LINE,
    select_with_feature_date,
    utc_date_of,
    nearest_rank,
    newest,
    period_start,
    windowed_features,
)

_DAY = utc_date_of("feature_timestamp")
_MID_MARCH = "epoch_ms(TIMESTAMP '2025-03-15')"
_IN_BACKFILL_RANGE = f"{_DAY} BETWEEN DATE '2025-03-22' AND DATE '2025-03-28'"

SCAN_HISTORY_PARQUET = select_with_feature_date("feature_history")

UTC_PARTITION_DATE = SCAN_HISTORY_PARQUET

SINK_HISTORY_PARQUET = select_with_feature_date("feature_updates")

HISTORY_RANGE_SCAN = f"""
{SCAN_HISTORY_PARQUET}
WHERE feature_timestamp >= epoch_ms(TIMESTAMP '2025-03-10 06:00:00')
  AND feature_timestamp < epoch_ms(TIMESTAMP '2025-03-17 18:00:00')
"""

HISTORY_APPEND = f"""
SELECT {_DAY} AS feature_date, count(write_seq) AS rows_added, count(*) AS rows_stored,
       sum(total_amount) AS amount_stored
FROM (SELECT * FROM feature_history UNION ALL BY NAME SELECT * FROM feature_updates) GROUP BY 1
"""

HISTORY_BACKFILL = f"""
{SCAN_HISTORY_PARQUET} WHERE NOT ({_IN_BACKFILL_RANGE})
UNION ALL {select_with_feature_date(windowed_features("entity_events", "event_ms"))} WHERE {_IN_BACKFILL_RANGE}
"""

HISTORY_COMPACTION = select_with_feature_date(
    "(SELECT DISTINCT * FROM feature_history)"
)

HISTORY_RETENTION = f"""
WITH earlier AS (SELECT * FROM feature_history WHERE feature_timestamp < {_MID_MARCH})
SELECT {FEATURE_ROW}, false AS carried FROM feature_history WHERE feature_timestamp >= {_MID_MARCH}
UNION ALL SELECT *, true FROM {newest("earlier")}
"""

DAILY_FEATURE_SNAPSHOTS = f"""
SELECT snapshot_date, {FEATURE_ROW}
FROM (SELECT DATE '2025-03-01' + n::INT AS snapshot_date FROM range(28) days(n))
JOIN feature_history ON {_DAY} <= snapshot_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY snapshot_date, entity_id ORDER BY feature_timestamp DESC, total_amount DESC, event_type DESC)
"""

HISTORY_ROLLUP = f"""
WITH distinct_rows AS (SELECT DISTINCT * FROM feature_history),
placed AS (
    SELECT 'hour' AS grain, {period_start("feature_timestamp", 3_600_000)} AS window_start, * FROM distinct_rows
    UNION ALL SELECT 'day', {period_start("feature_timestamp", 86_400_000)}, * FROM distinct_rows
)
SELECT grain, entity_id, window_start, sum(total_amount) AS total_amount, max(event_type) AS event_type,
       max(feature_timestamp) AS feature_timestamp
FROM placed GROUP BY 1, 2, 3
"""

LATEST_PER_ENTITY = f"SELECT * FROM {newest('feature_history')}"

FEATURES_AT_TIME = f"""
WITH known AS (SELECT * FROM feature_history WHERE feature_timestamp <= {_MID_MARCH})
SELECT *, {_MID_MARCH} - feature_timestamp AS age_ms FROM {newest("known")}
"""

FEATURE_VALIDITY_INTERVALS = """
WITH versions AS (
    SELECT * FROM feature_history
    QUALIFY 1 = row_number() OVER (
        PARTITION BY entity_id, feature_timestamp ORDER BY total_amount DESC, event_type DESC)
)
SELECT entity_id, feature_timestamp AS valid_from,
       lead(feature_timestamp) OVER (PARTITION BY entity_id ORDER BY feature_timestamp) AS valid_to,
       total_amount, event_type
FROM versions
"""

HISTORY_SUMMARY = f"""
SELECT count(*) AS feature_rows, count(DISTINCT ({FEATURE_ROW})) AS distinct_rows,
       count(DISTINCT entity_id) AS entities, count(DISTINCT {_DAY}) AS dates,
       min(feature_timestamp) AS first_timestamp, max(feature_timestamp) AS last_timestamp
FROM feature_history
"""

HISTORY_PARTITION_COUNTS = f"SELECT {_DAY} AS feature_date, count(*) AS feature_rows FROM feature_history GROUP BY 1"

ENTITY_TIME_RANGE = """
WITH gaps AS (
    SELECT *, feature_timestamp - lag(feature_timestamp) OVER (PARTITION BY entity_id ORDER BY feature_timestamp) AS gap
    FROM feature_history
)
SELECT entity_id, count(*) AS feature_rows, min(feature_timestamp) AS first_timestamp,
       max(feature_timestamp) AS last_timestamp, nullif(max(gap), 0) AS longest_gap_ms
FROM gaps GROUP BY entity_id
"""

HISTORY_TIE_AUDIT = """
SELECT entity_id, feature_timestamp, count(*) AS feature_rows, count(DISTINCT (total_amount, event_type)) AS versions,
       versions > 1 AS conflicting, min(total_amount) AS min_amount, max(total_amount) AS max_amount
FROM feature_history GROUP BY 1, 2 HAVING count(*) > 1
"""

DAILY_FEATURE_PROFILE = f"""
SELECT {_DAY} AS feature_date, count(*) AS feature_rows, count(DISTINCT entity_id) AS entities,
       count(*) FILTER (total_amount = 0) AS zero_rows, count(*) FILTER (total_amount < 0) AS negative_rows,
       avg(total_amount) AS mean_amount, {nearest_rank("total_amount", 50)} AS p50_amount,
       {nearest_rank("total_amount", 99)} AS p99_amount, max(total_amount) AS max_amount
FROM feature_history GROUP BY 1
"""

AMOUNT_DRIFT = f"""
WITH edges AS (
    SELECT [{", ".join(nearest_rank("total_amount", percent) for percent in range(10, 100, 10))}] AS edges
    FROM feature_history
),
both_tables AS (
    SELECT NULL::DATE AS emitted_date, total_amount FROM feature_history
    UNION ALL SELECT {utc_date_of("emitted_ms")}, total_amount FROM feature_updates
),
placed AS (SELECT *, len([edge FOR edge IN edges IF edge < total_amount]) AS place FROM both_tables, edges),
shares AS (
    SELECT emitted_date, decile, count(*) AS n, (count(*) FILTER (place = decile) + 0.5::DOUBLE) / (n + 5) AS share
    FROM placed, range(10) deciles(decile) GROUP BY 1, 2
)
SELECT s.emitted_date, max(s.n) AS feature_rows, sum((s.share - h.share) * ln(s.share / h.share)) AS stability_index
FROM shares s LEFT JOIN shares h ON h.decile = s.decile AND h.emitted_date IS NULL
WHERE s.emitted_date IS NOT NULL GROUP BY 1
"""

FORMAT_FEATURE_ROW = f"SELECT {LOG_LINE} FROM feature_history"
