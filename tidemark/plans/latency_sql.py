"""DuckDB SQL equivalents of the queries in :mod:`tidemark.plans.latency`."""

from tidemark.plans.shared_sql import nearest_rank

_MEASURED_CALLS = "(SELECT *, latency_ns / 1e6 AS ms FROM lookup_timings WHERE NOT warm_up AND latency_ns IS NOT NULL)"


def _latency_percentiles(keys: str) -> str:
    return f"""
    SELECT {keys}, count(*) AS calls, {nearest_rank("ms", 50)} AS p50_ms, {nearest_rank("ms", 99)} AS p99_ms,
           max(ms) AS max_ms
    FROM {_MEASURED_CALLS} GROUP BY {keys}
    """


def _mode_comparison(keys: str) -> str:
    return f"""
    WITH levels AS ({_latency_percentiles(f"{keys}, pipelined")})
    SELECT {keys}, s.p50_ms AS serial_p50_ms, s.p99_ms AS serial_p99_ms, s.max_ms AS serial_max_ms,
           b.p50_ms AS batched_p50_ms, b.p99_ms AS batched_p99_ms, b.max_ms AS batched_max_ms,
           s.p50_ms / nullif(b.p50_ms, 0) AS p50_speedup, s.p99_ms / nullif(b.p99_ms, 0) AS p99_speedup
    FROM (SELECT * FROM levels WHERE NOT pipelined) s FULL JOIN (SELECT * FROM levels WHERE pipelined) b USING ({keys})
    """


LATENCY_REPORT_JOB = _mode_comparison("trial_id")

LATENCY_PERCENTILES = _latency_percentiles("pipelined, batch_size")

PERCENTILE_NEAREST_RANK = _latency_percentiles("pipelined")

PERCENTILE_RATIO = _mode_comparison("batch_size")

LATENCY_SPEEDUP_STABILITY = f"""
SELECT batch_size, count(*) AS trials,
       min(p50_speedup) AS min_p50_speedup, {nearest_rank("p50_speedup", 50)} AS median_p50_speedup,
       max(p50_speedup) AS max_p50_speedup,
       min(p99_speedup) AS min_p99_speedup, {nearest_rank("p99_speedup", 50)} AS median_p99_speedup,
       max(p99_speedup) AS max_p99_speedup
FROM ({_mode_comparison("trial_id, batch_size")}) WHERE p50_speedup + p99_speedup IS NOT NULL GROUP BY batch_size
"""

LATENCY_COST_MODEL = f"""
SELECT pipelined, count(*) AS calls,
       CASE WHEN count(DISTINCT batch_size) > 1 THEN regr_intercept(ms, batch_size) END AS fixed_ms,
       CASE WHEN count(DISTINCT batch_size) > 1 THEN regr_slope(ms, batch_size) END AS per_id_ms,
       CASE WHEN count(DISTINCT batch_size) > 1 AND count(DISTINCT ms) > 1 THEN regr_r2(ms, batch_size) END AS r_squared
FROM {_MEASURED_CALLS} GROUP BY pipelined
"""
