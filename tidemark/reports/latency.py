"""Lookup latency statistics from load tests, for serial and batched access to the online store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import NS_PER_MS
from tidemark.operators.percentiles import exact_percentiles
from tidemark.operators.trimming import trim_outliers
from tidemark.sources.scratch import materialize

_PERCENTILES = {"p50_ms": 50, "p99_ms": 99, "max_ms": 100}


def filter_measured_calls(timings: DataFrame) -> DataFrame:
    """Filter out warm-up calls and failed calls."""
    return timings.filter(~F.col("warm_up") & F.col("latency_ns").isNotNull())


def compute_latency_percentiles(timings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the measured call count and the p50, p99 and max latency in milliseconds per group."""
    percentiles = exact_percentiles(
        filter_measured_calls(timings),
        keys,
        "latency_ns",
        _PERCENTILES,
        calls=F.lit(True),
    )
    return percentiles.withColumns(
        {name: F.col(name) / NS_PER_MS for name in _PERCENTILES}
    )


def compare_access_modes(timings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare serial and batched latency percentiles per group and compute the speedup from batching."""
    pivot_columns = [
        F.max(F.when(F.col("pipelined") == pipelined, F.col(percentile))).alias(
            f"{mode}_{percentile}"
        )
        for mode, pipelined in (("serial", False), ("batched", True))
        for percentile in _PERCENTILES
    ]
    speedups = {
        f"{p}_speedup": F.try_divide(f"serial_{p}_ms", f"batched_{p}_ms")
        for p in ("p50", "p99")
    }
    return (
        compute_latency_percentiles(timings, [*keys, "pipelined"])
        .groupBy(*keys)
        .agg(*pivot_columns)
        .withColumns(speedups)
    )


def speedup_stability(timings: DataFrame) -> DataFrame:
    """Compute the min, median and max speedup per batch size, across trials that measured both modes."""
    speedup_columns = ["p50_speedup", "p99_speedup"]
    trials = compare_access_modes(timings, ["trial_id", "batch_size"]).dropna(
        subset=speedup_columns
    )
    speedup_stats = exact_percentiles(
        materialize(
            trials.unpivot("batch_size", speedup_columns, "level", "speedup"),
            "speedups",
        ),
        ["batch_size", "level"],
        "speedup",
        {"min": 0, "median": 50, "max": 100},
        trials=F.lit(True),
    )
    pivot_columns = [
        F.max(F.when(F.col("level") == metric, F.col(stat))).alias(f"{stat}_{metric}")
        for metric in speedup_columns
        for stat in ("min", "median", "max")
    ]
    return speedup_stats.groupBy("batch_size").agg(
        F.max("trials").alias("trials"), *pivot_columns
    )


def steady_state_latency(timings: DataFrame) -> DataFrame:
    """Compute latency statistics per trial and access mode after trimming outliers such as pauses and spikes."""
    return trim_outliers(
        filter_measured_calls(timings), ["trial_id", "pipelined"], "latency_ns"
    ).select(
        "trial_id",
        "pipelined",
        F.col("values").alias("calls"),
        "rounds",
        F.col("kept").alias("steady_calls"),
        (F.col("kept_mean") / NS_PER_MS).alias("steady_mean_ms"),
        (F.col("kept_max") / NS_PER_MS).alias("steady_max_ms"),
    )


def fit_cost_model(timings: DataFrame) -> DataFrame:
    """Fit a linear regression of latency on batch size per access mode, giving a fixed cost and a cost per id."""
    latency_ms = F.col("latency_ns") / NS_PER_MS
    batch_size = F.col("batch_size")
    sizes_vary = F.min(batch_size) < F.max(batch_size)
    latencies_vary = F.min("latency_ns") < F.max("latency_ns")
    return (
        filter_measured_calls(timings)
        .groupBy("pipelined")
        .agg(
            F.count("*").alias("calls"),
            F.when(sizes_vary, F.regr_intercept(latency_ms, batch_size)).alias(
                "fixed_ms"
            ),
            F.when(sizes_vary, F.regr_slope(latency_ms, batch_size)).alias("per_id_ms"),
            F.when(
                sizes_vary & latencies_vary, F.regr_r2(latency_ms, batch_size)
            ).alias("r_squared"),
        )
    )
