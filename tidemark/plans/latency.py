"""Latency queries over timings from lookup load tests."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.reports import latency as reports
from tidemark.sources.tables import read_table


def latency_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report p50, p99 and max latency per trial for serial and batched access, along with the speedup."""
    return reports.compare_access_modes(_read_timings(spark, data_dir), ["trial_id"])


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per access mode and batch size across all trials."""
    return reports.compute_latency_percentiles(
        _read_timings(spark, data_dir), ["pipelined", "batch_size"]
    )


def percentile_nearest_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact (nearest-rank) latency percentiles per access mode across all calls."""
    return reports.compute_latency_percentiles(
        _read_timings(spark, data_dir), ["pipelined"]
    )


def percentile_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speedup from batching for each batch size across all trials."""
    return reports.compare_access_modes(_read_timings(spark, data_dir), ["batch_size"])


def latency_speedup_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the variation in p50 and p99 speedup across repeated trials."""
    return reports.speedup_stability(_read_timings(spark, data_dir))


def latency_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute steady-state latency per trial, excluding pauses and spikes."""
    return reports.steady_state_latency(_read_timings(spark, data_dir))


def latency_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fixed cost per call and the marginal cost per requested ID for each access mode."""
    return reports.fit_cost_model(_read_timings(spark, data_dir))


def _read_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_timings")
