"""Queries that compute window features from stored events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import DAY_MS
from tidemark.operators.windows import WINDOW_MS, tumbling_windows
from tidemark.schemas import ENTITY_KEY_COLUMNS, FEATURE_COLUMNS, FEATURE_VALUE_COLUMNS
from tidemark.sources.tables import read_table


def tumbling_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three features per entity and 30-second window, using event time so that replays are deterministic."""
    window_end = (F.col("window_start") + WINDOW_MS).alias("window_end")
    return _event_windows(spark, data_dir).select(
        *ENTITY_KEY_COLUMNS, "window_start", window_end, *FEATURE_VALUE_COLUMNS
    )


def custom_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics per entity and event type, using custom keys, window length and aggregates."""
    return tumbling_windows(
        read_table(spark, data_dir, "entity_events"),
        keys=[*ENTITY_KEY_COLUMNS, "event_type"],
        length_ms=DAY_MS,
        aggregates=[
            F.count("*").alias("event_count"),
            F.sum("amount").alias("total_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.max("event_ms").alias("feature_timestamp"),
        ],
    )


def agg_total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount per entity and window (not a running total)."""
    return _event_windows(spark, data_dir).select(
        *ENTITY_KEY_COLUMNS, "window_start", "total_amount"
    )


def agg_max_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum event type per entity and window (not the most recent one)."""
    return _event_windows(spark, data_dir).select(
        *ENTITY_KEY_COLUMNS, "window_start", "event_type"
    )


def agg_feature_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature timestamp per entity and window (the latest event time, not the window end)."""
    return _event_windows(spark, data_dir).select(
        *ENTITY_KEY_COLUMNS, "window_start", "feature_timestamp"
    )


def project_history_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the window features to the history schema, dropping the window bounds."""
    return _event_windows(spark, data_dir).select(*FEATURE_COLUMNS)


def _event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tumbling_windows(read_table(spark, data_dir, "entity_events"))
