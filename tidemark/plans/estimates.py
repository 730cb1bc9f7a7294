"""Queries that return sketch-based estimates or model predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.times import epoch_ms
from tidemark.jobs.scoring import (
    compare_leaky_model,
    score_later_labels,
    score_online_entities,
)
from tidemark.models.corruption import flag_anomalies, fit_baseline
from tidemark.operators.lookups import explode_requested_ids, stored_entity_ids
from tidemark.operators.sketches import (
    estimate_active_entities,
    estimate_frequent_values,
    estimate_percentiles,
)
from tidemark.schemas import ENTITY_KEY_COLUMNS
from tidemark.sources.entity_filter import EntityBloomFilter
from tidemark.sources.scratch import new_scratch_dir
from tidemark.sources.tables import read_table

TRAINING_ENDS_MS = epoch_ms(date(2025, 3, 22))


def approx_active_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active entities, for sizing the online store."""
    return estimate_active_entities(_read_history(spark, data_dir))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the amount feature, as a baseline for detecting corrupted values."""
    return estimate_percentiles(_read_history(spark, data_dir), "total_amount").toDF(
        "pct", "amount"
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which keys account for at least 1% of the topic's messages and would overload a worker or shard."""
    hot_keys = estimate_frequent_values(
        read_table(spark, data_dir, "event_messages"), "msg_key", min_share=0.01
    )
    return hot_keys.withColumnRenamed("estimate", "estimated_messages")


def approx_known_entity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each requested ID against a Bloom filter of the online store to identify lookups that can be skipped."""
    bloom_filter = EntityBloomFilter(spark, new_scratch_dir(spark, "filter"))
    bloom_filter.build(stored_entity_ids(read_table(spark, data_dir, "online_hashes")))
    single_request_ids = read_table(spark, data_dir, "single_requests").select(
        *ENTITY_KEY_COLUMNS
    )
    return bloom_filter.test(
        single_request_ids.union(
            explode_requested_ids(read_table(spark, data_dir, "batch_requests")).select(
                *ENTITY_KEY_COLUMNS
            )
        )
    )


def label_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score labels from 22 March 2025 onward with a classifier trained on earlier labels."""
    model_path = new_scratch_dir(spark, "model")
    return score_later_labels(
        _read_labels(spark, data_dir),
        _read_history(spark, data_dir),
        TRAINING_ENDS_MS,
        model_path,
    )


def leakage_model_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the offline and production performance of a model trained on latest values with a leakage-free model."""
    return compare_leaky_model(
        _read_labels(spark, data_dir), _read_history(spark, data_dir), TRAINING_ENDS_MS
    )


def online_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every entity in the online store with a classifier trained offline."""
    online_hashes = read_table(spark, data_dir, "online_hashes")
    model_path = new_scratch_dir(spark, "model")
    return score_online_entities(
        _read_labels(spark, data_dir),
        _read_history(spark, data_dir),
        online_hashes,
        model_path,
    )


def feature_corruption_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each new feature row against its entity's history, reporting suspected corruption in ``finding``."""
    return flag_anomalies(
        read_table(spark, data_dir, "feature_updates"),
        fit_baseline(_read_history(spark, data_dir)),
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entity_labels")


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_history")
