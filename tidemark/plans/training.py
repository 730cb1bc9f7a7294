"""Queries that build training sets and audit them for leakage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import DAY_MS, HOUR_MS, midpoint
from tidemark.jobs import training as jobs
from tidemark.operators import training
from tidemark.operators.windows import WINDOW_MS, tumbling_windows
from tidemark.plans.history import materialize_history
from tidemark.reports import leakage
from tidemark.schemas import FEATURE_COLUMNS
from tidemark.sources.history import History
from tidemark.sources.scratch import materialize, new_scratch_dir
from tidemark.sources.tables import read_table


def asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each label to its entity's features as of label time."""
    return training.build_training_rows(
        _read_labels(spark, data_dir), _read_history(spark, data_dir)
    )


def fresh_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows without features older than a day, to match an online store with a one-day TTL."""
    return training.build_training_rows(
        _read_labels(spark, data_dir), _read_history(spark, data_dir), max_age_ms=DAY_MS
    )


def latest_value_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each label to its entity's latest features regardless of label time, as a baseline that leaks future data."""
    return training.latest_value_join(
        _read_labels(spark, data_dir), _read_history(spark, data_dir)
    )


def closed_window_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each label to the totals of the latest 30-second, hourly and daily windows closed by label time."""
    window_lengths_ms = {"30s": WINDOW_MS, "1h": HOUR_MS, "1d": DAY_MS}
    return training.closed_window_totals(
        _read_labels(spark, data_dir),
        read_table(spark, data_dir, "entity_events"),
        window_lengths_ms,
    )


def trailing_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each label with features aggregated from its entity's raw events over the 7 days ending at label time."""
    labels = _read_labels(spark, data_dir)
    events = read_table(spark, data_dir, "entity_events")
    return jobs.export_trailing_features(
        labels, events, 7 * DAY_MS, new_scratch_dir(spark, "training")
    )


def midpoint_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's first and last feature timestamps and their midpoint."""
    ranges = training.time_ranges(_read_history(spark, data_dir)).drop("feature_rows")
    return ranges.withColumn(
        "midpoint_ms", midpoint(F.col("first_timestamp"), F.col("last_timestamp"))
    )


def midpoint_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a placeholder label for each entity at the midpoint of its history."""
    return training.midpoint_labels(
        training.time_ranges(_read_history(spark, data_dir))
    )


def project_training_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows from the feature updates only, dropping ``write_seq`` and ``emitted_ms``."""
    return training.build_training_rows(
        _read_labels(spark, data_dir), read_table(spark, data_dir, "feature_updates")
    )


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows sorted by label time."""
    return jobs.in_time_order(asof_join(spark, data_dir))


def labeled_training_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a training set for the supplied labels from a date-partitioned history, and read it back."""
    output_dir = new_scratch_dir(spark, "training")
    jobs.export_training_set(
        _read_labels(spark, data_dir), materialize_history(spark, data_dir), output_dir
    )
    return jobs.read_training_set(spark, output_dir)


def midpoint_training_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a training set with one midpoint label per entity from a date-partitioned history, and read it back."""
    return _export_midpoint_training_set(spark, materialize_history(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a midpoint training set from stored events: compute window features, store them, join and export."""
    history_root = new_scratch_dir(spark, "history")
    History(spark, history_root).append(
        tumbling_windows(read_table(spark, data_dir, "entity_events"))
    )
    return _export_midpoint_training_set(spark, history_root)


def sink_training_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the point-in-time training set directly from the source tables, and read it back."""
    output_dir = new_scratch_dir(spark, "training")
    jobs.write_training_set(asof_join(spark, data_dir), output_dir)
    return jobs.read_training_set(spark, output_dir)


def training_rows_time_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training set sorted by time across files, and number the rows in read order."""
    output_dir = new_scratch_dir(spark, "training")
    jobs.write_training_set(asof_join(spark, data_dir), output_dir, time_ordered=True)
    return jobs.read_with_row_numbers(spark, output_dir)


def training_set_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training set, then refresh it with the feature updates and flag the changed rows."""
    output_dir = new_scratch_dir(spark, "training")
    jobs.write_training_set(asof_join(spark, data_dir), output_dir)
    return jobs.refresh_training_set(
        output_dir, read_table(spark, data_dir, "feature_updates")
    )


def leakage_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each supplied label's point-in-time amount with the latest amount, and flag mismatches."""
    return leakage.leakage_audit(
        _read_labels(spark, data_dir), _read_history(spark, data_dir)
    )


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the leakage audit on midpoint labels, which requires only the feature history."""
    return leakage.leakage_audit(
        materialize(midpoint_labels(spark, data_dir), "labels"),
        _read_history(spark, data_dir),
    )


def leak_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag labels whose point-in-time amount does not match the latest amount, with the feature updates included."""
    features = _read_history(spark, data_dir).union(
        read_table(spark, data_dir, "feature_updates").select(*FEATURE_COLUMNS)
    )
    return leakage.leakage_audit(_read_labels(spark, data_dir), features).drop(
        "asof_value", "naive_value"
    )


def leakage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily frequency and magnitude of the leakage that a latest-value join would cause."""
    return leakage.daily_leakage(
        _read_labels(spark, data_dir), _read_history(spark, data_dir)
    )


def label_feature_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature coverage and feature age for each day's labels."""
    return leakage.daily_feature_age(
        _read_labels(spark, data_dir), _read_history(spark, data_dir)
    )


def unpublished_feature_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels whose point-in-time match had not yet been published at label time."""
    return leakage.unpublished_matches(
        _read_labels(spark, data_dir), read_table(spark, data_dir, "feature_updates")
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entity_labels")


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_history")


def _export_midpoint_training_set(spark: SparkSession, history_root: str) -> DataFrame:
    output_dir = new_scratch_dir(spark, "training")
    jobs.export_midpoint_training_set(spark, history_root, output_dir)
    return jobs.read_training_set(spark, output_dir)
