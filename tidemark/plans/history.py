"""Queries that read, maintain and audit the offline feature history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import feature_log_line
from tidemark.functions.times import DAY_MS, HOUR_MS, epoch_ms, utc_date
from tidemark.jobs.history import (
    append_features,
    backfill,
    compact,
    expire,
    export_snapshots,
)
from tidemark.operators.latest import newest_per_key
from tidemark.operators.versions import features_at, validity_intervals
from tidemark.operators.windows import roll_up
from tidemark.reports import history as reports
from tidemark.sources.history import History
from tidemark.sources.scratch import new_scratch_dir
from tidemark.sources.tables import read_table

MID_MARCH_MS = epoch_ms(date(2025, 3, 15))
_SMALL_FILES = 128
_LARGEST_SMALL_FILE_ROWS = 1_000_000


def materialize_history(
    spark: SparkSession, data_dir: str, max_rows_per_file: int | None = None
) -> str:
    """Write the history table in the date-partitioned layout the jobs expect and return its root path."""
    root = new_scratch_dir(spark, "history")
    History(spark, root, max_rows_per_file).append(_rows(spark, data_dir))
    return root


def scan_history_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all history rows, including their partition date."""
    return _create_history(spark, data_dir).read_dated()


def history_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read rows from 2025-03-10 06:00 to 2025-03-17 18:00 using partition pruning."""
    return _create_history(spark, data_dir).read_dated(
        epoch_ms(datetime(2025, 3, 10, 6)), epoch_ms(datetime(2025, 3, 17, 18))
    )


def sink_history_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write feature updates to a new date-partitioned history and read it back."""
    history = History(spark, new_scratch_dir(spark, "history"))
    history.append(read_table(spark, data_dir, "feature_updates"))
    return history.read_dated()


def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append feature updates to the history and report rows added and stored totals per date."""
    return append_features(
        _create_history(spark, data_dir), read_table(spark, data_dir, "feature_updates")
    )


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 2025-03-22 through 2025-03-28 from stored events and return the history."""
    history = _create_history(spark, data_dir)
    backfill(
        history,
        read_table(spark, data_dir, "entity_events"),
        date(2025, 3, 22),
        date(2025, 3, 28),
    )
    return history.read_dated()


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as many small files, compact them and return the result."""
    rows_per_file = min(
        _rows(spark, data_dir).count() // _SMALL_FILES + 1, _LARGEST_SMALL_FILE_ROWS
    )
    history = History(spark, materialize_history(spark, data_dir, rows_per_file))
    compact(history)
    return history.read_dated()


def history_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a 2025-03-15 retention cutoff and return the history, flagging retained older rows as ``carried``."""
    history = _create_history(spark, data_dir)
    expire(history, MID_MARCH_MS)
    return history.read().withColumn(
        "carried", F.col("feature_timestamp") < MID_MARCH_MS
    )


def daily_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each entity's end-of-day features for 2025-03-01 through 2025-03-28, partitioned by date."""
    output_dir = new_scratch_dir(spark, "snapshots")
    return export_snapshots(
        _rows(spark, data_dir), date(2025, 3, 1), date(2025, 3, 28), output_dir
    )


def history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored 30-second windows into hourly and daily features."""
    return roll_up(_rows(spark, data_dir), {"hour": HOUR_MS, "day": DAY_MS})


def latest_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feature row for each entity."""
    return newest_per_key(_rows(spark, data_dir))


def features_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's features as of 2025-03-15 00:00."""
    return features_at(_rows(spark, data_dir), MID_MARCH_MS)


def feature_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history as SCD Type 2 validity intervals, for tools without a point-in-time join."""
    return validity_intervals(_rows(spark, data_dir))


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offline store's row, entity and date counts and its time range."""
    return reports.summary(_rows(spark, data_dir))


def history_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per date partition."""
    return (
        utc_partition_date(spark, data_dir)
        .groupBy("feature_date")
        .agg(F.count("*").alias("feature_rows"))
    )


def entity_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each entity's time coverage, which determines the label timestamps the history can serve."""
    return reports.entity_coverage(_rows(spark, data_dir))


def history_tie_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with the same entity and timestamp, distinguishing exact duplicates from conflicts."""
    return reports.find_timestamp_ties(_rows(spark, data_dir))


def daily_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile features by date to expose spurious zeros, amount drift and clock errors."""
    return reports.daily_profile(_rows(spark, data_dir))


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of new amounts from the history used for model training."""
    return reports.amount_drift(
        _rows(spark, data_dir), read_table(spark, data_dir, "feature_updates")
    )


def utc_partition_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the UTC partition date to each history row."""
    return _rows(spark, data_dir).withColumn(
        "feature_date", utc_date("feature_timestamp")
    )


def format_feature_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each history row as a human-readable log line."""
    return _rows(spark, data_dir).select(feature_log_line().alias("log_line"))


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_history")


def _create_history(spark: SparkSession, data_dir: str) -> History:
    return History(spark, materialize_history(spark, data_dir))
