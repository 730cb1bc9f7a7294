"""Point-in-time views of the feature history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import span_ms, utc_date
from tidemark.operators.latest import newest_per_key
from tidemark.operators.ordered import lead_value, with_window_columns
from tidemark.schemas import ENTITY_KEY_COLUMNS, FEATURE_COLUMNS


def features_at(history: DataFrame, as_of_ms: int) -> DataFrame:
    """Return each entity's latest row at or before ``as_of_ms``, with its age at that time."""
    feature_ts = F.col("feature_timestamp")
    return newest_per_key(history.filter(feature_ts <= as_of_ms)).withColumn(
        "age_ms", as_of_ms - feature_ts
    )


def with_next_timestamp(history: DataFrame) -> DataFrame:
    """Add ``next_timestamp``, the entity's next distinct feature timestamp.

    When several rows share a timestamp, at least one gets the value and the others may get null.
    """
    feature_ts = F.col("feature_timestamp")
    df = with_window_columns(
        history,
        ENTITY_KEY_COLUMNS,
        "feature_timestamp",
        {"next_timestamp": lead_value(feature_ts)},
    )
    return df.withColumn(
        "next_timestamp", F.nullif(F.col("next_timestamp"), feature_ts)
    )


def validity_intervals(history: DataFrame) -> DataFrame:
    """Return one SCD Type 2 version per entity and feature timestamp. The latest version has a null ``valid_to``."""
    return (
        with_next_timestamp(history)
        .groupBy(*ENTITY_KEY_COLUMNS, F.col("feature_timestamp").alias("valid_from"))
        .agg(
            F.max("next_timestamp").alias("valid_to"),
            F.max(F.struct("total_amount", "event_type")).alias("values"),
        )
        .select(*ENTITY_KEY_COLUMNS, "valid_from", "valid_to", "values.*")
    )


def daily_snapshots(history: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return each entity's end-of-day features over an inclusive date range, forward-filled from its first row."""
    _, end_ms = span_ms(start_date, end_date)
    as_of_history = history.filter(F.col("feature_timestamp") <= end_ms)
    dated_history = as_of_history.withColumn(
        "changed_on", F.greatest(utc_date("feature_timestamp"), F.lit(start_date))
    )
    # Deduplicate to at most one row per entity and day in the range, regardless of the entity's history size.
    changes = newest_per_key(dated_history, keys=[*ENTITY_KEY_COLUMNS, "changed_on"])
    next_change = F.lead("changed_on").over(
        Window.partitionBy(*ENTITY_KEY_COLUMNS).orderBy("changed_on")
    )
    return (
        changes.withColumn(
            "holds_until", F.coalesce(F.date_sub(next_change, 1), F.lit(end_date))
        )
        .withColumn(
            "day",
            F.explode(
                F.sequence(F.unix_date("changed_on"), F.unix_date("holds_until"))
            ),
        )
        .select(F.date_from_unix_date("day").alias("snapshot_date"), *FEATURE_COLUMNS)
    )


def apply_retention(history: DataFrame, cutoff_ms: int) -> DataFrame:
    """Keep all rows from the cutoff onward, plus each entity's latest earlier row, which as-of lookups still need."""
    is_expired = F.col("feature_timestamp") < cutoff_ms
    return newest_per_key(history.filter(is_expired)).unionByName(
        history.filter(~is_expired)
    )
