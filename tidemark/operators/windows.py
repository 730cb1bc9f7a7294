"""Aggregate events into features over epoch-aligned, half-open tumbling windows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import SECOND_MS, period_start
from tidemark.schemas import ENTITY_KEY_COLUMNS, FEATURE_COLUMNS

WINDOW_MS = 30 * SECOND_MS


def event_aggregates() -> list[Column]:
    """Return the feature aggregates for events: total amount, maximum event type and latest event time."""
    return [
        F.sum("amount").alias("total_amount"),
        F.max("event_type").alias("event_type"),
        F.max("event_ms").alias("feature_timestamp"),
    ]


def counted_event_aggregates() -> list[Column]:
    """Return the event count aggregate followed by :func:`event_aggregates`."""
    return [F.count("*").alias("event_count"), *event_aggregates()]


def feature_aggregates() -> list[Column]:
    """Return the aggregates that merge feature rows, equivalent to aggregating their underlying events."""
    return [
        F.sum("total_amount").alias("total_amount"),
        F.max("event_type").alias("event_type"),
        F.max("feature_timestamp").alias("feature_timestamp"),
    ]


def tumbling_windows(
    events: DataFrame,
    keys: Sequence[str] = ENTITY_KEY_COLUMNS,
    clock: str = "event_ms",
    length_ms: int = WINDOW_MS,
    aggregates: Sequence[Column] | None = None,
) -> DataFrame:
    """Return one row per key and non-empty window, with the keys, ``window_start`` and the aggregates.

    ``clock`` is the timestamp column used to assign events to windows. Events with a null key are dropped, and
    events are not deduplicated.
    """
    if length_ms <= 0:
        raise ValueError("the window length must be positive")
    return (
        events.dropna(subset=list(keys))
        .groupBy(*keys, period_start(clock, length_ms).alias("window_start"))
        .agg(*(aggregates or event_aggregates()))
    )


def windows_by_grain(
    df: DataFrame, clock: str, grains: Mapping[str, int], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate tumbling windows of several lengths in one shuffle. ``grains`` maps a name to a length in ms."""
    windows = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(clock, length_ms).alias("window_start"),
        )
        for grain, length_ms in grains.items()
    ]
    return (
        df.dropna(subset=list(ENTITY_KEY_COLUMNS))
        .select("*", F.inline(F.array(*windows)))
        .groupBy("grain", *ENTITY_KEY_COLUMNS, "window_start")
        .agg(*aggregates)
    )


def merge_windows(parts: DataFrame, counters: Sequence[str] = ()) -> DataFrame:
    """Merge partial aggregates for the same entity and window, summing the ``counters`` columns."""
    totals = [F.sum(name).alias(name) for name in counters]
    return parts.groupBy(*ENTITY_KEY_COLUMNS, "window_start").agg(
        *totals, *feature_aggregates()
    )


def roll_up(history: DataFrame, grains: Mapping[str, int]) -> DataFrame:
    """Roll up stored feature rows into longer windows, dropping duplicates from retried writes."""
    deduplicated = history.select(*FEATURE_COLUMNS).distinct()
    return windows_by_grain(
        deduplicated, "feature_timestamp", grains, feature_aggregates()
    )
