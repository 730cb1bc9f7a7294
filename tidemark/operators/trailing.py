"""Compute features from raw events over a trailing window that ends exactly at each label's timestamp.

Time is divided into blocks of the window length, so each window spans a suffix of one block and a prefix of the next
(van Herk, 1992). Backward and forward running aggregates within each block produce the two partial aggregates. This
avoids a range join and subtracting cumulative sums, so events outside a window cannot affect even its rounding.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import period_start
from tidemark.operators.ordered import running_max, running_sum, with_window_columns
from tidemark.schemas import ENTITY_KEY_COLUMNS, EVENT_COLUMNS, LABEL_COLUMNS
from tidemark.sources.scratch import materialize


def trailing_features(
    labels: DataFrame, events: DataFrame, lookback_ms: int
) -> DataFrame:
    """Return each label with its entity's ``event_count`` and features over the trailing ``lookback_ms``.

    The window includes its end but not its start. If no events match, including when the entity or timestamp is
    null, the count is 0 and the features are null.
    """
    if lookback_ms <= 0:
        raise ValueError("the look-back must be positive")
    events = events.select(*EVENT_COLUMNS).dropna(
        subset=[*ENTITY_KEY_COLUMNS, "event_ms"]
    )
    events = events.withColumn("block", period_start("event_ms", lookback_ms))
    label_ts = F.col("label_ts")
    block_start = period_start("label_ts", lookback_ms)

    current_block = labels.select(
        *LABEL_COLUMNS, block_start.alias("block"), label_ts.alias("position")
    )
    current_block = materialize(
        _with_partial_aggregate(
            current_block, events.withColumn("position", F.col("event_ms")), "late"
        ),
        "labels",
    )
    previous_block = current_block.withColumns(
        {"block": block_start - lookback_ms, "position": lookback_ms - 1 - label_ts}
    )
    partials = _with_partial_aggregate(
        previous_block, events.withColumn("position", -F.col("event_ms")), "early"
    )
    return partials.select(
        *LABEL_COLUMNS,
        F.coalesce(_sum_partials("events"), F.lit(0)).alias("event_count"),
        _sum_partials("total").alias("total_amount"),
        F.greatest("early.kind", "late.kind").alias("event_type"),
        F.greatest("early.newest", "late.newest").alias("feature_timestamp"),
    )


def _with_partial_aggregate(
    labels: DataFrame, events: DataFrame, output_col: str
) -> DataFrame:
    """Add a struct that aggregates the events for each label's entity and ``block`` up to its ``position``."""
    aggregates = {
        "events": running_sum(F.when(F.col("event_ms").isNotNull(), 1)),
        "total": running_sum(F.col("amount")),
        "kind": running_max(F.col("event_type")),
        "newest": running_max(F.col("event_ms")),
    }
    timeline = labels.unionByName(events, allowMissingColumns=True)
    aggregated = with_window_columns(
        timeline,
        [*ENTITY_KEY_COLUMNS, "block"],
        "position",
        aggregates,
        keep=F.col("event_ms").isNull(),
    )
    return aggregated.select(*labels.columns, F.struct(*aggregates).alias(output_col))


def _sum_partials(field_name: str) -> Column:
    previous = F.col("early")[field_name]
    current = F.col("late")[field_name]
    return F.coalesce(previous + current, previous, current)
