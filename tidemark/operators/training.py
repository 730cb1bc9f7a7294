"""Build training sets by joining labels to their entities' features."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import midpoint
from tidemark.operators.asof import KNOWN_FROM, asof_join, join_asof
from tidemark.operators.latest import newest_per_key
from tidemark.operators.skew import salted_lookup_join
from tidemark.operators.windows import windows_by_grain
from tidemark.schemas import (
    ENTITY_KEY_COLUMNS,
    FEATURE_COLUMNS,
    FEATURE_VALUE_COLUMNS,
    LABEL_COLUMNS,
    RECENCY_ORDER_COLUMNS,
)


def build_training_rows(
    labels: DataFrame,
    history: DataFrame,
    max_age_ms: int | None = None,
    total: int | None = None,
) -> DataFrame:
    """Build a point-in-time training set by joining each label to its entity's features as of label time."""
    features = history.select(*FEATURE_COLUMNS)
    return asof_join(
        labels.select(*LABEL_COLUMNS), features, max_age_ms=max_age_ms, total=total
    )


def time_ranges(history: DataFrame) -> DataFrame:
    """Return each entity's row count and its first and last feature timestamps."""
    return history.groupBy(*ENTITY_KEY_COLUMNS).agg(
        F.count("*").alias("feature_rows"),
        F.min("feature_timestamp").alias("first_timestamp"),
        F.max("feature_timestamp").alias("last_timestamp"),
    )


def midpoint_labels(ranges: DataFrame) -> DataFrame:
    """Create placeholder labels at the midpoints of :func:`time_ranges`, for use before real outcomes exist."""
    label_ts = midpoint(F.col("first_timestamp"), F.col("last_timestamp"))
    return ranges.select(
        *ENTITY_KEY_COLUMNS,
        label_ts.alias("label_ts"),
        F.lit(1).cast("bigint").alias("label"),
    )


def latest_value_join(labels: DataFrame, history: DataFrame) -> DataFrame:
    """Join each label to its entity's latest features as a leaky baseline, flagging leakage in ``from_future``."""
    joined = salted_lookup_join(
        labels, newest_per_key(history.select(*FEATURE_COLUMNS)), ENTITY_KEY_COLUMNS
    )
    return joined.withColumn(
        "from_future", F.col("feature_timestamp") > F.col("label_ts")
    )


def with_asof_and_latest(labels: DataFrame, history: DataFrame) -> DataFrame:
    """Add two structs to each label: its entity's features ``as_of`` label time, and the ``latest`` ones."""
    return join_asof(
        labels,
        "label_ts",
        _asof_candidates(history, "as_of"),
        hindsight={"latest": "as_of"},
    )


def refresh_training_rows(training_df: DataFrame, new_features: DataFrame) -> DataFrame:
    """Incrementally update a training set with new feature rows, flagging the rows that ``changed``.

    The existing history is not needed: a label keeps its match unless a new as-of match ranks higher by recency.
    """
    current_match = F.when(
        F.col("feature_timestamp").isNotNull(), F.struct(*RECENCY_ORDER_COLUMNS)
    )
    best_match = F.greatest(current_match, F.col("_new"))
    feature_values = {name: best_match[name] for name in FEATURE_VALUE_COLUMNS}
    matched = join_asof(training_df, "label_ts", _asof_candidates(new_features, "_new"))
    return matched.withColumns(
        {**feature_values, "changed": ~best_match.eqNullSafe(current_match)}
    ).drop("_new")


def closed_window_totals(
    labels: DataFrame, events: DataFrame, grains: Mapping[str, int]
) -> DataFrame:
    """Add the total and end time of the entity's last closed window to each label, for every grain.

    ``grains`` maps a column suffix to a window length in milliseconds. A window becomes available only when it ends,
    so events at or after the label timestamp cannot leak into the totals.
    """
    windows = windows_by_grain(
        events, "event_ms", grains, [F.sum("amount").alias("amount")]
    )
    window_length = F.coalesce(
        *[
            F.when(F.col("grain") == grain, length_ms)
            for grain, length_ms in grains.items()
        ]
    )
    window_end = F.col("window_start") + window_length
    candidates = windows.select(
        *ENTITY_KEY_COLUMNS,
        window_end.alias(KNOWN_FROM),
        *[
            F.when(
                F.col("grain") == grain, F.struct(window_end.alias("end"), "amount")
            ).alias(f"_{grain}")
            for grain in grains
        ],
    )
    matched = join_asof(
        labels,
        "label_ts",
        candidates,
        like=events.withColumnRenamed("event_ms", KNOWN_FROM),
    )
    totals = [
        F.col(f"_{grain}")[name].alias(f"{name}_{grain}")
        for grain in grains
        for name in ("amount", "end")
    ]
    return matched.select(*labels.columns, *totals)


def _asof_candidates(features: DataFrame, output_col: str) -> DataFrame:
    return features.select(
        *ENTITY_KEY_COLUMNS,
        F.col("feature_timestamp").alias(KNOWN_FROM),
        F.struct(*RECENCY_ORDER_COLUMNS).alias(output_col),
    )
