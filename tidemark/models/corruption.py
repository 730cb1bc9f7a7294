"""Flag feature rows that are well-formed but implausible, such as amounts in cents or timestamps in seconds.

Each entity's amounts are assumed to be log-normal. For an entity with few rows, the mean and variance are shrunk
towards the population estimates. An entity with no history is scored against the population alone.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import DAY_MS, HOUR_MS, SECOND_MS
from tidemark.operators.sketches import MAX_SKETCHES
from tidemark.operators.skew import salted_lookup_join
from tidemark.schemas import ENTITY_KEY_COLUMNS
from tidemark.sources.scratch import materialize

# Fraction trimmed from each tail of the history, since historical rows can also be corrupted.
_TAIL_FRACTION = 0.002
# Pseudo-count: the population variance is weighted like this many of an entity's own rows.
_PRIOR_WEIGHT = 10
_MIN_VARIANCE = 0.01


@dataclass(frozen=True)
class AnomalyThresholds:
    """Limits on the amount z-score and the timestamp offset, beyond which a row is flagged."""

    deviations: float = 4.0
    ahead_ms: int = HOUR_MS
    behind_ms: int = 30 * DAY_MS


@dataclass(frozen=True)
class Baseline:
    """Baseline statistics: a table with one row per entity, plus the population-level equivalents."""

    entities: DataFrame
    level: float | None
    variance_within: float
    variance_between: float
    lowest_type: int | None
    highest_type: int | None


def fit_baseline(history: DataFrame) -> Baseline:
    """Estimate each entity's amount distribution and event type range in two passes over the history."""
    df = history.withColumn("size", _log_magnitude())
    percentile_exprs = [
        F.percentile_approx(name, [_TAIL_FRACTION, 1 - _TAIL_FRACTION], 2000)
        for name in ("size", "event_type")
    ]
    percentiles = df.coalesce(MAX_SKETCHES).agg(*percentile_exprs).first()
    (lower_bound, upper_bound), (lowest_type, highest_type) = (
        bounds or (None, None) for bounds in percentiles
    )
    trimmed_log_amount = F.when(
        F.col("size").between(F.lit(lower_bound), F.lit(upper_bound)), F.col("size")
    )
    entity_stats = materialize(
        df.groupBy(*ENTITY_KEY_COLUMNS).agg(
            F.count(trimmed_log_amount).alias("n"),
            F.avg(trimmed_log_amount).alias("level"),
            (F.var_pop(trimmed_log_amount) * F.count(trimmed_log_amount)).alias(
                "squares"
            ),
            F.min("event_type").alias("lowest_type"),
            F.max("event_type").alias("highest_type"),
        ),
        "baseline",
    )
    population_mean, var_within, var_between = (
        entity_stats.filter(F.col("n") > 0)
        .agg(
            F.avg("level"),
            F.try_divide(F.sum("squares"), F.sum(F.col("n") - 1)),
            F.var_pop("level"),
        )
        .first()
    )
    var_within, var_between = (
        max(variance or 0.0, _MIN_VARIANCE) for variance in (var_within, var_between)
    )
    return Baseline(
        entity_stats,
        population_mean,
        var_within,
        var_between,
        lowest_type,
        highest_type,
    )


def flag_anomalies(
    updates: DataFrame,
    baseline: Baseline,
    thresholds: AnomalyThresholds = AnomalyThresholds(),
) -> DataFrame:
    """Add the entity's ``usual_amount``, the z-score as ``deviations``, and a ``finding`` (null for normal rows)."""
    n = F.coalesce("n", F.lit(0))
    precision = n / baseline.variance_within + 1 / baseline.variance_between
    entity_weight = n / baseline.variance_within / precision
    mean = entity_weight * F.coalesce("level", F.lit(0.0)) + (
        1 - entity_weight
    ) * F.lit(baseline.level).cast("double")
    sum_squares = (
        F.coalesce("squares", F.lit(0.0)) + _PRIOR_WEIGHT * baseline.variance_within
    )
    variance = (
        sum_squares / (F.greatest(n - 1, F.lit(0)) + _PRIOR_WEIGHT) + 1 / precision
    )
    z_score = (_log_magnitude() - mean) / F.sqrt(variance)

    feature_ts = F.col("feature_timestamp")
    emitted_ms = F.col("emitted_ms")
    earliest = emitted_ms - thresholds.behind_ms
    latest = emitted_ms + thresholds.ahead_ms
    is_expected_type = F.col("event_type").between(
        F.least("lowest_type", F.lit(baseline.lowest_type)),
        F.greatest("highest_type", F.lit(baseline.highest_type)),
    )
    finding = (
        F.when(
            (feature_ts < earliest)
            & (feature_ts * SECOND_MS).between(earliest, latest),
            "time_in_seconds",
        )
        .when(feature_ts < earliest, "clock_behind")
        .when(feature_ts > latest, "clock_ahead")
        .when(z_score > thresholds.deviations, "amount_too_large")
        .when(z_score < -thresholds.deviations, "amount_too_small")
        .when(~is_expected_type, "unusual_event_type")
    )
    return salted_lookup_join(updates, baseline.entities, ENTITY_KEY_COLUMNS).select(
        *updates.columns,
        F.exp(mean).alias("usual_amount"),
        z_score.alias("deviations"),
        finding.alias("finding")
    )


def _log_magnitude() -> Column:
    """Return the natural logarithm of the absolute amount, or null if the amount is zero."""
    return F.log(F.abs("total_amount"))
