"""Approximate aggregates using mergeable sketches, which need one scan and shuffle only fixed-size summaries."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import utc_date

# 2**14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# A single task merges all sketches in a global aggregation, so coalesce the input to at most this many partitions.
MAX_SKETCHES = 16_384


def estimate_active_entities(history: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Return the row count and approximate daily and trailing distinct entity counts for each day with features."""
    # The ids are hashed first because the sketch would ignore an empty string.
    daily_sketches = history.groupBy(utc_date("feature_timestamp").alias("day")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(F.xxhash64("entity_id"), _REGISTER_BITS).alias("sketch"),
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
        )
        .groupBy(F.date_add("day", "days_later").alias("feature_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("rows"))).alias("feature_rows"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "entities_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"entities_{trailing_days}d"
            ),
        )
        .filter(F.col("feature_rows").isNotNull())
    )


def estimate_percentiles(
    df: DataFrame, value_col: str, relative_error: float = 0.00025
) -> DataFrame:
    """Return an observed value for each ``pct`` from 1 to 99, with relative rank error at most ``relative_error``."""
    probabilities = [percent / 100 for percent in range(1, 100)]
    return (
        df.coalesce(MAX_SKETCHES)
        .agg(
            F.percentile_approx(
                value_col, probabilities, math.ceil(1 / relative_error)
            ).alias("values")
        )
        .select(F.posexplode("values").alias("place", value_col))
        .select((F.col("place") + 1).alias("pct"), value_col)
    )


def estimate_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values that make up at least ``min_share`` of the non-null rows, each with a count ``estimate``.

    The sketch's error stays below a tenth of ``min_share`` regardless of row order, so there are no false negatives
    and no value below half of ``min_share`` is reported.
    """
    threshold = 0.75 * min_share
    top_k = F.call_function(
        "approx_top_k",
        F.col(column),
        F.lit(math.ceil(2 / min_share)),
        F.lit(math.ceil(50 / min_share)),
    )
    return (
        df.dropna(subset=[column])
        .coalesce(MAX_SKETCHES)
        .agg(F.count("*").alias("total"), top_k.alias("top"))
        .select("total", F.inline("top"))
        .filter(F.col("count") >= threshold * F.col("total"))
        .select(F.col("item").alias(column), F.col("count").alias("estimate"))
    )
