"""Exact percentiles for groups of any size.

Inputs with many small groups are sorted directly. For a few very large groups, a histogram identifies the bins that
contain the target ranks, and only the values in those bins are shuffled.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordered import group_sum, running_sum, with_window_columns
from tidemark.operators.skew import get_rows_per_task
from tidemark.sources.scratch import materialize

# Bins are 1.6% wide, so a few thousand per group cover the full bigint range.
_BINS_PER_LOG_UNIT = 64
# Maximum number of target bins to broadcast, at one hash per bin.
_MAX_WANTED_BINS = 1_000_000


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    few_groups: bool = False,
    with_ranks: bool = False,
    **counts: Column,
) -> DataFrame:
    """Return one row per group with its keys, a row count per condition in ``counts``, and the named percentiles.

    Uses the nearest-rank method: percentile p of n values is the observed value at ascending rank ceil(p * n / 100),
    with 0 the minimum and 100 the maximum. Nulls are not ranked, and an all-null group gets null percentiles.

    Set ``few_groups`` to skip the pass that estimates group sizes. With ``with_ranks``, each percentile is a struct
    of its ``value`` and its ``rank``, the number of values less than or equal to it.
    """
    conditions = {"_weight": F.col(value).isNotNull(), **counts}
    counts_df = df.select(
        *keys,
        value,
        *[
            F.when(cond, 1).otherwise(0).alias(name)
            for name, cond in conditions.items()
        ],
    )
    if few_groups or _has_large_groups(df, keys):
        counts_df = _compress_value_counts(counts_df, keys, value, percentiles.values())

    weight = F.col("_weight")
    ranked = with_window_columns(
        counts_df,
        keys,
        value,
        {"_rank": running_sum(weight), "_values": group_sum(weight)},
    )
    result_col = (
        F.struct(F.col(value).alias("value"), F.col("_rank").alias("rank"))
        if with_ranks
        else F.col(value)
    )
    percentile_aggs = [
        F.min(F.when(F.col("_rank") >= _target_rank(percent), result_col)).alias(name)
        for name, percent in percentiles.items()
    ]
    return ranked.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in counts], *percentile_aggs
    )


def _target_rank(percent: int) -> Column:
    return F.expr(f"greatest(1, ({percent:d} * _values + 99) div 100)")


def _has_large_groups(df: DataFrame, keys: Sequence[str]) -> bool:
    row_count, group_count = df.agg(
        F.count("*"), F.approx_count_distinct(F.xxhash64(*keys))
    ).first()
    rows_per_task = get_rows_per_task(df.sparkSession)
    return (
        row_count > 10 * rows_per_task
        and group_count <= _MAX_WANTED_BINS
        and row_count / group_count >= rows_per_task / 10
    )


def _compress_value_counts(
    counts_df: DataFrame, keys: Sequence[str], value: str, percents: Collection[int]
) -> DataFrame:
    """Collapse each bin to one row with its maximum value, unless that could change a requested percentile."""
    sums = [
        F.sum(name).alias(name)
        for name in counts_df.columns
        if name not in (*keys, value)
    ]
    double_value = F.col(value).cast("double")
    binned = counts_df.withColumn(
        "_bin",
        F.rint(
            F.signum(double_value) * F.log1p(F.abs(double_value)) * _BINS_PER_LOG_UNIT
        ),
    )
    bins = materialize(
        binned.groupBy(*keys, "_bin").agg(F.max(value).alias(value), *sums), "bins"
    )

    group_window = Window.partitionBy(*keys)
    first_rank = F.col("_rank") - F.col("_weight") + 1
    last_rank = F.col("_rank")
    bin_hash = F.xxhash64(*keys, "_bin")
    contains_target = F.array(
        *[
            _target_rank(percent).between(first_rank, last_rank - 1)
            for percent in percents
        ]
    )
    target_bins = (
        bins.withColumn("_rank", F.sum("_weight").over(group_window.orderBy("_bin")))
        .withColumn("_values", F.sum("_weight").over(group_window))
        .filter(F.array_contains(contains_target, True))
        .select(bin_hash.alias("_wanted"))
    )
    if target_bins.count() > _MAX_WANTED_BINS:
        return counts_df
    target_rows = binned.join(
        F.broadcast(target_bins), bin_hash == F.col("_wanted"), "left_semi"
    )
    collapsed_bins = bins.join(
        F.broadcast(target_bins), bin_hash == F.col("_wanted"), "left_anti"
    )
    return materialize(
        target_rows.groupBy(*keys, value)
        .agg(*sums)
        .unionByName(collapsed_bins.drop("_bin")),
        "tallies",
    )
