import random

import pytest
from pyspark.sql import functions as F

from tests.rows import assert_rows
from tidemark.operators.narrowing import prefilter_by_keys
from tidemark.operators.ordered import (
    lead_value,
    group_sum,
    running_max,
    running_sum,
    with_window_columns,
)
from tidemark.operators.skew import (
    SLICE,
    TASK_ROWS_SETTING,
    salted_lookup_join,
    plan_slice_boundaries,
)

NUM_ROWS = 120_000


def skewed(spark, position_expr, num_partitions=32):
    """Return a skewed DataFrame in which a third of the rows have the hot key -1."""
    return spark.range(0, NUM_ROWS, 1, num_partitions).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", f"{position_expr} AS position"
    )


def largest_task_share(df):
    partition_sizes = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    )
    assert sum(size for _, size, _ in partition_sizes) == NUM_ROWS
    return max(size for _, size, _ in partition_sizes) / NUM_ROWS


@pytest.mark.parametrize(
    "position", ["id", "7", "id % 2", "if(id < 100, id, NULL)", "pow(1.001, id)"]
)
def test_window_columns_spread_hot_key_across_tasks(spark, wide_shuffle, position):
    result_df = with_window_columns(
        skewed(spark, position), ["key"], "position", {"rank": running_sum(F.lit(1))}
    )
    assert largest_task_share(result_df) < 0.1


@pytest.mark.parametrize("partitions", [32, 200])
def test_salted_join_spreads_hot_key_across_tasks(spark, wide_shuffle, partitions):
    lookup_df = spark.range(-1, NUM_ROWS).selectExpr("int(id) AS key", "id AS value")
    joined_df = salted_lookup_join(skewed(spark, "id", partitions), lookup_df, ["key"])
    assert largest_task_share(joined_df) < 0.1
    assert joined_df.filter("value IS DISTINCT FROM key").isEmpty()


def test_broadcast_join_skips_salting(spark, configure, capsys):
    configure(TASK_ROWS_SETTING, "20")
    salted_lookup_join(
        skewed(spark, "id"), spark.range(-1, 9).toDF("key"), ["key"]
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_join_size_estimation_keeps_lookup_table_cached(spark):
    lookup_df = spark.range(9).toDF("key").cache()
    salted_lookup_join(skewed(spark, "id"), lookup_df, ["key"])
    assert lookup_df.storageLevel.useMemory
    lookup_df.unpersist()


def test_slices_are_ordered_and_disjoint(spark, wide_shuffle):
    df = skewed(spark, "id")
    sliced_df = plan_slice_boundaries(df, ["key"], "position").with_slice(
        df, hot_only=True
    )
    bounds = sorted(
        sliced_df.groupBy(SLICE).agg(F.min("position"), F.max("position")).collect()
    )
    assert len(bounds) > 100
    assert all(
        previous[2] < current[1] for previous, current in zip(bounds, bounds[1:])
    )


def test_plan_stays_small_with_thousands_of_slice_boundaries(
    spark, tiny_tasks, configure, capsys
):
    configure("spark.sql.shuffle.partitions", "10000")
    df = skewed(spark, "id")
    columns = {"rank": running_sum(F.lit(1))}
    assert plan_slice_boundaries(df, ["key"], "position").most_per_key > 4000
    with_window_columns(
        df, ["key"], "position", columns, keep=F.col("position") > 5
    ).filter("rank > 5").explain()
    assert len(capsys.readouterr().out) < 100_000


def test_uniformly_distributed_keys_are_not_sliced(spark, wide_shuffle):
    assert (
        plan_slice_boundaries(
            spark.range(NUM_ROWS).selectExpr("id % 1000 AS key", "id"), ["key"], "id"
        )
        is None
    )


def test_window_aggregates_match_brute_force(table, either_path):
    rng = random.Random(5)
    positions = [None] * 9 + [0] * 20 + list(range(-30, 30))
    values = [None] * 50 + list(range(99))
    keys = [None] * 30 + ["a"] * 60 + list(map(str, range(30)))
    rows = [
        (rng.choice(keys), rng.choice(positions), rng.choice(values))
        for _ in range(900)
    ]
    value_col = F.col("value")
    columns = {
        "most": running_max(value_col),
        "so_far": running_sum(value_col),
        "in_all": group_sum(value_col),
    }

    def compute_expected_row(key, position, value):
        group = [(p, v) for k, p, v in rows if k == key and v is not None]
        frame = [
            v for p, v in group if p is None or (position is not None and p <= position)
        ]
        group_total = sum(v for _, v in group) if group else None
        return (
            key,
            position,
            value,
            max(frame, default=None),
            sum(frame) if frame else None,
            group_total,
        )

    result_df = with_window_columns(
        table("key string, position bigint, value bigint", rows),
        ["key"],
        "position",
        columns,
    )
    assert_rows(result_df, [compute_expected_row(*row) for row in rows])


def test_lead_value_crosses_slice_boundaries(table, either_path):
    df = table("key int, position double", [(n % 2, n) for n in range(600)])
    result_df = with_window_columns(
        df, ["key"], "position", {"next": lead_value(F.col("position"))}
    )
    assert_rows(result_df, [(n % 2, n, n + 2 if n < 598 else None) for n in range(600)])


def test_handles_hot_key_with_all_null_positions(table, tiny_tasks):
    df = table("key int, position bigint", [(1, None)] * 200)
    assert_rows(
        with_window_columns(df, ["key"], "position", {"rank": running_sum(F.lit(1))}),
        [(1, None, 200)] * 200,
    )


def test_prefilter_applies_only_to_small_key_sets(spark, tiny_tasks):
    df = spark.range(1000).selectExpr("id % 100 AS key")
    assert_rows(
        prefilter_by_keys(df, spark.range(5).selectExpr("7 AS key"), ["key"]),
        [(7,)] * 10,
    )
    assert (
        prefilter_by_keys(df, spark.range(101).selectExpr("id AS key"), ["key"]) is df
    )
