import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.rows import assert_rows, read_input_rows
from tidemark.operators import percentiles
from tidemark.operators.percentiles import exact_percentiles
from tidemark.operators.trimming import trim_outliers
from tidemark.plans.latency import latency_steady_state
from tidemark.reports.latency import fit_cost_model
from tidemark.schemas import TIMING_SCHEMA


def test_percentiles_use_nearest_rank(table):
    df = table(
        "n int, x bigint", [(n, x) for n in (1, 10, 100, 2000) for x in range(1, n + 1)]
    )
    percentiles_df = exact_percentiles(
        df, ["n"], "x", {"p7": 7, "p50": 50, "p99": 99, "max": 100}
    )
    assert_rows(
        percentiles_df,
        [
            (1, 1, 1, 1, 1),
            (10, 1, 5, 10, 10),
            (100, 7, 50, 99, 100),
            (2000, 140, 1000, 1980, 2000),
        ],
    )


@pytest.mark.parametrize("few_groups", [False, True])
def test_percentile_rank_includes_ties(table, few_groups):
    df = table(
        "key int, x double",
        [(0, x) for x in (None, 1.0, 1000.0, 1000.0, 1000.0, 1000.5, 1001.0, 5000.0)],
    )
    percentiles_df = exact_percentiles(
        df,
        ["key"],
        "x",
        {"p25": 25, "p80": 80, "max": 100},
        few_groups,
        with_ranks=True,
    )
    assert_rows(percentiles_df, [(0, (1000.0, 4), (1001.0, 6), (5000.0, 7))])


@pytest.mark.parametrize("max_wanted_bins", [1, 5, 1000])
def test_percentiles_of_large_groups_match_brute_force(
    table, tiny_tasks, monkeypatch, max_wanted_bins
):
    monkeypatch.setattr(percentiles, "_MAX_WANTED_BINS", max_wanted_bins)
    rng = random.Random(8)
    groups = {
        None: [rng.gauss(0, 1) * 10 ** rng.randint(-3, 9) for _ in range(900)]
        + [float("inf"), -float("inf")],
        "narrow": [1e6 + rng.random() for _ in range(900)],
        "pairs": [
            1.1**power + delta for power in range(50, 100) for delta in (0, 1e-6)
        ],
        "tied": rng.choices([None, -1.0, 0.0, 5.0, 5.0, 5.01], k=900),
        "void": [None] * 300,
    }
    percents = [0, 1, 7, 50, 99, 100]

    def compute_expected_row(key, values):
        sorted_values = sorted(value for value in values if value is not None) or [None]
        return (
            key,
            values.count(None),
            *[
                sorted_values[max(0, (p * len(sorted_values) + 99) // 100 - 1)]
                for p in percents
            ],
        )

    df = table(
        "key string, x double",
        [(key, value) for key, values in groups.items() for value in values],
    )
    actual = exact_percentiles(
        df, ["key"], "x", {f"p{p}": p for p in percents}, nulls=F.col("x").isNull()
    )
    assert_rows(actual, [compute_expected_row(*group) for group in groups.items()])


def trimmed(values: list[int]) -> tuple:
    """Iteratively drop values more than three standard deviations above the mean, using exact arithmetic.

    Return the input count, the number of iterations, and the count, mean and maximum of the retained values.
    """
    retained, iterations = values, 0
    while True:
        mean = Fraction(sum(retained), len(retained))
        variance = Fraction(sum(x * x for x in retained), len(retained)) - mean**2
        inliers = [x for x in retained if x <= mean or (x - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            return len(values), iterations, len(retained), float(mean), max(retained)
        retained, iterations = inliers, iterations + 1


@pytest.mark.parametrize("page", [12, 1000])
def test_trim_outliers_matches_brute_force(table, either_path, page):
    rng = random.Random(9)
    groups = {
        "single": [5],
        "equal": [5] * 30,
        "on the threshold": [0] * 9 + [10],
        "past the threshold": [0] * 10 + [10],
        "ladder": [1] * 20 + [3**power for power in range(1, 39)],
        "long tail": [int(1000 * rng.paretovariate(1.1)) for _ in range(400)],
    }
    df = table(
        "key string, x bigint",
        [(key, value) for key, values in groups.items() for value in values],
    )
    actual = {
        key: tuple(stats)
        for key, *stats in trim_outliers(df, ["key"], "x", page).collect()
    }
    assert actual == {
        key: pytest.approx(trimmed(values)) for key, values in groups.items()
    }


def test_steady_state_matches_brute_force(spark, any_dir):
    latencies = defaultdict(list)
    for row in read_input_rows(any_dir, "lookup_timings"):
        if not row["warm_up"] and row["latency_ns"] is not None:
            latencies[row["trial_id"], row["pipelined"]].append(row["latency_ns"])
    rows = latency_steady_state(spark, any_dir).collect()
    actual = {
        (trial, mode): (*counts, mean_ms * 1e6, max_ms * 1e6)
        for trial, mode, *counts, mean_ms, max_ms in rows
    }
    assert actual == {
        key: pytest.approx(trimmed(values)) for key, values in latencies.items()
    }


def test_cost_model_handles_zero_variance(table):
    constant_size = [(1, False, n, False, 5, 0, n) for n in range(3)]
    constant_latency = [(1, True, n, False, n, 0, 2_000_000) for n in range(3)]
    model_df = fit_cost_model(table(TIMING_SCHEMA, constant_size + constant_latency))
    assert_rows(model_df, [(False, 3, None, None, None), (True, 3, 2.0, 0.0, None)])
