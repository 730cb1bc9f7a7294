"""Repeated three-sigma trimming, without a pass over the data per repetition.

Trimming only ever removes a group's largest values, so what remains is always a prefix of its sorted values.
Running sums give every prefix's mean and deviation at once, and the trimming becomes a walk down the prefixes
whose own largest value is an outlier. It ends at the longest prefix that has none.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.latest import newest_per_key
from tidemark.operators.ordered import running_sum, with_window_columns
from tidemark.operators.skew import salted_lookup_join
from tidemark.sources.scratch import materialize

_SIGMA_THRESHOLD = 3


def trim_outliers(
    rows: DataFrame, keys: Sequence[str], value: str, page: int = 50_000
) -> DataFrame:
    """Per group, drop the integers above the mean plus three population deviations until none is left to drop.

    Returns the keys, the number of ``values``, the ``rounds`` that dropped any, and ``kept``, ``kept_mean`` and
    ``kept_max`` for the rest. A task holds at most ``page`` prefixes of a group at a time, and a walk takes one
    more job for each further page that it lands on.
    """
    pages = materialize(
        _candidate_prefixes(rows, keys, value)
        .groupBy(*keys, F.floor(F.col("prefix.n") / page).alias("page_no"))
        .agg(F.sort_array(F.collect_list("prefix"), asc=False).alias("page")),
        "prefixes",
    )
    whole_group, ends = F.get("page", 0), []
    start = {"values": whole_group.n, "reached": whole_group, "rounds": F.lit(0)}
    walks = newest_per_key(pages, keys, ["page_no"]).withColumns(start)
    while True:
        walked = materialize(
            walks.select(*keys, "values", F.inline(F.array(_trim_page()))), "trimmed"
        )
        ends.append(walked.filter(~F.col("reached.has_outlier")))
        unfinished = walked.filter("reached.has_outlier")
        if unfinished.isEmpty():
            break
        has_survivor = ~_is_outlier(F.element_at("page", -1).largest, F.col("reached"))
        walks = newest_per_key(
            salted_lookup_join(pages, unfinished, keys, "inner").filter(has_survivor),
            keys,
            ["page_no"],
        )

    return reduce(DataFrame.union, ends).select(
        *keys,
        "values",
        "rounds",
        F.col("reached.n").alias("kept"),
        (F.col("reached.total").cast("double") / F.col("reached.n")).alias("kept_mean"),
        F.col("reached.largest").alias("kept_max"),
    )


def _candidate_prefixes(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Each group's prefixes that have an outlier, and the longest one that has none."""
    exact = F.col(value).cast("decimal(19,0)")
    sums = {
        "n": running_sum(F.lit(1)),
        "total": running_sum(exact),
        "squares": running_sum(exact * exact),
    }
    prefix = F.struct(F.col(value).alias("largest"), *sums)
    return (
        with_window_columns(rows.select(*keys, value).dropna(), keys, value, sums)
        .withColumn("has_outlier", _is_outlier(F.col(value), prefix))
        .groupBy(*keys, F.when(F.col("has_outlier"), F.col(value)))
        .agg(
            *[F.max_by(name, "n").alias(name) for name in (value, *sums, "has_outlier")]
        )
        .select(
            *keys, prefix.withField("has_outlier", F.col("has_outlier")).alias("prefix")
        )
    )


def _trim_page() -> Column:
    """Trim on from the prefix ``reached`` as far as the prefixes of one ``page``, longest first, lead."""

    def step(state: Column, prefix: Column) -> Column:
        lands_here = state.reached.has_outlier & ~_is_outlier(
            prefix.largest, state.reached
        )
        moved = F.struct(prefix.alias("reached"), (state.rounds + 1).alias("rounds"))
        return F.when(lands_here, moved).otherwise(state)

    return F.aggregate("page", F.struct("reached", "rounds"), step)


def _is_outlier(value: Column, prefix: Column) -> Column:
    """Whether value > mean + 3 deviations. Multiplied out, this is exact as far as 38 digits reach."""

    def test(number_type: str) -> Column:
        x, n, total, squares = (
            term.cast(number_type)
            for term in (value, prefix.n, prefix.total, prefix.squares)
        )
        excess = F.try_multiply(n, x) - total
        spread = F.try_multiply(n, squares) - F.try_multiply(total, total)
        return (excess > 0) & (
            F.try_multiply(excess, excess)
            > F.try_multiply(spread, F.lit(_SIGMA_THRESHOLD**2))
        )

    return F.coalesce(test("decimal(38,0)"), test("double"))
