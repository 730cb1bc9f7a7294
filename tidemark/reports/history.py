"""The size, shape and soundness of the offline history."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import utc_date
from tidemark.operators.percentiles import exact_percentiles
from tidemark.operators.versions import with_next_timestamp
from tidemark.schemas import ENTITY_KEY_COLUMNS, FEATURE_COLUMNS


def summary(history: DataFrame) -> DataFrame:
    """One row: how many rows, distinct rows, entities and dates the history has, and the time that it spans."""
    # Reducing to entity-days first keeps the two distinct counts, which multiply their input, small.
    entity_days = (
        _deduplicate_with_counts(history)
        .groupBy(*ENTITY_KEY_COLUMNS, utc_date("feature_timestamp").alias("day"))
        .agg(
            F.sum("copies").alias("rows"),
            F.count("*").alias("distinct_rows"),
            F.min("feature_timestamp").alias("first_timestamp"),
            F.max("feature_timestamp").alias("last_timestamp"),
        )
    )
    return entity_days.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("feature_rows"),
        F.coalesce(F.sum("distinct_rows"), F.lit(0)).alias("distinct_rows"),
        F.count_distinct("entity_id").alias("entities"),
        F.count_distinct("day").alias("dates"),
        F.min("first_timestamp").alias("first_timestamp"),
        F.max("last_timestamp").alias("last_timestamp"),
    )


def entity_coverage(history: DataFrame) -> DataFrame:
    """Each entity's rows, its first and last feature time, and its longest silence between two of them."""
    return (
        with_next_timestamp(history)
        .groupBy(*ENTITY_KEY_COLUMNS)
        .agg(
            F.count("*").alias("feature_rows"),
            F.min("feature_timestamp").alias("first_timestamp"),
            F.max("feature_timestamp").alias("last_timestamp"),
            F.max(F.col("next_timestamp") - F.col("feature_timestamp")).alias(
                "longest_gap_ms"
            ),
        )
    )


def find_timestamp_ties(history: DataFrame) -> DataFrame:
    """Entities and times that have several rows, and whether those conflict or are mere copies."""
    return (
        _deduplicate_with_counts(history)
        .groupBy(*ENTITY_KEY_COLUMNS, "feature_timestamp")
        .agg(
            F.sum("copies").alias("feature_rows"),
            F.count("*").alias("versions"),
            (F.count("*") > 1).alias("conflicting"),
            F.min("total_amount").alias("min_amount"),
            F.max("total_amount").alias("max_amount"),
        )
        .filter(F.col("feature_rows") > 1)
    )


def daily_profile(history: DataFrame) -> DataFrame:
    """Per day: rows, entities, zero and negative amounts, and the distribution of the amounts."""
    amount = F.col("total_amount")
    dated = history.withColumn("feature_date", utc_date("feature_timestamp"))
    totals = dated.groupBy("feature_date").agg(
        F.count("*").alias("feature_rows"),
        F.count_distinct("entity_id").alias("entities"),
        F.count_if(amount == 0).alias("zero_rows"),
        F.count_if(amount < 0).alias("negative_rows"),
        F.avg(amount).alias("mean_amount"),
    )
    levels = {"p50_amount": 50, "p99_amount": 99, "max_amount": 100}
    spread = exact_percentiles(
        dated, ["feature_date"], "total_amount", levels, few_groups=True
    )
    return totals.join(spread, "feature_date")


def amount_drift(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Per day of emission: the population stability index of the new amounts against the history's deciles.

    Below 0.1 the distribution is commonly taken to be stable, and above 0.25 to have shifted. Every decile is
    credited half a row, so that an empty one gives a finite index. The index is null without a history.
    """
    edges, usual_shares = _amount_deciles(history)
    decile = sum(
        ((F.col("total_amount") > edge).cast("int") for edge in edges), F.lit(0)
    )
    shares = [
        (F.count_if(decile == number) + 0.5) / (F.count("*") + 5)
        for number in range(10)
    ]
    terms = [
        (share - usual) * F.log(share / usual)
        for share, usual in zip(shares, usual_shares)
    ]
    index = sum(terms) if terms else F.lit(None).cast("double")
    return updates.groupBy(utc_date("emitted_ms").alias("emitted_date")).agg(
        F.count("*").alias("feature_rows"), index.alias("stability_index")
    )


def _amount_deciles(history: DataFrame) -> tuple[list[float], list[float]]:
    """The nine edges between the deciles, and the ten shares of the rows, which ties make uneven; none if empty."""
    deciles = {f"p{percent}": percent for percent in range(10, 101, 10)}
    pooled = history.withColumn("source", F.lit("history"))
    found = exact_percentiles(
        pooled,
        ["source"],
        "total_amount",
        deciles,
        few_groups=True,
        with_ranks=True,
        total=F.lit(True),
    ).first()
    if found is None or found.p100 is None:
        return [], []
    edges, ranks = zip(*(found[name] for name in deciles))
    return list(edges[:-1]), [
        (high - low + 0.5) / (found.total + 5) for low, high in pairwise((0, *ranks))
    ]


def _deduplicate_with_counts(history: DataFrame) -> DataFrame:
    return history.groupBy(*FEATURE_COLUMNS).agg(F.count("*").alias("copies"))
