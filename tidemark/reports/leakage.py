"""Data leakage reports: information in training data that would not be available to a model in production."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import utc_date
from tidemark.operators.asof import KNOWN_FROM, join_asof
from tidemark.operators.percentiles import exact_percentiles
from tidemark.operators.training import with_asof_and_latest
from tidemark.schemas import ENTITY_KEY_COLUMNS, RECENCY_ORDER_COLUMNS
from tidemark.sources.scratch import materialize


def is_leaked(asof_value: Column, latest_value: Column) -> Column:
    """Return a leakage flag that is true if the as-of and latest values differ or either is null."""
    return F.coalesce(asof_value != latest_value, F.lit(True))


def leakage_audit(labels: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each label's point-in-time amount with its entity's latest amount and flag mismatches."""
    asof_value = F.col("as_of.total_amount")
    naive_value = F.col("latest.total_amount")
    return with_asof_and_latest(labels, history).select(
        *ENTITY_KEY_COLUMNS,
        "label_ts",
        asof_value.alias("asof_value"),
        naive_value.alias("naive_value"),
        is_leaked(asof_value, naive_value).alias("leaked"),
    )


def daily_leakage(labels: DataFrame, history: DataFrame) -> DataFrame:
    """Report how often and by how much the latest amount differs from the as-of amount, per label date."""
    asof_value = F.col("as_of.total_amount")
    latest_value = F.col("latest.total_amount")
    return (
        with_asof_and_latest(labels.dropna(subset=["label_ts"]), history)
        .groupBy(utc_date("label_ts").alias("label_date"))
        .agg(
            F.count("*").alias("label_rows"),
            F.count_if(asof_value.isNull()).alias("unmatched"),
            F.count_if(is_leaked(asof_value, latest_value)).alias("leaked"),
            F.count_if(F.col("latest.feature_timestamp") > F.col("label_ts")).alias(
                "from_future"
            ),
            F.avg(F.abs(asof_value - latest_value)).alias("mean_abs_gap"),
        )
    )


def daily_feature_age(labels: DataFrame, history: DataFrame) -> DataFrame:
    """Report matched label counts, unmatched counts by cause, and feature age percentiles per label date."""
    feature_ts = F.col("feature_timestamp")
    feature_times = history.select(
        *ENTITY_KEY_COLUMNS, feature_ts.alias(KNOWN_FROM), feature_ts
    )
    valid_labels = labels.dropna(subset=[*ENTITY_KEY_COLUMNS, "label_ts"])
    ages = join_asof(
        valid_labels,
        "label_ts",
        feature_times,
        hindsight={"last_timestamp": "feature_timestamp"},
    ).select(
        utc_date("label_ts").alias("label_date"),
        (F.col("label_ts") - feature_ts).alias("age_ms"),
        F.col("last_timestamp").isNotNull().alias("has_history"),
    )
    return exact_percentiles(
        materialize(ages, "ages"),
        ["label_date"],
        "age_ms",
        {"p50_age_ms": 50, "p99_age_ms": 99, "max_age_ms": 100},
        with_features=F.col("age_ms").isNotNull(),
        too_early=F.col("age_ms").isNull() & F.col("has_history"),
        unknown_entity=~F.col("has_history"),
    )


def unpublished_matches(labels: DataFrame, updates: DataFrame) -> DataFrame:
    """Return labels whose point-in-time match was emitted after label time, with the amount available at label time."""
    feature_struct = F.struct(
        *RECENCY_ORDER_COLUMNS, (-F.col("emitted_ms")).alias("promptness")
    )
    visible_from = F.greatest("feature_timestamp", "emitted_ms")
    by_feature_time = updates.select(
        *ENTITY_KEY_COLUMNS,
        F.col("feature_timestamp").alias(KNOWN_FROM),
        feature_struct.alias("match"),
    )
    by_visibility = updates.select(
        *ENTITY_KEY_COLUMNS,
        visible_from.alias(KNOWN_FROM),
        feature_struct.alias("safe"),
    )
    return (
        join_asof(
            labels,
            "label_ts",
            by_feature_time.unionByName(by_visibility, allowMissingColumns=True),
        )
        .select(
            *ENTITY_KEY_COLUMNS,
            "label_ts",
            "match.total_amount",
            "match.feature_timestamp",
            (-F.col("match.promptness")).alias("emitted_ms"),
            F.col("safe.total_amount").alias("safe_amount"),
        )
        .filter(F.col("emitted_ms") > F.col("label_ts"))
    )
