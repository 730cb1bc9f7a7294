"""Online serving reports: served features, request traffic and consistency with the offline store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import HOUR_MS, period_start
from tidemark.operators.asof import KNOWN_FROM, join_asof
from tidemark.operators.components import connected_components
from tidemark.operators.latest import newest_per_key
from tidemark.operators.lookups import (
    decode_store,
    explode_requested_ids,
    stored_entity_ids,
)
from tidemark.operators.ordered import lead_value, running_max, with_window_columns
from tidemark.operators.percentiles import exact_percentiles
from tidemark.operators.skew import salted_lookup_join
from tidemark.schemas import ENTITY_KEY_COLUMNS, FEATURE_COLUMNS, FEATURE_VALUE_COLUMNS
from tidemark.sources.scratch import materialize


def compare_online_offline(hashes: DataFrame, history: DataFrame) -> DataFrame:
    """Return the ``online`` values, latest ``offline`` values and comparison ``status`` of entities in either store."""
    feature_struct = F.struct(*FEATURE_VALUE_COLUMNS)
    online = decode_store(hashes).select(
        *ENTITY_KEY_COLUMNS, "unreadable", feature_struct.alias("online")
    )
    offline = newest_per_key(history.select(*FEATURE_COLUMNS)).select(
        *ENTITY_KEY_COLUMNS, feature_struct.alias("offline")
    )
    online_ts = F.col("online.feature_timestamp")
    offline_ts = F.col("offline.feature_timestamp")
    status = (
        F.when(F.col("online").isNull(), "offline_only")
        .when(F.col("unreadable"), "unreadable")
        .when(F.col("offline").isNull(), "online_only")
        .when(online_ts < offline_ts, "online_behind")
        .when(online_ts > offline_ts, "online_ahead")
        .when(F.col("online") == F.col("offline"), "consistent")
        .otherwise("values_differ")
    )
    return online.join(offline, list(ENTITY_KEY_COLUMNS), "full").select(
        *ENTITY_KEY_COLUMNS, status.alias("status"), "online", "offline"
    )


def store_consistency(hashes: DataFrame, history: DataFrame) -> DataFrame:
    """Compare the online hash with the latest history row for every entity in either store."""
    return compare_online_offline(hashes, history).select(
        *ENTITY_KEY_COLUMNS,
        "status",
        F.col("online.total_amount").alias("online_amount"),
        F.col("online.feature_timestamp").alias("online_timestamp"),
        F.col("offline.total_amount").alias("offline_amount"),
        F.col("offline.feature_timestamp").alias("offline_timestamp"),
    )


def store_totals(hashes: DataFrame, history: DataFrame) -> DataFrame:
    """Join each entity's online values with the row count and total amount of its history."""
    totals = history.groupBy(*ENTITY_KEY_COLUMNS).agg(
        F.count("*").alias("history_rows"),
        F.sum("total_amount").alias("history_amount"),
    )
    return (
        decode_store(hashes)
        .select(*FEATURE_COLUMNS)
        .join(totals, list(ENTITY_KEY_COLUMNS), "full")
    )


def find_stale_writes(updates: DataFrame) -> DataFrame:
    """Find out-of-order writes that replaced newer features with older ones, and how long each was served."""
    window_columns = {
        "newest_seen": running_max(F.col("feature_timestamp")),
        "replaced_ms": lead_value(F.col("emitted_ms")),
    }
    return (
        with_window_columns(updates, ENTITY_KEY_COLUMNS, "write_seq", window_columns)
        .filter(F.col("newest_seen") > F.col("feature_timestamp"))
        .select(
            "write_seq",
            *ENTITY_KEY_COLUMNS,
            "feature_timestamp",
            "newest_seen",
            (F.col("replaced_ms") - F.col("emitted_ms")).alias("served_for_ms"),
        )
    )


def serving_skew(requests: DataFrame, updates: DataFrame) -> DataFrame:
    """Detect training-serving skew by comparing each logged request's served values with a point-in-time join."""
    training_features = updates.select(
        *ENTITY_KEY_COLUMNS,
        F.col("feature_timestamp").alias(KNOWN_FROM),
        F.struct("feature_timestamp", "total_amount").alias("training"),
    )
    candidates = _to_online_history(updates).unionByName(
        training_features, allowMissingColumns=True
    )
    joined = join_asof(requests, "request_ms", candidates).select(
        "request_id",
        F.col("served.total_amount").alias("served_amount"),
        F.col("served.feature_timestamp").alias("served_timestamp"),
        F.col("training.total_amount").alias("training_amount"),
        F.col("training.feature_timestamp").alias("training_timestamp"),
    )
    values_match = F.equal_null("served_amount", "training_amount") & F.equal_null(
        "served_timestamp", "training_timestamp"
    )
    return joined.distinct().withColumn("skewed", ~values_match)


def served_feature_age_by_hour(requests: DataFrame, updates: DataFrame) -> DataFrame:
    """Report hourly lookup counts, miss counts and served feature age percentiles for batch requests."""
    lookups = explode_requested_ids(requests).select(*ENTITY_KEY_COLUMNS, "request_ms")
    ages = join_asof(lookups, "request_ms", _to_online_history(updates)).select(
        period_start("request_ms", HOUR_MS).alias("hour_start"),
        (F.col("request_ms") - F.col("served.feature_timestamp")).alias("age_ms"),
    )
    return exact_percentiles(
        materialize(ages, "ages"),
        ["hour_start"],
        "age_ms",
        {"p50_age_ms": 50, "p99_age_ms": 99, "max_age_ms": 100},
        lookups=F.lit(True),
        cold_lookups=F.col("age_ms").isNull(),
    )


def traffic_by_hour(requests: DataFrame, hashes: DataFrame) -> DataFrame:
    """Count batch requests, requested ids, duplicate ids, misses and store round trips per hour and access mode."""
    requested_ids = requests.select(
        period_start("request_ms", HOUR_MS).alias("hour_start"),
        "pipelined",
        (F.size("entity_ids") - F.size(F.array_distinct("entity_ids"))).alias(
            "repeats"
        ),
        "entity_ids",
    ).select(
        "hour_start",
        "pipelined",
        "repeats",
        F.posexplode_outer("entity_ids").alias("pos", "entity_id"),
    )
    has_id = F.col("pos").isNotNull()
    is_first_row = F.coalesce("pos", F.lit(0)) == 0
    return (
        salted_lookup_join(
            requested_ids,
            stored_entity_ids(hashes).withColumn("stored", F.lit(True)),
            ENTITY_KEY_COLUMNS,
        )
        .groupBy("hour_start", "pipelined")
        .agg(
            F.count_if(is_first_row).alias("requests"),
            F.count_if(has_id).alias("ids_requested"),
            F.sum(F.when(is_first_row, F.col("repeats"))).alias("repeated_ids"),
            F.count_if(has_id & F.col("stored").isNull()).alias("misses"),
            F.count_if(has_id & (is_first_row | ~F.col("pipelined"))).alias(
                "round_trips"
            ),
        )
    )


def top_entities(
    single_requests: DataFrame, batch_requests: DataFrame, hashes: DataFrame, top: int
) -> DataFrame:
    """Return the ``top`` entities ranked by lookup count, flagging whether each is in the online store."""
    single_lookups = single_requests.select(
        "request_id", *ENTITY_KEY_COLUMNS
    ).distinct()
    counts = (
        single_lookups.select(*ENTITY_KEY_COLUMNS)
        .union(explode_requested_ids(batch_requests).select(*ENTITY_KEY_COLUMNS))
        .groupBy(*ENTITY_KEY_COLUMNS)
        .count()
    )
    rank_struct = F.struct(
        (-F.col("count")).alias("minus_lookups"),
        *ENTITY_KEY_COLUMNS,
        F.col("stored").isNotNull().alias("in_store"),
    )
    return (
        counts.join(
            stored_entity_ids(hashes).withColumn("stored", F.lit(True)),
            list(ENTITY_KEY_COLUMNS),
            "left",
        )
        .orderBy(F.desc("count"), *ENTITY_KEY_COLUMNS)
        .limit(top)
        .agg(F.sort_array(F.collect_list(rank_struct)).alias("ranking"))
        .select(F.posexplode("ranking").alias("place", "entry"))
        .select(
            "entry.entity_id",
            (F.col("place") + 1).alias("rank_no"),
            (-F.col("entry.minus_lookups")).alias("lookups"),
            "entry.in_store",
        )
    )


def co_requested_groups(requests: DataFrame) -> DataFrame:
    """Assign each requested entity to a connected component, linking entities that share a batch request."""
    # An edge from each id to the smallest id in its request yields the same components as all pairwise edges.
    edges = requests.select(
        F.array_min("entity_ids").alias("node"), "entity_ids"
    ).select("node", F.explode("entity_ids").alias("other"))
    return connected_components(edges).withColumnRenamed("node", "entity_id")


def _to_online_history(updates: DataFrame) -> DataFrame:
    """Convert updates to the online store's view: effective from emission time, with last-write-wins ordering."""
    feature_struct = F.struct("write_seq", "feature_timestamp", "total_amount")
    return updates.select(
        *ENTITY_KEY_COLUMNS,
        F.col("emitted_ms").alias(KNOWN_FROM),
        feature_struct.alias("served"),
    )
