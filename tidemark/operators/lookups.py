"""Serve lookup requests from the hashes in the online store.

Missing entities and missing fields default to zero. An unreadable hash fails only the requests that reference
it, never the job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.hashes import (
    decode_hash,
    encode_hash,
    extract_entity_id,
    is_feature_key,
    missing_fields,
    store_key,
)
from tidemark.operators.columns import with_columns_barrier
from tidemark.operators.skew import salted_lookup_join
from tidemark.schemas import ENTITY_KEY_COLUMNS, FEATURE_COLUMNS, FEATURE_VALUE_COLUMNS


def encode_store(features: DataFrame) -> DataFrame:
    """Encode feature rows as online store hashes."""
    return features.select(
        store_key(F.col("entity_id")).alias("store_key"),
        encode_hash().alias("hash_fields"),
    )


def decode_store(hashes: DataFrame) -> DataFrame:
    """Decode entity hashes into feature rows, adding ``missing_fields`` and ``unreadable``.

    All three feature values are null for an unreadable hash. Non-entity keys are filtered out.
    """
    key = F.col("store_key")
    fields = F.col("hash_fields")
    is_unreadable = F.greatest(
        *[F.col(name).isNull() for name in FEATURE_VALUE_COLUMNS]
    )
    return (
        hashes.filter(is_feature_key(key))
        .withColumns(decode_hash(fields))
        .select(
            extract_entity_id(key).alias("entity_id"),
            *[
                F.when(~is_unreadable, F.col(name)).alias(name)
                for name in FEATURE_VALUE_COLUMNS
            ],
            missing_fields(fields).alias("missing_fields"),
            is_unreadable.alias("unreadable"),
        )
    )


def stored_entity_ids(hashes: DataFrame) -> DataFrame:
    """Return the ids of all entities that have a hash, readable or not."""
    key = F.col("store_key")
    return hashes.filter(is_feature_key(key)).select(
        extract_entity_id(key).alias("entity_id")
    )


def explode_store_fields(hashes: DataFrame) -> DataFrame:
    """Explode hashes into one row per key and field."""
    return hashes.select(
        "store_key", F.explode("hash_fields").alias("field_name", "field_value")
    )


def explode_requested_ids(requests: DataFrame) -> DataFrame:
    """Explode batch requests into one row per requested id, with ``pos`` and ``entity_id`` columns."""
    return requests.select(
        "*", F.posexplode("entity_ids").alias("pos", "entity_id")
    ).drop("entity_ids")


def lookup_entities(
    requests: DataFrame, hashes: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add the served feature values for each row's ``entity_id``, along with ``in_store`` and ``failed`` flags.

    ``like`` is a cheaper proxy used for hot key detection when ``requests`` is expensive to compute.
    """
    joined = salted_lookup_join(
        requests,
        decode_store(hashes).drop("missing_fields"),
        ENTITY_KEY_COLUMNS,
        like=like,
    )
    in_store = F.col("unreadable").isNotNull()
    return joined.select(
        *requests.columns,
        *[
            F.when(in_store, F.col(name)).otherwise(0).alias(name)
            for name in FEATURE_VALUE_COLUMNS
        ],
        in_store.alias("in_store"),
        F.coalesce("unreadable", F.lit(False)).alias("failed"),
    )


def answer_single_requests(requests: DataFrame, hashes: DataFrame) -> DataFrame:
    """Deduplicate the logged requests and return one response for each. Failed requests have null feature values."""
    return lookup_entities(
        requests.select("request_id", "entity_id").distinct(), hashes, like=requests
    ).drop("in_store")


def answer_batch_requests(requests: DataFrame, hashes: DataFrame) -> DataFrame:
    """Return one response per request: a record for each id in request order, or null if the request ``failed``."""
    requested_ids = requests.select(
        "request_id", F.posexplode_outer("entity_ids").alias("pos", "entity_id")
    )
    record = F.when(
        F.col("pos").isNotNull(),
        F.struct("pos", F.struct(*FEATURE_COLUMNS).alias("features")),
    )
    # collect_list is bounded by the request's entity_ids array, which already fit in a single row.
    responses = (
        with_columns_barrier(lookup_entities(requested_ids, hashes), {"record": record})
        .groupBy("request_id")
        .agg(
            F.sort_array(F.collect_list("record")).alias("records"),
            F.bool_or("failed").alias("failed"),
        )
    )
    return responses.select(
        "request_id",
        F.when(~F.col("failed"), F.col("records.features")).alias("features"),
        "failed",
    )
