"""Populate a server-backed or file-backed online store and serve feature requests from it."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.hashes import KEY_PREFIX
from tidemark.operators.latest import last_write_per_entity, newest_per_key
from tidemark.operators.lookups import (
    answer_batch_requests,
    answer_single_requests,
    encode_store,
    lookup_entities,
    explode_requested_ids,
)
from tidemark.reports.serving import compare_online_offline
from tidemark.schemas import FEATURE_COLUMNS, FEATURE_VALUE_COLUMNS
from tidemark.sources.online_store import HashSource, OnlineStore
from tidemark.sources.scratch import materialize

_REPAIRABLE_STATUSES = ("offline_only", "unreadable", "online_behind")
_MAX_PUSHDOWN_KEYS = 1000


def apply_updates(updates: DataFrame, store: OnlineStore) -> None:
    """Upsert each entity's update with the highest ``write_seq``, even if the stored hash has a newer timestamp."""
    store.write(
        encode_store(
            last_write_per_entity(updates.select("write_seq", *FEATURE_COLUMNS))
        )
    )


def rebuild_store(history: DataFrame, store: OnlineStore) -> None:
    """Backfill the store with each entity's latest history row, e.g. after data loss."""
    store.write(encode_store(newest_per_key(history.select(*FEATURE_COLUMNS))))


def repair_store(
    history: DataFrame, store: OnlineStore, overwrite_ties: bool = False
) -> DataFrame:
    """Rewrite missing, unreadable or stale hashes and return the repaired rows with their previous ``status``.

    A hash with the same timestamp as the history but different values may be the actual last write, so it is only
    rewritten if ``overwrite_ties`` is set.
    """
    statuses = (
        (*_REPAIRABLE_STATUSES, "values_differ")
        if overwrite_ties
        else _REPAIRABLE_STATUSES
    )
    mismatches = compare_online_offline(store.fetch(history), history).filter(
        F.col("status").isin(*statuses)
    )
    repairs = materialize(
        mismatches.dropna(subset=["offline"]).select(
            "entity_id", "status", "offline.*"
        ),
        "repairs",
    )
    store.write(encode_store(repairs))
    return repairs


def serve_entities(
    spark: SparkSession, entity_ids: Sequence[str], store: HashSource
) -> DataFrame:
    """Return features for the given entities in request order. Each lookup succeeds or fails independently."""
    return _lookup_entities(spark, entity_ids, store).orderBy("pos").drop("pos")


def serve_request(
    spark: SparkSession, entity_ids: str | Sequence[str], store: HashSource
) -> DataFrame:
    """Serve a request for one or more ids, with one row per ``pos``. Any unreadable hash fails the whole request."""
    results = _lookup_entities(
        spark, [entity_ids] if isinstance(entity_ids, str) else entity_ids, store
    )
    # The unpartitioned window is bounded by the size of the caller's in-memory id list.
    results = results.withColumn(
        "failed", F.bool_or("failed").over(Window.partitionBy())
    )
    values = [
        F.when(~F.col("failed"), F.col(name)).alias(name)
        for name in FEATURE_VALUE_COLUMNS
    ]
    return results.select("pos", "entity_id", *values, "failed").orderBy("pos")


def serve_single_requests(requests: DataFrame, store: HashSource) -> DataFrame:
    """Return one response per single-entity request."""
    return answer_single_requests(requests, store.fetch(requests))


def serve_batch_requests(requests: DataFrame, store: HashSource) -> DataFrame:
    """Return one response per batch request, with a record for each id in request order."""
    return answer_batch_requests(requests, store.fetch(explode_requested_ids(requests)))


def _lookup_entities(
    spark: SparkSession, entity_ids: Sequence[str], store: HashSource
) -> DataFrame:
    """Look up entities by id. Small key sets use predicate pushdown to skip pages in the store's files."""
    columns = {
        "pos": pa.array(range(len(entity_ids)), pa.int32()),
        "entity_id": pa.array(entity_ids, pa.string()),
    }
    requested_ids = spark.createDataFrame(pa.table(columns))
    hashes = store.fetch(requested_ids)
    keys = {KEY_PREFIX + entity_id for entity_id in entity_ids}
    if len(keys) <= _MAX_PUSHDOWN_KEYS:
        hashes = hashes.filter(F.col("store_key").isin(sorted(keys)))
    return lookup_entities(requested_ids, hashes)
