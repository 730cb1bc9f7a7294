"""Queries that populate the online store, serve lookups from it and audit the served features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashes import encode_hash, store_key
from tidemark.functions.text import feature_log_line
from tidemark.jobs.serving import (
    apply_updates,
    rebuild_store,
    repair_store,
    serve_batch_requests,
    serve_request,
    serve_single_requests,
)
from tidemark.operators import lookups
from tidemark.reports import serving as reports
from tidemark.schemas import ENTITY_KEY_COLUMNS, FEATURE_COLUMNS
from tidemark.sources.online_store import FileOnlineStore, StoreSnapshot
from tidemark.sources.scratch import new_scratch_dir
from tidemark.sources.tables import read_table


def single_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all single-entity requests. Unknown entities default to zeros; unreadable hashes fail the request."""
    return serve_single_requests(
        _read_single_requests(spark, data_dir),
        StoreSnapshot(_read_hashes(spark, data_dir)),
    )


def batch_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all batch requests, returning one record per requested ID in request order."""
    return serve_batch_requests(
        _read_batch_requests(spark, data_dir),
        StoreSnapshot(_read_hashes(spark, data_dir)),
    )


def point_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the latest request for 50 IDs from a copy of the store with all feature updates applied."""
    store = _copy_store(spark, data_dir)
    apply_updates(_read_updates(spark, data_dir), store)
    requests = _read_batch_requests(spark, data_dir).filter(F.size("entity_ids") == 50)
    return serve_request(
        spark,
        requests.agg(F.max_by("entity_ids", "request_id")).first()[0] or [],
        store,
    )


def lookup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the single-entity requests from a store rebuilt from the feature history."""
    return serve_single_requests(
        _read_single_requests(spark, data_dir), _rebuild_store(spark, data_dir)
    ).drop("failed")


def collect_in_request_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the batch requests from a store rebuilt from the feature history."""
    return serve_batch_requests(
        _read_batch_requests(spark, data_dir), _rebuild_store(spark, data_dir)
    ).drop("failed")


def lookup_features_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup result for each ID in each batch request, showing which IDs cause a request to fail."""
    requested_ids = lookups.explode_requested_ids(
        _read_batch_requests(spark, data_dir).select("request_id", "entity_ids")
    )
    return lookups.lookup_entities(requested_ids, _read_hashes(spark, data_dir))


def fill_feature_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the online features of each entity in the history, defaulting missing values to zero."""
    entities = (
        read_table(spark, data_dir, "feature_history")
        .select(*ENTITY_KEY_COLUMNS)
        .distinct()
    )
    return lookups.lookup_entities(entities, _read_hashes(spark, data_dir))


def online_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feature updates into a copy of the store and return its hash fields."""
    store = _copy_store(spark, data_dir)
    apply_updates(_read_updates(spark, data_dir), store)
    return lookups.explode_store_fields(store.read())


def online_store_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the store with missing, unreadable and stale hashes restored from the feature history."""
    store = _copy_store(spark, data_dir)
    repair_store(read_table(spark, data_dir, "feature_history"), store)
    return lookups.decode_store(store.read()).drop("missing_fields")


def online_store_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store from the feature history, as after a cache loss, and return its hash fields."""
    return lookups.explode_store_fields(_rebuild_store(spark, data_dir).read())


def sink_kv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store from the feature history, apply the feature updates and return its hash fields."""
    store = _rebuild_store(spark, data_dir)
    apply_updates(_read_updates(spark, data_dir), store)
    return lookups.explode_store_fields(store.read())


def online_store_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the store dump into a typed table, flagging incomplete and unreadable hashes."""
    return lookups.decode_store(_read_hashes(spark, data_dir))


def kv_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the readable hashes into feature rows."""
    return (
        online_store_decode(spark, data_dir)
        .filter(~F.col("unreadable"))
        .select(*FEATURE_COLUMNS)
    )


def kv_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store key for each feature update."""
    return _read_updates(spark, data_dir).select(
        "write_seq", store_key(F.col("entity_id")).alias("store_key")
    )


def kv_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each feature update as hash fields, one row per field."""
    return _read_updates(spark, data_dir).select(
        "write_seq", F.explode(encode_hash()).alias("field_name", "field_value")
    )


def feature_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each feature update as the log line written by the ingest job."""
    return _read_updates(spark, data_dir).select(
        "write_seq", feature_log_line().alias("log_line")
    )


def online_offline_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each entity's online hash with its latest history row."""
    return reports.store_consistency(
        _read_hashes(spark, data_dir), read_table(spark, data_dir, "feature_history")
    )


def stale_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order writes that made the store serve older features than it had already received."""
    return reports.find_stale_writes(_read_updates(spark, data_dir))


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the features served for each logged request with the point-in-time features training would use."""
    return reports.serving_skew(
        _read_single_requests(spark, data_dir), _read_updates(spark, data_dir)
    )


def lookup_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly batch request traffic per access mode."""
    return reports.traffic_by_hour(
        _read_batch_requests(spark, data_dir), _read_hashes(spark, data_dir)
    )


def served_feature_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of the features served to batch requests, by hour."""
    return reports.served_feature_age_by_hour(
        _read_batch_requests(spark, data_dir), _read_updates(spark, data_dir)
    )


def most_requested_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most requested entities, for cache warming."""
    single_requests = _read_single_requests(spark, data_dir)
    batch_requests = _read_batch_requests(spark, data_dir)
    return reports.top_entities(
        single_requests, batch_requests, _read_hashes(spark, data_dir), top=100
    )


def co_requested_entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the entities that must share a shard for every batch request to take one round trip."""
    return reports.co_requested_groups(_read_batch_requests(spark, data_dir))


def _read_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "online_hashes")


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_updates")


def _read_single_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "single_requests")


def _read_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batch_requests")


def _copy_store(spark: SparkSession, data_dir: str) -> FileOnlineStore:
    store = FileOnlineStore(spark, new_scratch_dir(spark, "online"))
    store.write(_read_hashes(spark, data_dir))
    return store


def _rebuild_store(spark: SparkSession, data_dir: str) -> FileOnlineStore:
    store = FileOnlineStore(spark, new_scratch_dir(spark, "online"))
    rebuild_store(read_table(spark, data_dir, "feature_history"), store)
    return store
