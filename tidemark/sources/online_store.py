"""Online feature store: each entity's current features as one hash, backed by a key-value server or by files."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashes import store_key
from tidemark.operators.narrowing import prefilter_by_keys
from tidemark.schemas import HASH_SCHEMA
from tidemark.sources.merge_table import WRITE_NO_COLUMN, MergeTable


class HashSource(Protocol):
    """A source for feature lookups. Hashes are rows of ``store_key`` and ``hash_fields``."""

    def fetch(self, entities: DataFrame) -> DataFrame:
        """Return the stored hashes for every ``entity_id`` in ``entities``, possibly along with others."""


class OnlineStore(HashSource, Protocol):
    """A key-value store with last-write-wins semantics per field."""

    def write(self, hashes: DataFrame, write_id: str | None = None) -> None:
        """Upsert the given fields atomically per key, leaving other fields and keys unchanged."""


@dataclass(frozen=True)
class StoreSnapshot:
    """A point-in-time snapshot of an online store, backed by a DataFrame."""

    hashes: DataFrame

    def fetch(self, entities: DataFrame) -> DataFrame:
        """Return the entities' hashes if the key set is small, otherwise the full snapshot."""
        return prefilter_by_keys(self.hashes, _to_store_keys(entities), ["store_key"])


class FileOnlineStore:
    """A file-backed online store, clustered by key, for bulk lookups and for running without a server."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(
            spark, path, HASH_SCHEMA, _merge_hash_writes, key="store_key"
        )

    def write(self, hashes: DataFrame, write_id: str | None = None) -> None:
        """Upsert hashes atomically and idempotently per ``write_id``. Expects at most one row per key."""
        self._table.upsert(hashes.select("store_key", "hash_fields"), write_id)

    def fetch(self, entities: DataFrame) -> DataFrame:
        """Return a superset of the entities' hashes, skipping files that cannot contain their keys."""
        return self._table.read(wanted=_to_store_keys(entities))

    def read(self) -> DataFrame:
        """Return every key with its hash."""
        return self._table.read()

    def compact(self) -> None:
        """Merge all writes into one so that later reads avoid a shuffle."""
        self._table.replace(self._table.read())


class RedisOnlineStore:
    """An online store backed by a server that supports Redis hash commands.

    ``client_factory`` is called once per task. It must return a client that provides ``pipeline()`` and ``close()``
    and decodes responses to strings, such as ``redis.Redis(host, decode_responses=True)``.
    """

    def __init__(
        self, client_factory: Callable[[], Any], keys_per_round_trip: int = 1000
    ):
        self._connect = client_factory
        self._keys_per_round_trip = keys_per_round_trip

    def write(self, hashes: DataFrame, write_id: str | None = None) -> None:
        """Send one ``HSET`` per key. The command is idempotent, so ``write_id`` is not needed."""
        client_factory = self._connect
        chunk_size = self._keys_per_round_trip

        def write_partition(rows: Iterable[Row]) -> None:
            client, rows = client_factory(), iter(rows)
            try:
                while chunk := list(islice(rows, chunk_size)):
                    pipeline = client.pipeline(transaction=False)
                    for key, fields in chunk:
                        pipeline.hset(key, mapping=fields)
                    pipeline.execute()
            finally:
                client.close()

        hashes.select("store_key", "hash_fields").foreachPartition(write_partition)

    def fetch(self, entities: DataFrame) -> DataFrame:
        """Fetch each distinct key once, using pipelined ``HGETALL`` commands."""
        client_factory = self._connect
        chunk_size = self._keys_per_round_trip

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            client = client_factory()
            try:
                keys = (key for batch in batches for key in batch["store_key"])
                while chunk := list(islice(keys, chunk_size)):
                    pipeline = client.pipeline(transaction=False)
                    for key in chunk:
                        pipeline.hgetall(key)
                    hits = [
                        (key, fields)
                        for key, fields in zip(chunk, pipeline.execute())
                        if fields
                    ]
                    yield pd.DataFrame(hits, columns=["store_key", "hash_fields"])
            finally:
                client.close()

        return (
            _to_store_keys(entities)
            .dropna()
            .distinct()
            .mapInPandas(fetch_partition, HASH_SCHEMA)
        )


def open_online_store(spark: SparkSession, uri: str) -> OnlineStore:
    """Open the store at a directory path or a ``redis://`` or ``rediss://`` URL (needs the redis package on executors)."""
    if not uri.startswith(("redis://", "rediss://")):
        return FileOnlineStore(spark, uri)

    def create_client() -> Any:
        import redis

        return redis.Redis.from_url(uri, decode_responses=True)

    return RedisOnlineStore(create_client)


def _to_store_keys(entities: DataFrame) -> DataFrame:
    return entities.select(store_key(F.col("entity_id")).alias("store_key"))


def _merge_hash_writes(writes: DataFrame) -> DataFrame:
    """Merge each key's hashes, keeping the latest value per field. A key has at most one row per table directory."""

    def merge_fields(acc: Column, update: Column) -> Column:
        return F.map_zip_with(acc, update, lambda _, old, new: F.coalesce(new, old))

    sorted_writes = F.array_sort(
        F.collect_list(F.struct(WRITE_NO_COLUMN, "hash_fields")),
        lambda a, b: F.signum(a[WRITE_NO_COLUMN] - b[WRITE_NO_COLUMN]).cast("int"),
    )
    merged_fields = F.aggregate(
        sorted_writes["hash_fields"],
        F.create_map().cast("map<string,string>"),
        merge_fields,
    )
    return writes.groupBy("store_key").agg(merged_fields.alias("hash_fields"))
