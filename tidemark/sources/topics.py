"""Kafka-backed and file-backed event topics. Both produce rows matching :data:`tidemark.schemas.MESSAGE_SCHEMA`."""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import MESSAGE_SCHEMA
from tidemark.sources.journal import Journal
from tidemark.sources.table_folder import TableFolder
from tidemark.sources.tables import stream_folder

# The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1
_MAX_TASKS = 2**31


class Topic(Protocol):
    """A log of keyed messages."""

    def publish(self, messages: DataFrame) -> None:
        """Publish rows of ``msg_key`` and ``payload``."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Supports one publisher at a time."""

    path: str

    def publish(self, messages: DataFrame) -> None:
        """Add broker-style metadata and append the messages. A missing ``arrival_ms`` column defaults to the current time.

        Each write task gets a new topic partition, which keeps offsets contiguous without shuffling or reading existing data.
        """
        spark = messages.sparkSession
        journal = Journal(spark, posixpath.join(self.path, "_publishes"))
        publish_index = journal.read().get("begun", 0)
        journal.write({"begun": publish_index + 1})
        arrival_ms = (
            F.col("arrival_ms")
            if "arrival_ms" in messages.columns
            else F.unix_millis(F.current_timestamp())
        )
        records = messages.select(
            F.monotonically_increasing_id()
            .bitwiseAND(_ROW_INDEX_MASK)
            .alias("msg_offset"),
            (F.spark_partition_id().cast("bigint") + publish_index * _MAX_TASKS).alias(
                "msg_partition"
            ),
            arrival_ms.alias("arrival_ms"),
            "msg_key",
            "payload",
        )
        TableFolder(spark, self.path, MESSAGE_SCHEMA).append(records)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""
        return stream_folder(spark, self.path, MESSAGE_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages published so far as a batch."""
        return TableFolder(spark, self.path, MESSAGE_SCHEMA).read()


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` connector; ``options`` are passed through to it."""

    servers: str
    name: str = "events"
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        """Publish the messages, partitioned by key. Their arrival time is when the broker receives them."""
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("payload").alias("value")
        )
        records.write.format("kafka").options(**self._options(topic=self.name)).save()

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages from the earliest offset. A hot topic partition is split across several tasks."""
        min_partitions = spark.conf.get("spark.sql.shuffle.partitions")
        options = self._options(
            subscribe=self.name,
            startingOffsets="earliest",
            minPartitions=min_partitions,
        )
        return kafka_records_to_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def open_topic(uri: str) -> Topic:
    """Open the topic at a directory path or at ``kafka://HOST:PORT[,HOST:PORT...][/NAME][?OPTION=VALUE&...]``."""
    if not uri.startswith("kafka://"):
        return FolderTopic(uri)
    parsed_uri = urlsplit(uri)
    return KafkaTopic(
        parsed_uri.netloc,
        parsed_uri.path.strip("/") or KafkaTopic.name,
        dict(parse_qsl(parsed_uri.query)),
    )


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema, using the record timestamp as the arrival time."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.unix_millis("timestamp").alias("arrival_ms"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )
