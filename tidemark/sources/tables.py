"""Batch and streaming readers for the input tables, with explicit schemas."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark import schemas
from tidemark.sources.files import Files

TABLE_SCHEMAS = {
    "event_messages": schemas.MESSAGE_SCHEMA,
    "entity_events": schemas.EVENT_SCHEMA,
    "feature_history": schemas.FEATURE_SCHEMA,
    "feature_updates": schemas.UPDATE_SCHEMA,
    "online_hashes": schemas.HASH_SCHEMA,
    "entity_labels": schemas.LABEL_SCHEMA,
    "single_requests": schemas.SINGLE_REQUEST_SCHEMA,
    "batch_requests": schemas.BATCH_REQUEST_SCHEMA,
    "lookup_timings": schemas.TIMING_SCHEMA,
}

# Split a large backlog into batches so a failure reprocesses only one. The default size scales with shuffle partitions.
BATCH_BYTES_CONF_KEY = "spark.tidemark.batchBytes"
_BATCH_BYTES_PER_PARTITION = 256 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``. It may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        posixpath.join(data_dir, f"{name}.parquet")
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the table ``<name>.parquet`` directly from ``data_dir``."""
    return stream_folder(
        spark, posixpath.join(data_dir, f"{name}.parquet"), TABLE_SCHEMAS[name]
    )


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory, oldest first.

    ``max_bytes`` can lower the session's batch size limit but cannot raise it.
    """
    if Files(spark, path).is_file():
        # Spark can stream a directory or a glob but not a single file, so express the file name as a glob.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    batch_bytes = int(
        spark.conf.get(
            BATCH_BYTES_CONF_KEY, str(num_partitions * _BATCH_BYTES_PER_PARTITION)
        )
    )
    batch_bytes = min(batch_bytes, max_bytes or batch_bytes)
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": batch_bytes}
    )
    return spark.readStream.schema(schema).options(**rate_limit).parquet(path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*columns).limit(0)
