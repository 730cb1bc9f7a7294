"""Fan out a stream of feature rows to multiple sinks and keep them consistent.

Every sink is idempotent per write id. If a batch fails between two sinks, the retry skips those that already
committed it and writes to the rest. A batch that corrects earlier ones has a ``replaces`` column, which holds
the feature row that each of its rows supersedes, if any.
"""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import feature_log_line
from tidemark.operators.latest import last_write_per_entity, newest_per_key
from tidemark.operators.lookups import encode_store
from tidemark.schemas import FEATURE_COLUMNS, FEATURE_SCHEMA
from tidemark.sources.history import History
from tidemark.sources.merge_table import WRITE_NO_COLUMN, MergeTable
from tidemark.sources.online_store import OnlineStore
from tidemark.sources.table_folder import TableFolder
from tidemark.streaming.runner import DRAIN, BatchWriter, Schedule, run_stream

REPLACES = "replaces"


def fan_out(
    updates: DataFrame,
    sinks: Sequence[BatchWriter],
    checkpoint_dir: str,
    schedule: Schedule = DRAIN,
) -> None:
    """Write a stream of feature rows to every sink. The rows must include ``write_seq``."""
    run_stream(updates, composite_sink(sinks), checkpoint_dir, schedule)


def composite_sink(sinks: Sequence[BatchWriter]) -> BatchWriter:
    """Return a sink that writes each batch to the given sinks in order."""

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        for sink in sinks:
            sink(batch_df, write_id)

    return write_batch


def history_sink(history: History) -> BatchWriter:
    """Return a sink that writes every row to the date-partitioned feature history."""
    history.create()

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        if REPLACES in batch_df.columns:
            history.amend(_replaced(batch_df), batch_df, write_id)
        else:
            history.append(batch_df, write_id)

    return write_batch


def online_store_sink(
    spark: SparkSession, store: OnlineStore, ledger_path: str
) -> BatchWriter:
    """Return a sink that upserts each entity's hash from its row with the highest ``write_seq`` across all batches.

    The latest rows are resolved against a ledger of this sink's writes. Every store backend therefore receives the
    same writes, and sequence numbers from different jobs are never compared: across jobs, the last write wins.
    """
    schema = f"write_seq bigint, {FEATURE_SCHEMA}, write_id string"
    keep_latest = partial(newest_per_key, order_by=["write_seq", WRITE_NO_COLUMN])
    ledger = MergeTable(
        spark, ledger_path, schema, keep_latest, private=True, key="entity_id"
    )

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        latest_df = last_write_per_entity(
            batch_df.select("write_seq", *FEATURE_COLUMNS)
        )
        ledger.upsert(latest_df.withColumn("write_id", F.lit(write_id)), write_id)
        store.write(
            encode_store(
                ledger.read(wanted=batch_df).filter(F.col("write_id") == write_id)
            ),
            write_id,
        )

    return write_batch


def log_sink(spark: SparkSession, path: str) -> BatchWriter:
    """Return a sink that writes one human-readable line per feature row to a directory of text files."""
    log_table = TableFolder(spark, path, "value string", file_format="text")
    log_table.create()

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        if REPLACES in batch_df.columns:
            log_table.amend(
                _format_log_lines(_replaced(batch_df)),
                _format_log_lines(batch_df),
                write_id,
            )
        else:
            log_table.append(_format_log_lines(batch_df), write_id)

    return write_batch


def console_sink() -> BatchWriter:
    """Return a sink that prints every row on the executors. Spark redirects the output to executor stderr."""

    def print_lines(lines: Iterable[Row]) -> None:
        for (line,) in lines:
            print(f"{line}\n", end="", flush=True)

    return lambda batch_df, write_id: _format_log_lines(batch_df).foreachPartition(
        print_lines
    )


def _format_log_lines(df: DataFrame) -> DataFrame:
    return df.select(feature_log_line().alias("value"))


def _replaced(df: DataFrame) -> DataFrame:
    return df.filter(F.col(REPLACES).isNotNull()).select(f"{REPLACES}.*")
