"""Run streaming queries with a ``foreachBatch`` sink."""

import posixpath
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# Receives a micro-batch and its write id, which stays the same when Spark replays the batch after a failure.
BatchWriter = Callable[[DataFrame, str], None]

_POLL_SECONDS = 0.2
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Schedule:
    """Trigger settings and stop condition for a streaming query.

    If ``until`` is given, the query first triggers every ``interval_s`` seconds until that predicate returns true
    for the running query. If ``drain`` is set, it then processes all remaining available input.
    For processing-time windows, the interval should divide the window duration so each gets the same number of batches.
    """

    until: Callable[[StreamingQuery], bool] | None = None
    interval_s: float = 10
    drain: bool = True

    def __post_init__(self) -> None:
        if self.until is None and not self.drain:
            raise ValueError("a schedule must follow its source, drain it, or both")


DRAIN = Schedule()
ONE_BATCH = Schedule(
    until=lambda query: query.lastProgress is not None, interval_s=10**9, drain=False
)


def run_stream(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    checkpoint_path: str,
    schedule: Schedule = DRAIN,
    output_mode: str = "append",
    skip_empty: bool = True,
) -> StreamingQuery:
    """Pass each micro-batch to ``write_batch``, persisted to avoid recomputation, and return the stopped query.

    Skipping empty batches requires a count. Disable ``skip_empty`` if the writer already counts the rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is tied to the checkpoint, so batches from a new checkpoint are never mistaken for replays.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # Compressing a single-batch cache costs more than it saves. This setting only affects this stream.
        batch_df.sparkSession.conf.set(
            "spark.sql.inMemoryColumnarStorage.compressed", "false"
        )
        # Persist to disk: in-memory blocks cannot be evicted while being read and could starve tasks of memory.
        batch_df.persist(StorageLevel.DISK_ONLY)
        try:
            if not skip_empty or batch_df.count():
                write_batch(batch_df, f"{query_id}-{batch_id}")
        finally:
            batch_df.unpersist()

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    if schedule.until is not None:
        interval = f"{round(schedule.interval_s * 1000)} milliseconds"
        query = _run_until(
            writer.trigger(processingTime=interval).start(), schedule.until
        )
    if schedule.drain:
        query = _run_until(writer.trigger(availableNow=True).start(), lambda _: False)
    return query


def with_heartbeat(stream_df: DataFrame) -> DataFrame:
    """Add an all-null row on every trigger so batches keep running and time advances while the source is idle."""
    heartbeat_df = (
        stream_df.sparkSession.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return stream_df.unionByName(heartbeat_df.select(), allowMissingColumns=True)


@contextmanager
def state_on_disk(spark: SparkSession, count_rows: bool = False) -> Iterator[None]:
    """Use the RocksDB state store instead of on-heap state for queries started in this context.

    ``count_rows`` enables state row count metrics, at the cost of an extra read per write.
    """
    settings = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": True,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": count_rows,
    }
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    _apply_spark_conf(spark, settings)
    try:
        yield
    finally:
        _apply_spark_conf(spark, previous_settings)


class StreamJob:
    """A streaming job that stores its tables and checkpoint in one directory. Reusing the directory resumes the job."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self._folder = base_path
        self._checkpoint = self._path("checkpoint")

    def _path(self, name: str) -> str:
        return posixpath.join(self._folder, name)


def _apply_spark_conf(
    spark: SparkSession, settings: Mapping[str, str | bool | None]
) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _run_until(
    query: StreamingQuery, should_stop: Callable[[StreamingQuery], bool]
) -> StreamingQuery:
    def wait_for(condition: Callable[[], bool]) -> None:
        while not query.awaitTermination(_POLL_SECONDS) and not condition():
            pass

    def get_last_batch_id() -> int | None:
        return getattr(query.lastProgress, "batchId", None)

    try:
        wait_for(lambda: should_stop(query))
        # Let any in-flight batch finish, since interrupting it would force a replay.
        completed_batch_id = get_last_batch_id()
        wait_for(
            lambda: not query.status["isTriggerActive"]
            or get_last_batch_id() != completed_batch_id
        )
    finally:
        query.stop()
    return query
