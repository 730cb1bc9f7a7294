"""Ingest job that aggregates raw messages into one feature row per entity and arrival-time window.

Open windows are stored as a table of partial aggregates next to the checkpoint instead of relying on a Spark watermark,
which would drop messages from a lagging topic partition and could not emit the final windows at shutdown.
A second table stores the emitted windows, so that a late event can correct its window's row.

Every step writes under an id that is stable across retries, and the job's progress is committed last.
"""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.contract import EVENT_CONTRACT, Contract
from tidemark.functions.times import MINUTE_MS
from tidemark.operators.latest import newest_per_key
from tidemark.operators.narrowing import prefilter_by_keys
from tidemark.operators.skew import get_rows_per_task
from tidemark.operators.validation import valid_events, validate
from tidemark.operators.windows import (
    WINDOW_MS,
    feature_aggregates,
    merge_windows,
    tumbling_windows,
)
from tidemark.schemas import (
    ENTITY_KEY_COLUMNS,
    EVENT_SCHEMA,
    FEATURE_COLUMNS,
    FEATURE_SCHEMA,
    MESSAGE_ID_COLUMNS,
    WINDOW_SCHEMA,
)
from tidemark.sources.journal import Journal
from tidemark.sources.merge_table import WRITE_NO_COLUMN, MergeTable
from tidemark.sources.quarantine import Quarantine
from tidemark.sources.table_folder import TableFolder
from tidemark.streaming.fanout import REPLACES, composite_sink
from tidemark.streaming.progress import Progress
from tidemark.streaming.runner import (
    DRAIN,
    BatchWriter,
    Schedule,
    StreamJob,
    run_stream,
    with_heartbeat,
)

logger = logging.getLogger(__name__)

IDLE_TIMEOUT_MS = 10 * MINUTE_MS

_WINDOW_KEY_COLUMNS = (*ENTITY_KEY_COLUMNS, "window_start")
# Each flush chunk emits this many tasks' worth of events per shuffle partition.
_FLUSH_TASKS = 20


class IngestJob(StreamJob):
    """Validates messages, quarantines invalid ones, and emits each window to the sinks when it closes.

    A window closes once every topic partition has advanced ``disorder_ms`` past its end. A partition that stays idle
    while the others advance ``idle_ms`` beyond it is not waited for. Without ``disorder_ms``, a window waits one extra
    batch and stays open for as long as batches still contain messages that arrived before its end.

    These rules only affect when rows are emitted. A late event corrects its closed window's row in every sink, so
    the sinks converge to the same result regardless of message order, batch boundaries and restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        sinks: Sequence[BatchWriter],
        quarantine: Quarantine,
        disorder_ms: int | None = None,
        window_ms: int = WINDOW_MS,
        contract: Contract = EVENT_CONTRACT,
        idle_ms: int = IDLE_TIMEOUT_MS,
    ):
        super().__init__(spark, state_dir)
        self._output = composite_sink(sinks)
        self._quarantine = quarantine
        self._disorder_ms = disorder_ms
        self._window_ms = window_ms
        self._contract = contract
        self._idle_ms = idle_ms
        self._journal = Journal(spark, self._path("progress"))
        self._open = MergeTable(
            spark, self._path("open"), WINDOW_SCHEMA, merge_windows, private=True
        )
        schema = (
            f"{WINDOW_SCHEMA}, {REPLACES} struct<{FEATURE_SCHEMA}>, write_id string"
        )
        keep_latest = partial(
            newest_per_key, keys=_WINDOW_KEY_COLUMNS, order_by=[WRITE_NO_COLUMN]
        )
        self._landed = MergeTable(
            spark, self._path("landed"), schema, keep_latest, private=True
        )
        schema = f"msg_partition bigint, msg_offset bigint, arrival_ms bigint, {EVENT_SCHEMA}, write_id string"
        self._repaired = TableFolder(spark, self._path("repaired"), schema)
        self._repaired.create()

    def run(self, messages: DataFrame, schedule: Schedule = DRAIN) -> None:
        """Process a stream of messages. Windows that are still open when it stops are kept for the next run."""
        self._recover()
        # Heartbeats have a null offset and must not count as rejected. Only rejected payloads are needed downstream.
        validated_df = (
            validate(messages.drop("msg_key"), self._contract)
            .withColumn(
                "reason", F.when(F.col("msg_offset").isNotNull(), F.col("reason"))
            )
            .withColumn(
                "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
            )
        )
        run_stream(
            validated_df, self._take_batch, self._checkpoint, schedule, skip_empty=False
        )

    def flush(self) -> None:
        """Close all open windows, as at the end of the input. A large backlog is emitted one time range at a time."""
        progress = self._between_batches()
        if progress.reached:
            self._finish_flush(
                self._note(replace(progress, flush=f"flush-{uuid.uuid4().hex}"))
            )

    def replay(self, relaxed_contract: Contract) -> None:
        """Reprocess the quarantined messages that pass ``relaxed_contract``, as if they had been valid on arrival.

        No message is ingested twice, and messages that still fail stay quarantined. The job must not be running.
        """
        progress = self._note(
            replace(self._between_batches(), replay=f"replay-{uuid.uuid4().hex}")
        )
        repaired_df = valid_events(
            self._quarantine.held().select(
                *MESSAGE_ID_COLUMNS, "arrival_ms", "payload"
            ),
            relaxed_contract,
        )
        self._repaired.append(
            repaired_df.withColumn("write_id", F.lit(progress.replay)), progress.replay
        )
        self._finish_replay(progress)

    def replayed_events(self) -> DataFrame:
        """Return the events ingested by all replays."""
        return self._repaired.read().drop("write_id")

    def _take_batch(self, validated_df: DataFrame, write_id: str) -> None:
        prev_progress = Progress(**self._journal.read())
        is_event = F.col("reason").isNull() & F.col("msg_offset").isNotNull()
        arrival_aggs = [
            _count_and_arrival_range(F.lit(True)).alias("rows"),
            _count_and_arrival_range(is_event).alias("events"),
        ]
        partition_stats = (
            validated_df.groupBy("msg_partition")
            .agg(F.count("reason").alias("rejected"), *arrival_aggs)
            .collect()
        )
        if prev_progress.last_batch == write_id or not partition_stats:
            return
        progress = prev_progress.with_messages(
            {str(stats.msg_partition): stats.rows.last for stats in partition_stats},
            self._idle_ms,
        )
        for stats in partition_stats:
            progress = progress.with_events(*stats.events)
        if self._disorder_ms is None:
            cutoff_ms = self._window_start(
                min(
                    [
                        *(stats.rows.first for stats in partition_stats),
                        *prev_progress.reached.values(),
                    ]
                )
            )
        else:
            cutoff_ms = self._window_start(
                min(progress.reached.values()) - self._disorder_ms
            )
        num_accepted = sum(stats.events.number for stats in partition_stats)
        num_rejected = sum(stats.rejected for stats in partition_stats)
        if not (
            num_accepted
            or num_rejected
            or progress.has_open_before(cutoff_ms)
            or prev_progress.batch
        ):
            return

        self._note(replace(prev_progress, batch=write_id))
        if num_rejected:
            version = self._contract.version
            logger.warning(
                "contract v%d rejected %d of %d messages",
                version,
                num_rejected,
                num_accepted + num_rejected,
            )
            self._quarantine.add(validated_df, self._contract, write_id)
        if num_accepted:
            self._open.upsert(self._windows_of(validated_df.filter(is_event)), write_id)
        self._note(
            replace(
                self._close(progress, cutoff_ms, write_id),
                last_batch=write_id,
                batch=None,
            )
        )

    def _close(self, progress: Progress, cutoff_ms: int, write_id: str) -> Progress:
        if progress.has_open_before(cutoff_ms):
            self._land(progress, cutoff_ms, write_id)
            self._open.replace(
                self._open.read().filter(F.col("window_start") >= cutoff_ms),
                f"{write_id}-rest",
            )
        return progress.with_landed(cutoff_ms)

    def _land(self, progress: Progress, cutoff_ms: int, write_id: str) -> None:
        """Persist the closing windows before writing them to the sinks, so that a retry emits the same rows."""
        is_closing = F.col("window_start").between(
            self._window_start(progress.open_from), cutoff_ms - 1
        )
        closing_df = self._open.read().filter(is_closing)
        has_late_events = progress.has_open_before(progress.landed_until)
        if has_late_events:
            previous_df = self._landed.read(
                pick=lambda df: prefilter_by_keys(
                    df.filter(is_closing), closing_df, _WINDOW_KEY_COLUMNS
                )
            )
            previous_df = previous_df.select(
                *closing_df.columns, F.struct(*FEATURE_COLUMNS).alias(REPLACES)
            )
            has_new_events = F.bool_or(F.isnull(REPLACES)).alias("grew")
            closing_df = (
                closing_df.unionByName(previous_df, allowMissingColumns=True)
                .groupBy(*_WINDOW_KEY_COLUMNS)
                .agg(
                    *feature_aggregates(),
                    F.max(REPLACES).alias(REPLACES),
                    has_new_events,
                )
                .filter("grew")
                .drop("grew")
            )
        self._landed.upsert(
            closing_df.withColumn("write_id", F.lit(write_id)), write_id
        )

        output_df = self._landed.read_newest().filter(F.col("write_id") == write_id)
        has_corrections = (
            has_late_events and not output_df.dropna(subset=[REPLACES]).isEmpty()
        )
        columns = [
            *FEATURE_COLUMNS,
            F.col("window_start").alias("write_seq"),
            *([REPLACES] if has_corrections else []),
        ]
        self._output(output_df.select(*columns), write_id)

    def _recover(self) -> Progress:
        progress = Progress(**self._journal.read())
        if progress.replay:
            progress = self._finish_replay(progress)
        return self._finish_flush(progress) if progress.flush else progress

    def _between_batches(self) -> Progress:
        progress = self._recover()
        if progress.batch:
            raise RuntimeError(
                "the job is in the middle of a batch; run it, and let it stop, before doing this"
            )
        return progress

    def _finish_flush(self, progress: Progress) -> Progress:
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        events_per_chunk = (
            _FLUSH_TASKS * get_rows_per_task(self._spark) * num_partitions
        )
        while progress.open_from is not None:
            if not progress.has_open_before(progress.flush_until):
                chunk_ms = (progress.open_to - progress.open_from) // (
                    progress.open_events // events_per_chunk + 1
                )
                cutoff_ms = (
                    self._window_start(progress.open_from + chunk_ms) + self._window_ms
                )
                progress = self._note(replace(progress, flush_until=cutoff_ms))
            self._land(
                progress,
                progress.flush_until,
                f"{progress.flush}-{progress.flush_until}",
            )
            progress = self._note(progress.with_landed(progress.flush_until))
        if progress.flush_until is not None:
            self._open.clear(progress.flush)
        last_window_end = (
            self._window_start(max(progress.reached.values())) + self._window_ms
        )
        return self._note(
            replace(progress.with_landed(last_window_end), flush=None, flush_until=None)
        )

    def _finish_replay(self, progress: Progress) -> Progress:
        self._repaired.complete(progress.replay)
        events = self._repaired.read().filter(F.col("write_id") == progress.replay)
        (stats,) = events.agg(_count_and_arrival_range(F.lit(True))).first()
        if stats.number:
            self._open.upsert(self._windows_of(events), progress.replay)
            self._quarantine.release(events)
            progress = progress.with_events(*stats)
            if progress.landed_until is not None:
                progress = self._close(progress, progress.landed_until, progress.replay)
        logger.info("replayed %d quarantined messages", stats.number)
        return self._note(replace(progress, replay=None))

    def _note(self, progress: Progress) -> Progress:
        self._journal.write(asdict(progress))
        return progress

    def _windows_of(self, events: DataFrame) -> DataFrame:
        """Aggregate events into tumbling windows, sorted by start time so that range scans skip most of each file."""
        windows = tumbling_windows(
            events, clock="arrival_ms", length_ms=self._window_ms
        )
        return windows.sortWithinPartitions("window_start")

    def _window_start(self, time_ms: int) -> int:
        return time_ms - time_ms % self._window_ms


def with_processing_time(messages: DataFrame) -> DataFrame:
    """Add heartbeats and use processing time as arrival time, so windows close on time even if the topic is idle."""
    return with_heartbeat(messages).withColumn(
        "arrival_ms", F.unix_millis(F.current_timestamp())
    )


def _count_and_arrival_range(condition: Column) -> Column:
    """Return a struct with the count and the min and max arrival times of the rows matching ``condition``."""
    arrival_ms = F.when(condition, F.col("arrival_ms"))
    return F.struct(
        F.count(arrival_ms).alias("number"),
        F.min(arrival_ms).alias("first"),
        F.max(arrival_ms).alias("last"),
    )
