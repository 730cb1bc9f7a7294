"""Pipelines that move events from producers to the history and online store, and on to training and serving."""

import logging
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.contract import EVENT_CONTRACT, Contract
from tidemark.jobs.serving import serve_single_requests
from tidemark.jobs.training import export_training_set
from tidemark.operators.validation import encode_events
from tidemark.operators.windows import WINDOW_MS
from tidemark.reports.messages import add_running_reject_count
from tidemark.schemas import MESSAGE_ID_COLUMNS
from tidemark.sources.history import History
from tidemark.sources.online_store import OnlineStore
from tidemark.sources.quarantine import Quarantine
from tidemark.sources.topics import Topic
from tidemark.streaming.fanout import (
    fan_out,
    console_sink,
    history_sink,
    log_sink,
    online_store_sink,
)
from tidemark.streaming.ingest import IDLE_TIMEOUT_MS, IngestJob, with_processing_time
from tidemark.streaming.runner import DRAIN, BatchWriter, Schedule

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outputs:
    """Sink configuration for feature rows. Sinks set to None are skipped."""

    history_root: str | None = None
    online_store: OnlineStore | None = None
    log_folder: str | None = None
    console: bool = False

    def writers(
        self, spark: SparkSession, state_dir: str, job_name: str = "land"
    ) -> list[BatchWriter]:
        """Build one batch writer per sink, in write order. History write reports are attributed to ``job_name``."""
        writers = [console_sink()] if self.console else []
        if self.log_folder is not None:
            writers.append(log_sink(spark, self.log_folder))
        if self.online_store is not None:
            writers.append(
                online_store_sink(
                    spark, self.online_store, posixpath.join(state_dir, "served")
                )
            )
        if self.history_root is not None:
            writers.append(
                history_sink(History(spark, self.history_root, writer=job_name))
            )
        return writers


def publish_events(
    events: DataFrame,
    topic: Topic,
    contract: Contract = EVENT_CONTRACT,
    arrival: str | None = None,
) -> None:
    """Publish typed events to a topic as JSON, keyed by entity and tagged with the contract's schema version.

    For file-based topics, ``arrival`` can name a column of arrival times, so that historical events are ingested
    with their original timing.
    """
    topic.publish(encode_events(events, contract, arrival))


def open_quarantine(spark: SparkSession, state_dir: str) -> Quarantine:
    """Open the quarantine in an ingest job's state directory."""
    return Quarantine(spark, posixpath.join(state_dir, "quarantine"))


def ingest_messages(
    messages: DataFrame,
    outputs: Outputs,
    state_dir: str,
    schedule: Schedule = DRAIN,
    disorder_ms: int | None = None,
    window_ms: int = WINDOW_MS,
    keep_open: bool = False,
    idle_ms: int = IDLE_TIMEOUT_MS,
) -> int:
    """Ingest a message stream into the sinks and return the number of messages rejected across all runs.

    Windows are emitted as the topic advances past them; see :class:`tidemark.streaming.ingest.IngestJob`. Windows
    still open at the end are flushed, unless ``keep_open`` is set or the schedule does not drain the stream, in
    which case they carry over to the next run.
    """
    spark = messages.sparkSession
    quarantine = open_quarantine(spark, state_dir)
    writers = outputs.writers(spark, state_dir, "ingest")
    job = IngestJob(
        spark, state_dir, writers, quarantine, disorder_ms, window_ms, idle_ms=idle_ms
    )
    job.run(messages, schedule)
    if schedule.drain and not keep_open:
        job.flush()
    reject_count = quarantine.read().count()
    logger.info("ingest stopped with %d messages rejected so far", reject_count)
    return reject_count


def ingest_live(
    messages: DataFrame,
    outputs: Outputs,
    state_dir: str,
    schedule: Schedule = DRAIN,
    window_ms: int = WINDOW_MS,
    keep_open: bool = False,
) -> int:
    """Run :func:`ingest_messages` with processing-time windows, as in production."""
    return ingest_messages(
        with_processing_time(messages),
        outputs,
        state_dir,
        schedule,
        0,
        window_ms,
        keep_open,
        idle_ms=0,
    )


def write_feature_updates(
    updates: DataFrame, outputs: Outputs, state_dir: str, schedule: Schedule = DRAIN
) -> None:
    """Write a stream of precomputed feature rows to the sinks."""
    fan_out(
        updates,
        outputs.writers(updates.sparkSession, state_dir, "land"),
        state_dir,
        schedule,
    )


def list_rejects(spark: SparkSession, state_dir: str) -> DataFrame:
    """Return an ingest job's rejected messages with a running count per partition.

    The ``held`` column flags messages that are still quarantined. Safe to call while the job is running.
    """
    quarantine = open_quarantine(spark, state_dir)
    rejects = add_running_reject_count(quarantine.read())
    quarantined_ids = quarantine.held().select(
        *MESSAGE_ID_COLUMNS, F.lit(True).alias("held")
    )
    return rejects.join(quarantined_ids, list(MESSAGE_ID_COLUMNS), "left").fillna(
        False, ["held"]
    )


def replay_quarantine(
    spark: SparkSession,
    outputs: Outputs,
    state_dir: str,
    repair_contract: Contract,
    window_ms: int = WINDOW_MS,
) -> DataFrame:
    """Replay a stopped ingest job's rejected messages that satisfy ``repair_contract``, and correct its outputs.

    Returns all replayed events.
    """
    writers = outputs.writers(spark, state_dir, "replay")
    job = IngestJob(
        spark,
        state_dir,
        writers,
        open_quarantine(spark, state_dir),
        window_ms=window_ms,
    )
    job.replay(repair_contract)
    return job.replayed_events()


def ingest_and_export(
    messages: DataFrame,
    labels: DataFrame,
    history_root: str,
    output_path: str,
    state_dir: str,
) -> int:
    """Ingest a message stream into the history, then export a training set for the labels and return its row count."""
    ingest_messages(messages, Outputs(history_root=history_root), state_dir)
    return export_training_set(labels, history_root, output_path)


def ingest_and_serve(
    messages: DataFrame, requests: DataFrame, store: OnlineStore, state_dir: str
) -> DataFrame:
    """Ingest a message stream into the online store, then serve single-entity requests from it."""
    ingest_messages(messages, Outputs(online_store=store), state_dir)
    return serve_single_requests(requests, store)
