"""Queries that stream messages or feature rows into the stores and return the resulting contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.contract import EVENT_CONTRACT
from tidemark.jobs.drills import outage_drill, restart_drill
from tidemark.jobs.history import reconcile_writes
from tidemark.jobs.ingest import (
    Outputs,
    ingest_and_export,
    ingest_and_serve,
    ingest_live,
    ingest_messages,
    write_feature_updates,
    publish_events,
    replay_quarantine,
)
from tidemark.jobs.training import read_training_set
from tidemark.operators.lookups import decode_store
from tidemark.plans.history import materialize_history
from tidemark.reports.serving import store_totals
from tidemark.schemas import FEATURE_COLUMNS, MESSAGE_SCHEMA
from tidemark.sources.history import History
from tidemark.sources.online_store import FileOnlineStore
from tidemark.sources.scratch import new_scratch_dir
from tidemark.sources.table_folder import TableFolder
from tidemark.sources.tables import read_table, stream_table
from tidemark.sources.topics import FolderTopic
from tidemark.streaming.runner import run_stream


def feature_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and return the history, with one row per entity and 30-second arrival-time window."""
    outputs = _create_scratch_outputs(spark)
    ingest_messages(
        stream_table(spark, data_dir, "event_messages"),
        outputs,
        new_scratch_dir(spark, "ingest"),
    )
    return History(spark, outputs.history_root).read_dated()


def feature_ingest_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop ingestion midway, restart it and return online and offline store totals."""
    outputs = _create_scratch_outputs(spark)
    restart_drill(
        read_table(spark, data_dir, "event_messages"),
        outputs,
        new_scratch_dir(spark, "ingest"),
    )
    return _read_store_totals(spark, outputs)


def live_broker_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the production job on processing time until it drains the topic, then return totals for both stores.

    The broker and key-value server are replaced with file-backed implementations.
    """
    outputs = _create_scratch_outputs(spark)
    ingest_live(
        stream_table(spark, data_dir, "event_messages"),
        outputs,
        new_scratch_dir(spark, "ingest"),
    )
    return _read_store_totals(spark, outputs)


def events_to_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and ingest stored events, using event time as arrival time, and return totals for both stores."""
    topic = FolderTopic(new_scratch_dir(spark, "topic"))
    outputs = _create_scratch_outputs(spark)
    publish_events(
        read_table(spark, data_dir, "entity_events"), topic, arrival="event_ms"
    )
    ingest_messages(topic.stream(spark), outputs, new_scratch_dir(spark, "ingest"))
    return _read_store_totals(spark, outputs)


def quarantine_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, replay rejects that use ``amt`` for ``amount``, and return store totals with replay counts."""
    outputs = _create_scratch_outputs(spark)
    state_dir = new_scratch_dir(spark, "ingest")
    ingest_messages(stream_table(spark, data_dir, "event_messages"), outputs, state_dir)
    replayed = replay_quarantine(
        spark, outputs, state_dir, EVENT_CONTRACT.relaxed("amount", alias="amt")
    )
    replay_counts = replayed.groupBy("entity_id").agg(
        F.count("*").alias("replayed_events")
    )
    return (
        _read_store_totals(spark, outputs)
        .join(replay_counts, "entity_id", "left")
        .fillna(0, ["replayed_events"])
    )


def history_write_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported and stored row counts per date after a batch job and two streams write to one history."""
    outputs = Outputs(history_root=new_scratch_dir(spark, "history"))
    history = History(spark, outputs.history_root, writer="append")
    history.append(read_table(spark, data_dir, "feature_history"))
    ingest_messages(
        stream_table(spark, data_dir, "event_messages"),
        outputs,
        new_scratch_dir(spark, "ingest"),
    )
    _stream_updates_to(spark, data_dir, outputs)
    return reconcile_writes(history)


def messages_to_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the offline pipeline end to end: ingest the topic into the history and export the labeled training set."""
    messages = stream_table(spark, data_dir, "event_messages")
    labels = read_table(spark, data_dir, "entity_labels")
    output_dir = new_scratch_dir(spark, "training")
    ingest_and_export(
        messages,
        labels,
        materialize_history(spark, data_dir),
        output_dir,
        new_scratch_dir(spark, "ingest"),
    )
    return read_training_set(spark, output_dir)


def messages_to_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the online pipeline end to end: ingest the topic into a copy of the store and serve single-entity lookups."""
    store = FileOnlineStore(spark, new_scratch_dir(spark, "online"))
    store.write(read_table(spark, data_dir, "online_hashes"))
    messages = stream_table(spark, data_dir, "event_messages")
    requests = read_table(spark, data_dir, "single_requests")
    return ingest_and_serve(messages, requests, store, new_scratch_dir(spark, "ingest"))


def source_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic from its earliest offset into an archive and read it back."""
    archive = TableFolder(spark, new_scratch_dir(spark, "archive"), MESSAGE_SCHEMA)
    archive.create()
    run_stream(
        stream_table(spark, data_dir, "event_messages"),
        archive.append,
        new_scratch_dir(spark, "checkpoint"),
    )
    return archive.read()


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the feature update stream to the log, online store and history, and return totals for both stores."""
    return _read_store_totals(
        spark, _stream_updates_to(spark, data_dir, _create_scratch_outputs(spark))
    )


def stream_fanout_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the feature update stream between two sink writes, restart it and return totals for both stores."""
    outputs = _create_scratch_outputs(spark)
    outage_drill(
        stream_table(spark, data_dir, "feature_updates"),
        outputs,
        new_scratch_dir(spark, "checkpoint"),
    )
    return _read_store_totals(spark, outputs)


def sink_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feature updates into a new history and read it back."""
    return _create_streamed_history(spark, data_dir).read_dated()


def stream_history_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-append older rows to a streamed history and return both sets of rows in a single read."""
    history = _create_streamed_history(spark, data_dir)
    history.append(read_table(spark, data_dir, "feature_history"))
    return history.read_dated()


def sink_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feature update stream into an online store and return the stored features."""
    store = FileOnlineStore(spark, new_scratch_dir(spark, "online"))
    _stream_updates_to(spark, data_dir, Outputs(online_store=store))
    return decode_store(store.read()).select(*FEATURE_COLUMNS)


def feature_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feature updates to the log sink and return one log line per row."""
    outputs = _stream_updates_to(
        spark, data_dir, Outputs(log_folder=new_scratch_dir(spark, "log"))
    )
    return spark.read.text(outputs.log_folder).toDF("log_line")


def _create_scratch_outputs(spark: SparkSession) -> Outputs:
    store = FileOnlineStore(spark, new_scratch_dir(spark, "online"))
    return Outputs(
        new_scratch_dir(spark, "history"), store, new_scratch_dir(spark, "log")
    )


def _stream_updates_to(spark: SparkSession, data_dir: str, outputs: Outputs) -> Outputs:
    write_feature_updates(
        stream_table(spark, data_dir, "feature_updates"),
        outputs,
        new_scratch_dir(spark, "land"),
    )
    return outputs


def _create_streamed_history(spark: SparkSession, data_dir: str) -> History:
    outputs = _stream_updates_to(
        spark, data_dir, Outputs(history_root=new_scratch_dir(spark, "history"))
    )
    return History(spark, outputs.history_root)


def _read_store_totals(spark: SparkSession, outputs: Outputs) -> DataFrame:
    return store_totals(
        outputs.online_store.read(), History(spark, outputs.history_root).read()
    )
