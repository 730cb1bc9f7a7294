"""CLI commands. Each resolves its URIs and paths to sources and sinks, then runs one job."""

import signal
import threading
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.contract import EVENT_CONTRACT
from tidemark.functions.times import DAY_MS, MINUTE_MS, epoch_ms
from tidemark.jobs import history as history_jobs
from tidemark.jobs import ingest as ingest_jobs
from tidemark.jobs import serving as serving_jobs
from tidemark.jobs import training as training_jobs
from tidemark.jobs.ingest import Outputs
from tidemark.operators.validation import valid_events
from tidemark.operators.windows import WINDOW_MS
from tidemark.plans.catalog import QUERIES
from tidemark.reports.latency import compare_access_modes
from tidemark.reports.leakage import leakage_audit
from tidemark.sources.history import History
from tidemark.sources.online_store import FileOnlineStore, open_online_store
from tidemark.sources.tables import stream_folder
from tidemark.sources.topics import open_topic
from tidemark.streaming.monitors import LatencyMonitor, RejectCounter
from tidemark.streaming.runner import DRAIN, Schedule
from tidemark.streaming.serving import BatchLookupJob, LatestFeaturesJob
from tidemark.streaming.training import StreamingTrainingSet
from tidemark.streaming.windows import (
    EventTimeWindows,
    LateEventRouter,
    ResendFreeWindows,
    WatermarkedWindows,
)


def publish(
    spark: SparkSession, events: str, topic: str, arrival: str | None = None
) -> None:
    """Publish typed events to a topic as versioned JSON."""
    ingest_jobs.publish_events(
        spark.read.parquet(events), open_topic(topic), arrival=arrival
    )


def ingest(
    spark: SparkSession,
    topic: str,
    history: str,
    store: str,
    state: str,
    log: str | None = None,
    console: bool = False,
    window_ms: int = WINDOW_MS,
    wall_clock: bool = False,
    disorder_ms: int | None = None,
    keep_open: bool = False,
    follow: bool = False,
) -> None:
    """Validate a topic's messages, aggregate them by arrival-time window, and write to the history and online store."""
    messages = open_topic(topic).stream(spark)
    outputs = Outputs(history, open_online_store(spark, store), log, console)
    if wall_clock:
        ingest_jobs.ingest_live(
            messages, outputs, state, _build_schedule(follow), window_ms, keep_open
        )
    elif follow and disorder_ms is None:
        raise SystemExit(
            "--follow needs --wall-clock or --disorder-ms, to tell when a window is complete"
        )
    else:
        ingest_jobs.ingest_messages(
            messages,
            outputs,
            state,
            _build_schedule(follow),
            disorder_ms,
            window_ms,
            keep_open,
        )


def rejects(spark: SparkSession, state: str, output: str | None = None) -> None:
    """List an ingest job's rejected messages with their reasons and payloads. The job may be running."""
    _deliver(ingest_jobs.list_rejects(spark, state), output)


def replay(
    spark: SparkSession,
    history: str,
    store: str,
    state: str,
    member: str,
    alias: str,
    log: str | None = None,
    window_ms: int = WINDOW_MS,
) -> None:
    """Replay a stopped ingest job's rejected messages with a field alias, and correct its outputs."""
    outputs = Outputs(history, open_online_store(spark, store), log)
    repair_contract = EVENT_CONTRACT.relaxed(member, alias)
    ingest_jobs.replay_quarantine(spark, outputs, state, repair_contract, window_ms)


def land(
    spark: SparkSession,
    updates: str,
    history: str,
    store: str,
    state: str,
    log: str | None = None,
    console: bool = False,
    follow: bool = False,
) -> None:
    """Stream precomputed feature rows into the history and the online store."""
    outputs = Outputs(history, open_online_store(spark, store), log, console)
    ingest_jobs.write_feature_updates(
        stream_folder(spark, updates, schemas.UPDATE_SCHEMA),
        outputs,
        state,
        _build_schedule(follow),
    )


def event_windows(
    spark: SparkSession,
    topic: str,
    state: str,
    policy: str = "correct",
    window_ms: int = WINDOW_MS,
    grace_ms: int = MINUTE_MS,
    follow: bool = False,
    output: str | None = None,
) -> None:
    """Incrementally aggregate a topic's events into features per event-time window."""
    if policy in ("divert", "drop"):
        job = (LateEventRouter if policy == "divert" else WatermarkedWindows)(
            spark, state, grace_ms, window_ms
        )
    else:
        job = (EventTimeWindows if policy == "correct" else ResendFreeWindows)(
            spark, state, window_ms
        )
    job.run(valid_events(open_topic(topic).stream(spark)), _build_schedule(follow))
    _deliver(job.accounts() if policy in ("divert", "drop") else job.read(), output)


def count_rejects(
    spark: SparkSession,
    topic: str,
    state: str,
    follow: bool = False,
    output: str | None = None,
) -> None:
    """Maintain a running count of a topic's rejected messages."""
    job = RejectCounter(spark, state)
    job.run(open_topic(topic).stream(spark), _build_schedule(follow))
    _deliver(job.read(), output)


def append(spark: SparkSession, updates: str, history: str) -> None:
    """Append a batch of feature rows to the history and record the row count per date."""
    History(spark, history, writer="append").append(spark.read.parquet(updates))


def reconcile(spark: SparkSession, history: str, output: str | None = None) -> None:
    """Reconcile each writer's reported row counts per date with the rows stored in the history."""
    _deliver(history_jobs.reconcile_writes(History(spark, history)), output)


def backfill(
    spark: SparkSession, events: str, history: str, first_day: date, last_day: date
) -> None:
    """Recompute a date range of the history from stored events."""
    history_jobs.backfill(
        History(spark, history, writer="backfill"),
        spark.read.parquet(events),
        first_day,
        last_day,
    )


def compact(
    spark: SparkSession,
    history: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> None:
    """Compact the history's date partitions and remove duplicate rows."""
    history_jobs.compact(History(spark, history, writer="compact"), first_day, last_day)


def expire(spark: SparkSession, history: str, cutoff: datetime) -> None:
    """Delete history rows that are not needed for point-in-time lookups at or after the cutoff."""
    history_jobs.expire(History(spark, history, writer="expire"), epoch_ms(cutoff))


def snapshots(
    spark: SparkSession, history: str, output: str, first_day: date, last_day: date
) -> None:
    """Export every entity's end-of-day features."""
    history_jobs.export_snapshots(
        History(spark, history).read(), first_day, last_day, output
    )


def export(
    spark: SparkSession,
    history: str,
    output: str,
    labels: str | None = None,
    time_ordered: bool = False,
) -> None:
    """Export a point-in-time training set. Defaults to one label per entity, at the midpoint of its history."""
    if labels is None:
        training_jobs.export_midpoint_training_set(spark, history, output, time_ordered)
    else:
        training_jobs.export_training_set(
            spark.read.parquet(labels), history, output, time_ordered
        )


def export_trailing(
    spark: SparkSession,
    labels: str,
    events: str,
    output: str,
    look_back_ms: int = 7 * DAY_MS,
) -> None:
    """Export each label with features from its entity's raw events in the lookback window ending at label time."""
    training_jobs.export_trailing_features(
        spark.read.parquet(labels), spark.read.parquet(events), look_back_ms, output
    )


def refresh(
    spark: SparkSession, training_set: str, updates: str, output: str | None = None
) -> None:
    """Refresh an exported training set with new or late-arriving feature rows."""
    _deliver(
        training_jobs.refresh_training_set(
            training_set, spark.read.parquet(updates)
        ).filter("changed"),
        output,
    )


def join_streams(
    spark: SparkSession,
    labels: str,
    updates: str,
    state: str,
    follow: bool = False,
    output: str | None = None,
) -> None:
    """Maintain a training set from streams of labels and feature rows that may arrive in any order."""
    job = StreamingTrainingSet(spark, state)
    streams = stream_folder(spark, labels, schemas.LABEL_SCHEMA), stream_folder(
        spark, updates, schemas.UPDATE_SCHEMA
    )
    job.run(*streams, _build_schedule(follow))
    _deliver(job.read(), output)


def audit(
    spark: SparkSession, labels: str, history: str, output: str | None = None
) -> None:
    """Report for each label whether joining the latest feature value would leak future data."""
    _deliver(
        leakage_audit(spark.read.parquet(labels), History(spark, history).read()),
        output,
    )


def update_store(spark: SparkSession, updates: str, store: str) -> None:
    """Upsert a batch of feature rows into the online store."""
    serving_jobs.apply_updates(
        spark.read.parquet(updates), open_online_store(spark, store)
    )


def rebuild_store(spark: SparkSession, history: str, store: str) -> None:
    """Rebuild every entity's online store hash from its latest history row."""
    serving_jobs.rebuild_store(
        History(spark, history).read(), open_online_store(spark, store)
    )


def repair_store(
    spark: SparkSession,
    history: str,
    store: str,
    overwrite_ties: bool = False,
    output: str | None = None,
) -> None:
    """Rewrite only the online store hashes that are missing, malformed or stale relative to the history."""
    _deliver(
        serving_jobs.repair_store(
            History(spark, history).read(),
            open_online_store(spark, store),
            overwrite_ties,
        ),
        output,
    )


def compact_store(spark: SparkSession, store: str) -> None:
    """Compact a file-based online store so that lookups do not have to merge on read."""
    FileOnlineStore(spark, store).compact()


def keep_newest(
    spark: SparkSession,
    updates: str,
    state: str,
    history: str | None = None,
    follow: bool = False,
    output: str | None = None,
) -> None:
    """Maintain a table of each entity's latest features, optionally bootstrapped from the history."""
    job = LatestFeaturesJob(spark, state)
    if history is not None:
        job.upsert(History(spark, history).read(), write_id="history")
    job.run(
        stream_folder(spark, updates, schemas.UPDATE_SCHEMA), _build_schedule(follow)
    )
    _deliver(job.read(), output)


def get(
    spark: SparkSession, store: str, entities: list[str], output: str | None = None
) -> None:
    """Look up the given entities' features in the online store."""
    _deliver(
        serving_jobs.serve_entities(spark, entities, open_online_store(spark, store)),
        output,
        preview=len(entities),
    )


def answer(
    spark: SparkSession, requests: str, store: str, output: str | None = None
) -> None:
    """Serve a table of single-entity or batch lookup requests from the online store."""
    requests_df = spark.read.parquet(requests)
    serve = (
        serving_jobs.serve_batch_requests
        if "entity_ids" in requests_df.columns
        else serving_jobs.serve_single_requests
    )
    _deliver(serve(requests_df, open_online_store(spark, store)), output)


def answer_stream(
    spark: SparkSession,
    requests: str,
    store: str,
    state: str,
    follow: bool = False,
    output: str | None = None,
) -> None:
    """Serve a stream of batch lookup requests from the online store."""
    job = BatchLookupJob(spark, state)
    job.run(
        stream_folder(spark, requests, schemas.BATCH_REQUEST_SCHEMA),
        open_online_store(spark, store),
        _build_schedule(follow),
    )
    _deliver(job.answers(), output)


def latency(spark: SparkSession, timings: str, output: str | None = None) -> None:
    """Report lookup latency and the speedup from batching for each load test trial."""
    _deliver(compare_access_modes(spark.read.parquet(timings), ["trial_id"]), output)


def watch_latency(
    spark: SparkSession,
    timings: str,
    state: str,
    follow: bool = False,
    output: str | None = None,
) -> None:
    """Maintain hourly latency metrics from a stream of timings."""
    job = LatencyMonitor(spark, state)
    job.run(
        stream_folder(spark, timings, schemas.TIMING_SCHEMA), _build_schedule(follow)
    )
    _deliver(job.read(), output)


def queries(spark: SparkSession) -> None:
    """List the built-in queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name:33}{query_fn.__doc__.splitlines()[0]}")


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a built-in query on a directory of tables."""
    _deliver(QUERIES[name](spark, data), output)


COMMANDS = (
    *(publish, ingest, rejects, replay, land, event_windows, count_rejects),
    *(append, reconcile, backfill, compact, expire, snapshots),
    *(export, export_trailing, refresh, join_streams, audit),
    *(
        update_store,
        rebuild_store,
        repair_store,
        compact_store,
        keep_newest,
        get,
        answer,
        answer_stream,
    ),
    *(latency, watch_latency, queries, query),
)


def _build_schedule(follow: bool) -> Schedule:
    if not follow:
        return DRAIN
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return Schedule(until=lambda _: stop_event.is_set())


def _deliver(df: DataFrame, output: str | None, preview: int = 20) -> None:
    """Write the DataFrame to a new Parquet directory, or show its first rows if ``output`` is None."""
    if output is None:
        df.show(preview, truncate=False)
    else:
        df.write.parquet(output)
