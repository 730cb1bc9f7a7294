"""Streaming job tests. Each job processes several micro-batches and is recreated between runs to simulate a restart."""

import random
import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.faults import fail_once
from tests.rows import FileStreamSource, MessageStreamSource, assert_rows, payload
from tidemark.plans.messages import decode_valid_events
from tidemark.schemas import (
    BATCH_REQUEST_SCHEMA,
    EVENT_SCHEMA,
    FEATURE_SCHEMA,
    HASH_SCHEMA,
    LABEL_COLUMNS,
    LABEL_SCHEMA,
    RECENCY_ORDER_COLUMNS,
    TIMING_SCHEMA,
)
from tidemark.sources.merge_table import MergeTable
from tidemark.sources.online_store import FileOnlineStore
from tidemark.streaming.monitors import LatencyMonitor, RejectCounter
from tidemark.streaming.runner import run_stream
from tidemark.streaming.serving import BatchLookupJob, LatestFeaturesJob
from tidemark.streaming.training import StreamingTrainingSet

ARRIVED_EVENTS_SCHEMA = (
    f"msg_partition bigint, msg_offset bigint, arrival_ms bigint, {EVENT_SCHEMA}"
)


@pytest.fixture
def feed(spark, tmp_path):
    return lambda schema, name="input": FileStreamSource(spark, tmp_path / name, schema)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that creates, runs and returns a job. All calls in a test share one job directory."""

    def run_job(job_class, *inputs, **options):
        job = job_class(spark, str(tmp_path / "job"), **options)
        job.run(*inputs)
        return job

    return run_job


def test_micro_batch_is_persisted_to_disk_then_unpersisted(feed, tmp_path):
    events, captured_batches = feed(EVENT_SCHEMA), []
    events.add(("a", 1.0, 1, 10))
    run_stream(
        events.stream,
        lambda batch_df, write_id: captured_batches.append(
            (batch_df, batch_df.storageLevel)
        ),
        str(tmp_path / "job"),
    )
    ((batch_df, storage_level),) = captured_batches
    assert storage_level.useDisk and not storage_level.useMemory
    assert not batch_df.storageLevel.useDisk


def test_small_label_batch_prunes_feature_files(feed, run, tiny_tasks, monkeypatch):
    labels = feed(LABEL_SCHEMA, "labels")
    features = feed(FEATURE_SCHEMA, "features")
    file_counts = []
    features.add(*[(str(i), 1.0, 1, 0) for i in range(400)])
    run(StreamingTrainingSet, labels.stream, features.stream)
    original_read = MergeTable.read_unmerged

    def spy_read_unmerged(table, wanted):
        file_counts.append(
            (
                len(original_read(table, wanted).inputFiles()),
                len(original_read(table).inputFiles()),
            )
        )
        return original_read(table, wanted)

    monkeypatch.setattr(MergeTable, "read_unmerged", spy_read_unmerged)
    labels.add(("7", 5, 1))
    assert_rows(
        run(StreamingTrainingSet, labels.stream, features.stream).read(),
        [("7", 5, 1, 1.0, 1, 0)],
    )
    assert file_counts[0] == (1, 32)


def test_reject_counts_persist_across_restarts(spark, tmp_path, run):
    topic = MessageStreamSource(spark, tmp_path / "topic")
    # The malformed payloads are synthetic test data.
    topic.send((0, "{"), (300_000, payload("a", 1.0, 1, 0)))
    assert_rows(
        run(RejectCounter, topic.stream).read(), [(0, 1, 1, 1), (300_000, 1, 0, 1)]
    )
    topic.send((1, None))
    assert_rows(
        run(RejectCounter, topic.stream).read(), [(0, 2, 2, 2), (300_000, 1, 0, 2)]
    )


def test_latency_metrics_persist_across_restarts(feed, run):
    timings = feed(TIMING_SCHEMA)
    timings.add((1, True, 0, True, 1, 0, 999), (1, True, 1, False, 1, 0, None))
    assert_rows(
        run(LatencyMonitor, timings.stream).read(), [(0, True, 0, 1, None, None, None)]
    )
    timings.add(*[(2, True, n, False, 1, 0, n) for n in range(1, 11)])
    assert_rows(
        run(LatencyMonitor, timings.stream).read(), [(0, True, 10, 1, 5, 10, 10)]
    )


def test_late_update_does_not_overwrite_latest_row(feed, run):
    updates = feed(FEATURE_SCHEMA)
    updates.add(("a", 1.0, 1, 20), ("b", 1.0, 1, 20))
    run(LatestFeaturesJob, updates.stream)
    updates.add(("a", 9.0, 9, 19), ("b", 1.0, 2, 20))
    assert_rows(
        run(LatestFeaturesJob, updates.stream).read(),
        [("a", 1.0, 1, 20), ("b", 1.0, 2, 20)],
    )


def test_requests_are_served_once_from_store_state_at_processing_time(
    spark, table, tmp_path, feed, run
):
    requests = feed(BATCH_REQUEST_SCHEMA)
    store = FileOnlineStore(spark, str(tmp_path / "store"))
    store.write(table(HASH_SCHEMA, [("features:a", {"eventType": "x"})]))
    requests.add((1, 0, ["z", "a"], True), (2, 0, ["z"], False), (3, 0, [], True))
    run(BatchLookupJob, requests.stream, store)
    store.write(table(HASH_SCHEMA, [("features:a", {"eventType": "0"})]))
    requests.add((4, 0, ["a", "a"], True))

    job = run(BatchLookupJob, requests.stream, store)
    assert_rows(job.failures(), [(1, 1, "a")])
    assert_rows(
        job.answers(),
        [
            (2, 0, "z", 0.0, 0, 0, False),
            *[(4, pos, "a", 0.0, 0, 0, True) for pos in (0, 1)],
        ],
    )


def test_streaming_training_set_matches_full_rebuild(feed, run, monkeypatch):
    rng = random.Random(12)
    labels = [
        (rng.choice(["a", "b", "c", None]), rng.choice([None, *range(9)]), 1)
        for _ in range(60)
    ]
    features = [
        (rng.choice("ab"), float(rng.randrange(3)), rng.randrange(3), rng.randrange(9))
        for _ in range(18)
    ]
    label_source = feed(LABEL_SCHEMA, "labels")
    feature_source = feed(FEATURE_SCHEMA, "features")
    for batch_index in range(2):
        label_source.add(*labels[batch_index::3])
    for batch_index in range(3):
        feature_source.add(*features[batch_index::3])
    monkeypatch.setattr(MergeTable, "upsert", fail_once(MergeTable.upsert, after=3))
    with pytest.raises(StreamingQueryException):
        run(StreamingTrainingSet, label_source.stream, feature_source.stream)
    label_source.add(*labels[2::3])

    def compute_expected_row(entity, label_ts, label):
        candidates = [
            (t, amount, event_type)
            for e, amount, event_type, t in features
            if e == entity and label_ts is not None and t <= label_ts
        ]
        return entity, label_ts, label, *max(candidates, default=(None, None, None))

    training_df = run(
        StreamingTrainingSet, label_source.stream, feature_source.stream
    ).read()
    assert_rows(
        training_df.select(*LABEL_COLUMNS, *RECENCY_ORDER_COLUMNS),
        [compute_expected_row(*label) for label in labels],
    )
