"""Tests for the ingest jobs. All invalid payloads are synthetic."""

import time
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.faults import SimulatedOutage, fail_once
from tests.rows import (
    FileStreamSource,
    MessageStreamSource,
    arrow_table,
    assert_rows,
    list_data_files,
    payload,
)
from tests.stores import capture_console_output, make_fake_server_store
from tidemark.contract import EVENT_CONTRACT
from tidemark.jobs.history import reconcile_writes
from tidemark.jobs.ingest import (
    Outputs,
    ingest_live,
    ingest_messages,
    write_feature_updates,
    list_rejects,
    open_quarantine,
    replay_quarantine,
)
from tidemark.jobs.rejects import quarantine_rejects, replay_repaired
from tidemark.operators.lookups import decode_store
from tidemark.operators.validation import valid_events
from tidemark.plans.ingest import events_to_stores, live_broker_ingest_job
from tidemark.plans.messages import decode_valid_events
from tidemark.schemas import (
    EVENT_SCHEMA,
    FEATURE_COLUMNS,
    FEATURE_SCHEMA,
    MESSAGE_SCHEMA,
    UPDATE_SCHEMA,
)
from tidemark.sources.history import History
from tidemark.sources.online_store import FileOnlineStore
from tidemark.sources.quarantine import Quarantine
from tidemark.streaming.fanout import console_sink
from tidemark.streaming.ingest import IngestJob
from tidemark.streaming.runner import ONE_BATCH, Schedule

RENAMED_FIELD_PAYLOAD = payload("a", 9.0, 1, 0).replace("amount", "amt")
FIRST_WINDOW = ("a", 3.0, 3, 900)
LAST_WINDOWS = [("a", 12.0, 2, 7), ("b", 5.0, 1, 61_000)]

parametrize_stores = pytest.mark.parametrize(
    "outputs", ["files", "server"], indirect=True
)


@pytest.fixture
def outputs(request, spark, tmp_path):
    use_server = getattr(request, "param", "files") == "server"
    store = (
        make_fake_server_store(tmp_path / "online")
        if use_server
        else FileOnlineStore(spark, str(tmp_path / "online"))
    )
    return Outputs(str(tmp_path / "history"), store, str(tmp_path / "log"))


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def topic(spark, tmp_path):
    """Return a two-batch topic. The second window of "a" spans both batches and has older events than the first."""
    topic = MessageStreamSource(spark, tmp_path / "topic")
    first = payload("a", 1.0, 3, 900)
    second = payload("a", 2.0, 1, 800)
    third = payload("a", 4.0, 2, 7)
    topic.send(
        (0, first), (29_999, second), (30_000, third), (30_001, RENAMED_FIELD_PAYLOAD)
    )
    topic.send(
        (40_000, third),
        (59_999, third),
        (60_000, None),
        (61_000, payload("b", 5.0, 1, 61_000)),
    )
    return topic


def assert_outputs_written(spark, outputs, expected_history, expected_online):
    assert_rows(History(spark, outputs.history_root).read(), expected_history)
    entities_df = spark.sql("SELECT explode(array('a', 'b', 'c')) AS entity_id")
    assert_rows(
        decode_store(outputs.online_store.fetch(entities_df)).select(*FEATURE_COLUMNS),
        expected_online,
    )
    expected_lines = [
        ("user={} totalAmount={} eventType={} timestamp={}".format(*row),)
        for row in expected_history
    ]
    assert_rows(spark.read.text(outputs.log_folder), expected_lines)


@parametrize_stores
def test_writes_windows_to_all_sinks_and_quarantines_rejects(
    spark, topic, outputs, state
):
    assert ingest_messages(topic.stream, outputs, state) == 2
    assert_outputs_written(spark, outputs, [FIRST_WINDOW, *LAST_WINDOWS], LAST_WINDOWS)
    rejects_df = (
        open_quarantine(spark, state)
        .read()
        .select("contract_version", "reason", "payload")
    )
    assert_rows(
        rejects_df,
        [
            (1, "missing/non-numeric amount", RENAMED_FIELD_PAYLOAD),
            (1, "malformed JSON", None),
        ],
    )


@parametrize_stores
def test_handles_out_of_order_messages(spark, topic, outputs, state):
    topic.send((5, payload("a", 0.5, 1, 0)))
    ingest_messages(topic.stream, outputs, state)
    assert_outputs_written(
        spark, outputs, [("a", 3.5, 3, 900), *LAST_WINDOWS], LAST_WINDOWS
    )


@parametrize_stores
def test_late_message_corrects_closed_window_without_updating_online_store(
    spark, topic, outputs, state
):
    topic.send((5, payload("a", 0.5, 1, 86_400_000)))
    ingest_messages(topic.stream, outputs, state, disorder_ms=0)
    assert_outputs_written(
        spark, outputs, [("a", 3.5, 3, 86_400_000), *LAST_WINDOWS], LAST_WINDOWS
    )
    reconciliation_df = reconcile_writes(History(spark, outputs.history_root))
    assert_rows(
        reconciliation_df,
        [("ingest", date(1970, 1, 1), 2, 2), ("ingest", date(1970, 1, 2), 1, 1)],
    )


@parametrize_stores
def test_message_after_final_flush_adds_to_online_total(
    spark, tmp_path, outputs, state
):
    topic = MessageStreamSource(spark, tmp_path / "topic")
    for event in (payload("a", 10.0, 3, 5), payload("a", 1.0, 1, 4)):
        topic.send((100, event))
        ingest_messages(topic.stream, outputs, state)
    assert_outputs_written(spark, outputs, [("a", 11.0, 3, 5)], [("a", 11.0, 3, 5)])


@pytest.mark.parametrize(
    ("idle_ms", "deliveries"), [(600_000, [[11.0]]), (60_000, [[10.0], [11.0]])]
)
def test_partition_missing_from_batch_holds_watermark_until_idle_timeout(
    spark, tmp_path, state, idle_ms, deliveries
):
    topic = FileStreamSource(spark, tmp_path / "topic", MESSAGE_SCHEMA)
    written_batches = []
    topic.add((0, 0, 20, None, "{}"), (0, 1, 10, None, payload("a", 10.0, 3, 5)))
    topic.add((1, 0, 90_000, None, "{}"))
    topic.add((1, 1, 20, None, payload("a", 1.0, 1, 4)))

    def record_batch(df, write_id):
        written_batches.append([row.total_amount for row in df.collect()])

    job = IngestJob(
        spark,
        state,
        [record_batch],
        open_quarantine(spark, state),
        disorder_ms=0,
        idle_ms=idle_ms,
    )
    job.run(topic.stream)
    job.flush()
    assert written_batches == deliveries


def test_ordered_backlog_emits_windows_before_final_flush(spark, topic, outputs, state):
    ingest_messages(topic.stream, outputs, state, keep_open=True)
    assert_outputs_written(spark, outputs, [FIRST_WINDOW], [FIRST_WINDOW])


def test_large_flush_writes_in_ranges_and_resumes_after_failure(
    spark, tmp_path, state, configure
):
    configure("spark.tidemark.taskRows", "5")
    configure("spark.sql.shuffle.partitions", "1")
    topic = MessageStreamSource(spark, tmp_path / "topic")
    written_batches = []
    topic.send(*[(i * 1000, payload("a", 1.0, 1, 0)) for i in range(270)])
    flaky_sink = fail_once(
        lambda df, write_id: written_batches.append(
            sorted(row.write_seq for row in df.collect())
        ),
        1,
    )
    job = IngestJob(spark, state, [flaky_sink], open_quarantine(spark, state))
    job.run(topic.stream)
    with pytest.raises(SimulatedOutage):
        job.flush()
    job.flush()
    assert written_batches == [
        [0, 30_000, 60_000],
        [90_000, 120_000, 150_000],
        [180_000, 210_000, 240_000],
    ]


@parametrize_stores
def test_last_write_wins_across_jobs(spark, tmp_path, outputs, state):
    topic = MessageStreamSource(spark, tmp_path / "topic")
    update_source = FileStreamSource(spark, tmp_path / "updates", UPDATE_SCHEMA)
    topic.send((10**12, payload("a", 10.0, 1, 5)))
    update_source.add((1, "a", 99.0, 1, 6, 0))
    ingest_messages(topic.stream, outputs, state)
    write_feature_updates(update_source.stream, outputs, str(tmp_path / "land"))
    assert_outputs_written(
        spark, outputs, [("a", 10.0, 1, 5), ("a", 99.0, 1, 6)], [("a", 99.0, 1, 6)]
    )


def test_quarantine_replay_is_idempotent(spark, topic, outputs, state, monkeypatch):
    topic.send(
        (1, RENAMED_FIELD_PAYLOAD),
        (95_000, RENAMED_FIELD_PAYLOAD.replace('"a"', '"c"')),
    )
    ingest_messages(topic.stream, outputs, state)
    relaxed_contract = EVENT_CONTRACT.relaxed("amount", alias="amt")
    monkeypatch.setattr(History, "amend", fail_once(History.amend))
    with pytest.raises(SimulatedOutage):
        replay_quarantine(spark, outputs, state, relaxed_contract)
    for _ in range(2):
        assert replay_quarantine(spark, outputs, state, relaxed_contract).count() == 3
    expected_online = [("a", 21.0, 2, 7), LAST_WINDOWS[1], ("c", 9.0, 1, 0)]
    assert_outputs_written(
        spark, outputs, [("a", 12.0, 3, 900), *expected_online], expected_online
    )
    rejects_df = list_rejects(spark, state).select("rejected_so_far", "held")
    assert_rows(rejects_df, [(1, False), (2, True), (3, False), (4, False)])


def test_published_events_are_windowed_by_event_time(spark, tmp_path):
    events = [
        ("a", 1.0, 3, 0),
        ("a", 2.0, 1, 29_999),
        ("a", 4.0, 2, 30_000),
        ("b", 8.0, 1, -1),
        (None, 9.0, 1, 0),
    ]
    pq.write_table(
        arrow_table(EVENT_SCHEMA, events), tmp_path / "entity_events.parquet"
    )
    assert_rows(
        events_to_stores(spark, str(tmp_path)),
        [("a", 4.0, 2, 30_000, 2, 7.0), ("b", 8.0, 1, -1, 1, 8.0)],
    )


def test_console_sink_prints_all_rows(table, tmp_path, monkeypatch):
    read_console_lines = capture_console_output(tmp_path / "console", monkeypatch)
    console_sink()(
        table(FEATURE_SCHEMA, [("a", 1.0, 1, number) for number in range(1000, 1400)]),
        "batch-0",
    )
    assert read_console_lines() == [
        f"user=a totalAmount=1.0 eventType=1 timestamp={number}"
        for number in range(1000, 1400)
    ]


def test_lagging_partition_keeps_windows_open(spark, tmp_path, outputs, state):
    topic = FileStreamSource(spark, tmp_path / "topic", MESSAGE_SCHEMA)
    event = payload("a", 1.0, 1, 0)
    topic.add((0, 0, 90_000, None, "{}"), (0, 1, 10, None, event))
    topic.add((1, 1, 20, None, event))
    ingest_messages(topic.stream, outputs, state, disorder_ms=0)
    assert_outputs_written(spark, outputs, [("a", 2.0, 1, 0)], [("a", 2.0, 1, 0)])


@parametrize_stores
def test_restart_preserves_open_windows_and_written_files(
    spark, topic, outputs, state, tmp_path
):
    assert ingest_messages(topic.stream, outputs, state, ONE_BATCH, disorder_ms=0) == 1
    assert_outputs_written(spark, outputs, [FIRST_WINDOW], [FIRST_WINDOW])
    files_before_restart = list_data_files(tmp_path / "history")

    for _ in range(2):
        assert ingest_messages(topic.stream, outputs, state, disorder_ms=0) == 2
        assert_outputs_written(
            spark, outputs, [FIRST_WINDOW, *LAST_WINDOWS], LAST_WINDOWS
        )
    assert files_before_restart < list_data_files(tmp_path / "history")


def test_restart_does_not_repeat_completed_flush(spark, topic, state):
    batch_sizes = []
    for _ in range(2):
        job = IngestJob(
            spark,
            state,
            [lambda df, write_id: batch_sizes.append(df.count())],
            open_quarantine(spark, state),
        )
        job.run(topic.stream)
        job.flush()
    assert batch_sizes == [1, 2]


@pytest.mark.parametrize("deliveries", [0, 1, 2])
def test_failure_between_sinks_causes_no_data_loss_or_duplicates(
    spark, topic, outputs, state, monkeypatch, deliveries
):
    monkeypatch.setattr(History, "append", fail_once(History.append, after=deliveries))
    with pytest.raises((StreamingQueryException, SimulatedOutage)):
        ingest_messages(topic.stream, outputs, state, disorder_ms=0)
    topic.send((95_000, payload("c", 1.0, 1, 0)))
    assert ingest_messages(topic.stream, outputs, state, disorder_ms=0) == 2
    expected_online = [*LAST_WINDOWS, ("c", 1.0, 1, 0)]
    assert_outputs_written(
        spark, outputs, [FIRST_WINDOW, *expected_online], expected_online
    )


def test_processing_time_windows_are_emitted_while_topic_is_idle(
    spark, tmp_path, outputs, state
):
    topic = MessageStreamSource(spark, tmp_path / "topic")
    deadline = time.monotonic() + 90
    topic.send((0, payload("a", 1.0, 1, 5)), (99_000, payload("a", 2.0, 2, 6)))

    def should_stop(query):
        return (
            any((tmp_path / "history").glob("features/date=*/*.parquet"))
            or time.monotonic() > deadline
        )

    assert (
        ingest_live(
            topic.stream,
            outputs,
            state,
            Schedule(should_stop, interval_s=1, drain=False),
            window_ms=2000,
        )
        == 0
    )
    assert_outputs_written(spark, outputs, [("a", 3.0, 2, 6)], [("a", 3.0, 2, 6)])


def test_live_job_recovers_from_first_batch_failure(
    spark, topic, outputs, state, monkeypatch
):
    monkeypatch.setattr(Quarantine, "add", fail_once(Quarantine.add))
    with pytest.raises(StreamingQueryException):
        ingest_live(topic.stream, outputs, state, window_ms=500)
    assert ingest_live(topic.stream, outputs, state, window_ms=500) == 2
    totals_df = (
        History(spark, outputs.history_root)
        .read()
        .groupBy("entity_id")
        .sum("total_amount")
    )
    assert_rows(totals_df, [("a", 15.0), ("b", 5.0)])


def test_live_job_totals_include_all_valid_messages(spark, any_dir):
    expected = dict(
        decode_valid_events(spark, any_dir).groupBy("entity_id").sum("amount").collect()
    )
    result_df = live_broker_ingest_job(spark, any_dir).dropna()
    assert dict(
        result_df.select("entity_id", "history_amount").collect()
    ) == pytest.approx(expected)


@parametrize_stores
def test_fanout_keeps_highest_write_seq_across_batches(
    spark, tmp_path, outputs, state, monkeypatch
):
    update_source = FileStreamSource(spark, tmp_path / "updates", UPDATE_SCHEMA)
    for write_seq in (2, 3, 1):
        update_source.add((write_seq, "a", float(write_seq), 1, -write_seq, 0))
    monkeypatch.setattr(
        outputs.online_store, "write", fail_once(outputs.online_store.write, after=1)
    )
    with pytest.raises(StreamingQueryException):
        write_feature_updates(update_source.stream, outputs, state)
    write_feature_updates(update_source.stream, outputs, state)
    assert_outputs_written(
        spark, outputs, [("a", float(n), 1, -n) for n in (1, 2, 3)], [("a", 3.0, 1, -3)]
    )


def test_replay_releases_only_repaired_messages_from_quarantine(spark, table, tmp_path):
    payloads = [payload("a", 1.0, 2, 5), RENAMED_FIELD_PAYLOAD, "{"]
    messages_df = table(
        MESSAGE_SCHEMA,
        [(offset, 0, 10, None, text) for offset, text in enumerate(payloads)],
    )
    quarantine = Quarantine(spark, str(tmp_path))
    relaxed_contract = EVENT_CONTRACT.relaxed("amount", alias="amt")
    for _ in range(2):
        quarantine_rejects(messages_df, quarantine)
        assert_rows(
            replay_repaired(valid_events(messages_df), quarantine, relaxed_contract),
            [("a", 0, 1, 10.0, 2, 5, 1.0)],
        )
        assert_rows(
            quarantine.read().select("payload"), [(RENAMED_FIELD_PAYLOAD,), ("{",)]
        )
        assert_rows(quarantine.held().select("payload"), [("{",)])
