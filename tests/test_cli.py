import inspect

import pytest

from tests.comparison import assert_same_rows
from tests.rows import MessageStreamSource, assert_rows, payload
from tests.stores import capture_console_output
from tidemark.cli import main
from tidemark.cli.commands import COMMANDS
from tidemark.cli.options import OPTIONS
from tidemark.operators.lookups import decode_store
from tidemark.plans.catalog import QUERIES
from tidemark.schemas import EVENT_SCHEMA
from tidemark.sources.online_store import FileOnlineStore


@pytest.fixture
def tidemark(spark, small_dir, tmp_path, capsys):
    """Run a CLI command and return its stdout. ``@name`` resolves to a sample table, ``./name`` to a temporary path."""

    def resolve_path(arg):
        if arg.startswith("@"):
            return f"{small_dir}/{arg[1:]}.parquet"
        return str(tmp_path / arg) if arg.startswith("./") else arg

    def run(command_line):
        main([resolve_path(arg) for arg in command_line.split()])
        return capsys.readouterr().out

    return run


def test_end_to_end_ingest_lookup_and_training_export(
    spark, table, tmp_path, tidemark, monkeypatch
):
    read_console_lines = capture_console_output(tmp_path / "console", monkeypatch)
    table(EVENT_SCHEMA, [("a", 1.5, 1, 10), ("a", 2.0, 3, 20)]).write.parquet(
        str(tmp_path / "events")
    )
    tidemark("publish --events ./events --topic ./topic")
    tidemark(
        "ingest --topic ./topic --history ./history --store ./store --state ./state --console"
    )
    assert read_console_lines() == ["user=a totalAmount=3.5 eventType=3 timestamp=20"]
    assert "|3.5 " in tidemark("get --store ./store --entities nobody a")
    tidemark("export --history ./history --output ./training")
    assert_rows(
        spark.read.parquet(str(tmp_path / "training")), [("a", 20, 1, 3.5, 3, 20)]
    )


@pytest.mark.parametrize("first_stop", ["", "--keep-open"])
def test_mid_window_restart_leaves_one_row_and_replay_corrects_it(
    spark, tmp_path, tidemark, caplog, first_stop
):
    topic = MessageStreamSource(spark, tmp_path / "topic")
    path_args = "--history ./history --store ./store --state ./state"

    def assert_stored(row):
        assert_rows(
            spark.read.parquet(str(tmp_path / "history/features")).drop("date"), [row]
        )
        assert_rows(
            decode_store(FileOnlineStore(spark, str(tmp_path / "store")).read()),
            [(*row, 0, False)],
        )

    topic.send(
        (100, payload("a", 10.0, 3, 5)),
        (150, payload("a", 4.0, 1, 9).replace("amount", "amt")),
    )
    tidemark(f"ingest --topic ./topic {path_args} {first_stop}")
    topic.send((200, payload("a", 1.0, 1, 4)))
    tidemark(f"ingest --topic ./topic {path_args}")
    assert_stored(("a", 11.0, 3, 5))
    assert (
        f"ingest added 1 rows to file:{tmp_path}/history/features/date=1970-01-01"
        in caplog.messages
    )

    assert "missing/non-numeric amount" in tidemark("rejects --state ./state")
    tidemark(f"replay {path_args} --member amount --alias amt")
    assert_stored(("a", 15.0, 3, 9))
    tidemark("reconcile --history ./history --output ./report")
    assert_rows(
        spark.read.parquet(str(tmp_path / "report")).drop("feature_date"),
        [("ingest", 1, 1)],
    )


def test_commands_that_print_a_table_accept_output_option():
    table_commands = [
        command for command in COMMANDS if "_deliver(" in inspect.getsource(command)
    ]
    assert len(table_commands) > 10 and all(
        "output" in inspect.signature(command).parameters for command in table_commands
    )


@pytest.fixture
def assert_gives(spark, small_dir, tmp_path):
    """Assert that a DataFrame or Parquet directory matches a catalog query, ignoring columns only the query adds."""

    def assert_matches_query(actual, query_name):
        actual = (
            spark.read.parquet(str(tmp_path / actual))
            if isinstance(actual, str)
            else actual
        )
        expected = (
            QUERIES[query_name](spark, small_dir)
            .drop("changed", "carried", "feature_date")
            .toArrow()
        )
        assert_same_rows(actual.select(*expected.column_names).toArrow(), expected)

    return assert_matches_query


def test_store_commands_match_catalog_queries(spark, tmp_path, tidemark, assert_gives):
    tidemark(
        "land --updates @feature_updates --history ./history --store ./streamed --state ./state"
    )
    assert_gives("history/features", "sink_history_stream")
    tidemark("update-store --updates @feature_updates --store ./batched")
    tidemark("update-store --updates @feature_updates --store ./batched")
    tidemark("compact-store --store ./batched")
    for name in ("streamed", "batched"):
        assert_gives(
            decode_store(FileOnlineStore(spark, str(tmp_path / name)).read()),
            "sink_latest_upsert",
        )
    assert "|true" in tidemark(
        "answer-stream --requests @batch_requests --store ./batched --state ./lookups"
    )


def test_batch_commands_match_catalog_queries(small_dir, tidemark, assert_gives):
    tidemark("append --updates @feature_history --history ./history")
    tidemark("compact --history ./history")
    tidemark(
        "export --labels @entity_labels --history ./history --output ./training --time-ordered"
    )
    tidemark("refresh --training-set ./training --updates @feature_updates")
    assert_gives("training", "training_set_refresh")
    tidemark(
        "export-trailing --labels @entity_labels --events @entity_events --output ./trailing"
    )
    assert_gives("trailing", "trailing_features_job")
    tidemark("audit --labels @entity_labels --history ./history --output ./audit")
    assert_gives("audit", "leakage_audit_job")
    tidemark(
        "snapshots --history ./history --output ./snapshots --first-day 2025-03-01 --last-day 2025-03-28"
    )
    assert_gives("snapshots", "daily_feature_snapshots")
    tidemark("rebuild-store --history ./history --store ./store")
    tidemark("repair-store --history ./history --store ./store")
    tidemark("answer --requests @batch_requests --store ./store --output ./answers")
    assert_gives("answers", "collect_in_request_order")
    tidemark("latency --timings @lookup_timings --output ./latency")
    assert_gives("latency", "latency_report_job")
    tidemark(f"query --name reject_counts --data {small_dir} --output ./counts")
    assert_gives("counts", "reject_counts")
    tidemark("append --updates @feature_history --history ./expired")
    tidemark("expire --history ./expired --cutoff 2025-03-15")
    assert_gives("expired/features", "history_retention")
    tidemark("append --updates @feature_history --history ./filled")
    tidemark(
        "backfill --events @entity_events --history ./filled --first-day 2025-03-22 --last-day 2025-03-28"
    )
    assert_gives("filled/features", "history_backfill")


@pytest.mark.parametrize(
    "line",
    [
        "event-windows --topic @event_messages",
        "event-windows --topic @event_messages --policy divert --grace-ms 1000",
        "count-rejects --topic @event_messages",
        "keep-newest --updates @feature_updates",
        "join-streams --labels @entity_labels --updates @feature_updates",
        "watch-latency --timings @lookup_timings",
    ],
)
def test_streaming_commands_print_result_table(tidemark, line):
    assert tidemark(f"{line} --state ./state").count("\n|") > 1


def test_follow_requires_window_closing_policy(tidemark):
    with pytest.raises(SystemExit, match="--wall-clock"):
        tidemark(
            "ingest --topic @event_messages --history ./history --store ./store --state ./state --follow"
        )


def test_every_query_is_listed_and_every_option_used(tidemark):
    assert [line.split()[0] for line in tidemark("queries").splitlines()] == list(
        QUERIES
    )
    assert {
        name for command in COMMANDS for name in inspect.signature(command).parameters
    } == {"spark", *OPTIONS}
