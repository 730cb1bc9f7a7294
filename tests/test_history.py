from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException

from tests.faults import SimulatedOutage, fail_once
from tests.rows import assert_rows, list_data_files
from tidemark.functions.times import DAY_MS
from tidemark.jobs.history import backfill, compact, expire, export_snapshots
from tidemark.schemas import EVENT_SCHEMA, FEATURE_SCHEMA
from tidemark.sources.files import Files
from tidemark.sources.history import History

ROWS = [
    ("a", 1.0, 1, -1),
    ("a", 2.0, 1, 0),
    ("b", 3.0, 2, DAY_MS - 1),
    ("a", 4.0, 3, DAY_MS),
]


@pytest.fixture
def root(tmp_path):
    return tmp_path / "history ü 100%"


@pytest.fixture
def history(spark, table, root):
    history = History(spark, str(root))
    history.append(table(FEATURE_SCHEMA, ROWS))
    return history


def test_writes_snappy_parquet_partitioned_by_utc_date(history, root):
    files = sorted(list_data_files(root))
    days = ["1969-12-31", "1970-01-01", "1970-01-02"]
    assert [str(path.parent.relative_to(root)) for path in files] == [
        f"features/date={day}" for day in days
    ]
    assert pq.read_metadata(files[0]).row_group(0).column(0).compression == "SNAPPY"
    assert_rows(history.read(), ROWS)


def test_preserves_rows_with_out_of_range_timestamps(history, table):
    outliers = [
        ("microseconds", 1.0, 1, 1_743_206_400_000_000),
        ("ancient", 1.0, 1, -(10**14)),
    ]
    history.append(table(FEATURE_SCHEMA, outliers))
    assert_rows(history.read(), ROWS + outliers)
    assert_rows(history.read(start_ms=2 * DAY_MS), outliers[:1])
    assert_rows(history.read(end_ms=-DAY_MS), outliers[1:])


def test_amend_replaces_one_duplicate_idempotently_and_preserves_other_files(
    history, table, root
):
    history.append(table(FEATURE_SCHEMA, [ROWS[1]]))
    history.append(table(FEATURE_SCHEMA, [("c", 5.0, 1, 7)]))
    files_before = list_data_files(root)
    corrected = ("a", 2.5, 1, 9 * DAY_MS)
    for _ in range(2):
        history.amend(
            table(FEATURE_SCHEMA, [ROWS[1]]),
            table(FEATURE_SCHEMA, [corrected]),
            "batch-1",
        )
    assert_rows(history.read(), [*ROWS, ("c", 5.0, 1, 7), corrected])
    assert len(files_before - list_data_files(root)) == 2


def test_append_does_not_modify_existing_files(history, table, root):
    contents_before = {path: path.read_bytes() for path in list_data_files(root)}
    history.append(table(FEATURE_SCHEMA, ROWS))
    assert all(
        path.read_bytes() == content for path, content in contents_before.items()
    )
    assert_rows(history.read(), ROWS * 2)


def test_empty_or_invalid_batch_writes_nothing(history, table, root):
    files_before = list_data_files(root)
    history.append(table(FEATURE_SCHEMA, []))
    with pytest.raises(AnalysisException, match="event_type"):
        history.append(table(FEATURE_SCHEMA, ROWS).drop("event_type"))
    with pytest.raises(PySparkException, match="no total_amount"):
        history.append(table(FEATURE_SCHEMA, [*ROWS, ("a", None, 1, 0)]).repartition(2))
    assert list_data_files(root) == files_before


def test_range_read_prunes_partitions(history):
    actual = history.read(1, DAY_MS)
    assert {path.split("/")[-2] for path in actual.inputFiles()} == {"date=1970-01-01"}
    assert_rows(actual, [ROWS[2]])
    assert_rows(history.read(9 * DAY_MS), [])


def test_read_raises_when_history_path_is_missing(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        History(spark, str(tmp_path / "typo")).read()


def test_backfill_overwrites_only_target_partitions_and_is_idempotent(
    history, table, root
):
    unaffected_files = list_data_files(root / "features" / "date=1969-12-31")
    events = table(
        EVENT_SCHEMA,
        [
            ("c", 1.0, 1, 5),
            ("c", 2.0, 2, 4),
            ("c", 9.0, 1, -1),
            ("c", 9.0, 1, 2 * DAY_MS),
        ],
    )
    for _ in range(2):
        backfill(history, events, date(1970, 1, 1), date(1970, 1, 2))
        assert_rows(history.read(), [ROWS[0], ("c", 3.0, 2, 5)])
    assert unaffected_files <= list_data_files(root)


def test_expire_keeps_latest_pre_cutoff_row_per_entity_and_is_idempotent(history):
    for _ in range(2):
        expire(history, cutoff_ms=5)
        assert_rows(history.read(), ROWS[1:])


def test_compaction_archives_replaced_files(history, table, root):
    history.append(table(FEATURE_SCHEMA, ROWS))
    old_names = {path.parts[-2:] for path in list_data_files(root)}
    compact(history)
    assert (len(old_names), len(list_data_files(root))) == (6, 3)
    assert {
        path.parts[-2:] for path in (root / "features" / "_replaced").rglob("*.parquet")
    } == old_names
    assert_rows(history.read(), ROWS)


@pytest.mark.parametrize("moves", [0, 2, 6, 10])
def test_interrupted_compaction_loses_no_data_and_can_be_retried(
    history, table, monkeypatch, moves
):
    history.append(table(FEATURE_SCHEMA, ROWS))
    monkeypatch.setattr(Files, "move", fail_once(Files.move, after=moves))
    with pytest.raises(SimulatedOutage):
        compact(history)
    assert_rows(history.read().distinct(), ROWS)
    compact(history)
    assert_rows(history.read(), ROWS)


@pytest.mark.parametrize("moves", [0, 2, 4])
def test_interrupted_batch_is_written_exactly_once_on_retry(
    history, table, monkeypatch, moves
):
    monkeypatch.setattr(Files, "move", fail_once(Files.move, after=moves))
    with pytest.raises(SimulatedOutage):
        history.append(table(FEATURE_SCHEMA, ROWS), "batch-1")
    for _ in range(2):
        history.append(table(FEATURE_SCHEMA, ROWS), "batch-1")
    assert_rows(history.read(), ROWS * 2)


def test_rewrite_preserves_concurrently_appended_rows(history, table):
    def append_during_rewrite(df):
        history.append(table(FEATURE_SCHEMA, [("meanwhile", 1.0, 1, 0)]), "batch-1")
        return df

    history.rewrite(append_during_rewrite)
    assert_rows(history.read(), [*ROWS, ("meanwhile", 1.0, 1, 0)])


def test_snapshots_forward_fill_values_and_overwrite_previous_export(history, tmp_path):
    output = tmp_path / "snapshots"
    export_snapshots(history.read(), date(1970, 1, 1), date(1970, 1, 2), str(output))
    day = date(1970, 1, 5)
    assert_rows(
        export_snapshots(history.read(), day, day, str(output)),
        [(day, *row) for row in ROWS[2:]],
    )
    assert {path.parent.name for path in list_data_files(output)} == {
        "snapshot_date=1970-01-05"
    }


def test_rejects_reversed_date_range(history, table, tmp_path):
    reversed_range = date(1970, 1, 2), date(1970, 1, 1)
    with pytest.raises(ValueError, match="before it starts"):
        backfill(history, table(EVENT_SCHEMA, []), *reversed_range)
    with pytest.raises(ValueError, match="before it starts"):
        export_snapshots(history.read(), *reversed_range, str(tmp_path / "snapshots"))
