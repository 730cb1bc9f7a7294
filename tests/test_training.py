import random

import pandas as pd
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.rows import arrow_table, assert_rows, list_data_files
from tidemark.jobs import training as jobs
from tidemark.operators.asof import asof_join
from tidemark.operators.training import closed_window_totals, build_training_rows
from tidemark.operators.windows import tumbling_windows
from tidemark.reports.leakage import leakage_audit
from tidemark.schemas import EVENT_SCHEMA, FEATURE_SCHEMA, LABEL_SCHEMA, TRAINING_SCHEMA
from tidemark.sources.history import History

ENTITIES = st.sampled_from([None, "", "a", "A"])
TIMES = st.sampled_from([None, -(2**63), -1, 0, 1, 2**63 - 1])


def test_tumbling_windows_aggregate_independently_and_include_duplicates(table):
    events = [
        ("u", 10.0, 3, 1000),
        ("u", 5.5, 1, 29_999),
        ("u", 2.0, 2, 30_000),
        (None, 1.0, 1, 0),
    ]
    windows = tumbling_windows(table(EVENT_SCHEMA, events + [("v", 7.0, 1, -1)] * 2))
    assert_rows(
        windows,
        [
            ("u", 0, 15.5, 3, 29_999),
            ("u", 30_000, 2.0, 2, 30_000),
            ("v", -30_000, 14.0, 1, -1),
        ],
    )


def test_window_length_must_be_positive(table):
    with pytest.raises(ValueError, match="positive"):
        tumbling_windows(table(EVENT_SCHEMA, []), length_ms=0)


def test_leakage_audit_compares_values_not_timestamps(table):
    amounts = {"a": (10.0, 99.0), "b": (5.0, 5.0), "d": (4.0, None)}
    history = [
        (entity, amount, 1, ts)
        for entity, pair in amounts.items()
        for amount, ts in zip(pair, (100, 200))
    ]
    expected = [
        ("a", 99, None, 99.0, True),
        ("a", 150, 10.0, 99.0, True),
        ("a", 199, 10.0, 99.0, True),
        ("a", 200, 99.0, 99.0, False),
        ("a", 200, 99.0, 99.0, False),
        ("a", 250, 99.0, 99.0, False),
        ("a", None, None, 99.0, True),
        ("b", 150, 5.0, 5.0, False),
        ("d", 250, None, None, True),
        ("z", 100, None, None, True),
        (None, 100, None, None, True),
    ]
    labels = table(LABEL_SCHEMA, [(*row[:2], 1) for row in expected])
    assert_rows(
        leakage_audit(labels, table(FEATURE_SCHEMA, [*history, (None, 1.0, 1, 0)])),
        expected,
    )


def test_asof_join_matches_pandas(spark, either_path):
    rng = random.Random(6)

    def make_pandas_df(time_col, **columns):
        join_keys = {
            "shop": rng.choices("aaab", k=400),
            "till": rng.choices([1, 1, 1, 2, 3], k=400),
        }
        return pd.DataFrame(
            {
                **join_keys,
                time_col: sorted(rng.sample(range(-500, 500), 400)),
                **columns,
            }
        )

    labels = make_pandas_df("asked")
    features = make_pandas_df("measured", level=[rng.random() for _ in range(400)])
    expected = pd.merge_asof(
        labels, features, left_on="asked", right_on="measured", by=["shop", "till"]
    )
    actual = asof_join(
        *map(spark.createDataFrame, (labels, features)),
        ["shop", "till"],
        "asked",
        "measured",
    )
    pd.testing.assert_frame_equal(actual.orderBy("asked").toPandas(), expected)


@settings(max_examples=25, deadline=None, derandomize=True)
@given(
    labels=st.lists(st.tuples(ENTITIES, TIMES, st.none() | st.integers(0, 1))),
    history=st.lists(
        st.tuples(ENTITIES, st.floats(allow_nan=False), st.integers(0, 1), TIMES)
    ),
)
def test_each_label_yields_one_row_with_point_in_time_features(spark, labels, history):
    def compute_expected_row(entity, label_ts, label):
        candidates = [
            row
            for row in history
            if None not in (entity, label_ts, row[3])
            and row[0] == entity
            and row[3] <= label_ts
        ]
        return (
            entity,
            label_ts,
            label,
            *max(candidates, key=lambda row: (row[3], row), default=[None] * 4)[1:],
        )

    inputs = (
        spark.createDataFrame(arrow_table(*table))
        for table in ((LABEL_SCHEMA, labels), (FEATURE_SCHEMA, history))
    )
    assert_rows(
        build_training_rows(*inputs), [compute_expected_row(*label) for label in labels]
    )


@pytest.mark.parametrize(
    "time", ["timestamp_millis({})", "date_from_unix_date(int({}))", "lpad({}, 5, '0')"]
)
def test_skewed_key_is_split_for_any_time_type_and_wide_schema(spark, tiny_tasks, time):
    ids_df = spark.range(0, 300, 1, 3)
    labels = ids_df.selectExpr(
        "1 AS entity_id", "id", f"{time.format('2 * id + 1')} AS label_ts"
    )
    value_exprs = [f"id AS value_{i}" for i in range(120)]
    features = ids_df.selectExpr(
        "1L AS entity_id", f"{time.format('2 * id')} AS feature_timestamp", *value_exprs
    )
    joined_df = asof_join(labels, features).drop(
        "entity_id", "label_ts", "feature_timestamp"
    )
    assert_rows(joined_df, [(i,) * 121 for i in range(300)])


def test_ties_are_broken_by_largest_amount_then_event_type(table):
    history = table(
        FEATURE_SCHEMA,
        [("a", 1.0, 9, 5), ("a", 2.0, 1, 5), ("a", 2.0, 2, 5), ("a", 8.0, 8, None)],
    )
    labels = table(LABEL_SCHEMA, [("a", 5, None), ("a", 4, 1)])
    assert_rows(
        build_training_rows(labels, history),
        [("a", 5, None, 2.0, 2, 5), ("a", 4, 1, None, None, None)],
    )


def test_features_older_than_max_age_are_null(table):
    labels = table(LABEL_SCHEMA, [("a", 15, 1), ("a", 16, 1)])
    history = table(FEATURE_SCHEMA, [("a", 1.0, 1, 5)])
    training_df = build_training_rows(labels, history, max_age_ms=10)
    assert_rows(training_df, [("a", 15, 1, 1.0, 1, 5), ("a", 16, 1, None, None, None)])


def test_asof_join_rejects_conflicting_column_names(table):
    with pytest.raises(ValueError, match="total_amount"):
        asof_join(table(TRAINING_SCHEMA, []), table(FEATURE_SCHEMA, []))


def test_window_totals_exclude_open_windows(table):
    events = table(
        EVENT_SCHEMA, [("a", 1.0, 1, 0), ("a", 2.0, 1, 9), ("a", 4.0, 1, 10)]
    )
    totals = closed_window_totals(
        table(LABEL_SCHEMA, [("a", ts, 1) for ts in (9, 10, 20)]), events, {"x": 10}
    )
    assert_rows(
        totals, [("a", 9, 1, None, None), ("a", 10, 1, 3.0, 10), ("a", 20, 1, 4.0, 20)]
    )


def test_export_returns_row_count_and_overwrites_previous_output(
    spark, table, tmp_path
):
    history_path = str(tmp_path / "history")
    output_path = str(tmp_path / "training set")
    History(spark, history_path).append(
        table(
            FEATURE_SCHEMA, [("a", 10.0, 1, 100), ("a", 99.0, 2, 201), ("b", 1.0, 3, 7)]
        )
    )

    assert jobs.export_midpoint_training_set(
        spark, history_path, output_path
    ) == jobs.MidpointExport(3, 2, 2)
    assert_rows(
        spark.read.parquet(output_path),
        [("a", 150, 1, 10.0, 1, 100), ("b", 7, 1, 1.0, 3, 7)],
    )

    assert (
        jobs.export_training_set(
            table(LABEL_SCHEMA, [("a", 201, 0)]), history_path, output_path
        )
        == 1
    )
    assert_rows(spark.read.parquet(output_path), [("a", 201, 0, 99.0, 2, 201)])
    assert pq.read_table(output_path).num_rows == 1


def test_refresh_training_set_is_idempotent(spark, table, tmp_path):
    original_rows = [
        ("a", 10, 1, 1.0, 1, 5),
        ("a", 6, 1, 1.0, 1, 5),
        ("b", 10, 0, None, None, None),
    ]
    refreshed_rows = [
        ("a", 10, 1, 2.0, 1, 7),
        ("a", 6, 1, 1.0, 1, 5),
        ("b", 10, 0, 3.0, 1, 10),
    ]
    late_features = table(
        FEATURE_SCHEMA, [("a", 2.0, 1, 7), ("a", 9.0, 1, 4), ("b", 3.0, 1, 10)]
    )
    jobs.write_training_set(table(TRAINING_SCHEMA, original_rows), str(tmp_path))

    assert_rows(
        jobs.refresh_training_set(str(tmp_path), late_features),
        [(*row, row not in original_rows) for row in refreshed_rows],
    )
    assert_rows(
        jobs.refresh_training_set(str(tmp_path), late_features),
        [(*row, False) for row in refreshed_rows],
    )
    assert_rows(jobs.read_training_set(spark, str(tmp_path)), refreshed_rows)


def test_ordered_export_is_globally_sorted_across_files(
    spark, table, tmp_path, wide_shuffle
):
    timestamps = [*range(200), *[77] * 300, *[None] * 9]
    training_df = table(
        TRAINING_SCHEMA, [("a", ts, 1, None, None, None) for ts in timestamps]
    ).repartition(8)
    jobs.write_training_set(jobs.in_time_order(training_df), str(tmp_path))

    timestamps_per_file = [
        pq.read_table(path)["label_ts"].to_pylist()
        for path in sorted(list_data_files(tmp_path))
    ]
    sorted_timestamps = sorted(timestamps[:500]) + timestamps[500:]
    assert sum(timestamps_per_file, []) == sorted_timestamps
    assert max(map(len, timestamps_per_file)) < 300
    assert_rows(
        jobs.read_with_row_numbers(spark, str(tmp_path)).select("row_no", "label_ts"),
        enumerate(sorted_timestamps, 1),
    )
