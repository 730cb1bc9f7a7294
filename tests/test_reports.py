"""Boundary tests for each report, with hand-computed expected values. All invalid payloads are synthetic."""

from datetime import date

import pytest

from tests.rows import assert_rows, payload
from tidemark.functions.times import DAY_MS
from tidemark.reports import history, leakage, messages, serving
from tidemark.schemas import (
    BATCH_REQUEST_SCHEMA,
    EVENT_SCHEMA,
    FEATURE_SCHEMA,
    HASH_SCHEMA,
    LABEL_SCHEMA,
    SINGLE_REQUEST_SCHEMA,
    UPDATE_SCHEMA,
)

ARRIVED_EVENTS_SCHEMA = f"arrival_ms bigint, {EVENT_SCHEMA}"


def test_incident_requires_min_reject_count_and_rate_and_ends_at_gap(table):
    slot_counts = {-1: (3, 27), 0: (4, 0), 2: (3, 0), 3: (3, 28), 4: (2, 0)}
    rows = [
        (10 * slot, reason)
        for slot, (num_rejected, num_valid) in slot_counts.items()
        for reason in ["x"] * num_rejected + [None] * num_valid
    ]
    incidents_df = messages.detect_reject_incidents(
        table("arrival_ms bigint, reason string", rows), slot_ms=10
    )
    assert_rows(incidents_df, [("x", -10, 10, 7, 34), ("x", 20, 30, 3, 3)])


def test_missing_amount_impact_counts_only_missing_and_null_amounts(table):
    valid_payload = payload("a", 5.0, 1, 0)
    rows = [
        (0, valid_payload),
        (1, valid_payload.replace("amount", "amt")),
        (30_000, valid_payload.replace("5.0", "null")),
    ]
    rows += [(60_000, valid_payload.replace("5.0", '"5"'))]
    assert_rows(
        messages.missing_amount_impact(
            table("arrival_ms bigint, payload string", rows)
        ),
        [("a", 2, 1, 0.0, 5.0)],
    )


def test_detects_window_mismatches_even_when_totals_match(table):
    swapped_events = [
        (0, "a", 1.0, 1, 30_000),
        (30_000, "a", 1.0, 1, 0),
        (60_000, "a", 1.0, 1, 60_001),
    ]
    mismatches_df = messages.find_window_mismatches(
        table(ARRIVED_EVENTS_SCHEMA, swapped_events)
    )
    assert_rows(
        mismatches_df, [("a", start, 1, 1.0, 1, 1.0, 0) for start in (0, 30_000)]
    )


def test_longer_grace_period_drops_fewer_windows(table):
    events_df = table(
        ARRIVED_EVENTS_SCHEMA,
        [
            (arrival_ms, entity, 1.0, 1, 0)
            for arrival_ms, entity in zip((9, 15, 10, 14), "aabb")
        ],
    )
    tradeoff_df = messages.grace_tradeoff(events_df, graces_ms=[0, 5, 6], window_ms=10)
    assert_rows(
        tradeoff_df, [(0, 3, 0.75, 2, 1), (5, 1, 0.25, 1, 0), (6, 0, 0.0, 0, 0)]
    )


def test_drift_is_zero_for_same_distribution_and_large_after_unit_change(table):
    history_df = table(FEATURE_SCHEMA, [("a", float(n), 1, 0) for n in range(100)])
    updates_df = table(
        UPDATE_SCHEMA,
        [
            (n, "a", n * 100.0**day, 1, 0, day * DAY_MS)
            for day in (0, 1)
            for n in range(100)
        ],
    )
    stable_day, drifted_day = sorted(
        history.amount_drift(history_df, updates_df).collect()
    )
    assert stable_day == (date(1970, 1, 1), 100, pytest.approx(0))
    assert drifted_day.stability_index > 1


@pytest.mark.parametrize(
    ("report", "passes"), [("daily_profile", 3), ("amount_drift", 2)]
)
def test_large_history_is_scanned_expected_number_of_times(
    spark, table, tiny_tasks, report, passes
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    history_df = table(
        FEATURE_SCHEMA, [("a", float(n), 1, n % 2 * DAY_MS) for n in range(1000)]
    ).mapInArrow(count_rows, FEATURE_SCHEMA)
    updates_df = table(UPDATE_SCHEMA, [(0, "a", 1.0, 1, 0, 0)])
    (
        history.daily_profile(history_df)
        if report == "daily_profile"
        else history.amount_drift(history_df, updates_df)
    ).collect()
    assert rows_read.value == passes * 1000


def test_write_is_stale_only_if_strictly_older(table):
    timestamps = [50, 50, 40, 60, 10]
    updates_df = table(
        UPDATE_SCHEMA,
        [
            (write_seq, "a", 1.0, 1, ts, 100 * write_seq)
            for write_seq, ts in enumerate(timestamps)
        ],
    )
    assert_rows(
        serving.find_stale_writes(updates_df),
        [(2, "a", 40, 50, 100), (4, "a", 10, 60, None)],
    )


@pytest.fixture
def slow_updates(table):
    """Return three updates: the second is emitted long after its feature timestamp, and the third has the oldest timestamp."""
    return table(
        UPDATE_SCHEMA,
        [(1, "a", 1.0, 1, 10, 10), (2, "a", 2.0, 1, 20, 50), (3, "a", 3.0, 1, 5, 60)],
    )


def test_serving_uses_emit_time_and_training_uses_feature_timestamp(
    table, slow_updates
):
    requests_df = table(
        SINGLE_REQUEST_SCHEMA, [(ts, ts, "a") for ts in (4, 49, 50, 60, 60)]
    )
    skew_df = serving.serving_skew(requests_df, slow_updates).drop(
        "served_timestamp", "training_timestamp"
    )
    assert_rows(
        skew_df,
        [
            (4, None, None, False),
            (49, 1.0, 2.0, True),
            (50, 2.0, 2.0, False),
            (60, 3.0, 2.0, True),
        ],
    )


def test_asof_match_before_emit_time_is_reported_as_leakage(table, slow_updates):
    labels_df = table(LABEL_SCHEMA, [("a", ts, 1) for ts in (4, 5, 10, 49, 50)])
    leaks_df = leakage.unpublished_matches(labels_df, slow_updates)
    assert_rows(leaks_df, [("a", 5, 3.0, 5, 60, None), ("a", 49, 2.0, 20, 50, 1.0)])


def test_traffic_counts_no_round_trip_for_empty_request_and_no_miss_for_malformed_hash(
    table,
):
    cases = [
        (ids, pipelined) for ids in ([], ["a", "z", "z"]) for pipelined in (False, True)
    ]
    requests_df = table(
        BATCH_REQUEST_SCHEMA,
        [(request_id, 0, *request) for request_id, request in enumerate(cases)],
    )
    traffic_df = serving.traffic_by_hour(
        requests_df, table(HASH_SCHEMA, [("features:a", {"eventType": "x"})])
    )
    assert_rows(traffic_df, [(0, False, 2, 3, 1, 2, 3), (0, True, 2, 3, 1, 2, 1)])
