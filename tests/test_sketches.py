"""Compare sketch estimates against exact results."""

import math
from collections import Counter, defaultdict

import pytest

from tests.rows import read_input_rows
from tidemark.functions.times import date_from_epoch_ms
from tidemark.operators.sketches import estimate_frequent_values
from tidemark.plans import estimates
from tidemark.sources.entity_filter import EntityBloomFilter


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def values_near_percentile(
    sorted_values: list, percentile: int, tolerance: float
) -> list:
    """Return the sorted values whose rank is within ``tolerance`` percentage points of ``percentile``."""
    min_rank = max(1, math.floor((percentile - tolerance) * len(sorted_values) / 100))
    return sorted_values[
        min_rank - 1 : math.ceil((percentile + tolerance) * len(sorted_values) / 100)
    ]


def test_approx_active_entities(spark, data_dir):
    entities_by_day = defaultdict(list)
    for row in read_input_rows(data_dir, "feature_history"):
        entities_by_day[date_from_epoch_ms(row["feature_timestamp"])].append(
            row["entity_id"]
        )
    rows = estimates.approx_active_entities(spark, data_dir).collect()
    assert sorted(row.feature_date for row in rows) == sorted(entities_by_day)
    for day, feature_rows, entities_1d, entities_7d in rows:
        weekly_entities = {
            entity
            for other_day, entities in entities_by_day.items()
            if 0 <= (day - other_day).days < 7
            for entity in entities
        }
        assert feature_rows == len(entities_by_day[day])
        assert (entities_1d, entities_7d) == pytest.approx(
            (len(set(entities_by_day[day])), len(weekly_entities)), rel=0.05, abs=0.5
        )


def test_approx_amount_percentiles(spark, data_dir):
    amounts = sorted(
        row["total_amount"] for row in read_input_rows(data_dir, "feature_history")
    )
    percentiles = dict(
        sorted(estimates.approx_amount_percentiles(spark, data_dir).collect())
    )
    assert list(percentiles) == list(range(1, 100))
    assert list(percentiles.values()) == sorted(percentiles.values())
    assert all(
        amount in values_near_percentile(amounts, percentile, 0.1)
        for percentile, amount in percentiles.items()
    )


def test_approx_hot_keys(spark, data_dir):
    counts = Counter(
        row["msg_key"]
        for row in read_input_rows(data_dir, "event_messages")
        if row["msg_key"] is not None
    )
    error_bound = counts.total() / 200
    estimated_counts = dict(estimates.approx_hot_keys(spark, data_dir).collect())
    assert {key for key, count in counts.items() if count >= 2 * error_bound} <= set(
        estimated_counts
    )
    assert all(
        abs(estimate - counts[key]) <= error_bound <= counts[key]
        for key, estimate in estimated_counts.items()
    )


@pytest.mark.parametrize("hot", ["id < 5000", "id >= 495000", "id % 100 = 0"])
def test_finds_frequent_value_regardless_of_row_order(spark, hot):
    df = spark.range(500_000).selectExpr(f"if({hot}, '', string(id)) AS key")
    assert dict(estimate_frequent_values(df, "key", min_share=0.01).collect()) == {
        "": pytest.approx(5000, abs=500)
    }


def test_approx_known_entity_filter(spark, data_dir):
    store_keys = {
        row["store_key"] for row in read_input_rows(data_dir, "online_hashes")
    }
    requested_ids = {
        row["entity_id"] for row in read_input_rows(data_dir, "single_requests")
    }
    requested_ids.update(
        *(row["entity_ids"] for row in read_input_rows(data_dir, "batch_requests"))
    )
    unknown_ids = {
        entity for entity in requested_ids if f"features:{entity}" not in store_keys
    }

    rows = estimates.approx_known_entity_filter(spark, data_dir).collect()
    assert sorted(row.entity_id for row in rows) == sorted(requested_ids)
    assert all(
        maybe_stored for entity, maybe_stored in rows if entity not in unknown_ids
    )
    assert sum(
        maybe_stored for entity, maybe_stored in rows if entity in unknown_ids
    ) <= 3 + 0.02 * len(unknown_ids)


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    def make_entity_ids(start, end):
        return spark.range(start, end).selectExpr("md5(string(id)) AS entity_id")

    EntityBloomFilter(spark, str(tmp_path)).build(make_entity_ids(0, 100_000))
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 5 * 100_000
    )
    assert (
        100_000
        <= EntityBloomFilter(spark, str(tmp_path))
        .test(make_entity_ids(0, 200_000))
        .filter("maybe_stored")
        .count()
        < 100_500
    )
