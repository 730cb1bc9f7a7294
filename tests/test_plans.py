"""Check physical plan properties that affect performance at scale but do not show up in query results."""

import re

import pytest

from tidemark.jobs.serving import serve_entities
from tidemark.plans.catalog import QUERIES
from tidemark.sources.online_store import StoreSnapshot
from tidemark.sources.tables import read_table

EXPECTED_SHUFFLES = {
    "contract_validate": 0,
    "decode_valid_events": 0,
    "json_encode_events": 0,
    "online_store_decode": 0,
    "tumbling_window_features": 1,
    "window_clock_comparison": 1,
    "schema_drift_profile": 1,
    "latest_per_entity": 1,
    "entity_time_range": 1,
    "asof_join": 1,
    "batch_lookup_job": 1,
    "latency_percentiles": 1,
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_core_queries_run_in_jvm_with_expected_shuffle_count(
    spark, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        == EXPECTED_SHUFFLES[name]
    )
    assert not re.search("Python|Pandas|NestedLoop|Cartesian|SinglePartition", plan)


def test_sliced_asof_join_avoids_shuffle_and_cartesian_joins(
    spark, odd_dir, plan_of, tiny_tasks
):
    plan = plan_of(QUERIES["asof_join"](spark, odd_dir))
    assert re.search(r"hashpartitioning\(entity_id#\d+, _slice", plan)
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin|NestedLoop|Cartesian|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "name", ["decode_valid_events", "silent_default_audit", "schema_drift_profile"]
)
def test_payload_is_parsed_once_and_unused_columns_are_pruned(
    spark, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert plan.count("parseJson(payload") + plan.count("parseJson(CASE") == 1
    assert "msg_key" not in plan


def test_filters_are_pushed_down_to_scan(spark, small_dir, plan_of):
    assert "LessThanOrEqual(feature_timestamp" in plan_of(
        QUERIES["features_at_time"](spark, small_dir)
    )
    snapshot = StoreSnapshot(read_table(spark, small_dir, "online_hashes"))
    assert "EqualTo(store_key,features:a)" in plan_of(
        serve_entities(spark, ["a"], snapshot)
    )
