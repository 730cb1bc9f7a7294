import random

import pytest

from tests.rows import assert_rows
from tests.stores import make_fake_server_store
from tidemark.jobs import serving as jobs
from tidemark.operators.lookups import decode_store
from tidemark.schemas import (
    BATCH_REQUEST_SCHEMA,
    FEATURE_SCHEMA,
    HASH_SCHEMA,
    SINGLE_REQUEST_SCHEMA,
    UPDATE_SCHEMA,
)
from tidemark.sources.online_store import (
    FileOnlineStore,
    RedisOnlineStore,
    open_online_store,
)

STORED_HASHES = [
    (
        "features:a",
        {"totalAmount": "2.0", "eventType": "2", "timestamp": "30", "note": "kept"},
    ),
    ("features:partial", {"eventType": "3"}),
    ("features:bad", {"totalAmount": "n/a"}),
    ("Features:nobody", {"totalAmount": "1"}),
]


@pytest.fixture(params=["files", "server"])
def store(request, spark, table, tmp_path):
    store = (
        FileOnlineStore(spark, str(tmp_path))
        if request.param == "files"
        else make_fake_server_store(tmp_path)
    )
    store.write(table(HASH_SCHEMA, STORED_HASHES))
    return store


def test_hash_fields_are_parsed_strictly(table):
    cases = {
        "totalAmount": {
            " -1.5e3 ": -1500.0,
            "+.5": 0.5,
            "7.": 7.0,
            **dict.fromkeys(["", "NaN", "1e999", "1d", "1,5"]),
        },
        "eventType": {
            "+02": 2,
            "-2147483648": -(2**31),
            **dict.fromkeys(["2.0", " 2", "2\n", "2147483648", "٢"]),
        },
        "timestamp": {
            str(2**63 - 1): 2**63 - 1,
            "0" * 30 + "1": 1,
            **dict.fromkeys([str(2**63), "1e3", "-"]),
        },
    }
    hashes, expected = [], []
    for field, field_cases in cases.items():
        for raw, parsed in field_cases.items():
            hashes.append((f"features:{field}{raw}", {field: raw}))
            values = [
                None if parsed is None else parsed if other_field == field else 0
                for other_field in cases
            ]
            expected.append((f"{field}{raw}", *values, 2, parsed is None))
    assert_rows(decode_store(table(HASH_SCHEMA, hashes)), expected)


def test_single_requests(table, store):
    requests_df = table(
        SINGLE_REQUEST_SCHEMA,
        [(1, 0, "a"), (1, 0, "a"), (2, 0, "partial"), (3, 0, "nobody"), (4, 0, "bad")],
    )
    expected = [
        (1, "a", 2.0, 2, 30, False),
        (2, "partial", 0.0, 3, 0, False),
        (3, "nobody", 0.0, 0, 0, False),
    ]
    assert_rows(
        jobs.serve_single_requests(requests_df, store),
        [*expected, (4, "bad", None, None, None, True)],
    )


def test_batch_requests_preserve_order_and_duplicates(table, store):
    entity_id_lists = [["a", "nobody", "a"], [], ["a", "bad"], ["x", "y", "z"]]
    requests_df = table(
        BATCH_REQUEST_SCHEMA,
        [(request_id, 0, ids, True) for request_id, ids in enumerate(entity_id_lists)],
    )
    assert sorted(jobs.serve_batch_requests(requests_df, store).collect()) == [
        (0, [("a", 2.0, 2, 30), ("nobody", 0.0, 0, 0), ("a", 2.0, 2, 30)], False),
        (1, [], False),
        (2, None, True),
        (3, [(entity, 0.0, 0, 0) for entity in "xyz"], False),
    ]


def test_serve_entities_preserves_request_order(spark, store):
    rows = jobs.serve_entities(spark, ["nobody", "a"], store).collect()
    assert rows == [("nobody", 0.0, 0, 0, False, False), ("a", 2.0, 2, 30, True, False)]


def test_upsert_applies_last_write_and_preserves_other_fields(table, store):
    updates_df = table(
        UPDATE_SCHEMA, [(1, "a", 9.0, 9, 99, 0), (2, "a", 0.0005, 1, -5, 0)]
    )
    for _ in range(2):
        jobs.apply_updates(updates_df, store)
        fields = dict(store.fetch(updates_df).collect())["features:a"]
        assert fields == {
            "totalAmount": "5.0E-4",
            "eventType": "1",
            "timestamp": "-5",
            "note": "kept",
        }


def test_repair_skips_newer_hashes_but_rebuild_overwrites_them(spark, table, store):
    history_df = table(
        FEATURE_SCHEMA,
        [(entity, 7.0, 1, 20) for entity in ("a", "partial", "bad", "lost")],
    )
    repairs_df = jobs.repair_store(history_df, store).select("entity_id", "status")
    assert_rows(
        repairs_df,
        [("partial", "online_behind"), ("bad", "unreadable"), ("lost", "offline_only")],
    )
    assert jobs.repair_store(history_df, store).isEmpty()
    assert jobs.serve_entities(spark, ["a"], store).first().total_amount == 2.0
    jobs.rebuild_store(history_df, store)
    assert jobs.serve_entities(spark, ["a"], store).first().total_amount == 7.0


def test_large_store_merges_only_requested_hashes(spark, table, tmp_path, tiny_tasks):
    store = FileOnlineStore(spark, str(tmp_path))
    for field in ("eventType", "timestamp"):
        store.write(
            table(HASH_SCHEMA, [(f"features:{i}", {field: str(i)}) for i in range(100)])
        )
    fetched_df = store.fetch(table(SINGLE_REQUEST_SCHEMA, [(1, 0, "7")]))
    assert fetched_df.collect() == [
        ("features:7", {"eventType": "7", "timestamp": "7"})
    ]


def test_repair_skips_valid_hash_with_equal_timestamp_unless_overwrite_ties(
    spark, table, store
):
    history_df = table(FEATURE_SCHEMA, [("a", 7.0, 1, 30)])
    assert jobs.repair_store(history_df, store).isEmpty()
    assert jobs.serve_entities(spark, ["a"], store).first().total_amount == 2.0
    assert_rows(
        jobs.repair_store(history_df, store, overwrite_ties=True),
        [("a", "values_differ", 7.0, 1, 30)],
    )


def test_malformed_hash_fails_entire_request(spark, store):
    assert jobs.serve_request(spark, "partial", store).collect() == [
        (0, "partial", 0.0, 3, 0, False)
    ]
    assert jobs.serve_request(spark, [], store).collect() == []
    failed_rows = [
        (pos, entity, None, None, None, True)
        for pos, entity in enumerate(["a", "bad", "a"])
    ]
    assert jobs.serve_request(spark, ["a", "bad", "a"], store).collect() == failed_rows


def test_compaction_preserves_stored_values(spark, table, tmp_path):
    rng = random.Random(1)
    store = FileOnlineStore(spark, str(tmp_path))
    expected = {}
    for write_count in range(1, 41):
        key = rng.choice("abc")
        fields = {
            field: str(write_count) for field in rng.sample("xyz", rng.randint(1, 2))
        }
        store.write(table(HASH_SCHEMA, [(key, fields)]))
        expected[key] = expected.get(key, {}) | fields
        if write_count in (15, 16, 31, 32, 40):
            assert dict(store.read().collect()) == expected


def test_fetch_prunes_files_by_requested_keys(spark, table, tmp_path, tiny_tasks):
    store = FileOnlineStore(spark, str(tmp_path))
    requested_ids = [str(i) for i in range(50)]
    store.write(
        table(HASH_SCHEMA, [(f"features:{i}", {"eventType": "1"}) for i in range(3000)])
    )
    jobs.apply_updates(
        table(UPDATE_SCHEMA, [(i, str(i), 2.0, 2, 2, 0) for i in range(0, 90, 2)]),
        store,
    )
    fetched_df = store.fetch(table("entity_id string", zip(requested_ids)))
    assert len(fetched_df.inputFiles()) < len(store.read().inputFiles()) / 4
    assert [
        row.event_type
        for row in jobs.serve_request(spark, requested_ids, store).collect()
    ] == [2, 1] * 25


def test_open_online_store_selects_backend_by_address(spark, tmp_path):
    assert isinstance(open_online_store(spark, str(tmp_path)), FileOnlineStore)
    # The host is a placeholder; no connection is made.
    assert isinstance(open_online_store(spark, "redis://cache:6379"), RedisOnlineStore)
