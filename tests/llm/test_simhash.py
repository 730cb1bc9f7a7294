import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.texts import (
    TEXTS_SCHEMA,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.rows import assert_rows, read_input_rows
from tidemark.llm import simhash
from tidemark.llm.queries import simhash_groups
from tidemark.llm.simhash import (
    deduplicate_documents,
    cluster_fingerprints,
    near_duplicate_groups,
)


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_components(
    fingerprints: set[int], max_distance: int
) -> set[frozenset[int]]:
    components, unvisited = set(), set(fingerprints)
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            members += neighbors
        components.add(frozenset(members))
    return components


def groups(rows: list[tuple], shingle_size: int = 3) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, fingerprint(text, shingle_size)) for doc_id, text in rows
    ]
    group_ids = {}
    for component in reference_components({value for _, value in doc_fingerprints}, 3):
        doc_ids = [
            doc_id
            for doc_id, value in doc_fingerprints
            if value in component and doc_id is not None
        ]
        group_ids |= dict.fromkeys(component, min(doc_ids, default=None))
    return [(doc_id, value, group_ids[value]) for doc_id, value in doc_fingerprints]


@pytest.fixture(scope="module")
def near_copies() -> list[tuple]:
    rng = random.Random(1)
    original = generate_prose(rng, 600)
    return [
        (doc_id, f"{original} {generate_prose(rng, doc_id % 4)}")
        for doc_id in range(20, 0, -1)
    ]


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(table, near_copies):
    rows = make_edge_case_rows() + near_copies
    expected = groups(rows)
    assert len({value for _, value, component in expected if component == 1}) > 3
    assert_rows(
        near_duplicate_groups(
            table(TEXTS_SCHEMA, rows).selectExpr("*", "'x' AS fingerprint", "0 AS key")
        ),
        expected,
    )


@pytest.mark.parametrize(("max_distance", "cell_size"), [(3, 24), (5, 2048)])
def test_cell_splitting_preserves_connected_components(table, max_distance, cell_size):
    rng = random.Random(2)

    def flip_bits(value: int, num_flips: int, high_bits: int = 64) -> int:
        return to_signed_int64(
            value
            ^ sum(1 << bit for bit in rng.sample(range(64 - high_bits, 64), num_flips))
        )

    base_values = [to_signed_int64(rng.getrandbits(64)) for _ in range(150)]
    values = {
        *base_values,
        *(
            flip_bits(value, max_distance + i % 2)
            for i, value in enumerate(base_values)
        ),
    }
    values |= {flip_bits(0, rng.randint(4, 7), high_bits=22) for _ in range(250)}
    labels = cluster_fingerprints(
        table("fingerprint bigint", zip(values)), max_distance, 32, cell_size
    ).rows.collect()
    actual = {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }
    assert actual == {
        component
        for component in reference_components(values, max_distance)
        if len(component) > 1
    }


def test_pivot_filtering_prunes_nearly_all_distant_pairs():
    fingerprints = np.random.default_rng(3).integers(0, 2**64, 1000, dtype=np.uint64)
    distances = np.bitwise_count(
        fingerprints[:, None] ^ simhash._sample_pivots(32)
    ).astype(np.int8)
    pairs = simhash._find_candidate_pairs(
        distances[np.argsort(distances[:, 0])], np.zeros(1000, np.int64), 3
    )
    assert sum(len(left) for left, _ in pairs) < 5


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    table, near_copies
):
    rows = [
        *near_copies,
        near_copies[-1],
        (None, near_copies[0][1]),
        (31, ""),
        (30, None),
    ] + [(None, "no id")] * 2
    docs = table(TEXTS_SCHEMA, rows).selectExpr(
        "*", "'mine' AS key", "map(1, 2) AS row", "7 AS `finger.print`"
    )
    deduplicated = deduplicate_documents(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "key"),
        {(component, "mine") for _, _, component in groups(rows)},
    )


def test_empty_input_returns_no_groups(table):
    assert near_duplicate_groups(table(TEXTS_SCHEMA, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(small_dir, "documents")
    ]
    expected = [
        (doc_id, f"{value % 2**64:016x}", component)
        for doc_id, value, component in groups(rows)
    ]
    assert_rows(simhash_groups(spark, small_dir), expected)
