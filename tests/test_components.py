import random
from collections.abc import Iterable

from tests.rows import assert_rows, read_input_rows
from tidemark.operators.components import connected_components
from tidemark.plans.serving import co_requested_entity_groups


def reference_components(node_sets: Iterable[Iterable[str]]) -> list[tuple]:
    groups = []
    for members in map(set, node_sets):
        groups = [g for g in groups if not g & members] + [
            members.union(*[g for g in groups if g & members])
        ]
    return [(member, min(group), len(group)) for group in groups for member in group]


def test_handles_chains_stars_and_isolated_nodes(table, either_path):
    rng = random.Random(10)
    chain_edges = [(f"c{n}", f"c{n + 1}") for n in range(150)]
    star_edges = [("", f"s{n}") for n in range(150)]
    random_edges = [
        (f"r{rng.randrange(90)}", f"r{rng.randrange(90)}") for _ in range(50)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        ("alone", "alone"),
        ("\U0001f600", "～"),
    ]
    assert_rows(
        connected_components(table("node string, other string", edges)),
        reference_components(edges),
    )


def test_co_requested_groups_match_brute_force(spark, any_dir):
    requests = (row["entity_ids"] for row in read_input_rows(any_dir, "batch_requests"))
    assert_rows(
        co_requested_entity_groups(spark, any_dir), reference_components(requests)
    )
