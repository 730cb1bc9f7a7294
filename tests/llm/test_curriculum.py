import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import make_edge_case_rows, split_words
from tests.rows import read_input_rows
from tidemark.llm import recipe
from tidemark.llm.curriculum import (
    Curriculum,
    Schedule,
    assign_positions,
    build_training_order,
)
from tidemark.llm.queries import curriculum_mix

SOURCE_TEXTS_SCHEMA = "doc_id bigint, text string, source string"


def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {
        name: (5, 2, 1)[index % 3] for index, name in enumerate(names)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in names if name not in capped
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in names
            if name not in capped and weights[name] * scale > 3 * sizes[name]
        }
        if not newly_capped:
            return {name: weights[name] * scale for name in names} | capped
        capped |= newly_capped


def assert_mix_matches(rows: list[tuple], result: list[tuple]) -> None:
    """Assert that each source meets its target. ``result`` rows are (source, size, source size, target, sampled words)."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    assert Counter(row[:2] for row in result) == Counter(
        (source, len(split_words(text))) for _, text, source in rows
    )
    for name, target in targets(sizes).items():
        _, lengths, source_sizes, actual_targets, sampled_words = zip(
            *[row for row in result if row[0] == name]
        )
        assert set(source_sizes) == {sizes[name]} and actual_targets == pytest.approx(
            [target] * len(actual_targets)
        )
        assert abs(sum(sampled_words) - target) <= max(lengths) / 2 + 1e-6
        assert all(words <= 3 * length for words, length in zip(sampled_words, lengths))


def test_mix_meets_targets_deterministically_on_edge_case_rows(table, either_path):
    rng = random.Random(1)
    sources = ["hot"] * 20 + ["B", "a", "", "é", "～", "\U0001f600", None]
    rows = [
        (doc_id, "w " * rng.randint(1, 4000), rng.choice(sources))
        for doc_id in range(200)
    ]
    rows += (
        [(*row, None) for row in make_edge_case_rows()]
        + [(1, "", "blank"), (2, "tiny", "A")]
        + [(3, "a heap", "heap")] * 90
    )
    docs = table(SOURCE_TEXTS_SCHEMA, rows).selectExpr(
        "*", "0 AS size", "0 AS target", "0 AS key"
    )
    result = assign_positions(docs, recipe.CURRICULUM).collect()
    assert_mix_matches(
        rows, [(*row[1:5], row.size * len(row.positions)) for row in result]
    )
    assert sorted(result, key=str) == sorted(
        assign_positions(docs.repartition(3), recipe.CURRICULUM).collect(), key=str
    )


def test_training_order_follows_schedules(table):
    schedules = {
        "fading": Schedule.ramp(2, 0),
        "late": Schedule(((0, 0), (0.5, 0), (0.5, 1), (0.75, 3), (1, 1))),
    }
    rows = [
        (doc_id, "one two", ("fading", "late", "unlisted")[doc_id % 3])
        for doc_id in range(600)
    ]
    docs = table(SOURCE_TEXTS_SCHEMA, rows).selectExpr(
        "*", "'mine' AS row", "map(1, 2) AS positions"
    )
    ordered = build_training_order(docs, Curriculum(schedules), position="at")
    assert ordered.columns == [*docs.columns, "at"]
    result = ordered.collect()
    assert [row.at for row in result] == sorted(row.at for row in result)
    assert {(row.row, row.positions[1]) for row in result} == {("mine", 2)}
    assert set(Counter(row.doc_id for row in result).values()) == {1, 2}
    cumulative_targets = {
        0.25: (131.25, 0),
        0.5: (225, 0),
        0.625: (257.8, 56.25),
        0.75: (281.25, 150),
        1: (300, 300),
    }
    for position, expected in cumulative_targets.items():
        counts = Counter(row.source for row in result if row.at <= position)
        assert np.allclose(
            [counts["fading"], counts["late"], counts["unlisted"]],
            [*expected, 0],
            atol=0.5,
        )


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_input_without_words_returns_no_rows(table, rows):
    assert (
        build_training_order(
            table(SOURCE_TEXTS_SCHEMA, rows), recipe.CURRICULUM
        ).collect()
        == []
    )


def test_schedule_must_span_zero_to_one():
    with pytest.raises(ValueError, match="from 0 to 1"):
        Schedule(((0, 1), (0.5, 1)))


def test_query_meets_targets_without_python_udfs(spark, medium_dir, capsys):
    mix = curriculum_mix(spark, medium_dir)
    mix.explain()
    assert not re.search(
        "Python|Arrow|RDD|NestedLoop|Cartesian", capsys.readouterr().out
    )
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_input_rows(medium_dir, "documents")
    ]
    assert_mix_matches(
        rows, mix.select("source", "size", "source_size", "target", "taken").collect()
    )
