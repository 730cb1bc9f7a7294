import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.rows import assert_rows
from tidemark.llm.queries import nearest_embeddings
from tidemark.llm.queries_sql import NEAREST_EMBEDDINGS
from tidemark.llm.top_k import quantize, top_k

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    def filter_valid(rows: list[tuple]) -> list[tuple]:
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if None not in (vec_id, vector) and None not in vector
        ]

    neighbors = []
    for query_id, query in filter_valid(queries):
        others = [
            (vec_id, vector)
            for vec_id, vector in filter_valid(candidates)
            if vec_id != query_id
        ]
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in others
        )
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbors


@pytest.mark.parametrize(("largest", "bins"), [(2, 4), (2**28, 2**15)])
def test_tiled_top_k_matches_brute_force_on_ties_and_edge_cases(table, largest, bins):
    rng = random.Random(1)
    rows = [(i, [rng.randint(-largest, largest) for _ in range(4)]) for i in range(120)]
    rows += [(200 + i, rows[0][1]) for i in range(60)]
    edge_cases = [
        (-1, [0, 0, 0, 0]),
        (-2, []),
        (-3, [1]),
        (-4, [1] * 9),
        (-5, None),
        (-6, [1, None]),
        (None, [9]),
        rows[1],
    ]
    queries = rows[:10] + edge_cases
    candidates = rows + edge_cases
    with_conflicting_columns = table(VECTORS_SCHEMA, candidates).selectExpr(
        "*", "0 AS row", "0 AS score"
    )
    actual = top_k(
        table(VECTORS_SCHEMA, queries),
        with_conflicting_columns,
        5,
        bins,
        query_block=10,
        candidate_block=70,
    )
    assert_rows(actual, brute_force_top_k(queries, candidates, 5))


@pytest.mark.parametrize("rows", [[], [(1, [3])], [(1, [3]), (2, [-3]), (3, [1])]])
def test_returns_all_candidates_when_fewer_than_k(table, rows):
    assert_rows(
        top_k(table(VECTORS_SCHEMA, rows), table(VECTORS_SCHEMA, rows), 5),
        brute_force_top_k(rows, rows, 5),
    )


def test_raises_when_scores_could_overflow(table):
    vectors = table(VECTORS_SCHEMA, [(1, [2**40])])
    with pytest.raises(ValueError, match="64 bits"):
        top_k(vectors, vectors, 1)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(table):
    embeddings = table(
        "x array<float>",
        zip([[0.5, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]),
    )
    assert [
        row[0] for row in embeddings.select(quantize(F.col("x"), 256)).collect()
    ] == [[128, -1], [], *[None] * 4]


def test_query_matches_reference_sql(spark, large_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{large_dir}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(NEAREST_EMBEDDINGS).to_arrow_table()
    assert_same_rows(nearest_embeddings(spark, large_dir).toArrow(), expected)
