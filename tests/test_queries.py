"""Compare each catalog query that can be expressed in SQL against its reference SQL, run in DuckDB."""

import importlib.util

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, connect_duckdb
from tests.rows import arrow_table
from tidemark.plans.catalog import QUERIES
from tidemark.sources.tables import BATCH_BYTES_CONF_KEY, TABLE_SCHEMAS


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def compare_with_reference(spark, name, data_dir):
    expected = connect_duckdb(data_dir).sql(get_reference_sql(name)).to_arrow_table()
    assert_same_rows(QUERIES[name](spark, data_dir).toArrow(), expected)
    return expected.num_rows


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(arrow_table(schema, []), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_on_sample_tables(spark, small_dir, name):
    compare_with_reference(spark, name, small_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_on_edge_cases_with_sliced_hot_keys_and_single_file_batches(
    spark, odd_dir, tiny_tasks, configure, name
):
    configure(BATCH_BYTES_CONF_KEY, "1")
    assert compare_with_reference(spark, name, odd_dir) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    if name in QUERIES_WITH_SQL:
        compare_with_reference(spark, name, empty_dir)
    else:
        assert len(QUERIES[name](spark, empty_dir).collect()) == (
            2 if name == "leakage_model_gap" else 0
        )
