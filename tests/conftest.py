import os
from collections.abc import Callable, Iterable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.odd_tables import write_edge_case_tables
from tests.rows import arrow_table
from tidemark.operators.skew import TASK_ROWS_SETTING


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone far from UTC to expose any dependence on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=["small_dir", "odd_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Run a test against both the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark: SparkSession) -> Callable[[str, Iterable[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from a schema and row tuples."""
    return lambda schema, rows: spark.createDataFrame(arrow_table(schema, rows), schema)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a session config value for the duration of one test."""
    original_values = {}

    def set_conf(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_tasks(configure: Callable[[str, str], None]) -> None:
    """Lower the per-task row limit and disable auto broadcast so small inputs exercise the large-input code paths."""
    configure(TASK_ROWS_SETTING, "20")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["whole", "split"])
def either_path(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with each key in a single task, and with hot keys split across tasks."""
    if request.param == "split":
        request.getfixturevalue("tiny_tasks")


@pytest.fixture
def wide_shuffle(configure: Callable[[str, str], None], tiny_tasks: None) -> None:
    """Use more shuffle partitions and disable AQE so Spark does not coalesce them."""
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.enabled", "false")
