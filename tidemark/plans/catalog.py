"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import (
    estimates,
    history,
    ingest,
    latency,
    messages,
    serving,
    streams,
    training,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        messages,
        windows,
        history,
        training,
        serving,
        latency,
        estimates,
        ingest,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
