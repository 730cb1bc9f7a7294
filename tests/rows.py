"""Helpers for building small test inputs from tuples and comparing results as tuples."""

import os
import time
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.schemas import MESSAGE_SCHEMA
from tidemark.sources.tables import stream_folder


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, including duplicates, in any order."""
    assert Counter(map(tuple, actual.collect())) == Counter(expected)


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of an input table without using Spark."""
    return pq.read_table(os.path.join(data_dir, f"{table_name}.parquet")).to_pylist()


def list_data_files(folder: Path) -> set[Path]:
    """List files recursively, skipping hidden files and directories (names starting with ``.`` or ``_``)."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {
        path
        for path in files
        if not any(part[0] in "._" for part in path.relative_to(folder).parts)
    }


def payload(entity_id: str, amount: float, event_type: int, event_ms: int) -> str:
    fields = f'"entityId":"{entity_id}","amount":{amount},"eventType":{event_type},"timestamp":{event_ms}'
    return f'{{"schemaVersion":1,{fields}}}'


class FileStreamSource:
    """File-based streaming source that produces one micro-batch per :meth:`add` call."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str):
        folder.mkdir()
        self.folder = folder
        self.stream = stream_folder(spark, str(folder), schema, files_per_batch=1)
        self._schema = schema
        self._clock = int(time.time()) - 1000

    def add(self, *rows: tuple) -> None:
        self._clock += 1
        staging_path = self.folder / "_next"
        pq.write_table(arrow_table(self._schema, rows), staging_path)
        os.utime(staging_path, (self._clock, self._clock))
        staging_path.rename(self.folder / f"{self._clock}.parquet")


class MessageStreamSource(FileStreamSource):
    """File-backed topic that assigns sequential offsets to messages."""

    def __init__(self, spark: SparkSession, folder: Path):
        super().__init__(spark, folder, MESSAGE_SCHEMA)
        self._offset = 0

    def send(self, *messages: tuple[int, str | None]) -> None:
        """Publish one micro-batch of messages, given as (arrival time, payload) tuples."""
        self.add(
            *[
                (offset, 0, arrival, None, text)
                for offset, (arrival, text) in enumerate(messages, self._offset)
            ]
        )
        self._offset += len(messages)
