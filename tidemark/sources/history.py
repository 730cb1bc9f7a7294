"""The offline store: every feature row ever computed, as Snappy Parquet under ``features/date=YYYY-MM-DD``."""

import posixpath
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.times import date_from_epoch_ms, utc_date
from tidemark.schemas import FEATURE_COLUMNS, FEATURE_SCHEMA
from tidemark.sources.table_folder import TableFolder


class History:
    """The date-partitioned feature history under a root directory. Batch and streaming jobs can write concurrently.

    If ``writer`` is set to a job name, each write records a report of the number of rows it adds per date.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_rows_per_file: int | None = None,
        writer: str | None = None,
    ):
        path = posixpath.join(root, "features")
        schema = f"{FEATURE_SCHEMA}, date date"
        self._table = TableFolder(
            spark,
            path,
            schema,
            "date",
            max_rows_per_file=max_rows_per_file,
            writer=writer,
        )

    def create(self) -> None:
        """Initialize the table so that it can be read even if nothing has been written yet."""
        self._table.create()

    def read(self, start_ms: int | None = None, end_ms: int | None = None) -> DataFrame:
        """Read feature rows from ``start_ms`` (inclusive) to ``end_ms`` (exclusive), pruning other date partitions."""
        return self.read_dated(start_ms, end_ms).drop("feature_date")

    def read_dated(
        self, start_ms: int | None = None, end_ms: int | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include each row's partition date as ``feature_date``."""
        first_day = date.min if start_ms is None else date_from_epoch_ms(start_ms)
        last_day = date.max if end_ms is None else date_from_epoch_ms(end_ms - 1)
        df = self._days(first_day, last_day)
        if start_ms is not None:
            df = df.filter(F.col("feature_timestamp") >= start_ms)
        if end_ms is not None:
            df = df.filter(F.col("feature_timestamp") < end_ms)
        return df.select(*FEATURE_COLUMNS, F.col("date").alias("feature_date"))

    def append(self, rows: DataFrame, write_id: str | None = None) -> None:
        """Append feature rows, partitioned by the UTC date of their feature timestamp. Idempotent per ``write_id``.

        The write fails without adding any rows if one of the four feature columns is missing or contains a null.
        """
        self._table.append(_rebalance_for_write(rows), write_id)

    def amend(self, removed: DataFrame, added: DataFrame, write_id: str) -> None:
        """Replace the ``removed`` rows with ``added``, possibly in other partitions. Idempotent per ``write_id``."""
        days = (
            removed.select(utc_date("feature_timestamp").cast("string"))
            .distinct()
            .collect()
        )
        partition_dirs = sorted(
            {f"date={day}" for (day,) in days}.intersection(self._table.entries())
        )
        removed = removed.select(*FEATURE_COLUMNS)
        added = added.select(*FEATURE_COLUMNS)
        self._table.amend(
            removed, added, write_id, partition_dirs, _rebalance_for_write
        )

    def write_reports(self) -> DataFrame:
        """Return the ``writer`` and ``rows_written`` (net of replaced rows) for each write and ``feature_date``."""
        feature_date = F.col("partition").cast("date").alias("feature_date")
        return self._table.reports().select(
            "writer", feature_date, F.col("rows").alias("rows_written")
        )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        first_day: date = date.min,
        last_day: date = date.max,
    ) -> None:
        """Rewrite the partitions in an inclusive date range by applying ``transform``. Others keep their files."""
        self._table.complete_replacements()
        existing = self._days(first_day, last_day)
        self._table.replace(
            _rebalance_for_write(transform(existing.select(*FEATURE_COLUMNS))), existing
        )

    def _days(self, first_day: date, last_day: date) -> DataFrame:
        return self._table.read(
            [
                name
                for name in self._table.entries()
                if first_day <= _parse_partition_date(name) <= last_day
            ]
        )


def _parse_partition_date(partition_dir: str) -> date:
    """Parse a partition directory's date, clamping dates outside years 1 to 9999 (caused by faulty clocks)."""
    date_str = partition_dir.removeprefix("date=")
    if date_str.startswith(("+", "-", "0000")):
        return date.max if date_str.startswith("+") else date.min
    return date.fromisoformat(date_str)


def _rebalance_for_write(rows: DataFrame) -> DataFrame:
    """Enforce the schema, rebalance and sort. A small partition gets one file; a large one is split across tasks."""
    required_columns = [
        F.coalesce(
            F.col(field.name).cast(field.dataType),
            F.raise_error(f"a history row has no {field.name}"),
        )
        for field in StructType.fromDDL(FEATURE_SCHEMA)
    ]
    return (
        rows.select(*required_columns)
        .toDF(*FEATURE_COLUMNS)
        .withColumn("date", utc_date("feature_timestamp"))
        .hint("rebalance", "date")
        .sortWithinPartitions("date", "entity_id", "feature_timestamp")
    )
