"""Export point-in-time training sets as plain Parquet. Each export overwrites the previous one."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.narrowing import prefilter_by_keys
from tidemark.operators.trailing import trailing_features
from tidemark.operators.training import (
    midpoint_labels,
    refresh_training_rows,
    time_ranges,
    build_training_rows,
)
from tidemark.schemas import ENTITY_KEY_COLUMNS, TRAINING_COLUMNS, TRAINING_SCHEMA
from tidemark.sources.history import History
from tidemark.sources.scratch import materialize
from tidemark.sources.table_folder import TableFolder

logger = logging.getLogger(__name__)

# Spark pads part file numbers to five digits, so file names stop sorting correctly beyond this limit.
_MAX_ORDERED_FILES = 100_000


@dataclass(frozen=True)
class MidpointExport:
    """Input and output counts for a midpoint export."""

    history_rows: int
    entities: int
    rows_written: int


def export_training_set(
    labels: DataFrame, history_root: str, output_path: str, time_ordered: bool = False
) -> int:
    """Join labels to a date-partitioned history, write the result and return the number of rows written.

    Partitions after the last label are pruned. For small label sets, only the labeled entities' rows are shuffled.
    """
    last_label_ms, label_count = labels.agg(F.max("label_ts"), F.count("*")).first()
    history = History(labels.sparkSession, history_root).read(
        end_ms=(last_label_ms or 0) + 1
    )
    history_count = history.count()
    filtered_history = prefilter_by_keys(
        history, labels, ENTITY_KEY_COLUMNS, history_count, label_count
    )
    return write_training_set(
        build_training_rows(
            labels, filtered_history, total=label_count + history_count
        ),
        output_path,
        time_ordered,
    )


def export_trailing_features(
    labels: DataFrame, events: DataFrame, look_back_ms: int, output_path: str
) -> DataFrame:
    """Aggregate raw events over the lookback window ending at each label, then write and return the result."""
    features = trailing_features(labels, events, look_back_ms)
    table = TableFolder(labels.sparkSession, output_path, features.schema.toDDL())
    table.replace(features)
    return table.read()


def export_midpoint_training_set(
    spark: SparkSession, history_root: str, output_path: str, time_ordered: bool = False
) -> MidpointExport:
    """Write a training set that labels each entity in the history at the midpoint of its time range."""
    history = History(spark, history_root).read()
    ranges = materialize(time_ranges(history), "ranges")
    history_count, entity_count = ranges.agg(
        F.coalesce(F.sum("feature_rows"), F.lit(0)), F.count("*")
    ).first()
    logger.info("loaded %d history rows of %d entities", history_count, entity_count)
    training_rows = build_training_rows(
        midpoint_labels(ranges), history, total=history_count + entity_count
    )
    return MidpointExport(
        history_count,
        entity_count,
        write_training_set(training_rows, output_path, time_ordered),
    )


def refresh_training_set(path: str, new_features: DataFrame) -> DataFrame:
    """Merge new or late-arriving features into an exported training set. Return its rows with a ``changed`` flag."""
    table = _table(new_features.sparkSession, path)
    table.complete_replacements()
    existing = table.read()
    refreshed = materialize(refresh_training_rows(existing, new_features), "refreshed")
    table.replace(refreshed.drop("changed"), existing)
    return refreshed


def write_training_set(
    df: DataFrame, output_path: str, time_ordered: bool = False
) -> int:
    """Write the six training columns and return the row count. ``time_ordered`` sorts with an extra shuffle."""
    df = (in_time_order(df) if time_ordered else df).select(*TRAINING_COLUMNS)
    observation = Observation()
    _table(df.sparkSession, output_path).replace(
        df.observe(observation, F.count("*").alias("rows"))
    )
    rows_written = observation.get["rows"]
    logger.info("wrote %d training rows to %s", rows_written, output_path)
    return rows_written


def in_time_order(df: DataFrame) -> DataFrame:
    """Sort training rows by timestamp, entity and label, nulls last. Output file names follow the same order."""
    # Break ties by input partition id so that duplicate rows do not all land in one task.
    sort_keys = [
        F.asc_nulls_last(name) for name in ("label_ts", "entity_id", "label", "_origin")
    ]
    df = df.withColumn("_origin", F.spark_partition_id())
    if (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_ORDERED_FILES
    ):
        return (
            df.repartitionByRange(_MAX_ORDERED_FILES, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("_origin")
        )
    return df.orderBy(*sort_keys).drop("_origin")


def read_training_set(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported training set."""
    return _table(spark, path).read()


def read_with_row_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Read a time-ordered export and add ``row_no``, the 1-based row number across files in name order."""
    df = read_training_set(spark, path).select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    # The unpartitioned window holds one row per file, and an ordered export has a bounded file count.
    preceding_files = Window.orderBy("file_name").rowsBetween(
        Window.unboundedPreceding, -1
    )
    file_offsets = (
        df.groupBy("file_name")
        .count()
        .select("file_name", F.sum("count").over(preceding_files).alias("start"))
    )
    row_no = F.coalesce("start", F.lit(0)) + F.col("row_index") + 1
    return df.join(file_offsets, "file_name").select(
        row_no.alias("row_no"), *TRAINING_COLUMNS
    )


def _table(spark: SparkSession, path: str) -> TableFolder:
    return TableFolder(spark, path, TRAINING_SCHEMA)
