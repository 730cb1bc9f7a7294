"""Mitigate data skew by detecting hot keys and distributing their rows across tasks.

Hot keys are detected from a fixed-size sample. The sample affects only partitioning: every row is processed,
and the results are the same for any sample. The detection results are embedded in the plan as constants, so
partitioning is deterministic across task retries.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.columns import with_columns_barrier

TASK_ROWS_SETTING = "spark.tidemark.taskRows"
DEFAULT_TASK_ROWS = 100_000

# Approximate cap on the number of slices, regardless of input size. This limits the sample to a million rows, and
# collected or broadcast data to a few rows per slice.
MAX_SLICES = 65_536
_SAMPLES_PER_SLICE = 16
_SLICES_PER_PARTITION = 8
# A key is hot if its rows fill at least half a shuffle partition.
_SLICES_PER_HOT_KEY = 4

SLICE = "_slice"
_KEY_HASH = "_key_hash"


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the configured row count up to which work is not worth splitting across tasks."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def max_tasks_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the maximum useful number of tasks for ``row_count`` rows."""
    return row_count // get_rows_per_task(spark) + 1


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
    total: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting the join keys that are hot in ``df``.

    Salting is skipped if the lookup table is within Spark's broadcast threshold. Otherwise, only its hot-key rows
    are replicated. The salt is derived from the input partition ID, which is stable across task retries. Pass
    ``like`` to detect hot keys on a cheaper DataFrame with a similar key distribution. Pass ``total``, the row
    count of the DataFrame used for detection, to avoid counting it.
    """
    is_small_input = total is not None and total <= 2 * get_rows_per_task(
        df.sparkSession
    )
    like = df if like is None else like
    hot_key_stats = (
        None
        if is_small_input or _within_broadcast_limit(lookup_df)
        else _find_hot_keys(like, keys, F.lit(0), total)
    )
    if hot_key_stats is None:
        return df.join(lookup_df, list(keys), how)
    hot_keys = df.sparkSession.createDataFrame(
        hot_key_stats.select([_KEY_HASH, "_slices"])
    )

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined = side_df.join(
            F.broadcast(hot_keys), F.xxhash64(*keys) == F.col(_KEY_HASH), "left"
        )
        return joined.select(*side_df.columns, salt.alias("_salt"))

    salt_count = F.coalesce("_slices", F.lit(1))
    # Align the join key types, since equal values of different types can hash differently.
    lookup_df = lookup_df.withColumns(
        {key: F.col(key).try_cast(df.schema[key].dataType) for key in keys}
    )
    salted_df = with_salt(df, F.pmod(F.spark_partition_id(), salt_count))
    replicated_df = with_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries that split each hot key's ordered rows into slices of roughly equal size.

    Slice 0 lies before a key's first boundary, slice 1 exactly on it, slice 2 between it and the next, and so on.
    Null sort values go to slice -1. An odd slice therefore contains only tied rows, and any large group of ties
    gets its own slice because it will appear in the sample. Rows of non-hot keys all go to slice 0.

    ``positions`` is a flat array of all boundaries. ``hot_keys`` holds each key's start and end offsets into it.
    """

    keys: Sequence[str]
    order_by: str
    hot_keys: DataFrame
    positions: Column
    most_per_key: int

    def with_slice(self, df: DataFrame, hot_only: bool = False) -> DataFrame:
        """Add each row's slice ID using a binary search over its key's boundaries."""
        sort_value = F.col(self.order_by)
        start = F.col("_start")
        offset = F.col("_reached")
        is_hot = F.xxhash64(*self.keys) == F.col(_KEY_HASH)
        joined = df.join(
            F.broadcast(self.hot_keys), is_hot, "inner" if hot_only else "left"
        )
        joined = joined.withColumn("_reached", start)
        for bit in reversed(range(self.most_per_key.bit_length())):
            next_offset = offset + 2**bit
            can_advance = (next_offset <= F.col("_end")) & (
                F.get(self.positions, next_offset - 1) <= sort_value
            )
            joined = joined.withColumn(
                "_reached", F.when(can_advance, next_offset).otherwise(offset)
            )
        slice_id = (
            F.when(start.isNull(), 0)
            .when(sort_value.isNull(), -1)
            .when(
                (offset > start) & (F.get(self.positions, offset - 1) == sort_value),
                2 * (offset - start) - 1,
            )
            .otherwise(2 * (offset - start))
        )
        return with_columns_barrier(joined, {SLICE: slice_id}).select(
            *df.columns, SLICE
        )


def is_boundary_slice() -> Column:
    """Return whether a row is in a boundary slice, where all rows have the same sort value."""
    return F.col(SLICE).bitwiseAND(1) == 1


def plan_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: str, total: int | None = None
) -> SliceBoundaries | None:
    """Compute slice boundaries for the hot keys in ``df``, or return None if every key fits in one task."""
    hot_key_stats = _find_hot_keys(df, keys, F.col(order_by), total)
    if hot_key_stats is None:
        return None
    spark = df.sparkSession
    boundaries = hot_key_stats["_cuts"].combine_chunks()
    starts = boundaries.offsets[:-1]
    ends = boundaries.offsets[1:]
    hot_keys = spark.createDataFrame(
        pa.table({_KEY_HASH: hot_key_stats[_KEY_HASH], "_start": starts, "_end": ends})
    )
    positions = spark.createDataFrame(
        pa.table(
            {
                "_cuts": pa.ListArray.from_arrays(
                    [0, len(boundaries.values)], boundaries.values
                )
            }
        )
    )
    return SliceBoundaries(
        keys,
        order_by,
        hot_keys,
        positions.scalar(),
        max(boundaries.value_lengths().to_pylist()),
    )


def _within_broadcast_limit(df: DataFrame) -> bool:
    """Check whether the ``EXPLAIN COST`` size estimate is within Spark's auto-broadcast join threshold."""
    spark = df.sparkSession
    # Dropping this query's temp view also uncaches any equivalent plan, so add a dummy column to make it distinct.
    (plan,) = spark.sql(
        "EXPLAIN COST SELECT * FROM {table}", table=df.withColumn("_probe", F.lit(True))
    ).first()
    size_match = re.search(r"sizeInBytes=([^,)]+)", plan)
    return bool(size_match) and _parse_bytes(size_match[1]) <= _parse_bytes(
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )


def _parse_bytes(size: str) -> float:
    """Convert a Spark size string such as ``-1``, ``256k`` or ``1.5 MiB`` to bytes."""
    number, prefix = re.fullmatch(
        r"(.*\d) ?([kmgtpe]?)i?b?", size.strip().lower()
    ).groups()
    return float(number) * 1024 ** " kmgtpe".index(prefix or " ")


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], sort_value: Column, total: int | None
) -> pa.Table | None:
    """Return each hot key's hash, slice count and slice boundaries, or None if there are no hot keys."""
    spark = df.sparkSession
    total = df.count() if total is None else total
    rows_per_task = get_rows_per_task(spark)
    if total <= 2 * rows_per_task:
        return None
    slice_count = min(
        MAX_SLICES,
        _SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    rows_per_slice = max(rows_per_task // _SLICES_PER_HOT_KEY, total // slice_count, 1)
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sorted_samples = F.sort_array(F.collect_list("_position"))
    hot_key_stats = (
        df.select(F.xxhash64(*keys).alias(_KEY_HASH), sort_value.alias("_position"))
        .sample(samples_per_slice / rows_per_slice, seed=0)
        .groupBy(_KEY_HASH)
        .agg(
            (F.count("*") / samples_per_slice).cast("int").alias("_slices"),
            F.filter(
                sorted_samples, lambda _, index: (index + 1) % samples_per_slice == 0
            ).alias("_cuts"),
        )
        .filter(F.col("_slices") >= _SLICES_PER_HOT_KEY)
        .toArrow()
    )
    return hot_key_stats if hot_key_stats.num_rows else None
