"""Mix sources by weights that vary over training, using only built-in Spark functions.

Training runs from position 0 to position 1. The integral of a source's weight schedule determines its share of the
word budget, and the integral up to a position is its cumulative demand at that point. Each source's documents are
sampled in a fixed pseudorandom order, once per epoch. Inverting the integral gives the position at which demand
reaches each copy's middle word, and a range sort on that position produces the training order.

Running word counts are computed in hash buckets to handle arbitrary skew across sources. Only the sources table,
which has one row per source, is ever processed in a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.binding import let
from tidemark.llm.columns import deduplicate_by_key, words
from tidemark.operators.skew import get_rows_per_task, max_tasks_for_rows
from tidemark.sources.scratch import ScratchTable


@dataclass(frozen=True)
class Schedule:
    """A piecewise linear weight schedule defined by ``(position, weight)`` knots from position 0 to position 1."""

    knots: Sequence[tuple[float, float]]

    def __post_init__(self):
        positions, weights = zip(*self.knots)
        if (
            positions[0] != 0
            or positions[-1] != 1
            or list(positions) != sorted(positions)
            or min(weights) < 0
        ):
            raise ValueError(
                "expected ascending positions from 0 to 1 and no negative weight"
            )

    @classmethod
    def ramp(cls, start_weight: float, end_weight: float) -> "Schedule":
        """Create a schedule that changes linearly from the start of training to the end."""
        return cls(((0, start_weight), (1, end_weight)))

    def integrated(self) -> Column:
        """Return a struct of the total integral (``weight``) and the ``segments`` that contribute to it."""
        segments, area = [], 0.0
        for (start, start_weight), (end, end_weight) in pairwise(self.knots):
            if segment_area := (end - start) * (start_weight + end_weight) / 2:
                segments.append(
                    _segment(
                        start=start,
                        before=area,
                        weight=start_weight,
                        slope=(end_weight - start_weight) / (end - start),
                    )
                )
                area += segment_area
        segments = segments or [_segment(start=0, before=0, weight=0, slope=0)]
        return F.struct(
            F.lit(area).alias("weight"), F.array(*segments).alias("segments")
        )


@dataclass(frozen=True)
class Curriculum:
    """Configuration for mixing sources.

    ``schedules`` is either a mapping from source to schedule, where unlisted sources get zero weight, or a sequence
    assigned round-robin to the sources in code point order, nulls last. The budget is ``budget_share`` of the total
    word count. Each source is capped at ``max_epochs`` times its size, and any excess allocation is redistributed
    to the other sources by weight.
    """

    schedules: Mapping[str | None, Schedule] | Sequence[Schedule]
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        if not self.schedules or self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "expected a schedule, a budget that is not negative and at least one epoch"
            )


def assign_positions(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``positions`` for each input row.

    Sizes and targets are word counts. ``positions`` holds one training position per sampled copy, and each source's
    sampled total is within half a document of its target. Null and blank texts have size 0 and are never sampled.
    A null source is treated as its own source, and null ids and duplicate rows are sampled normally. Extra columns
    are ignored, and empty input produces empty output. Results are deterministic regardless of input partitioning.
    """
    queue, has_hot_keys = _build_sampling_queue(docs, curriculum)
    positioned = _expand_with_positions(queue, has_hot_keys, curriculum.max_epochs)
    return positioned.select(
        "key.doc_id", "key.source", "size", "source_size", "target", "positions"
    )


def build_training_order(
    docs: DataFrame, curriculum: Curriculum, position: str | None = None
) -> DataFrame:
    """Return every copy sampled by :func:`assign_positions` with its original columns, range-sorted by position.

    If given, ``position`` names an output column for the training position, replacing any input column of that name.
    """
    queue, has_hot_keys = _build_sampling_queue(docs, curriculum)
    positioned = _expand_with_positions(
        deduplicate_by_key(docs, _row_key()).join(queue, "key"),
        has_hot_keys,
        curriculum.max_epochs,
    )
    copies = positioned.select(
        "key", "row", F.explode("positions").alias("position")
    ).orderBy("position", "key")
    row = (
        F.col("row").withField(f"`{position}`", F.col("position"))
        if position
        else F.col("row")
    )
    return copies.select(row.alias("row")).select("row.*")


def _segment(**fields: float) -> Column:
    return F.struct(
        *[F.lit(float(value)).alias(name) for name, value in fields.items()]
    )


def _row_key() -> Column:
    return F.struct("source", "doc_id", F.xxhash64("text").alias("content"))


def _build_sampling_queue(
    docs: DataFrame, curriculum: Curriculum
) -> tuple[DataFrame, bool]:
    """Return each distinct document with its source's allocation, row count (``rows``) and word offset (``ahead``).

    Also return whether any document is a hot key, with too many duplicate rows for one task.
    """
    spark = docs.sparkSession
    doc_sizes = docs.select(
        _row_key().alias("key"), F.size(words(F.col("text"))).cast("long").alias("size")
    )
    distinct_docs = ScratchTable(
        doc_sizes.groupBy("key", "size").agg(F.count("*").alias("rows")), "sizes"
    )
    min_buckets = max(
        max_tasks_for_rows(spark, distinct_docs.count),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    sort_hash = F.xxhash64("key", F.lit(curriculum.seed))
    bucket = F.struct(
        F.col("key.source"),
        F.shiftright(sort_hash, 64 - min_buckets.bit_length()).alias("number"),
    )
    bucketed = distinct_docs.rows.withColumns(
        {"draw": sort_hash, "bucket": bucket, "words": F.col("size") * F.col("rows")}
    )

    bucket_totals = bucketed.groupBy("bucket").agg(F.sum("words").alias("words"))
    sources = _allocate_targets(
        bucket_totals.groupBy("bucket.source").agg(F.sum("words").alias("source_size")),
        curriculum,
    )
    bucket_offsets = bucket_totals.select(
        "bucket",
        _exclusive_running_sum("words", ["bucket.source"], ["bucket.number"]).alias(
            "ahead"
        ),
    )
    bucket_offsets = bucket_offsets.join(
        sources, F.col("bucket.source").eqNullSafe(F.col("source"))
    )
    word_offset = F.col("ahead") + _exclusive_running_sum(
        "words", ["bucket"], ["draw", "key"]
    )
    has_hot_keys = not distinct_docs.rows.filter(
        F.col("rows") > get_rows_per_task(spark)
    ).isEmpty()
    return (
        bucketed.join(bucket_offsets, "bucket").withColumn("ahead", word_offset),
        has_hot_keys,
    )


def _exclusive_running_sum(
    column: str, keys: Sequence[str], order_by: Sequence[str | Column]
) -> Column:
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(preceding_rows), F.lit(0))


def _allocate_targets(sources: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add each source's schedule and ``target``, allocating the word budget by water-filling.

    Sources saturate in order of their cap-to-weight ratio. For each source, assume all earlier sources are saturated
    and compute the words per unit weight left for the rest. The maximum of these levels exhausts the budget.
    """
    global_window = Window.partitionBy()
    saturation_level = F.try_divide("cap", "weight")
    suffix_window = Window.orderBy(
        saturation_level.desc_nulls_first(), F.desc("source")
    ).rowsBetween(Window.unboundedPreceding, 0)
    budget = curriculum.budget_share * F.sum("source_size").over(global_window)
    remaining = budget - _exclusive_running_sum(
        "cap", [], [saturation_level.asc_nulls_last(), "source"]
    )
    target = F.least(
        "cap",
        F.col("weight") * F.coalesce(F.max("level").over(global_window), F.lit(0.0)),
    )
    return (
        sources.withColumn("schedule", _source_schedule(curriculum.schedules))
        .select(
            "source",
            "source_size",
            "schedule.*",
            (curriculum.max_epochs * F.col("source_size")).alias("cap"),
        )
        .withColumn(
            "level", F.try_divide(remaining, F.sum("weight").over(suffix_window))
        )
        .withColumn("target", target)
    )


def _source_schedule(
    schedules: Mapping[str | None, Schedule] | Sequence[Schedule],
) -> Column:
    if isinstance(schedules, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), schedule.integrated())
            for name, schedule in schedules.items()
        ]
        return F.coalesce(*cases, Schedule.ramp(0, 0).integrated())
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.array(*[schedule.integrated() for schedule in schedules])[
        source_index % len(schedules)
    ]


def _expand_with_positions(
    queue: DataFrame, has_hot_keys: bool, max_epochs: int
) -> DataFrame:
    """Explode distinct documents back to one row per input row and add ``positions``, spreading hot keys over tasks."""
    rows_per_task = get_rows_per_task(queue.sparkSession)
    chunks = queue.withColumn(
        "first",
        F.explode(F.sequence(F.lit(0), F.col("rows") - 1, F.lit(rows_per_task))),
    )
    if has_hot_keys:
        chunks = chunks.repartition(
            int(queue.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "key",
            "first",
        )
    expanded = chunks.withColumn(
        "twin",
        F.explode(
            F.sequence("first", F.least(F.col("first") + rows_per_task, "rows") - 1)
        ),
    )
    midpoint = F.col("ahead") + (F.col("twin") + 0.5) * F.col("size")
    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    midpoints = F.transform(
        epochs, lambda epoch: epoch * F.col("source_size") + midpoint
    )
    sampled = F.filter(
        midpoints, lambda offset: (offset < F.col("target")) & (F.col("size") > 0)
    )
    return expanded.withColumn(
        "positions",
        F.transform(sampled, lambda offset: _position(offset / F.col("target"))),
    )


def _position(fraction: Column) -> Column:
    """Solve for the position where the schedule's piecewise quadratic integral reaches ``fraction`` of its total."""
    area = fraction * F.col("weight")

    def solve_in_segment(segment: Column) -> Column:
        remaining_area = area - segment["before"]
        start_weight = segment["weight"]
        weight_at_position = F.sqrt(
            F.greatest(
                start_weight * start_weight + 2 * segment["slope"] * remaining_area,
                F.lit(0.0),
            )
        )
        return segment["start"] + F.coalesce(
            F.try_divide(2 * remaining_area, start_weight + weight_at_position),
            F.lit(0.0),
        )

    return let(
        F.element_at(
            F.filter("segments", lambda segment: segment["before"] <= area), -1
        ),
        solve_in_segment,
    )
