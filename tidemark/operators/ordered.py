"""Skew-tolerant window functions over ordered groups that may be far too large for one task.

Without hot keys, :func:`with_window_columns` uses a plain Spark window. Otherwise, each hot key is split into slices,
the window runs within each slice, and a small table of per-slice summaries supplies the other slices' contribution.
In both cases the rows are shuffled once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.operators.skew import SLICE, is_boundary_slice, plan_slice_boundaries


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed so that it can be evaluated slice by slice.

    ``local`` evaluates it within one slice. ``summary`` aggregates a slice, given the ordering column.
    ``carried`` turns the ordered summaries into the contribution from other slices, and ``merge`` combines
    that with the local value. For a boundary slice, whose rows are all tied, ``carried`` is the final result.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def running_max(value: Column) -> SlicedWindowFunction:
    """Compute the cumulative maximum up to and including the current row and its ties."""
    return _cumulative_aggregate(F.max, value, F.greatest)


def running_sum(value: Column) -> SlicedWindowFunction:
    """Compute the cumulative sum up to and including the current row and its ties."""
    return _cumulative_aggregate(
        F.sum, value, lambda local, carried: F.coalesce(local + carried, local, carried)
    )


def group_max(value: Column) -> SlicedWindowFunction:
    """Compute the maximum over the row's entire group."""
    return _group_aggregate(F.max, value)


def group_sum(value: Column) -> SlicedWindowFunction:
    """Compute the sum over the row's entire group."""
    return _group_aggregate(F.sum, value)


def lead_value(value: Column) -> SlicedWindowFunction:
    """Get ``value`` from the next row, or null for a group's last row. ``value`` itself must never be null.

    A tied row gets the value of a peer or of a row with the next sort key. At least one tied row gets the latter.
    """
    return SlicedWindowFunction(
        local=lambda window: F.lead(value).over(window),
        summary=lambda order_col: F.min_by(value, order_col),
        carried=lambda summary, summary_window: F.lead(summary).over(summary_window),
        merge=F.coalesce,
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    window_funcs: Mapping[str, SlicedWindowFunction],
    keep: Column | None = None,
    like: DataFrame | None = None,
    total: int | None = None,
) -> DataFrame:
    """Add window columns, partitioned by ``keys`` and ordered by ``order_by`` ascending, nulls first.

    All rows contribute to the window, but only those matching ``keep``, a predicate on the input columns, are returned.

    The input is counted eagerly. If it is large it is also sampled, and if it has hot keys it is scanned twice, so
    materialize expensive inputs first. Alternatively, pass ``like``, a cheaper proxy with a similar distribution
    of keys and ordering values, to be counted and sampled instead. Pass an approximate row count as
    ``total`` to skip the count.
    """
    keep = F.lit(True) if keep is None else keep
    boundaries = plan_slice_boundaries(
        df if like is None else like, keys, order_by, total
    )
    if boundaries is None:
        group_window = Window.partitionBy(*keys).orderBy(order_by)
        return df.withColumns(
            {name: func.local(group_window) for name, func in window_funcs.items()}
        ).filter(keep)

    summary_window = Window.partitionBy("_group").orderBy(SLICE)
    carried_values = (
        boundaries.with_slice(df, hot_only=True)
        .groupBy(SLICE, F.struct(*keys).alias("_group"))
        .agg(
            *[
                func.summary(F.col(order_by)).alias(name)
                for name, func in window_funcs.items()
            ]
        )
        .select(
            "_group",
            SLICE,
            *[
                func.carried(F.col(name), summary_window).alias(f"_carried_{name}")
                for name, func in window_funcs.items()
            ],
        )
    )
    # Tied rows in a boundary slice don't depend on each other, so keep the retained ones spread by input partition.
    slice_window = Window.partitionBy(*keys, SLICE, "_origin").orderBy(order_by)
    return (
        boundaries.with_slice(df)
        .filter(keep | ~is_boundary_slice())
        .withColumn("_origin", F.when(is_boundary_slice(), F.spark_partition_id()))
        .withColumns(
            {
                name: F.when(~is_boundary_slice(), func.local(slice_window))
                for name, func in window_funcs.items()
            }
        )
        .filter(keep)
        .withColumn("_group", F.struct(*keys))
        .join(F.broadcast(carried_values), ["_group", SLICE], "left")
        .withColumns(
            {
                name: func.merge(F.col(name), F.col(f"_carried_{name}"))
                for name, func in window_funcs.items()
            }
        )
        .select(*dict.fromkeys([*df.columns, *window_funcs]))
    )


def _cumulative_aggregate(
    aggregate: Callable[[Column], Column],
    value: Column,
    merge: Callable[[Column, Column], Column],
) -> SlicedWindowFunction:
    def compute_carried_value(summary: Column, summary_window: WindowSpec) -> Column:
        preceding = aggregate(summary).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return merge(F.when(is_boundary_slice(), summary), preceding)

    return SlicedWindowFunction(
        local=lambda window: aggregate(value).over(
            window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        summary=lambda order_col: aggregate(value),
        carried=compute_carried_value,
        merge=merge,
    )


def _group_aggregate(
    aggregate: Callable[[Column], Column], value: Column
) -> SlicedWindowFunction:
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SlicedWindowFunction(
        local=lambda window: aggregate(value).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summary=lambda order_col: aggregate(value),
        carried=lambda summary, summary_window: aggregate(summary).over(
            summary_window.rowsBetween(*unbounded_frame)
        ),
        merge=lambda local, carried: F.coalesce(carried, local),
    )
