"""Add columns behind an optimizer barrier so that they are evaluated exactly once."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but through a generator, which is opaque to the optimizer.

    This stops it from inlining an expensive expression into later filters or moving it into an interpreted aggregate.
    """
    new_columns = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(
        *[name for name in df.columns if name not in columns],
        F.inline(F.array(new_columns))
    )
