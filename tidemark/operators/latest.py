"""Deduplicate rows, keeping the latest one per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import ENTITY_KEY_COLUMNS, RECENCY_ORDER_COLUMNS


def newest_per_key(
    rows: DataFrame,
    keys: Sequence[str] = ENTITY_KEY_COLUMNS,
    order_by: Sequence[str] = RECENCY_ORDER_COLUMNS,
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties by the largest values in the other columns.

    This uses an aggregate, so each task shuffles only one row per key.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("_newest")
    )
    return latest.select(*keys, "_newest.*").select(*rows.columns)


def last_write_per_entity(
    updates: DataFrame, write_order_col: str = "write_seq"
) -> DataFrame:
    """Return the last row written for each entity, even if an earlier write has a newer feature timestamp."""
    return newest_per_key(updates, order_by=[write_order_col])
