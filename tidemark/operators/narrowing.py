"""Prefilter a large table to avoid shuffling all of it when a join needs only a few of its keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.skew import get_rows_per_task

# Maximum number of keys to broadcast. Each is sent as an 8-byte hash, regardless of its length.
_MAX_FILTER_KEYS = 5_000_000
_MIN_SIZE_RATIO = 10


def prefilter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    total: int | None = None,
    keys_total: int | None = None,
) -> DataFrame:
    """Return all rows whose key is in ``keys_df``, dropping most other rows if ``keys_df`` is much smaller.

    Spark cannot do this itself for an outer join, since it never broadcasts the preserved side.
    Both sides are counted unless ``total`` and ``keys_total`` provide their row counts.
    """
    total = df.count() if total is None else total
    if total <= 2 * get_rows_per_task(df.sparkSession):
        return df
    if (keys_df.count() if keys_total is None else keys_total) > min(
        _MAX_FILTER_KEYS, total // _MIN_SIZE_RATIO
    ):
        return df
    cast_keys = [F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    key_hashes = keys_df.select(F.xxhash64(*cast_keys).alias("_wanted")).distinct()
    return df.join(
        F.broadcast(key_hashes), F.xxhash64(*keys) == F.col("_wanted"), "left_semi"
    )
