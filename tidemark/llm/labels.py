"""Select the labelled documents used to train a classifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def aggregate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the mean ``label`` per ``doc_id``, ignoring null ids and labels other than 0 or 1."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.avg(label_col).alias("label"))


def sample_ids(ids: DataFrame, limit: int, seed: int) -> DataFrame:
    """Return a uniform, deterministic sample of at most ``limit`` rows. Assumes ``doc_id`` is unique."""
    return ids.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(limit)


def join_texts(sampled_ids: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto rows from :func:`sample_ids`, taking the maximum text for duplicate ids.

    The sample limit bounds the broadcast size.
    """
    joined = docs.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")
    return joined.groupBy(*sampled_ids.columns).agg(F.max("text").alias("text"))
