"""Helpers for reading corpus tables from a data directory."""

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table, including any extra columns."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def shard_position_columns(df: DataFrame) -> tuple[Column, Column]:
    """Return the columns ``shard`` (source part file number) and ``shard_row`` (row index within that file).

    Together they recover the row order of a sorted table written by Spark. Both are null without file metadata.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        metadata = F.lit(None).cast("struct<file_name: string, row_index: long>")
    shard = F.regexp_extract(metadata["file_name"], r"\Apart-(\d+)", 1).try_cast("int")
    return shard.alias("shard"), metadata["row_index"].alias("shard_row")
