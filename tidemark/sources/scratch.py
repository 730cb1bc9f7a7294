"""Scratch space on shared cluster storage, so that intermediate results survive executor loss."""

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.files import Files

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under ``spark.checkpoint.dir``."""
    return posixpath.join(_get_application_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed once and its lineage is truncated."""
    spark = df.sparkSession
    path = new_scratch_dir(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class ScratchTable:
    """A materialized DataFrame and its row ``count``. The caller frees it once a later table supersedes it.

    ``options`` are passed to the Parquet writer.
    """

    def __init__(self, df: DataFrame, prefix: str, **options: str | int):
        spark = df.sparkSession
        observation = Observation()
        self._files = Files(spark, _get_application_dir(spark))
        self._name = self._files.new_folder(prefix)
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.options(**options).parquet(self._files.path(self._name))
        self.rows = spark.read.schema(df.schema).parquet(self._files.path(self._name))
        self.count: int = observation.get["rows"]

    def free(self) -> None:
        """Delete the table's files. ``rows`` must not be read afterwards."""
        self._files.discard(self._name)


def _get_application_dir(spark: SparkSession) -> str:
    return posixpath.join(
        _get_checkpoint_dir(spark), f"tidemark-{spark.sparkContext.applicationId}"
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return sc.getCheckpointDir()
