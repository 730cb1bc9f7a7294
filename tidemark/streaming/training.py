"""A training set that stays point-in-time correct while labels and features arrive in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.latest import newest_per_key
from tidemark.operators.training import refresh_training_rows, build_training_rows
from tidemark.schemas import (
    ENTITY_KEY_COLUMNS,
    FEATURE_COLUMNS,
    FEATURE_SCHEMA,
    LABEL_COLUMNS,
    TRAINING_COLUMNS,
    TRAINING_SCHEMA,
)
from tidemark.sources.merge_table import MergeTable
from tidemark.streaming.runner import DRAIN, Schedule, StreamJob, run_stream


class StreamingTrainingSet(StreamJob):
    """Joins two streams via persisted tables, since no watermark bounds how late a better feature match can arrive.

    Each micro-batch joins its labels to all features received so far, and its features to existing labels. Both tables
    are bucketed by entity, so a small batch reads only its entities' buckets. Only new and updated rows are written.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self._features = MergeTable(
            spark,
            self._path("features"),
            FEATURE_SCHEMA,
            _deduplicate_features,
            key="entity_id",
        )
        schema = f"label_id string, {TRAINING_SCHEMA}"
        self._rows = MergeTable(
            spark,
            self._path("rows"),
            schema,
            _get_latest_match_per_label,
            key="entity_id",
        )

    def run(
        self, labels_df: DataFrame, updates_df: DataFrame, schedule: Schedule = DRAIN
    ) -> None:
        """Process a stream of labels and a stream of feature rows."""
        combined_df = labels_df.select(
            *LABEL_COLUMNS, F.lit(True).alias("is_label")
        ).unionByName(
            updates_df.select(*FEATURE_COLUMNS, F.lit(False).alias("is_label")),
            allowMissingColumns=True,
        )
        run_stream(combined_df, self._take_batch, self._checkpoint, schedule)

    def read(self) -> DataFrame:
        """Return one training row per label received."""
        return self._rows.read().select(*TRAINING_COLUMNS)

    def _take_batch(self, batch_df: DataFrame, write_id: str) -> None:
        labels_df = batch_df.filter("is_label").select(*LABEL_COLUMNS)
        features_df = batch_df.filter(~F.col("is_label")).select(*FEATURE_COLUMNS)
        candidate_features_df = self._features.read_unmerged(
            wanted=labels_df
        ).unionByName(features_df)
        new_rows_df = build_training_rows(labels_df, candidate_features_df).withColumn(
            "label_id", F.uuid()
        )
        refreshed_df = refresh_training_rows(
            self._rows.read_unmerged(wanted=features_df), features_df
        )
        updated_rows_df = refreshed_df.filter("changed").drop("changed").distinct()
        self._rows.upsert(new_rows_df.unionByName(updated_rows_df), write_id)
        self._features.upsert(_deduplicate_features(features_df), write_id)


def _deduplicate_features(features: DataFrame) -> DataFrame:
    return newest_per_key(
        features,
        keys=[*ENTITY_KEY_COLUMNS, "feature_timestamp"],
        order_by=["total_amount", "event_type"],
    )


def _get_latest_match_per_label(rows: DataFrame) -> DataFrame:
    return newest_per_key(rows, keys=["label_id"])
