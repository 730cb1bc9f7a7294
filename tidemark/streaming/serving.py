"""Streaming jobs for online serving: maintain each entity's latest features and serve lookup requests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.latest import newest_per_key
from tidemark.operators.lookups import lookup_entities, explode_requested_ids
from tidemark.schemas import FEATURE_COLUMNS, FEATURE_SCHEMA
from tidemark.sources.merge_table import MergeTable
from tidemark.sources.online_store import HashSource
from tidemark.sources.table_folder import TableFolder
from tidemark.streaming.runner import DRAIN, Schedule, StreamJob, run_stream


class LatestFeaturesJob(StreamJob):
    """Maintains a table of the latest feature row per entity. A late-arriving row never overwrites a newer one."""

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self._table = MergeTable(
            spark, self._path("newest"), FEATURE_SCHEMA, newest_per_key
        )

    def upsert(self, features_df: DataFrame, write_id: str | None = None) -> None:
        """Upsert a batch of feature rows, such as an initial backfill."""
        self._table.upsert(
            newest_per_key(features_df.select(*FEATURE_COLUMNS)), write_id
        )

    def run(self, updates_df: DataFrame, schedule: Schedule = DRAIN) -> None:
        """Process a stream of feature rows."""
        run_stream(
            updates_df.select(*FEATURE_COLUMNS), self.upsert, self._checkpoint, schedule
        )

    def read(self) -> DataFrame:
        """Return the latest feature row for each entity."""
        return self._table.read()


class BatchLookupJob(StreamJob):
    """Serves a stream of batch lookup requests, producing one row per requested id.

    Each micro-batch's results and failures are appended to one table in a single write, so they stay consistent
    even if the store changes before the batch is replayed.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        schema = f"request_id bigint, pos int, {FEATURE_SCHEMA}, in_store boolean, failed boolean"
        self._outcomes = TableFolder(
            spark, self._path("outcomes"), schema, partition_by="failed"
        )
        self._outcomes.create()

    def run(
        self, requests_df: DataFrame, store: HashSource, schedule: Schedule = DRAIN
    ) -> None:
        """Process a stream of requests, using the store's current contents for each micro-batch."""

        def process_batch(batch_df: DataFrame, write_id: str) -> None:
            requested_df = explode_requested_ids(batch_df)
            # Each window partition is bounded by the size of the id array in the original request row.
            request_failed = F.bool_or("failed").over(Window.partitionBy("request_id"))
            results_df = lookup_entities(
                requested_df, store.fetch(requested_df)
            ).withColumn("request_failed", request_failed)
            self._outcomes.append(
                results_df.filter("failed = request_failed").drop("request_failed"),
                write_id,
            )

        run_stream(
            requests_df.select("request_id", "entity_ids"),
            process_batch,
            self._checkpoint,
            schedule,
        )

    def answers(self) -> DataFrame:
        """Return the lookup results of all successful requests."""
        return self._outcomes.read().filter(~F.col("failed")).drop("failed")

    def failures(self) -> DataFrame:
        """Return the failed requests, with one row per requested id whose hash was unreadable."""
        return (
            self._outcomes.read()
            .filter("failed")
            .select("request_id", "pos", "entity_id")
        )
