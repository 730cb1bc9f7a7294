"""Streaming metrics computed alongside the running jobs and published to a table after every batch.

State holds one small row per period and is never evicted, so late rows are never dropped.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.contract import EVENT_CONTRACT, Contract
from tidemark.functions.times import HOUR_MS, MINUTE_MS, period_start
from tidemark.operators.latest import newest_per_key
from tidemark.operators.ordered import running_sum, with_window_columns
from tidemark.operators.validation import validate
from tidemark.sources.merge_table import WRITE_NO_COLUMN, MergeTable
from tidemark.streaming.runner import DRAIN, Schedule, StreamJob, run_stream

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


class RejectCounter(StreamJob):
    """Counts total and rejected messages per arrival-time period."""

    def __init__(
        self, spark: SparkSession, state_dir: str, period_ms: int = 5 * MINUTE_MS
    ):
        super().__init__(spark, state_dir)
        self._period_ms = period_ms
        schema = "period_start bigint, messages bigint, rejected bigint"
        self._tally = _open_metrics_table(
            spark, self._path("tally"), schema, ["period_start"]
        )

    def run(
        self,
        messages: DataFrame,
        schedule: Schedule = DRAIN,
        contract: Contract = EVENT_CONTRACT,
    ) -> None:
        """Process a stream of raw messages."""
        counts = (
            validate(messages, contract)
            .groupBy(period_start("arrival_ms", self._period_ms).alias("period_start"))
            .agg(F.count("*").alias("messages"), F.count("reason").alias("rejected"))
        )
        run_stream(counts, self._tally.upsert, self._checkpoint, schedule, "update")

    def read(self) -> DataFrame:
        """Return the latest published counts, with ``rejected_so_far`` as a running total across periods."""
        counts = self._tally.read().withColumn("stream", F.lit("all"))
        running_totals = {"rejected_so_far": running_sum(F.col("rejected"))}
        return with_window_columns(
            counts, ["stream"], "period_start", running_totals
        ).drop("stream")


class LatencyMonitor(StreamJob):
    """Tracks lookup latency per hour and access mode, using a quantile sketch instead of storing every measurement."""

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        schema = (
            "hour_start bigint, pipelined boolean, calls bigint, failed_calls bigint, "
            "p50_ns bigint, p99_ns bigint, max_ns bigint"
        )
        self._figures = _open_metrics_table(
            spark, self._path("figures"), schema, ["hour_start", "pipelined"]
        )

    def run(self, timings: DataFrame, schedule: Schedule = DRAIN) -> None:
        """Process a stream of timings, excluding warm-up calls."""
        metrics = (
            timings.filter(~F.col("warm_up"))
            .groupBy(
                period_start("started_ms", HOUR_MS).alias("hour_start"), "pipelined"
            )
            .agg(
                F.count("latency_ns").alias("calls"),
                F.count_if(F.col("latency_ns").isNull()).alias("failed_calls"),
                F.percentile_approx(
                    "latency_ns", [0.5, 0.99], _PERCENTILE_ACCURACY
                ).alias("levels"),
                F.max("latency_ns").alias("max_ns"),
            )
            .withColumns({"p50_ns": F.get("levels", 0), "p99_ns": F.get("levels", 1)})
            .drop("levels")
        )
        run_stream(metrics, self._figures.upsert, self._checkpoint, schedule, "update")

    def read(self) -> DataFrame:
        """Return the latest published metrics."""
        return self._figures.read()


def _open_metrics_table(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str]
) -> MergeTable:
    """Open a table that keeps the most recently written metrics for each key."""
    return MergeTable(
        spark,
        path,
        schema,
        partial(newest_per_key, keys=keys, order_by=[WRITE_NO_COLUMN]),
    )
