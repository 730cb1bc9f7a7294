"""Every step of the corpus jobs gives the same rows when part of its shuffle output has to be computed again.

The losses are made up for the tests. They happen between two runs of one plan, so nothing races with the scheduler.
"""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import queries

JOBS = [
    queries.toxicity_scores,
    queries.page_main_text,
    queries.nearest_embeddings,
    queries.token_file_index,
    queries.url_verdicts,
    corpus_pipeline.run,
]


def count_recomputed_tasks(rows: DataFrame) -> int:
    """Run a plan, lose every other map task's output as with an executor, and expect the same rows from a rerun."""
    context = rows.sparkSession.sparkContext._jsc.sc()
    tracker = context.env().mapOutputTracker()
    executor = context.env().blockManager().shuffleServerId()
    first_shuffle = context.newShuffleId()
    before = Counter(map(repr, rows.collect()))
    shuffles = range(first_shuffle, context.newShuffleId())
    for shuffle in shuffles:
        for task in range(0, tracker.getNumAvailableOutputs(shuffle), 2):
            tracker.unregisterMapOutput(shuffle, task, executor)
    surviving = sum(map(tracker.getNumAvailableOutputs, shuffles))
    assert Counter(map(repr, rows.collect())) == before, "the rerun gave other rows"
    return sum(map(tracker.getNumAvailableOutputs, shuffles)) - surviving


@pytest.fixture(scope="module")
def split_dir(small_dir, tmp_path_factory) -> str:
    """The sample tables in three files each, so that some map tasks survive a loss."""
    folder = tmp_path_factory.mktemp("split")
    for name in (
        "documents.parquet",
        "labels.parquet",
        "pages.parquet",
        "embeddings.parquet",
    ):
        rows = pq.read_table(f"{small_dir}/{name}")
        (folder / name).mkdir()
        for part in range(3):
            pq.write_table(rows[part::3], folder / name / f"{part}.parquet")
    return str(folder)


def test_a_step_that_cannot_be_repeated_is_noticed(spark):
    unrepeatable = F.java_method(F.lit("java.util.UUID"), F.lit("randomUUID"))
    with pytest.raises(AssertionError, match="other rows"):
        count_recomputed_tasks(
            spark.range(4, numPartitions=2).select(unrepeatable.alias("key")).distinct()
        )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_each_step_survives_the_loss_of_shuffle_output(
    spark, split_dir, configure, monkeypatch, job
):
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    write, recomputed = DataFrameWriter.parquet, []

    def write_and_repeat(writer: DataFrameWriter, path: str) -> None:
        write(writer, path)
        recomputed.append(count_recomputed_tasks(writer._df))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_repeat)
    assert count_recomputed_tasks(job(spark, split_dir)) + sum(recomputed) > 0
