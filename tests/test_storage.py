import os
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from tests.faults import SimulatedOutage, fail_once
from tests.rows import assert_rows
from tidemark.jobs.ingest import publish_events
from tidemark.operators.validation import validate
from tidemark.reports.messages import partition_stats
from tidemark.schemas import EVENT_SCHEMA, MESSAGE_ID_COLUMNS, MESSAGE_SCHEMA
from tidemark.sources.files import Files
from tidemark.sources.merge_table import MergeTable
from tidemark.sources.scratch import (
    CHECKPOINT_DIR_CONF_KEY,
    ScratchTable,
    materialize,
    new_scratch_dir,
)
from tidemark.sources.topics import (
    FolderTopic,
    KafkaTopic,
    kafka_records_to_messages,
    open_topic,
)

COUNTS_SCHEMA = "key int, n bigint"


def make_counts_table(spark, path, private=False):
    return MergeTable(
        spark,
        str(path),
        COUNTS_SCHEMA,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        private,
    )


def test_upserts_stay_idempotent_after_compaction(spark, table, tmp_path):
    counts = make_counts_table(spark, tmp_path)
    for batch_id in [*range(18), 0, 15, 17]:
        counts.upsert(table(COUNTS_SCHEMA, [(batch_id % 2, 1)]), f"batch-{batch_id}")
    assert_rows(counts.read(), [(0, 9), (1, 9)])
    assert len({os.path.dirname(path) for path in counts.read().inputFiles()}) == 3


def test_uncommitted_write_is_not_visible(spark, table, tmp_path, monkeypatch):
    counts = make_counts_table(spark, tmp_path)
    counts.upsert(table(COUNTS_SCHEMA, [(0, 1)]))
    monkeypatch.setattr(Files, "write_text", fail_once(Files.write_text))
    with pytest.raises(SimulatedOutage):
        counts.upsert(table(COUNTS_SCHEMA, [(0, 10)]), "batch-1")
    assert_rows(counts.read(), [(0, 1)])
    counts.upsert(table(COUNTS_SCHEMA, [(0, 10)]), "batch-1")
    assert_rows(counts.read(), [(0, 11)])


def test_upsert_fails_on_concurrent_write(spark, table, tmp_path, monkeypatch):
    def inject_concurrent_write(files, parent):
        monkeypatch.undo()
        make_counts_table(spark, tmp_path).upsert(table(COUNTS_SCHEMA, [(0, 1)]))
        return files.new_folder(parent)

    monkeypatch.setattr(Files, "new_folder", inject_concurrent_write)
    with pytest.raises(RuntimeError, match="another writer"):
        make_counts_table(spark, tmp_path).upsert(table(COUNTS_SCHEMA, [(0, 10)]))
    assert_rows(make_counts_table(spark, tmp_path).read(), [(0, 1)])


def test_reads_have_snapshot_isolation(spark, table, tmp_path):
    counts = make_counts_table(spark, tmp_path)
    counts.upsert(table(COUNTS_SCHEMA, [(0, 1)]))
    snapshot_df = counts.read()
    counts.replace(table(COUNTS_SCHEMA, [(5, 5)]))
    assert_rows(snapshot_df, [(0, 1)])
    assert_rows(counts.read(), [(5, 5)])


def test_private_table_deletes_only_files_from_current_run(spark, table, tmp_path):
    make_counts_table(spark, tmp_path, private=True).upsert(
        table(COUNTS_SCHEMA, [(0, 1)])
    )
    (previous_run_dir,) = (tmp_path / "data").iterdir()
    counts = make_counts_table(spark, tmp_path, private=True)
    for _ in range(3):
        counts.replace(counts.read().withColumn("n", F.col("n") + 1))
    assert previous_run_dir.exists() and len(list((tmp_path / "data").iterdir())) == 2
    assert_rows(counts.read(), [(0, 4)])


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {CHECKPOINT_DIR_CONF_KEY: str(tmp_path)}.get)
    (path,) = materialize(spark.range(0, 3, 1, 1), "numbers").inputFiles()
    assert path.startswith(tmp_path.as_uri())


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF_KEY):
        new_scratch_dir(spark, "numbers")


def test_published_offsets_are_unique_and_contiguous_per_partition(
    spark, table, tmp_path
):
    topic = FolderTopic(str(tmp_path))
    for _ in range(2):
        publish_events(
            table(
                EVENT_SCHEMA, [(entity, 1.0, 1, 0) for entity in "aabca"]
            ).repartition(2),
            topic,
        )
    assert topic.read(spark).select(*MESSAGE_ID_COLUMNS).distinct().count() == 10
    assert (
        partition_stats(validate(topic.read(spark)))
        .filter("missing_offsets > 0")
        .isEmpty()
    )


def test_scratch_table_reports_row_count_and_deletes_only_its_own_files(spark):
    retained_table, freed_table = (
        ScratchTable(spark.range(3), "numbers") for _ in range(2)
    )
    files = [urlsplit(uri).path for uri in freed_table.rows.inputFiles()]
    freed_table.free()
    assert files and not any(map(os.path.exists, files))
    assert retained_table.count == retained_table.rows.count() == 3


def test_open_topic_parses_addresses():
    # These are placeholder hosts; no connection is made.
    assert open_topic("/data/topic") == FolderTopic("/data/topic")
    assert open_topic("kafka://one:9092,two:9092/clicks") == KafkaTopic(
        "one:9092,two:9092", "clicks"
    )
    assert open_topic("kafka://one:9092") == KafkaTopic("one:9092", "events")
    assert open_topic("kafka://one:9092/events?maxOffsetsPerTrigger=9").options == {
        "maxOffsetsPerTrigger": "9"
    }


def test_converts_kafka_records_to_messages(table):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records = table(
        schema,
        [
            (
                None,
                "é".encode(),
                "events",
                3,
                17,
                datetime.fromtimestamp(1.5, timezone.utc),
            )
        ],
    )
    messages = kafka_records_to_messages(records)
    assert messages.dtypes == table(MESSAGE_SCHEMA, []).dtypes
    assert_rows(messages, [(17, 3, 1500, None, "é")])
