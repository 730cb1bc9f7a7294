from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from tests.llm.texts import DOCUMENTS_SCHEMA, make_edge_case_rows, split_words
from tests.rows import arrow_table, assert_rows, list_data_files, read_input_rows

CONFLICTING_COLUMNS = ", ".join(
    f"{name} string"
    for name in ("score", "kept", "key", "row", "position", "token_ids", "shard")
)


def write_corpus(corpus_dir, labels_dir, rows) -> str:
    corpus_dir.mkdir()
    documents = arrow_table(
        f"{DOCUMENTS_SCHEMA}, {CONFLICTING_COLUMNS}",
        [(*row, *"abcdefg") for row in rows],
    )
    pq.write_table(documents, corpus_dir / "documents.parquet")
    (corpus_dir / "labels.parquet").symlink_to(f"{labels_dir}/labels.parquet")
    return str(corpus_dir)


def test_applies_every_stage_and_keeps_clean_documents(
    spark, medium_dir, tmp_path, library
):
    rows = [tuple(row.values()) for row in read_input_rows(medium_dir, "documents")]
    text_by_id = {row[0]: row[1] for row in rows}
    labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(medium_dir, "labels")
    }
    good_ids = [
        doc_id
        for doc_id, quality in labels.items()
        if quality and len(split_words(text_by_id[doc_id])) >= 50
    ]
    long_text = "\n".join(text_by_id[doc_id] for doc_id in good_ids[:40])
    rows += [
        (*row, None, None, None)
        for row in [*make_edge_case_rows(), (None, long_text), (None, long_text)]
    ] + rows[:20]
    encoded = corpus_pipeline.run(
        spark, write_corpus(tmp_path / "in", medium_dir, rows), str(tmp_path / "out")
    )

    def read_stage_output(name: str) -> list[tuple]:
        return [
            tuple(row.values())
            for row in pq.read_table(tmp_path / "out" / name).to_pylist()
        ]

    rule_filtered, model_filtered, deduplicated, mixed = (
        read_stage_output(name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert (
        {(*row, *"abcdefg") for row in rows}
        > set(rule_filtered)
        >= set(model_filtered)
        > set(deduplicated)
        > set(mixed)
    )
    assert {row[0] for row in model_filtered}.intersection(labels) == set(good_ids)
    assert max(Counter(row[1] for row in deduplicated).values()) == 1 and long_text in {
        row[1] for row in deduplicated
    }
    assert len(deduplicated) >= 0.98 * len({row[1] for row in model_filtered})
    assert set(Counter(mixed).values()) == {1, 2, 3}
    ordered_rows = (
        encoded.orderBy("shard", "shard_row").select("doc_id", "token_ids").collect()
    )
    expected = library.encode_batch([row[1] for row in mixed], add_special_tokens=False)
    assert ordered_rows == [
        (row[0], encoding.ids) for row, encoding in zip(mixed, expected)
    ]


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_dir, tmp_path, monkeypatch
):
    # Inject a simulated failure into the source_mix stage.
    failing_stage = (
        "source_mix",
        lambda spark, docs, sf_dir: docs.filter(
            "assert_true(n_chars < 0, 'outage') IS NULL"
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="outage"):
        patch.setattr(
            corpus_pipeline, "STAGES", [*corpus_pipeline.STAGES[:3], failing_stage]
        )
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    committed_files = list_data_files(tmp_path / "simhash_near_dedup")
    with pytest.raises(AnalysisException, match="already exists"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))

    resumed = corpus_pipeline.run(spark, small_dir, str(tmp_path), resume=True)
    assert list_data_files(tmp_path / "simhash_near_dedup") == committed_files
    columns = ["doc_id", "n_tokens", "decoded_sha256"]
    assert_rows(
        resumed[columns], corpus_pipeline.run(spark, small_dir)[columns].collect()
    )


def test_resume_rejects_uncommitted_output_from_killed_write(
    spark, small_dir, tmp_path
):
    (tmp_path / "quality_rules" / "_temporary").mkdir(parents=True)
    with pytest.raises(AnalysisException, match="already exists"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path), resume=True)


def test_classifier_stage_drops_low_quality_documents_in_isolation(
    spark, table, medium_dir
):
    good_ids = {
        row["doc_id"] for row in read_input_rows(medium_dir, "labels") if row["quality"]
    }
    good_text = max(
        (
            row["text"]
            for row in read_input_rows(medium_dir, "documents")
            if row["doc_id"] in good_ids
        ),
        key=len,
    )
    # The low-quality text is synthetic.
    texts = [good_text, good_text.upper().replace(" ", "!! "), None, ""]
    docs = table(
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.filter_by_classifier(
            spark, docs, medium_dir
        ).collect()
    ] == [0]


def test_in_memory_rows_are_encoded_with_null_shard_position(spark, table, small_dir):
    (row,) = corpus_pipeline.encode(
        spark, table(DOCUMENTS_SCHEMA, [(None,) * 5]), small_dir
    ).collect()
    assert (row.shard, row.shard_row, row.token_ids, row.n_tokens) == (
        None,
        None,
        [],
        0,
    )


def test_empty_corpus_returns_no_rows(spark, small_dir, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path / "in", small_dir, [])
        ).collect()
        == []
    )
