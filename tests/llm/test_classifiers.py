"""Tests for the quality and toxicity classifiers. The low-quality texts and insults here are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import (
    TEXTS_SCHEMA,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.rows import arrow_table, read_input_rows
from tidemark.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    term_counts,
)
from tidemark.llm.queries import quality_scores, toxicity_scores
from tidemark.llm.toxicity import (
    SparseMatrix,
    fit_toxicity_model,
    minimise_non_negative_risk,
    score_toxicity,
    estimate_class_prior,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
EDGE_CASE_LABELS = [(None, 1, 1), (1, None, None), (2, 7, 7), (123_456, 0, 1)]


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "threshold", "least_recall"),
    [
        (toxicity_scores, "toxic", 5, 0, 0.5, 0.85),
        (quality_scores, "quality", 4, 2, 0.7, 0.97),
    ],
)
def test_held_out_recall_per_class(
    spark, large_dir, query, label, folds, fold, threshold, least_recall
):
    scored = {row.doc_id: row for row in query(spark, large_dir).collect()}
    assert len(scored) == pq.read_metadata(f"{large_dir}/documents.parquet").num_rows
    for doc_id, held_out, score, predicted in scored.values():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    held_out = [
        row
        for row in read_input_rows(large_dir, "labels")
        if scored[row["doc_id"]].held_out
    ]
    for true_class in (0, 1):
        hits = [
            scored[row["doc_id"]].predicted == true_class
            for row in held_out
            if row[label] == true_class
        ]
        assert np.mean(hits) >= least_recall


@pytest.mark.parametrize(
    ("query", "folds", "fold"), [(toxicity_scores, 5, 0), (quality_scores, 4, 2)]
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, medium_dir, tmp_path, query, folds, fold
):
    def flip_held_out_labels(doc_id: int, quality: int, toxic: int) -> tuple:
        held_out = zlib.crc32(str(doc_id).encode()) % folds == fold
        return doc_id, quality ^ held_out, toxic ^ held_out

    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    labels = [
        flip_held_out_labels(**row) for row in read_input_rows(medium_dir, "labels")
    ]
    pq.write_table(arrow_table(LABELS_SCHEMA, labels), tmp_path / "labels.parquet")
    assert sorted(query(spark, str(tmp_path)).collect()) == sorted(
        query(spark, medium_dir).collect()
    )


def test_quality_scores_match_brute_force_on_edge_case_rows(table):
    rng = random.Random(1)
    rows = [
        (
            n,
            (
                generate_prose(rng, 40)
                if n % 3
                else generate_prose(rng, 40).replace(" ", "$$ ", n)
            ),
        )
        for n in range(60)
    ] + make_edge_case_rows()
    labels = (
        [(n, int(n % 3 > 0), 0) for n in range(45)] + EDGE_CASE_LABELS + [(4, 0, 0)]
    )
    docs = table(TEXTS_SCHEMA, rows).selectExpr("*", "'mine' AS score", "0 AS label")
    model = fit_quality_model(
        docs, table(LABELS_SCHEMA, labels), max_examples=40, dimensions=8, neighbours=5
    )
    assert model.vectors.shape == (40, 8)

    def compute_knn_score(text: str | None) -> float:
        (vector,) = model.embed(term_counts(pa.array([text], pa.string())))
        nearest = sorted(
            zip(np.maximum(model.vectors @ vector, 0).tolist(), model.labels)
        )[-5:]
        total_weight = sum(cosine for cosine, _ in nearest)
        return (
            sum(cosine * label for cosine, label in nearest) / total_weight
            if total_weight
            else model.labels.mean()
        )

    scored = score_quality(docs, model).collect()
    assert len(scored) == len(rows)
    expected = [
        compute_knn_score(row.text) if split_words(row.text) else 0 for row in scored
    ]
    assert [row.score for row in scored] == pytest.approx(expected, abs=1e-4)


def test_vote_includes_all_tied_neighbours(table):
    docs = table(TEXTS_SCHEMA, [(n, "the same text") for n in range(4)])
    model = fit_quality_model(
        docs, table(LABELS_SCHEMA, [(n, int(n > 0), 0) for n in range(4)]), neighbours=1
    )
    assert model.vote(pa.array(["the same text"])) == pytest.approx([0.75])


def test_models_without_labels_accept_documents_and_handle_empty_input(table):
    empty_docs = table(TEXTS_SCHEMA, [])
    empty_labels = table(LABELS_SCHEMA, [])
    docs = table(TEXTS_SCHEMA, [(1, "some words")])
    quality_model = fit_quality_model(empty_docs, empty_labels)
    toxicity_model = fit_toxicity_model(
        empty_docs, empty_labels, estimate_class_prior(empty_labels)
    )
    assert (
        score_quality(empty_docs, quality_model).collect()
        == score_toxicity(empty_docs, toxicity_model).collect()
        == []
    )
    assert score_quality(docs, quality_model).first().score == 1
    assert score_toxicity(docs, toxicity_model).first().score == pytest.approx(0.1)


def test_toxicity_model_learns_without_negative_labels(table):
    rng = random.Random(2)

    def make_insult() -> str:
        return "zyxwq" + rng.choice(["head", "face", "brain", "ing", "er"])

    rows = [
        (
            n,
            generate_prose(rng, 60)
            + ("" if n % 5 else f" {make_insult()}, {make_insult().upper()}!"),
        )
        for n in range(500)
    ]
    rows += [
        *make_edge_case_rows(),
        (600, "you zyxwqpants and zyxwqmonger"),
        (605, generate_prose(rng, 5000) + f" {make_insult()}" * 30),
    ]
    docs = table(TEXTS_SCHEMA, rows).selectExpr("*", "'mine' AS score", "1 AS toxic")
    positives = table("doc_id bigint", zip([*range(0, 200, 5), 0, None, 123_456]))
    # Document 600 is excluded from training, so the model has seen only the stems of its words.
    model = fit_toxicity_model(
        docs.filter("doc_id IS DISTINCT FROM 600"), positives, prior=0.2
    )
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == len(rows)
    assert {row.doc_id for row in scored if row.score >= 0.5} == {
        *range(0, 500, 5),
        600,
        605,
    }
    assert {row.score for row in scored if not split_words(row.text)} == {
        min(row.score for row in scored)
    }


def test_toxicity_model_uses_all_unlabelled_rows_regardless_of_partitioning(table):
    rng = random.Random(3)
    rows = [
        (n, generate_prose(rng, 30) + ("" if n % 10 else " zyxwq qwxyz"))
        for n in range(400)
    ]
    duplicates = [(None, "a harmless text that says qwxyz")] * 200
    positives = table("doc_id bigint", zip(range(0, 400, 10)))
    first, second = (
        fit_toxicity_model(
            table(TEXTS_SCHEMA, rows + duplicates).repartition(num_partitions),
            positives,
            prior=40 / 600,
            shard_rows=50,
        )
        for num_partitions in (1, 7)
    )
    assert "zyxwq" in first.terms.to_pylist() and "qwxyz" not in first.terms.to_pylist()
    assert (first.terms, first.weights.tolist(), first.bias) == (
        second.terms,
        second.weights.tolist(),
        second.bias,
    )


def test_weighted_rows_are_equivalent_to_duplicate_rows():
    def make_matrix(doc_freq: int, num_rows: int, copies=1) -> SparseMatrix:
        return SparseMatrix(
            np.arange(doc_freq),
            np.zeros(doc_freq, int),
            np.ones(doc_freq),
            (num_rows, 1),
            copies,
        )

    duplicated_fit = minimise_non_negative_risk(
        make_matrix(10, 10), make_matrix(40, 100), 0.35
    )
    weighted_fit = minimise_non_negative_risk(
        make_matrix(1, 1), make_matrix(1, 2, np.array([40, 60])), 0.35
    )
    assert np.append(*weighted_fit) == pytest.approx(np.append(*duplicated_fit))


def test_risk_is_corrected_by_class_prior():
    def make_matrix(fraction_with_term: float) -> SparseMatrix:
        row_indices = np.arange(round(100 * fraction_with_term))
        return SparseMatrix(
            row_indices, np.zeros_like(row_indices), np.ones(len(row_indices)), (100, 1)
        )

    def compute_margin(prior: float) -> float:
        (weight,), bias = minimise_non_negative_risk(
            make_matrix(1.0), make_matrix(0.4), prior
        )
        return weight + bias

    # Texts containing the term are mostly toxic with a 35% prior, and mostly non-toxic with a 5% prior.
    assert compute_margin(0.05) < 0 < compute_margin(0.35)
