"""Score text quality with a k-nearest-neighbours classifier in a latent semantic space.

The features are words, word shapes and short-range repetitions, hashed to a fixed width. The space is fitted to the
labelled texts by latent semantic analysis (Deerwester et al., 1990). The labelled vectors are broadcast, and each task
multiplies blocks of its documents by all of them, so the neighbour search is exact and the corpus is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import (
    Words,
    lengths_to_offsets,
    release_memory,
    iter_slices,
    text_bytes,
)
from tidemark.llm.labels import aggregate_labels, sample_ids, join_texts

_WORD_TERMS = 1536
_SHAPE_TERMS = 509
_REPEAT_TERMS = 3
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _REPEAT_TERMS
_HASH_MULTIPLIERS = np.random.default_rng(0).integers(1, 2**31, 64)
_IS_PUNCTUATION = np.array(
    [byte < 128 and not chr(byte).isalnum() for byte in range(256)]
)
_BLOCK_ROWS = 256


@dataclass(frozen=True)
class QualityModel:
    """IDF weights, the latent-space projection, and the unit vectors and labels of the training examples."""

    idf: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the cosine-weighted mean label of a text's nearest neighbours, from 0 (low quality) to 1 (high).

        Ties with the k-th neighbour are included. Null or blank text scores 0. A text with no similar training example
        gets the mean training label, or 1 if the training set is empty, since there is then no evidence of low quality.
        """
        broadcast_model = spark.sparkContext.broadcast(vars(self))

        def score_batch(texts: pa.Array) -> pa.Array:
            release_memory()
            model = QualityModel(**broadcast_model.value)
            return pa.array(
                np.concatenate(
                    [
                        model.vote(block)
                        for block in iter_slices(texts, max_rows=_BLOCK_ROWS)
                    ]
                )
            )

        return F.arrow_udf(score_batch, "double")(text)

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Project rows of :func:`term_counts` to unit vectors in the latent space."""
        return _normalize_rows((np.sqrt(counts) * self.idf) @ self.projection)

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Score a block of texts by weighted nearest-neighbour voting."""
        counts = term_counts(texts)
        scores = np.ones(len(texts))
        if len(self.labels):
            similarities = self.embed(counts) @ self.vectors.T
            kth = max(len(self.labels) - self.neighbours, 0)
            text_idx, neighbour_idx = np.nonzero(
                (similarities >= np.partition(similarities, kth, axis=1)[:, [kth]])
                & (similarities > 0)
            )
            weights = similarities[text_idx, neighbour_idx].astype(np.float64)
            total_weight = np.bincount(text_idx, weights, len(texts))
            weighted_sum = np.bincount(
                text_idx, weights * self.labels[neighbour_idx], len(texts)
            )
            scores = np.divide(
                weighted_sum,
                total_weight,
                out=np.full(len(texts), self.labels.mean()),
                where=total_weight > 0,
            )
        return np.where(counts.any(axis=1), scores, 0.0)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 8192,
    dimensions: int = 64,
    neighbours: int = 7,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on at most ``max_examples`` labelled documents, which also bounds the broadcast size.

    Null labels and labels with no matching document are ignored. Multiple labels for a document are averaged.
    """
    matched_labels = aggregate_labels(labels, label_col).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    examples = join_texts(sample_ids(matched_labels, max_examples, seed), docs)
    schema = (
        examples.select("doc_id", "label").schema.toDDL()
        + ", terms array<short>, counts array<float>"
    )
    table = examples.mapInArrow(_sparse_counts, schema).toArrow().sort_by("doc_id")

    weights = np.zeros((table.num_rows, _NUM_TERMS), np.float32)
    for row, terms, counts in zip(weights, table["terms"], table["counts"]):
        row[terms.values.to_numpy()] = np.sqrt(counts.values.to_numpy())
    idf = (
        1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    ).astype(np.float32)
    weights *= idf
    projection = _top_singular_vectors(_normalize_rows(weights), dimensions, seed)
    return QualityModel(
        idf,
        projection,
        _normalize_rows(weights @ projection),
        table["label"].to_numpy(),
        neighbours,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column by applying :meth:`QualityModel.score` to each row's full ``text``.

    Returns exactly one row per input row, regardless of the other columns. Empty input produces an empty result.
    """
    return docs.withColumn("score", model.score(docs.sparkSession, F.col("text")))


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return a matrix of hashed term counts with one row per text."""
    words = Words.of(texts)
    word_terms = _hash_words(words.plain_vocabulary()) % _WORD_TERMS
    shape_terms = _WORD_TERMS + _encode_word_shapes(words.vocabulary) % _SHAPE_TERMS
    row_offsets = words.text * _NUM_TERMS
    flat_indices = [
        row_offsets + word_terms[words.code],
        row_offsets + shape_terms[words.code],
    ]
    for lag in range(1, _REPEAT_TERMS + 1):
        is_repeat = (words.code[lag:] == words.code[:-lag]) & (
            row_offsets[lag:] == row_offsets[:-lag]
        )
        flat_indices.append(row_offsets[lag:][is_repeat] + _NUM_TERMS - lag)
    return (
        np.bincount(np.concatenate(flat_indices), minlength=len(texts) * _NUM_TERMS)
        .reshape(-1, _NUM_TERMS)
        .astype(np.float32)
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(words)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return (
        np.diff(
            lengths_to_offsets(
                data * _HASH_MULTIPLIERS[positions % len(_HASH_MULTIPLIERS)]
            )[offsets]
        )
        >> 8
    )


def _encode_word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's case and its leading and trailing punctuation as an integer."""
    data, offsets = text_bytes(words)
    shapes = np.zeros(len(words), np.int64)
    for predicate in (pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_title):
        shapes = 2 * shapes + predicate(words).to_numpy(zero_copy_only=False)
    for boundary_bytes in (data[offsets[:-1]], data[offsets[1:] - 1]):
        shapes = 128 * shapes + boundary_bytes * _IS_PUNCTUATION[boundary_bytes]
    return shapes


def _sparse_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in iter_slices(batch["text"]):
            counts = term_counts(texts)
            text_idx, term_idx = np.nonzero(counts)
            offsets = lengths_to_offsets(np.count_nonzero(counts, axis=1))
            output_batch = batch.select(["doc_id", "label"]).slice(
                row_offset, len(texts)
            )
            output_batch = output_batch.append_column(
                "terms", pa.ListArray.from_arrays(offsets, term_idx.astype(np.int16))
            )
            yield output_batch.append_column(
                "counts", pa.ListArray.from_arrays(offsets, counts[text_idx, term_idx])
            )
            row_offset += len(texts)


def _top_singular_vectors(matrix: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomised subspace iteration (Halko et al., 2011)."""
    basis = np.random.default_rng(seed).standard_normal(
        (matrix.shape[1], 2 * dimensions), np.float32
    )
    for _ in range(3):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    _, _, rotation = np.linalg.svd(matrix @ basis, full_matrices=False)
    return basis @ rotation[:dimensions].T


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize the rows in place, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=matrix, where=norms > 0)
