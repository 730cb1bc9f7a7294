"""Train a toxicity classifier from confirmed toxic and unlabelled documents, with no labelled negatives.

Unlabelled text is a mixture of both classes. Given the class prior, the negative risk is the risk on unlabelled text
minus the contribution of the positives. Non-negative positive-unlabelled (nnPU) learning (Kiryo et al., NeurIPS 2017)
minimises this corrected risk and reverses its gradient whenever the estimate falls below zero, a sign of overfitting.

The classifier is linear in the rates of the terms selected by :mod:`tidemark.llm.toxic_terms`. The whole corpus is used
as unlabelled data: Spark hash-partitions it into shards, fits one classifier per shard against the confirmed
positives, and averages the results (Mordelet and Vert, 2014). An unlabelled toxic document then affects only one
classifier, even if the prior is slightly too low. Most documents contain no selected term, so the shuffle is small.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import iter_slices
from tidemark.llm.labels import aggregate_labels, sample_ids, join_texts
from tidemark.llm.toxic_terms import select_toxic_terms, term_rates
from tidemark.sources.scratch import ScratchTable

_MIN_SHARDS = 8
_STEPS = 600
_LEARNING_RATE = 0.05
_WEIGHT_PENALTY = 1e-5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: terms (a trailing ``*`` marks a stem), their non-negative weights, and a bias."""

    terms: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Score text from 0 to 1, where 0.5 or more is toxic. Null or blank text gets the minimum, bias-only score."""

        def score_batch(texts: pa.Array) -> pa.Array:
            matrices = (
                SparseMatrix.of(term_rates(chunk, self.terms), len(self.terms))
                for chunk in iter_slices(texts)
            )
            return pa.array(
                _sigmoid(
                    np.concatenate([matrix.times(self.weights) for matrix in matrices])
                    + self.bias
                )
            )

        return F.arrow_udf(score_batch, "double")(text)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse feature matrix in coordinate (COO) format. ``copies`` is the number of examples each row represents."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]
    copies: np.ndarray | int = 1

    @classmethod
    def of(
        cls, rates: pa.Array, width: int, copies: np.ndarray | int = 1
    ) -> "SparseMatrix":
        """Build a matrix from one list of (``term``, ``rate``) structs per row."""
        term, rate = (field.to_numpy() for field in rates.flatten().flatten())
        return cls(
            pc.list_parent_indices(rates).to_numpy(),
            term,
            rate,
            (len(rates), width),
            copies,
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(self.row, self.value * vector[self.column], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(self.column, self.value * vector[self.row], self.shape[1])

    def shares(self) -> np.ndarray:
        """Return the fraction of all examples that each row represents."""
        copies = np.broadcast_to(self.copies, self.shape[0])
        return copies / copies.sum()


def estimate_class_prior(labels: DataFrame, label_col: str = "toxic") -> float:
    """Estimate the class prior from uniformly sampled labels, smoothed so that it is never 0 or 1."""
    n_toxic, n_labelled = (
        aggregate_labels(labels, label_col).agg(F.sum("label"), F.count("*")).first()
    )
    return ((n_toxic or 0) + 0.1) / (n_labelled + 1)


def fit_toxicity_model(
    docs: DataFrame,
    confirmed_ids: DataFrame,
    prior: float,
    max_confirmed: int = 5_000,
    max_terms: int = 4096,
    shard_rows: int = 50_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model using up to ``max_confirmed`` documents whose ``doc_id`` is in ``confirmed_ids`` as positives.

    ``prior`` is the toxic fraction of all documents. Each task trains on at most about ``shard_rows`` documents.
    ``max_confirmed`` and ``max_terms`` limit the broadcast size. Confirmed ids are deduplicated, and null or unmatched
    ids are ignored. Every row of ``docs`` is used as unlabelled data, with null text treated as empty.
    If no term is selected, for example because there are no positives, the model scores every text as the prior.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie strictly between 0 and 1")
    ids = (
        confirmed_ids.select("doc_id")
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    toxic_docs = ScratchTable(
        join_texts(sample_ids(ids, max_confirmed, seed), docs), "confirmed"
    )
    n_docs = docs.count()
    terms = select_toxic_terms(
        toxic_docs.rows, toxic_docs.count, docs, n_docs, prior, max_terms
    )
    positives = (
        _to_feature_matrix(
            _build_term_profiles(toxic_docs.rows, terms, F.lit(0)).toArrow(), len(terms)
        )
        if len(terms)
        else None
    )
    toxic_docs.free()
    if positives is None:
        return ToxicityModel(terms, np.zeros(0), float(np.log(prior / (1 - prior))))
    shard = F.pmod(
        F.xxhash64("doc_id", "text", F.lit(seed)),
        F.lit(max(_MIN_SHARDS, -(-n_docs // shard_rows))),
    )
    parameters = _fit_averaged_classifier(
        positives, _build_term_profiles(docs, terms, shard), prior
    )
    return ToxicityModel(terms, parameters[:-1], float(parameters[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column by applying :meth:`ToxicityModel.score` to each full ``text``.

    Returns exactly one row per input row, regardless of the other columns. Empty input gives an empty result.
    """
    return docs.withColumn("score", model.score(F.col("text")))


def minimise_non_negative_risk(
    positives: SparseMatrix, unlabelled: SparseMatrix, prior: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the non-negative risk under the sigmoid loss, using projected Adam."""

    def compute_risk_as_negative(examples: SparseMatrix) -> tuple[float, np.ndarray]:
        loss = _sigmoid(examples.times(parameters[:-1]) + parameters[-1])
        sample_weights = examples.shares()
        margin_grad = loss * (1 - loss) * sample_weights
        return (loss * sample_weights).sum(), np.append(
            examples.transposed_times(margin_grad), margin_grad.sum()
        )

    parameters, momentum, second_moment = np.zeros((3, positives.shape[1] + 1))
    for step in range(1, _STEPS + 1):
        positive_risk, positive_grad = compute_risk_as_negative(positives)
        unlabelled_risk, unlabelled_grad = compute_risk_as_negative(unlabelled)
        negative_risk = unlabelled_risk - prior * positive_risk
        negative_grad = unlabelled_grad - prior * positive_grad
        # An example's losses under the two labels sum to one, so the false-negative risk has the opposite gradient.
        gradient = (
            negative_grad if negative_risk >= 0 else -negative_grad
        ) - prior * positive_grad
        gradient += _WEIGHT_PENALTY * parameters
        momentum += 0.1 * (gradient - momentum)
        second_moment += 0.001 * (gradient**2 - second_moment)
        parameters -= (
            _LEARNING_RATE
            * momentum
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])


def _build_term_profiles(docs: DataFrame, terms: pa.Array, shard: Column) -> DataFrame:
    """Return the distinct term ``rates`` per ``shard``, with a document ``count`` and a deterministic ``order``."""

    def compute_rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = pa.concat_arrays(
                [term_rates(texts, terms) for texts in iter_slices(batch["text"])]
            )
            yield pa.record_batch({"shard": batch["shard"], "rates": rates})

    sharded_docs = docs.select(shard.cast("long").alias("shard"), "text")
    profiles = sharded_docs.mapInArrow(
        compute_rates, "shard long, rates array<struct<term: long, rate: double>>"
    )
    return (
        profiles.groupBy("shard", "rates")
        .count()
        .withColumn("order", F.xxhash64("rates"))
    )


def _to_feature_matrix(profiles: pa.Table, width: int) -> SparseMatrix:
    profiles = profiles.sort_by("order")
    return SparseMatrix.of(
        profiles["rates"].combine_chunks(), width, profiles["count"].to_numpy()
    )


def _fit_averaged_classifier(
    positives: SparseMatrix, profiles: DataFrame, prior: float
) -> np.ndarray:
    """Fit one classifier per shard and return the mean parameters: the weights followed by the bias."""
    positives_bc = profiles.sparkSession.sparkContext.broadcast(positives)
    width = positives.shape[1]

    def fit_shard(shard: pa.Table) -> pa.Table:
        parameters = np.append(
            *minimise_non_negative_risk(
                positives_bc.value, _to_feature_matrix(shard, width), prior
            )
        )
        return pa.table({"place": np.arange(width + 1), "value": parameters})

    # Shards are small but slow to fit, so set the partition count explicitly to stop AQE from coalescing them.
    n_partitions = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_params = (
        profiles.repartition(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "place long, value double")
    )
    # Decimal addition is order-independent, so reruns produce an identical model.
    mean = F.avg(F.col("value").cast("decimal(20, 12)")).cast("double")
    return (
        shard_params.groupBy("place")
        .agg(mean.alias("value"))
        .toArrow()
        .sort_by("place")["value"]
        .to_numpy()
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
