"""Find words and stems that are overrepresented in confirmed toxic texts relative to the whole corpus."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import Words, lengths_to_offsets, iter_slices

_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_TOXIC_SHARE = 1 / 3
# Cap each term's count per text. Occurrences are not independent, which overstates the evidence by about 50%.
_MAX_USES, _BURSTINESS = 3, 1.5
_SMOOTHING_WORDS, _TYPICAL_WORDS = 20, 200
# These limits bound the size of the broadcast candidates. Longer words are still matched by their stems.
_CANDIDATES_PER_TERM, _LONGEST_WORD = 128, 64


def select_toxic_terms(
    toxic_docs: DataFrame,
    n_toxic: int,
    docs: DataFrame,
    n_docs: int,
    prior: float,
    limit: int,
) -> pa.Array:
    """Return up to ``limit`` terms that are predictive of toxicity, strongest evidence first. Stems end in ``*``.

    Candidates must appear in more than one of the ``toxic_docs``, and often enough to be significant assuming no
    non-toxic text contains them. Their occurrences are then counted across all ``docs``.
    """
    term_stats = toxic_docs.select("text").mapInArrow(
        _count_all_terms, "term string, users long, uses long"
    )
    term_stats = term_stats.groupBy("term").agg(
        F.sum("users").alias("users"), F.sum("uses").alias("uses")
    )
    shared_terms = term_stats.filter(F.col("users") > 1).orderBy(F.desc("uses"), "term")
    candidates = shared_terms.limit(_CANDIDATES_PER_TERM * limit).toArrow()
    candidates = candidates.take(
        _rank_by_likelihood_ratio(candidates["uses"].to_numpy(), 0, n_toxic, prior)
    )
    terms = candidates["term"].combine_chunks()
    if not len(terms):
        return terms

    count_terms = partial(
        _count_known_terms, terms=docs.sparkSession.sparkContext.broadcast(terms)
    )
    corpus_counts = (
        docs.select("text")
        .mapInArrow(count_terms, "term long, uses long")
        .groupBy("term")
        .sum("uses")
    )
    term_ids, counts = (column.to_numpy() for column in corpus_counts.toArrow().columns)
    baseline = np.bincount(term_ids, counts, len(terms)) * (n_toxic / n_docs)
    return terms.take(
        _rank_by_likelihood_ratio(
            candidates["uses"].to_numpy(), baseline, n_toxic, prior
        )[:limit]
    )


def term_rates(texts: pa.Array, terms: pa.Array) -> pa.ListArray:
    """Return, for each text, the index (``term``) and ``rate`` of every term it contains.

    The rate is the term count damped by text length, to avoid bias toward either long or short texts.
    """
    words = Words.of(texts)
    text_idx, term_ids, counts = _count_occurrences(
        words, pc.index_in(_term_variants(words), terms), len(terms)
    )
    relative_length = (
        np.bincount(words.text, minlength=len(texts)) + _SMOOTHING_WORDS
    ) / _TYPICAL_WORDS
    entries = pa.StructArray.from_arrays(
        [term_ids, counts / np.cbrt(relative_length[text_idx])], ["term", "rate"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))), entries
    )


def _rank_by_likelihood_ratio(
    observed: np.ndarray, baseline: np.ndarray | int, n_toxic: int, prior: float
) -> np.ndarray:
    """Return the indices of significant terms, ranked by Poisson log-likelihood ratio.

    The threshold grows with ``n_toxic``, since more examples produce more false positives.
    """
    # Even a term that occurs only in toxic texts is expected at the prior rate.
    expected = np.maximum(baseline, prior * observed)
    lift = observed / expected
    llr = (observed * np.log(lift) - (observed - expected)) / _BURSTINESS
    significant = np.flatnonzero(
        (lift >= max(1.0, _MIN_TOXIC_SHARE / prior)) & (llr >= np.log(2 * n_toxic + 1))
    )
    return significant[np.argsort(-llr[significant], kind="stable")]


def _term_variants(words: Words) -> pa.Array:
    """Concatenate the vocabulary's whole words and its stems of each length, with nulls for missing variants."""
    vocabulary = words.plain_vocabulary().cast(pa.string())
    lengths = pc.utf8_length(vocabulary).to_numpy()
    null_string = pa.scalar(None, pa.string())
    variants = [
        pc.if_else((lengths > 0) & (lengths <= _LONGEST_WORD), vocabulary, null_string)
    ]
    for stem_length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, stem_length), "*", ""
        )
        variants.append(pc.if_else(lengths >= stem_length, stems, null_string))
    return pa.concat_arrays(variants)


def _count_occurrences(
    words: Words, variant_term_ids: pa.Array, n_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, term id, count) arrays for the terms in each text, sorted by text and then term."""
    lookups = (
        variant_term_ids.fill_null(-1)
        .to_numpy()
        .reshape(len(_STEM_LENGTHS) + 1, len(words.vocabulary))
    )
    term_ids = (word_to_term[words.code] for word_to_term in lookups)
    flat_idx = np.concatenate(
        [words.text[ids >= 0] * n_terms + ids[ids >= 0] for ids in term_ids]
    )
    flat_idx, counts = np.unique(flat_idx, return_counts=True)
    return *np.divmod(flat_idx, max(n_terms, 1)), counts


def _tally(
    words: Words, variant_term_ids: pa.Array, n_terms: int
) -> dict[str, np.ndarray]:
    _, term_ids, counts = _count_occurrences(words, variant_term_ids, n_terms)
    capped_counts = np.bincount(
        term_ids, np.minimum(counts, _MAX_USES), n_terms
    ).astype(np.int64)
    return {"users": np.bincount(term_ids, minlength=n_terms), "uses": capped_counts}


def _iter_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    return (
        Words.of(texts) for batch in batches for texts in iter_slices(batch["text"])
    )


def _count_all_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _iter_words(batches):
        encoded = _term_variants(words).dictionary_encode()
        yield pa.record_batch(
            {
                "term": encoded.dictionary,
                **_tally(words, encoded.indices, len(encoded.dictionary)),
            }
        )


def _count_known_terms(
    batches: Iterator[pa.RecordBatch], terms: Broadcast
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(terms.value), np.int64)
    for words in _iter_words(batches):
        counts += _tally(
            words, pc.index_in(_term_variants(words), terms.value), len(counts)
        )["uses"]
    yield pa.record_batch({"term": np.flatnonzero(counts), "uses": counts[counts > 0]})
