"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are partitioned into blocks, and each task scores one tile (a query block by a candidate block).
Scores are never materialized. Instead, each pass aggregates a global histogram per query and narrows the search to
the bin containing its kth score. Once that bin contains no lower score, the query has converged and is skipped in
later passes. A final pass selects the candidates that score in or above each query's bin.

Neither vectors nor thresholds are broadcast or collected, so both sides may be of any size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.scratch import ScratchTable

_MAX_SCORES_PER_SLICE = 2**21
_EXACT_IN_DOUBLES, _EXACT_IN_LONGS = 2**52, 2**60


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null for a null vector or a null/non-finite component."""
    doubles = vector.cast("array<double>")
    all_finite = F.forall(
        doubles, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bins: int = 1024,
    query_block: int = 8192,
    candidate_block: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; extra columns are ignored. Ties go to the smaller id,
    and a query never matches its own id. Rows with a null id, vector or component are dropped, and shorter vectors
    are zero-padded. Duplicate candidates and queries are processed once per copy. If either input is empty,
    so is the result. ``bins`` and the block sizes only affect performance.
    """
    if k < 1 or bins < 2:
        raise ValueError("expected k >= 1 and at least two bins")
    query_table = _assign_row_ids(queries, "queries")
    candidate_table = _assign_row_ids(candidates, "candidates")
    bound = (
        int(_max_norm(query_table.rows) * _max_norm(candidate_table.rows) * (1 + 1e-9))
        + 1
    )
    if bound > _EXACT_IN_LONGS:
        raise ValueError(
            "the vectors are too long for their inner products to fit 64 bits"
        )
    scorer = _TileScorer(
        candidate_table.rows,
        candidate_table.count // candidate_block + 1,
        query_block,
        bound,
    )

    # Invariant: each query's kth score is in [floor, floor + width). With fewer than k candidates, floor is unchanged.
    state = query_table.rows.withColumns(
        {"floor": F.lit(-bound).cast("long"), "settled": F.lit(False)}
    )
    width = 2 * bound + 1
    n_active = query_table.count
    previous = query_table
    while width > 1 and n_active:
        width = -(-width // bins)
        build_histogram = partial(_top_bins, width=width, bins=bins, k=k)
        counts = scorer.apply(
            state.filter(~F.col("settled")),
            n_active,
            build_histogram,
            ("row", "bin", "count"),
        )
        updated = ScratchTable(
            _raise_score_thresholds(state, counts, width, k), "floors"
        )
        previous.free()
        state = updated.rows
        n_active = updated.rows.filter(~F.col("settled")).count()
        previous = updated

    matches = scorer.apply(
        state,
        query_table.count,
        partial(_select_top_candidates, k=k),
        ("row", "query_id", "vec_id", "score"),
    )
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class _ScoreMatrix:
    """Scores for a query slice against one candidate block sorted by id. Self-matches score below every threshold."""

    row: np.ndarray
    query_id: np.ndarray
    floor: np.ndarray
    vec_id: np.ndarray
    values: np.ndarray


_Reducer = Callable[[_ScoreMatrix], tuple[np.ndarray, ...]]


@dataclass(frozen=True)
class _TileScorer:
    candidates: DataFrame
    candidate_blocks: int
    query_block: int
    bound: int

    def apply(
        self,
        queries: DataFrame,
        n_queries: int,
        reducer: _Reducer,
        output_cols: tuple[str, ...],
    ) -> DataFrame:
        """Score every tile, apply ``reducer`` to the scores and return its output as integer columns."""
        bound = self.bound
        schema = pa.schema({name: pa.int64() for name in output_cols})

        def reduce_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            batches = [
                pa.record_batch(list(reducer(scores)), schema)
                for scores in _score_tile(query_table, candidate_table, bound)
            ]
            return pa.Table.from_batches(batches, schema)

        grid_rows = n_queries // self.query_block + 1
        grid_cols = self.candidate_blocks
        first_in_row = F.col("row") % grid_rows * grid_cols
        first_in_column = F.col("row") % grid_cols
        query_tiles = F.sequence(first_in_row, first_in_row + grid_cols - 1)
        candidate_tiles = F.sequence(
            first_in_column, F.lit(grid_rows * grid_cols - 1), F.lit(grid_cols)
        )
        # Tiles are small but compute-heavy, so set the partition count explicitly to prevent AQE coalescing by size.
        n_tasks = min(
            2 * grid_rows * grid_cols,
            int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        query_groups, candidate_groups = (
            df.withColumn("tile", F.explode(tiles))
            .repartition(n_tasks, "tile")
            .groupBy("tile")
            for df, tiles in (
                (queries, query_tiles),
                (self.candidates, candidate_tiles),
            )
        )
        return query_groups.cogroup(candidate_groups).applyInArrow(
            reduce_tile, ", ".join(f"`{name}` long" for name in output_cols)
        )


def _assign_row_ids(vectors: DataFrame, table_name: str) -> ScratchTable:
    """Drop invalid rows and assign unique row ids that spread evenly across blocks, even if ``vec_id`` is skewed."""
    valid_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    valid_df = valid_df.filter(~F.exists("vector", lambda x: x.isNull()))
    partition_offset = F.pmod(F.xxhash64(F.spark_partition_id()), F.lit(2**30))
    return ScratchTable(
        valid_df.withColumn("row", F.monotonically_increasing_id() + partition_offset),
        table_name,
    )


def _max_norm(vectors: DataFrame) -> float:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.agg(F.max(F.sqrt(squared_norm))).first()[0] or 0.0


def _raise_score_thresholds(
    queries: DataFrame, counts: DataFrame, width: int, k: int
) -> DataFrame:
    histogram = counts.groupBy("row", "bin").agg(F.sum("count").alias("count"))
    cumulative = histogram.withColumn(
        "reached", F.sum("count").over(Window.partitionBy("row").orderBy(F.desc("bin")))
    )
    kth_bins = cumulative.filter(F.col("reached") >= k).groupBy("row")
    kth_bins = kth_bins.agg(
        F.max("bin").alias("bin"), F.min("reached").alias("reached")
    )
    threshold = F.col("floor") + width * F.coalesce("bin", F.lit(0))
    converged = F.coalesce("reached", F.lit(k)) == k
    return queries.join(kth_bins, "row", "left").withColumns(
        {"floor": threshold, "settled": converged}
    )[queries.columns]


def _score_tile(
    query_table: pa.Table, candidate_table: pa.Table, bound: int
) -> Iterator[_ScoreMatrix]:
    if not query_table.num_rows or not candidate_table.num_rows:
        return
    candidate_table = candidate_table.sort_by("vec_id")
    dtype = np.float64 if bound <= _EXACT_IN_DOUBLES else np.int64
    queries = _to_matrix(query_table["vector"], dtype)
    candidates = _to_matrix(candidate_table["vector"], dtype)
    n_dims = min(queries.shape[1], candidates.shape[1])
    row_id, query_id, threshold = (
        query_table[name].to_numpy() for name in ("row", "vec_id", "floor")
    )
    vec_id = candidate_table["vec_id"].to_numpy()
    chunk_size = _MAX_SCORES_PER_SLICE // candidate_table.num_rows + 1
    for start in range(0, len(queries), chunk_size):
        chunk = slice(start, start + chunk_size)
        values = (queries[chunk, :n_dims] @ candidates[:, :n_dims].T).astype(np.int64)
        values[query_id[chunk, None] == vec_id] = -bound - 1
        yield _ScoreMatrix(
            row_id[chunk], query_id[chunk], threshold[chunk], vec_id, values
        )


def _to_matrix(vectors: pa.ChunkedArray, dtype: type) -> np.ndarray:
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max()), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _top_bins(
    scores: _ScoreMatrix, width: int, bins: int, k: int
) -> tuple[np.ndarray, ...]:
    """Build a score histogram starting at each query's threshold, with an open-ended last bin.

    Bins with at least k scores above them are omitted, since they cannot contain the kth score.
    """
    first_bin = np.clip(
        (_kth_score_lower_bound(scores, k) - scores.floor) // width, 0, bins - 1
    )
    query_idx, _, values = _filter_by_min_score(
        scores, scores.floor + width * first_bin
    )
    flat_idx = query_idx * bins + np.minimum(
        (values - scores.floor[query_idx]) // width, bins - 1
    )
    counts = np.bincount(flat_idx, minlength=len(scores.row) * bins).reshape(-1, bins)
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero((counts > 0) & (counts_above < k))
    return scores.row[query_idx], bin_idx, counts[query_idx, bin_idx]


def _kth_score_lower_bound(scores: _ScoreMatrix, k: int) -> np.ndarray:
    """Return a cheap lower bound on each query's kth score: the smallest of the maxima of k candidate groups."""
    if len(scores.vec_id) < k:
        return scores.floor
    return np.maximum.reduceat(
        scores.values, np.arange(k) * len(scores.vec_id) // k, axis=1
    ).min(axis=1)


def _select_top_candidates(scores: _ScoreMatrix, k: int) -> tuple[np.ndarray, ...]:
    """Select all candidates above the threshold. Among ties at the threshold, only the k smallest ids can qualify."""
    query_idx, candidate_idx, values = _filter_by_min_score(scores, scores.floor)
    is_tied = values == scores.floor[query_idx]
    earlier_ties = np.cumsum(is_tied) - is_tied
    mask = ~is_tied | (
        earlier_ties - earlier_ties[np.searchsorted(query_idx, query_idx)] < k
    )
    return (
        scores.row[query_idx[mask]],
        scores.query_id[query_idx[mask]],
        scores.vec_id[candidate_idx[mask]],
        values[mask],
    )


def _filter_by_min_score(
    scores: _ScoreMatrix, min_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query index, candidate index, score) arrays in row-major order for scores >= their query's minimum."""
    flat_idx = np.flatnonzero(scores.values >= min_scores[:, None])
    return *np.divmod(flat_idx, len(scores.vec_id)), scores.values.ravel()[flat_idx]
