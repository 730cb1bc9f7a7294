"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and pivot distance tables.

Each distinct fingerprint gets a row of Hamming distances to a set of pivots. By the triangle inequality, the largest
difference between two such rows is a lower bound on the distance between their fingerprints (Micó, Oncina and Vidal,
1994). Pairs whose bound is too large are pruned, and the remaining candidates are verified by exact Hamming distance.

A distance table for the whole corpus would not fit in one task, so fingerprints are bucketed into overlapping cells,
each with its own table. If the bits are split into ``k + 1`` groups, two fingerprints within ``k`` bits match on at
least one group and so share that group's cell. Oversized cells are split again on their remaining bits, which also
preserves every near-duplicate pair.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.binding import let
from tidemark.llm.batches import lengths_to_offsets, release_memory, iter_slices
from tidemark.llm.columns import ascii_lower, deduplicate_by_key, shingle, words
from tidemark.operators.components import component_representatives
from tidemark.operators.skew import salted_lookup_join
from tidemark.sources.scratch import ScratchTable

_BITS = 64
_SLICE_VALUES = 2**17


def near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 3,
    pivots: int = 32,
    max_cell_size: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if at most ``max_distance`` bits differ. ``pivots`` and ``max_cell_size`` (fingerprints
    per distance table) only affect performance. Null and blank texts have fingerprint zero and are matched like any
    other. Duplicate rows are preserved. ``component_id`` is null only if every id in the component is null. Extra
    columns are ignored, and empty input gives an empty result.
    """
    members = _assign_components(
        docs, shingle_size, max_distance, pivots, max_cell_size
    )
    return members.select(
        "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def deduplicate_documents(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 3,
    pivots: int = 32,
    max_cell_size: int = 2048,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by row content.
    """
    members = _assign_components(
        docs, shingle_size, max_distance, pivots, max_cell_size
    )
    canonical_keys = (
        members.filter(F.col("key") == F.col("keeper")).select("key").distinct()
    )
    return (
        deduplicate_by_key(docs, _row_key())
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def fingerprints(docs: DataFrame, key: Column, shingle_size: int = 3) -> DataFrame:
    """Return each row's ``key`` and SimHash ``fingerprint``.

    A bit is set if it is set in over half of the XXH64 hashes of the text's word shingles. Repeated shingles count
    each time, and ASCII letters are lowercased. A text with fewer than ``shingle_size`` words is a single shingle,
    and a text with no words has fingerprint zero.
    """

    def hash_shingles(tokens: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(tokens) - shingle_size, F.lit(0))
        )
        hashes = F.transform(
            starts, lambda start: F.xxhash64(shingle(tokens, start, shingle_size))
        )
        return F.when(F.size(tokens) > 0, hashes).otherwise(
            F.array(F.lit(0).cast("long"))
        )

    hashed = docs.select(
        key.alias("key"),
        let(words(ascii_lower(F.col("text"))), hash_shingles).alias("hashes"),
    )
    return hashed.mapInArrow(
        _fingerprint_batches, hashed.select("key").schema.add("fingerprint", "long")
    )


def cluster_fingerprints(
    distinct_df: DataFrame, max_distance: int, pivots: int, max_cell_size: int
) -> ScratchTable:
    """Cluster distinct ``fingerprint`` values into connected components.

    Return each fingerprint that has a near duplicate as ``node``, with its component's representative as ``leader``.
    """
    if not 0 <= max_distance < _BITS or max_cell_size < 2**max_distance or pivots < 1:
        raise ValueError(
            "expected 0 <= max_distance < 64, cell_size >= 2 ** max_distance and at least one pivot"
        )
    to_split = distinct_df.select("fingerprint", F.lit(-1).cast("long").alias("free"))
    masks, levels = [-1], []
    while masks:
        assigned = _assign_to_cells(to_split, masks, max_distance + 1)
        oversized = (
            assigned.groupBy("free", "fixed")
            .count()
            .filter(F.col("count") > max_cell_size)
        )
        oversized = ScratchTable(
            oversized.select("free", "fixed", F.lit(True).alias("crowded")), "crowded"
        )
        # Safe to collect: there is one mask per way of splitting the bits, regardless of the number of fingerprints.
        masks = (
            [row.free for row in oversized.rows.select("free").distinct().collect()]
            if oversized.count
            else []
        )
        levels.append(
            ScratchTable(
                salted_lookup_join(assigned, oversized.rows, ["free", "fixed"]), "cells"
            )
        )
        oversized.free()
        to_split = levels[-1].rows.filter("crowded")

    cells = (
        reduce(DataFrame.unionByName, [level.rows for level in levels])
        .filter(F.col("crowded").isNull())
        .groupBy("free", "fixed")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )
    search = partial(
        _search_cells, pivots=_sample_pivots(pivots), max_distance=max_distance
    )
    representatives = component_representatives(
        cells.select("members").mapInArrow(search, "node long, other long")
    )
    for level in levels:
        level.free()
    return representatives


def _row_key() -> Column:
    """Build a key that identifies a document even if its id is null or duplicated. Keys sort by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    )


def _assign_components(
    docs: DataFrame,
    shingle_size: int,
    max_distance: int,
    pivots: int,
    max_cell_size: int,
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the smallest key in its component as ``keeper``."""
    fingerprinted = ScratchTable(
        fingerprints(docs, _row_key(), shingle_size), "fingerprints"
    )
    distinct = ScratchTable(
        fingerprinted.rows.groupBy("fingerprint").agg(F.min("key").alias("first")),
        "distinct",
    )
    representatives = cluster_fingerprints(
        distinct.rows, max_distance, pivots, max_cell_size
    )

    clustered = representatives.rows.withColumnRenamed("node", "fingerprint")
    min_keys = (
        distinct.rows.join(clustered, "fingerprint")
        .groupBy("leader")
        .agg(F.min("first").alias("keeper"))
    )
    min_keys = ScratchTable(min_keys, "firsts")
    members = salted_lookup_join(
        clustered, min_keys.rows, ["leader"], total=representatives.count
    )
    lookup = distinct.rows.join(members, "fingerprint", "left")
    lookup = ScratchTable(
        lookup.select("fingerprint", F.coalesce("keeper", "first").alias("keeper")),
        "keepers",
    )
    for table in (distinct, representatives, min_keys):
        table.free()
    return salted_lookup_join(
        fingerprinted.rows, lookup.rows, ["fingerprint"], total=fingerprinted.count
    )


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        release_memory()
        simhashes = [
            _majority_bits(hash_lists)
            for hash_lists in iter_slices(batch["hashes"], _SLICE_VALUES)
        ]
        yield batch.select(["key"]).append_column(
            "fingerprint", pa.array(np.concatenate(simhashes))
        )


def _majority_bits(hash_lists: pa.Array) -> np.ndarray:
    hashes = hash_lists.flatten().to_numpy()
    counts = hash_lists.value_lengths().to_numpy()
    starts = lengths_to_offsets(counts)[:-1]
    majority = np.zeros(len(hash_lists), np.int64)
    for bit in range(_BITS):
        majority |= (2 * np.add.reduceat((hashes >> bit) & 1, starts) > counts).astype(
            np.int64
        ) << bit
    return majority


def _assign_to_cells(df: DataFrame, masks: list[int], n_groups: int) -> DataFrame:
    """Assign each fingerprint to one cell per group of its ``free`` bits, keyed by the resulting ``fixed`` bits."""
    submasks = {
        mask: F.lit(_leave_one_group_out_masks(mask, n_groups)).cast("array<long>")
        for mask in masks
    }
    submask_map = F.create_map(
        *[
            arg
            for mask, values in submasks.items()
            for arg in (F.lit(mask).cast("long"), values)
        ]
    )
    assigned = df.select(
        "fingerprint", F.explode(submask_map[F.col("free")]).alias("free")
    )
    return assigned.withColumn(
        "fixed", F.col("fingerprint").bitwiseAND(F.bitwise_not("free"))
    )


def _leave_one_group_out_masks(mask: int, n_groups: int) -> list[int]:
    bits = [
        bit
        for bit in np.left_shift(np.int64(1), np.arange(_BITS)).tolist()
        if mask & bit
    ]
    return [mask & ~sum(bits[group::n_groups]) for group in range(n_groups)]


def _sample_pivots(count: int) -> np.ndarray:
    return np.random.default_rng(0).integers(0, 2**_BITS, count, dtype=np.uint64)


def _search_cells(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per cell member, giving the same connected components as all near-duplicate pairs."""
    for batch in batches:
        for cells in iter_slices(batch["members"], _SLICE_VALUES, _SLICE_VALUES):
            members, cell_idx = (
                cells.flatten().to_numpy().view(np.uint64),
                pc.list_parent_indices(cells).to_numpy(),
            )
            distances = np.stack(
                [np.bitwise_count(members ^ pivot).astype(np.int8) for pivot in pivots],
                axis=1,
            )
            order = np.lexsort((distances[:, 0], cell_idx))
            members, distances, parent = (
                members[order],
                distances[order],
                np.arange(len(members)),
            )
            for left, right in _find_candidate_pairs(distances, cell_idx, max_distance):
                is_match = (
                    np.bitwise_count(members[left] ^ members[right]) <= max_distance
                )
                _union_pairs(parent, left[is_match], right[is_match])
            non_roots = np.flatnonzero(parent != np.arange(len(parent)))
            signed = members.view(np.int64)
            yield pa.record_batch(
                {"node": signed[non_roots], "other": signed[parent[non_roots]]}
            )


def _find_candidate_pairs(
    distances: np.ndarray, cell_idx: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-cell row pairs that no pivot prunes. Rows must be sorted by cell and distance to the first pivot."""
    sort_key = cell_idx * 4 * _BITS + distances[:, 0]
    window_end = np.searchsorted(sort_key, sort_key + max_distance, side="right")
    left, step = np.arange(len(distances)), 1
    while len(left := left[left + step < window_end[left]]):
        candidates = left[
            np.abs(distances[left] - distances[left + step]).max(axis=1) <= max_distance
        ]
        yield candidates, candidates + step
        step += 1


def _union_pairs(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's trees in the union-find forest ``parent``, attaching the higher root index to the lower."""
    while len(left):
        left = _find_roots(parent, left)
        right = _find_roots(parent, right)
        disjoint = left != right
        left, right = (
            np.minimum(left, right)[disjoint],
            np.maximum(left, right)[disjoint],
        )
        parent[right] = left


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(ancestors := parent[parent[nodes]], parent[nodes]):
        parent[nodes] = ancestors
    return ancestors
