"""Distributed BPE encoding and decoding, using tree concatenation for long texts.

A long text is recursively halved, ignoring word boundaries, and the leaves are encoded in parallel tasks. Adjacent
results are then merged bottom-up. Tokens near a boundary may be wrong, so a window around it is re-encoded and
doubled until its margins match the existing tokens on both sides. A token sequence is a valid encoding if all its
adjacent pairs are (Berglund and van der Merwe, 2023), so the result is identical to encoding the text in one pass.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.binding import let
from tidemark.llm.batches import lengths_to_offsets, release_memory, iter_slices
from tidemark.llm.byte_bpe import ByteBpe, BroadcastTokenizer

# Tokens on each side of a boundary. Half of this exceeds both an added token's length and the pre-tokenizer's context.
_INITIAL_BOUNDARY_WINDOW = 128
_SLICE_BYTES = 2 * 2**20


def encode_documents(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    keep: Sequence[str] = ("doc_id",),
    leaf_bytes: int = 32_768,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize ``text`` and return the ``keep`` columns and ``token_ids`` for each input row, in no particular order.

    ``round_trip`` adds a ``decoded`` text column, avoiding the second Python process per task that :func:`decoded`
    would need. Texts of up to ``leaf_bytes`` are neither split nor shuffled; the threshold only affects performance.
    Null and empty texts produce no tokens. Null ids and duplicate rows are preserved, columns not in ``keep`` are
    dropped, and empty input produces empty output.
    """
    if leaf_bytes < 8:
        raise ValueError("a leaf must have room for at least 8 bytes")

    def build_output(ids: pa.Array) -> dict[str, pa.Array]:
        return {"token_ids": ids} | (
            {"decoded": tokenizer.get().decode(ids)} if round_trip else {}
        )

    def merge_leaves(trees: pa.Array) -> dict[str, pa.Array]:
        merged = [
            concatenate_tree(tokenizer.get(), [leaf.values.to_numpy() for leaf in tree])
            for tree in trees
        ]
        return build_output(
            pa.ListArray.from_arrays(
                lengths_to_offsets([len(ids) for ids in merged]), np.concatenate(merged)
            )
        )

    output_schema = (
        "token_ids array<int>, decoded string" if round_trip else "token_ids array<int>"
    )
    texts = docs.select(
        F.struct(*keep).alias("kept"), F.coalesce("text", F.lit("")).alias("text")
    )
    is_long = F.octet_length("text") > leaf_bytes
    short_docs = _map_column_in_slices(
        texts.filter(~is_long),
        "text",
        lambda batch: build_output(tokenizer.get().encode(batch)),
        output_schema,
    )

    leaves = (
        texts.filter(is_long)
        .withColumn("content", F.sha2("text", 256))
        .select(
            "kept",
            "content",
            F.posexplode(_split_into_leaves(F.col("text"), leaf_bytes)).alias(
                "place", "leaf"
            ),
        )
        .groupBy("kept", "content", "place", "leaf")
        .agg(F.count("*").alias("copies"))
    )
    trees = (
        _map_column_in_slices(
            leaves,
            "leaf",
            lambda batch: {"ids": tokenizer.get().encode(batch)},
            "ids array<int>",
        )
        .groupBy("kept", "content", "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "ids")))["ids"].alias("tree")
        )
    )
    long_docs = _map_column_in_slices(
        trees,
        "tree",
        merge_leaves,
        output_schema,
        size_at_once=_SLICE_BYTES // leaf_bytes,
    )
    long_docs = long_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select(*short_docs.columns)
    return short_docs.union(long_docs).select("kept.*", *short_docs.columns[1:])


def decoded(token_ids: Column, tokenizer: BroadcastTokenizer) -> Column:
    """Decode token ids to text, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return tokenizer.get().decode(id_lists)

    return decode(token_ids)


def concatenate_tree(tokenizer: ByteBpe, leaves: Sequence[np.ndarray]) -> np.ndarray:
    """Recursively merge the encodings of consecutive chunks into the encoding of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = concatenate_tree(tokenizer, leaves[:middle])
    right = concatenate_tree(tokenizer, leaves[middle:])
    ids = np.concatenate([left, right])
    boundary = len(left)
    radius = _INITIAL_BOUNDARY_WINDOW
    while True:
        start = max(boundary - radius, 0)
        stop = min(boundary + radius, len(ids))
        margin = radius // 2
        while start > 0 and not tokenizer.starts_character[ids[start]]:
            start -= 1
        while stop < len(ids) and not tokenizer.starts_character[ids[stop]]:
            stop += 1
        window = tokenizer.reencode(ids[start:stop])
        left_matches = start == 0 or np.array_equal(
            window[:margin], ids[start : start + margin]
        )
        right_matches = stop == len(ids) or np.array_equal(
            window[-margin:], ids[stop - margin : stop]
        )
        if left_matches and right_matches:
            return np.concatenate([ids[:start], window, ids[stop:]])
        radius *= 2


def _map_column_in_slices(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], dict[str, pa.Array]],
    schema: str,
    size_at_once: int = _SLICE_BYTES,
) -> DataFrame:
    """Replace ``column`` with the columns returned by ``func``, processing one slice at a time to bound memory."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(column)
            offset = 0
            for values in iter_slices(batch[column], size_at_once):
                sliced = passthrough.slice(offset, len(values))
                yield pa.record_batch(
                    dict(zip(sliced.column_names, sliced.columns)) | func(values)
                )
                offset += len(values)
            release_memory()

    return df.mapInArrow(map_batches, f"{df.drop(column).schema.toDDL()}, {schema}")


def _split_into_leaves(text: Column, leaf_bytes: int) -> Column:
    """Split text into a power-of-two number of chunks at character boundaries, using byte offsets to avoid scans."""

    def split_bytes(data: Column) -> Column:
        num_bytes = F.length(data).cast("long")
        num_leaves = F.pow(2, F.ceil(F.log2(num_bytes / leaf_bytes))).cast("int")

        def find_split_offset(leaf_index: Column) -> Column:
            target = F.floor(num_bytes * leaf_index / num_leaves).cast("int")
            candidates = F.sequence(target, target + 3)
            return F.filter(
                candidates,
                lambda pos: ~data.substr(pos + 1, F.lit(1)).between(b"\x80", b"\xbf"),
            )[0]

        def split_at_offsets(offsets: Column) -> Column:
            starts = F.slice(offsets, 1, num_leaves)
            return F.transform(
                starts,
                lambda start, i: data.substr(start + 1, offsets[i + 1] - start).cast(
                    "string"
                ),
            )

        return let(
            F.transform(F.sequence(F.lit(0), num_leaves), find_split_offset),
            split_at_offsets,
        )

    return let(text.cast("binary"), split_bytes)
