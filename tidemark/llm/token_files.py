"""Store a corpus as entropy-coded token ids sorted by ``doc_id``, and read it back in parallel.

A token directory holds three tables. Parquet is only a container format, so that Spark can commit them on any storage.

* ``frequencies``: the rANS frequency table shared by all blocks, built from corpus-wide token counts.
* ``blocks``: independent blocks of whole documents, each with its document ids and lengths, encoded stream,
  checkpoints and ``offset`` within its ``part``. A part is a partition directory covering one range of document ids.
* ``parts``: the token count of each part. It is written last, so a directory without it is incomplete.

Tokenization is the most expensive step, so it runs once: the sorted texts are staged in a scratch table as blocks of
compressed token ids, which are read once to count the tokens and again to encode them.
"""

import posixpath
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.llm.batches import byte_strings, lengths_to_offsets, iter_slices
from tidemark.llm.byte_bpe import BroadcastTokenizer
from tidemark.llm.rans import (
    Checkpoint,
    RansCoder,
    CorruptDataError,
    scaled_frequencies,
)
from tidemark.sources.scratch import ScratchTable

_CHECKPOINT_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "states": pa.binary(),
        "length": pa.int64(),
        "crc32": pa.int64(),
    }
)
_INDEX_FIELDS = {
    "part": pa.int32(),
    "offset": pa.int64(),
    "n_tokens": pa.int64(),
    "doc_ids": pa.list_(pa.int64()),
    "lengths": pa.list_(pa.int64()),
    "index_crc32": pa.int64(),
}
_STAGED_BLOCK_SCHEMA = pa.schema(
    _INDEX_FIELDS | {"id_bytes": pa.int32(), "packed_ids": pa.binary()}
)
_BLOCK_SCHEMA = pa.schema(
    _INDEX_FIELDS | {"checkpoints": pa.list_(_CHECKPOINT_TYPE), "stream": pa.binary()}
)
# Rows are about 1 MB each and already compressed.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 32 * 2**20,
    "parquet.page.size.row.check.min": 1,
}
_SLICE_BYTES, _SLICE_ROWS = 4 * 2**20, 2**16


@dataclass(frozen=True)
class _TokenizedDocuments:
    doc_ids: list[int | None]
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: BroadcastTokenizer,
    eod_id: int,
    block_tokens: int = 2**20,
    checkpoint_tokens: int = 2**18,
) -> None:
    """Tokenize each ``text`` in full, append the end-of-document token ``eod_id``, and write a new token directory.

    A block ends with the document that brings it to ``block_tokens``. Null and empty texts produce only ``eod_id``.
    Null document ids sort last, and rows with duplicate ids are all written, ordered by text hash. Columns other
    than ``doc_id`` and ``text`` are ignored. Empty input produces a directory that reads back as empty.
    """
    spark = docs.sparkSession

    def stage_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _stage_blocks(
            _group_into_blocks(
                _tokenize_batches(batches, tokenizer, eod_id), block_tokens
            )
        )

    staged_df = _sort_by_doc_id(docs).mapInArrow(
        stage_partition, from_arrow_schema(_STAGED_BLOCK_SCHEMA)
    )
    staging = ScratchTable(staged_df, "drafts", **_BLOCK_FILE_OPTIONS)

    counts = staging.rows.select("n_tokens", "id_bytes", "packed_ids").mapInArrow(
        _count_tokens, "id long, n long"
    )
    counts = _to_dense_array(counts.groupBy("id").agg(F.sum("n")), eod_id + 1)
    counts[eod_id] = max(counts[eod_id], 1)
    frequencies = scaled_frequencies(counts)
    frequency_table = pa.table(
        {"id": np.flatnonzero(frequencies), "frequency": frequencies[frequencies > 0]}
    )
    spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
        posixpath.join(path, "frequencies")
    )

    encode = partial(
        _encode_blocks, frequencies=frequencies, checkpoint_tokens=checkpoint_tokens
    )
    blocks = staging.rows.mapInArrow(
        encode, from_arrow_schema(_BLOCK_SCHEMA)
    ).sortWithinPartitions("part", "offset")
    blocks.write.options(**_BLOCK_FILE_OPTIONS).partitionBy("part").parquet(
        posixpath.join(path, "blocks")
    )
    staging.free()
    _read_part_sizes(spark, path).coalesce(1).write.parquet(
        posixpath.join(path, "parts")
    )


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian int32).

    Only documents that start in ``[start, stop)`` are returned, and only the segments that contain them are decoded.
    Missing blocks and checksum mismatches raise an error.
    """
    part_sizes = _to_dense_array(spark.read.parquet(posixpath.join(path, "parts")))
    if not np.array_equal(part_sizes, _to_dense_array(_read_part_sizes(spark, path))):
        raise CorruptDataError(f"the blocks in {path} are not those that were written")
    frequencies = _to_dense_array(
        spark.read.parquet(posixpath.join(path, "frequencies"))
    )
    part_starts = lengths_to_offsets(part_sizes)
    token_range = range(start, int(part_starts[-1]) if stop is None else stop)
    first, last = (
        np.searchsorted(
            part_starts, [token_range.start, token_range.stop - 1], side="right"
        )
        - 1
    ).tolist()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies)
        for block in _iter_rows(batches):
            yield from _decode_block(
                block, coder, part_starts[block["part"]] + block["offset"], token_range
            )

    blocks = _read_blocks(spark, path).where(F.col("part").between(first, last))
    return blocks.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _sort_by_doc_id(docs: DataFrame) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    # Identical rows can go in any order, so salt them with their input partition id to reduce skew.
    salted = texts.withColumns(
        {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = [F.col("doc_id").asc_nulls_last(), "content", "origin"]
    return (
        salted.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(
        posixpath.join(path, "blocks")
    )


def _read_part_sizes(spark: SparkSession, path: str) -> DataFrame:
    return (
        _read_blocks(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )


def _to_dense_array(df: DataFrame, min_length: int = 0) -> np.ndarray:
    """Collect (index, value) rows into a dense array. Inputs are small: one row per vocabulary token or per file."""
    indices, values = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(max(indices.max(initial=-1) + 1, min_length), np.int64)
    dense[indices] = values
    return dense


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: BroadcastTokenizer, eod_id: int
) -> Iterator[_TokenizedDocuments]:
    for batch in batches:
        row_offset = 0
        for texts in iter_slices(batch["text"], _SLICE_BYTES, _SLICE_ROWS):
            encoded = tokenizer.get().encode(texts)
            lengths = encoded.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(lengths), eod_id)
            yield _TokenizedDocuments(
                batch["doc_id"].slice(row_offset, len(texts)).to_pylist(),
                lengths + 1,
                ids,
            )
            row_offset += len(texts)


def _group_into_blocks(
    chunks: Iterator[_TokenizedDocuments], block_tokens: int
) -> Iterator[_TokenizedDocuments]:
    doc_ids = []
    lengths = np.zeros(0, np.int64)
    ids = np.zeros(0, np.int32)
    for chunk in chunks:
        doc_ids = doc_ids + chunk.doc_ids
        lengths = np.append(lengths, chunk.lengths)
        ids = np.append(ids, chunk.ids)
        while len(ids) >= block_tokens:
            offsets = lengths_to_offsets(lengths)
            n_docs = np.searchsorted(offsets, block_tokens)
            yield _TokenizedDocuments(
                doc_ids[:n_docs], lengths[:n_docs], ids[: offsets[n_docs]]
            )
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            ids = ids[offsets[n_docs] :]
    if doc_ids:
        yield _TokenizedDocuments(doc_ids, lengths, ids)


def _stage_blocks(blocks: Iterator[_TokenizedDocuments]) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for block in blocks:
        id_bytes = np.min_scalar_type(block.ids.max()).itemsize
        packed_ids = pa.compress(
            block.ids.astype(f"<u{id_bytes}"), "zstd", asbytes=True
        )
        row = {
            "part": partition_id,
            "offset": offset,
            "doc_ids": block.doc_ids,
            "lengths": block.lengths.tolist(),
        }
        row |= {"index_crc32": _index_checksum(row), "n_tokens": len(block.ids)}
        yield pa.RecordBatch.from_pylist(
            [row | {"id_bytes": id_bytes, "packed_ids": packed_ids}],
            _STAGED_BLOCK_SCHEMA,
        )
        offset += len(block.ids)


def _unpack_token_ids(block: dict) -> np.ndarray:
    data = pa.decompress(
        block["packed_ids"], block["n_tokens"] * block["id_bytes"], "zstd"
    )
    return np.frombuffer(data, f"<u{block['id_bytes']}").astype(np.int64)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _iter_rows(batches):
        counts = np.bincount(_unpack_token_ids(block))
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], frequencies: np.ndarray, checkpoint_tokens: int
) -> Iterator[pa.RecordBatch]:
    coder = RansCoder(frequencies)
    for block in _iter_rows(batches):
        n_segments = max(1, round(block["n_tokens"] / checkpoint_tokens))
        stream, checkpoints = coder.encode(
            _unpack_token_ids(block), -(-block["n_tokens"] // n_segments)
        )
        encoded = {
            "checkpoints": [asdict(checkpoint) for checkpoint in checkpoints],
            "stream": stream,
        }
        yield pa.RecordBatch.from_pylist([block | encoded], _BLOCK_SCHEMA)


def _index_checksum(block: dict) -> int:
    values = [block["part"], block["offset"], *block["doc_ids"], *block["lengths"]]
    return zlib.crc32(
        ",".join("" if value is None else str(value) for value in values).encode()
    )


def _decode_block(
    block: dict, coder: RansCoder, block_start: int, token_range: range
) -> Iterator[pa.RecordBatch]:
    if _index_checksum(block) != block["index_crc32"]:
        raise CorruptDataError(
            "a block's list of documents does not match its checksum"
        )
    offsets = lengths_to_offsets(block["lengths"])
    start_doc, stop_doc = np.searchsorted(
        block_start + offsets[:-1], [token_range.start, token_range.stop]
    )
    if start_doc >= stop_doc:
        return
    offsets = offsets[start_doc : stop_doc + 1]
    checkpoints = [Checkpoint(**checkpoint) for checkpoint in block["checkpoints"]]
    segment_starts = lengths_to_offsets(
        [checkpoint.length for checkpoint in checkpoints]
    )
    segments = slice(
        np.searchsorted(segment_starts, offsets[0], "right") - 1,
        np.searchsorted(segment_starts, offsets[-1]),
    )
    ids = np.concatenate(
        [
            coder.decode(block["stream"], checkpoint)
            for checkpoint in checkpoints[segments]
        ]
    )
    yield pa.record_batch(
        {
            "doc_id": pa.array(block["doc_ids"][start_doc:stop_doc], pa.int64()),
            "start": block_start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": byte_strings(
                ids.view(np.uint8), 4 * (offsets - segment_starts[segments.start])
            ).cast(pa.binary()),
        }
    )
