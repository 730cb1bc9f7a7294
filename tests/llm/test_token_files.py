import zlib
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.texts import TEXTS_SCHEMA, make_edge_case_rows
from tests.rows import assert_rows, list_data_files, read_input_rows
from tidemark.llm.queries import token_file_index
from tidemark.llm.rans import RansCoder, CorruptDataError, scaled_frequencies
from tidemark.llm.token_files import read_token_files, write_token_files

END = 50_256


def pack_token_ids(reference_tokenizer, text: str | None, end_id: int = END) -> bytes:
    return np.array(
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, end_id],
        "<u4",
    ).tobytes()


def make_coder(symbols: np.ndarray) -> RansCoder:
    return RansCoder(scaled_frequencies(np.bincount(symbols)))


@pytest.mark.parametrize("length", [1, 2, 255, 256, 257, 5000, 70_001])
@pytest.mark.parametrize("alphabet", [1, 2, 100_000])
def test_segments_decode_independently_from_checkpoints(length, alphabet):
    symbols = np.random.default_rng(length).zipf(1.2, length) % alphabet
    coder = make_coder(symbols)
    stream, checkpoints = coder.encode(symbols, segment_length=30_000)
    segments = [
        coder.decode(stream, checkpoint) for checkpoint in reversed(checkpoints)
    ]
    assert np.array_equal(np.concatenate(segments[::-1]), symbols)


def test_encoded_size_is_close_to_entropy_bound():
    symbols = np.random.default_rng(1).zipf(1.3, 400_000) % 50_000
    stream, _ = make_coder(symbols).encode(symbols, segment_length=2**18)
    entropy_bits = -np.log2(np.bincount(symbols)[symbols] / len(symbols)).sum()
    assert 8 * len(stream) == pytest.approx(entropy_bits, rel=0.02)


def test_coder_rejects_corrupt_data_and_unknown_symbols():
    symbols = np.random.default_rng(2).integers(0, 1000, 3000)
    coder = make_coder(symbols)
    stream, (checkpoint,) = coder.encode(symbols, segment_length=3000)
    # Simulate corruption: a flipped bit, a truncated stream and an invalid checkpoint.
    flipped = stream[:99] + bytes([stream[99] ^ 4]) + stream[100:]
    for corrupt_args in (
        (flipped, checkpoint),
        (stream[:-400], checkpoint),
        (stream, replace(checkpoint, word=1)),
    ):
        with pytest.raises(CorruptDataError):
            coder.decode(*corrupt_args)
    with pytest.raises(ValueError, match="missing"):
        coder.encode(np.array([1000]), segment_length=10)


def test_edge_cases_round_trip_in_order_for_full_and_range_reads(
    spark, table, tmp_path, tokenizer, library, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "3")
    rows = make_edge_case_rows() + [(-i, f"text number {i}") for i in range(60)]
    path = str(tmp_path / "tokens")
    docs = (
        table(TEXTS_SCHEMA, rows)
        .selectExpr("*", "1 AS content", "2 AS part")
        .coalesce(2)
    )
    write_token_files(
        docs, path, tokenizer, END, block_tokens=50, checkpoint_tokens=8000
    )

    stored = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    expected = [(doc_id, pack_token_ids(library, text)) for doc_id, text in rows]
    assert sorted(((row.doc_id, bytes(row.ids)) for row in stored), key=str) == sorted(
        expected, key=str
    )
    assert [row.doc_id for row in stored] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored[:-1]]),
    ]
    range_rows = read_token_files(
        spark, path, stored[20].start + 1, stored[70].start
    ).collect()
    assert sorted(range_rows, key=lambda row: row.start) == stored[21:70]

    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs.limit(1), path, tokenizer, END)
    last_file = max(list_data_files(tmp_path / "tokens" / "blocks"))
    pq.write_table(pq.read_table(last_file), last_file.with_name("stray copy.parquet"))
    with pytest.raises(CorruptDataError):
        read_token_files(spark, path)


def test_empty_input_round_trips(spark, table, tmp_path, tokenizer):
    write_token_files(table(TEXTS_SCHEMA, []), str(tmp_path), tokenizer, END)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_tokenizer(spark, small_dir, library):
    expected, start = [], 0
    for row in sorted(
        read_input_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        packed_ids = pack_token_ids(library, row["text"], end_id=2)
        expected.append(
            (row["doc_id"], start, len(packed_ids) // 4, zlib.crc32(packed_ids))
        )
        start += len(packed_ids) // 4
    assert_rows(token_file_index(spark, small_dir), expected)
