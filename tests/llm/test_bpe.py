import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.texts import TEXTS_SCHEMA, make_edge_case_rows
from tests.rows import assert_rows, read_input_rows
from tidemark.llm import byte_bpe
from tidemark.llm.bpe import concatenate_tree, decoded, encode_documents
from tidemark.llm.byte_bpe import BroadcastTokenizer
from tidemark.llm.queries import bpe_round_trip

TEXT_FRAGMENTS = [
    *"as'l1.,!#(é漢\U0001f600 \n\t\x00\x1c\x7f\x85  ᠎  　",
    "'ll",
    "  ",
    " the",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|endof"]
tricky_texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map(
    "".join
) | st.text(max_size=40)


def reference_token_ids(library, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(tricky_texts | st.none(), min_size=1, max_size=8))
def test_cached_encoding_matches_reference(tokenizer, library, texts):
    encoded = tokenizer.get().encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [reference_token_ids(library, text) for text in texts]
    assert tokenizer.get().decode(encoded).to_pylist() == [text or "" for text in texts]


def test_cache_eviction_does_not_change_token_ids(tokenizer, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_MAX_REMEMBERED_PIECES", 2)
    for text in ("one two three four", "four three two", "five"):
        assert tokenizer.get().encode(pa.array([text])).to_pylist() == [
            reference_token_ids(library, text)
        ]


@pytest.mark.parametrize(
    "pieces", [TEXT_FRAGMENTS, "a", ["ab", "a"], " ", "\n ", "0", "=", "漢\U0001f600"]
)
def test_concatenation_matches_reference_for_arbitrary_chunk_boundaries(
    tokenizer, library, pieces
):
    rng = random.Random(1)
    for _ in range(8):
        text = "".join(rng.choices(pieces, k=3000))
        offsets = [0, *sorted(rng.sample(range(len(text)), 7)), len(text)]
        leaves = [
            np.array(reference_token_ids(library, text[start:stop]), np.int32)
            for start, stop in zip(offsets, offsets[1:])
        ]
        assert concatenate_tree(
            tokenizer.get(), leaves
        ).tolist() == reference_token_ids(library, text)


@pytest.mark.parametrize("leaf_bytes", [1000, 32_768])
def test_edge_case_rows_match_reference_and_round_trip(
    table, tokenizer, library, leaf_bytes
):
    rows = [
        *make_edge_case_rows(),
        (1, "".join(random.Random(2).choices(TEXT_FRAGMENTS, k=5000))),
        (None, "\U0001f600漢" * 999),
    ]
    docs = table(TEXTS_SCHEMA, rows).selectExpr("*", "'mine' AS token_ids", "7 AS leaf")
    encoded = encode_documents(
        docs, tokenizer, keep=("doc_id", "leaf"), leaf_bytes=leaf_bytes, round_trip=True
    )
    expected = [
        (doc_id, 7, str(reference_token_ids(library, text)), text or "")
        for doc_id, text in rows
    ]
    assert_rows(
        encoded.withColumn("token_ids", F.col("token_ids").cast("string")), expected
    )


def test_decoding_arbitrary_ids_matches_reference(table, tokenizer, library):
    rng = random.Random(3)
    id_lists = [
        [*(rng.randrange(rng.choice([256, 50_300])) for _ in range(30)), 50_256]
        for _ in range(200)
    ]
    texts = table("ids array<int>", zip([*id_lists, None, [None, -1]])).select(
        decoded(F.col("ids"), tokenizer)
    )
    assert_rows(
        texts,
        [
            (library.decode(ids, skip_special_tokens=False),)
            for ids in [*id_lists, [], []]
        ],
    )


def test_empty_input_returns_no_rows(table, tokenizer):
    assert encode_documents(table(TEXTS_SCHEMA, []), tokenizer).collect() == []


def test_rejects_tokenizer_unsafe_for_chunking(spark):
    with pytest.raises(ValueError, match="expected a"):
        BroadcastTokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_round_trip_query_matches_reference(spark, small_dir, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (row, reference_token_ids(library, row["text"]))
        for row in read_input_rows(small_dir, "documents")
    ]
    expected = [
        (
            row["doc_id"],
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(row["text"]),
        )
        for row, ids in encoded
    ]
    assert_rows(bpe_round_trip(spark, small_dir), expected)
