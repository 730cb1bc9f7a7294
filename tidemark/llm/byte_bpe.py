"""Apply a byte-level BPE tokenizer from the ``tokenizers`` library to Arrow batches inside Spark tasks.

A few frequent words make up most of a corpus, so texts are split into pieces at boundaries that no pre-token can
span. Piece encodings are cached per process, and only cache misses are passed to the library.
"""

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tidemark.llm.batches import (
    byte_strings,
    lengths_to_offsets,
    release_memory,
    iter_slices,
    text_bytes,
)

_MAX_REMEMBERED_PIECES = 2**20
_SLICE_BYTES, _SLICE_ROWS = 4 * 2**20, 2**16
_PIECES_PER_CALL = 256


def _byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_SPACE = _byte_mask(b" \n")
_MARK = _byte_mask(b'.,;:!?"()#$%&*')
_ALPHANUMERIC = _byte_mask((string.ascii_letters + string.digits).encode())
# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_MAYBE_WIDE_SPACE = _byte_mask(b"\xc2\x80\x81\x9a\xa0")


class ByteBpe:
    """Caching tokenizer that matches the library's output with special token insertion, truncation and padding off."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        _require_plain_byte_level(spec)
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        byte_decoder = _byte_alphabet()
        vocabulary = spec["model"]["vocab"]
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self.size = max(id_to_bytes) + 1
        self._tokens = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.size + 1)],
            pa.large_binary(),
        )
        self._token_length = pc.binary_length(self._tokens).to_numpy()
        self.starts_character = np.array(
            [
                id_to_bytes.get(token_id, b" ")[0] & 0xC0 != 0x80
                for token_id in range(self.size)
            ]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Null texts produce empty lists."""
        chunks = [
            self._encode_slice(chunk)
            for chunk in iter_slices(texts, _SLICE_BYTES, _SLICE_ROWS)
        ]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def reencode(self, ids: np.ndarray) -> np.ndarray:
        """Decode and re-encode a token sequence, which must start and end on character boundaries."""
        text = text_bytes(self._tokens.take(ids))[0].tobytes().decode()
        return np.array(
            self._library.encode(text, add_special_tokens=False).ids, np.int32
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list. Null lists count as empty, unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        chunks = [
            self._decode_slice(chunk)
            for chunk in iter_slices(id_lists, _SLICE_BYTES // 4, _SLICE_ROWS)
        ]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    def _decode_slice(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, offsets = text_bytes(
            self._tokens.take(np.where((ids < 0) | (ids >= self.size), self.size, ids))
        )
        texts = byte_strings(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(texts)
        is_boundary = _safe_split_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = byte_strings(data, boundaries).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        if (
            len(self._known) > _MAX_REMEMBERED_PIECES
            or self._known.nbytes > 32 * _MAX_REMEMBERED_PIECES
        ):
            self._forget()
        piece_indices = pc.index_in(self._known, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._known) + np.arange(
                len(cache_misses)
            )
            all_ids = pa.concat_arrays(
                [self._known_ids, self._encode_pieces(pieces.take(cache_misses))]
            )
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, pieces.take(cache_misses)]),
                all_ids,
            )
        return self._known_ids.take(cache_indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces in batches by concatenating them at safe boundaries, then split the ids by byte offset."""
        data, offsets = text_bytes(pieces)
        is_batch_start = ~_safe_split_mask(data)[offsets] | (
            np.arange(len(offsets)) % _PIECES_PER_CALL == 0
        )
        texts = (
            byte_strings(data, offsets[is_batch_start])
            .cast(pa.large_string())
            .to_pylist()
        )
        encodings = (
            self._library.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = np.concatenate(
            [np.array(encoding.ids, np.int32) for encoding in encodings]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_length[ids]), offsets), ids
        )

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )


class BroadcastTokenizer:
    """A tokenizer that is read on the driver, broadcast, and lazily initialized once per Python process."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        _require_plain_byte_level(json.loads(definition))
        self._shared: Broadcast = spark.sparkContext.broadcast(
            {"definition": definition}
        )

    def get(self) -> ByteBpe:
        """Return this process's tokenizer, initializing it on first use."""
        state = self._shared.value
        if "tokenizer" not in state:
            state["tokenizer"] = ByteBpe(state["definition"])
            release_memory()
        return state["tokenizer"]


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets 0 through ``len(data)`` marking boundaries that no token can span.

    It is safe to split between visible text and whitespace, and between an alphanumeric character and punctuation.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero((_SPACE | _MARK)[data[1:]]) + 1
    prev_bytes = data[candidates - 1]
    after_visible = (prev_bytes > 0x20) & (
        (prev_bytes < 0x7F) | ~_MAYBE_WIDE_SPACE[data[candidates - 2]]
    )
    is_boundary[candidates] = np.where(
        _SPACE[data[candidates]], after_visible, _ALPHANUMERIC[prev_bytes]
    )
    return is_boundary


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points from U+0100 back to unprintable bytes. Printable bytes represent themselves."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {0x100 + index: byte for index, byte in enumerate(unprintable)}


def _require_plain_byte_level(spec: dict) -> None:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if model["type"] != "BPE" or model.get("dropout") or not uses_byte_level_regex:
        raise ValueError("expected a byte-level BPE tokenizer without dropout")
    if spec["normalizer"] or pre_tokenizer["add_prefix_space"]:
        raise ValueError(
            "expected a tokenizer that neither normalises its input nor puts a space before it"
        )
    for token in spec["added_tokens"]:
        spans_boundary = _safe_split_mask(
            np.frombuffer(token["content"].encode(), np.uint8)
        ).any()
        if spans_boundary or token["lstrip"] or token["rstrip"] or token["single_word"]:
            raise ValueError(
                f"the added token {token['content']!r} spans words or depends on its neighbours"
            )
