"""Arrow helpers for work inside tasks."""

import ctypes
import string
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 2 * 2**20
_SLICE_ROWS = 1024


def iter_slices(
    values: pa.Array, max_size: int = _SLICE_BYTES, max_rows: int = _SLICE_ROWS
) -> Iterator[pa.Array]:
    """Cut a batch of texts or lists into runs of bounded bytes or elements. A larger value comes whole, alone."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    ends = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        fitting = int(np.searchsorted(ends, ends[start] + max_size, side="right")) - 1
        stop = min(max(fitting, start + 1), start + max_rows)
        yield values[start:stop]
        start = stop


def release_memory() -> None:
    """Hand freed memory back to the system.

    Python workers outlive their tasks, so what their allocators hoard would burden the executor in all later stages.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the texts' offsets in them. A null text is empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive offsets, without copying them."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """All words of some texts in order: the number of each one's ``text``, and its ``code`` in ``vocabulary``."""

    text: np.ndarray
    code: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split at ASCII white space. A null text has no words."""
        lists = pc.ascii_split_whitespace(texts.fill_null(""))
        flat = lists.flatten()
        is_word = pc.not_equal(flat, "")
        coded = flat.filter(is_word).dictionary_encode()
        return cls(
            pc.list_parent_indices(lists).filter(is_word).to_numpy(),
            coded.indices.to_numpy(),
            coded.dictionary,
        )

    def plain_vocabulary(self) -> pa.Array:
        """The vocabulary in lower case and without surrounding punctuation."""
        return pc.utf8_trim(
            pc.utf8_lower(self.vocabulary), string.punctuation + "¡¿«»‘’“”„…"
        )
