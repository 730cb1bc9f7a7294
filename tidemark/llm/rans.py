"""A static range asymmetric numeral system (rANS) coder (Duda, 2013) with interleaved lanes (Giesen, 2014).

Consecutive symbols are assigned to different lanes, which share a stream of 32-bit words and are updated as a vector.
A checkpoint stores the lane states and stream offset at the start of a segment, along with the checksum of the
segment's symbols, so each segment can be decoded and verified independently.
"""

import zlib
from dataclasses import dataclass

import numpy as np

PRECISION_BITS = 20
_WORD_BITS = 32
_STATE_LOWER_BOUND = 2**31
_MAX_LANES, _SYMBOLS_PER_LANE = 1024, 256


class CorruptDataError(ValueError):
    """Raised when stored data does not match its checksum or metadata."""


@dataclass(frozen=True)
class Checkpoint:
    """A decoding entry point for a segment: its ``word`` offset, lane ``states``, ``length`` in symbols and checksum."""

    word: int
    states: bytes
    length: int
    crc32: int


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to ``2 ** PRECISION_BITS``, keeping every observed symbol above zero."""
    is_observed = counts > 0
    remaining_slots = 2**PRECISION_BITS - np.count_nonzero(is_observed)
    if remaining_slots < 0 or not is_observed.any():
        raise ValueError(f"a table needs between 1 and {2**PRECISION_BITS} symbols")
    frequencies = is_observed + np.floor(
        counts / counts.sum() * remaining_slots
    ).astype(np.int64)
    frequencies[np.argmax(counts)] += 2**PRECISION_BITS - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes blocks of symbols using a fixed frequency table."""

    def __init__(self, frequencies: np.ndarray):
        if frequencies.sum() != 2**PRECISION_BITS:
            raise CorruptDataError("the frequency table does not add up")
        self._frequency = frequencies.astype(np.uint64)
        self._first_slot = np.cumsum(self._frequency) - self._frequency
        self._symbol = np.repeat(
            np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies))),
            frequencies,
        )

    def encode(
        self, symbols: np.ndarray, segment_length: int
    ) -> tuple[bytes, list[Checkpoint]]:
        """Encode a block, returning its byte stream and a checkpoint for every ``segment_length`` symbols."""
        if (
            symbols.max(initial=0) >= len(self._frequency)
            or not (frequencies := self._frequency[symbols]).all()
        ):
            raise ValueError("a symbol is missing from the frequency table")
        first_slots = self._first_slot[symbols]
        num_lanes = min(
            _MAX_LANES, min(len(symbols), segment_length) // _SYMBOLS_PER_LANE + 1
        )
        states = np.full(num_lanes, _STATE_LOWER_BOUND, "<u8")
        chunks, words_written, segment_metadata = [np.zeros(0, "<u4")], 0, []
        for segment_start in reversed(range(0, len(symbols), segment_length)):
            segment_end = min(segment_start + segment_length, len(symbols))
            for start in reversed(range(segment_start, segment_end, num_lanes)):
                symbol_slice = slice(start, min(start + num_lanes, segment_end))
                state = states[: symbol_slice.stop - start]
                renorm_lanes = np.flatnonzero(
                    state >> (63 - PRECISION_BITS) >= frequencies[symbol_slice]
                )
                chunks.append(state[renorm_lanes].astype("<u4"))
                words_written += len(renorm_lanes)
                state[renorm_lanes] >>= _WORD_BITS
                quotient, remainder = np.divmod(state, frequencies[symbol_slice])
                state[:] = (
                    (quotient << PRECISION_BITS) + remainder + first_slots[symbol_slice]
                )
            segment_metadata.append(
                (
                    words_written,
                    states.tobytes(),
                    segment_end - segment_start,
                    zlib.crc32(symbols[segment_start:segment_end].astype("<u4")),
                )
            )
        checkpoints = [
            Checkpoint(words_written - words_remaining, *rest)
            for words_remaining, *rest in reversed(segment_metadata)
        ]
        return np.concatenate(chunks[::-1]).tobytes(), checkpoints

    def decode(self, stream: bytes, checkpoint: Checkpoint) -> np.ndarray:
        """Decode the segment starting at ``checkpoint``, returning its symbols as little-endian 32-bit integers."""
        words = np.frombuffer(stream, "<u4", len(stream) // 4)
        offset = checkpoint.word
        states = np.frombuffer(checkpoint.states, "<u8").copy()
        symbols = np.empty(checkpoint.length, "<u4")
        for start in range(0, len(symbols), len(states)):
            state = states[: len(symbols) - start]
            slot = state & (2**PRECISION_BITS - 1)
            symbols[start : start + len(state)] = decoded = self._symbol[
                slot.view(np.int64)
            ].astype(np.int64)
            state[:] = (
                self._frequency[decoded] * (state >> PRECISION_BITS)
                + slot
                - self._first_slot[decoded]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            if offset + len(renorm_lanes) > len(words):
                raise CorruptDataError("a block ends before its symbols do")
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD_BITS
                | words[offset : offset + len(renorm_lanes)]
            )
            offset += len(renorm_lanes)
        if zlib.crc32(symbols) != checkpoint.crc32:
            raise CorruptDataError("a segment does not match its checksum")
        return symbols
