"""Vectorized word hashing and hash table lookups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelmill.llm.batches import bytes_of

# Two odd constants with well-mixed bits, from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
_VECTORIZED_BYTES = 48


def mix(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values in place."""
    for multiplier in (_MIX_MULTIPLIER, GOLDEN_RATIO_64):
        hashes *= multiplier
        hashes ^= hashes >> np.uint64(32)
    return hashes


def word_spans(is_word_byte: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each word's byte offset and length, and each text's bounds in those arrays."""
    is_continuation = np.zeros(len(is_word_byte) + 1, bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=is_continuation[1:-1])
    is_continuation[bounds] = False
    starts = np.flatnonzero(is_word_byte > is_continuation[:-1])
    lengths = np.flatnonzero(is_word_byte > is_continuation[1:]) + 1 - starts
    return starts, lengths, np.searchsorted(starts, bounds)


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read_block(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return uint64_windows[offsets] & _BYTE_MASKS.take(remaining_bytes, mode="clip")

    hashes = mix(
        read_block(starts, lengths) + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _VECTORIZED_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        hashes[pending] = mix(
            hashes[pending] ^ read_block(starts[pending] + offset, remaining_bytes)
        )
        pending = pending[remaining_bytes > 8]
    for span_index, start in zip(pending.tolist(), starts[pending].tolist()):
        hashes[span_index] = xxhash.xxh3_64_intdigest(
            padded[start : start + lengths[span_index]]
        )
    return hashes


class HashIndex:
    """An open-addressing table mapping 64-bit hashes to their positions, using two flat arrays."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = np.append(hashes, np.uint64(0))
        self._slots = np.full(2 << len(hashes).bit_length(), -1, np.int32)
        pending = np.arange(len(hashes), dtype=np.int32)
        slots = self._home(hashes)
        while len(pending):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            has_collision = self._slots[slots] != pending
            pending = pending[has_collision]
            slots = self._home(slots[has_collision] + 1)

    def __len__(self) -> int:
        return len(self._hashes) - 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each hash in the indexed array, or -1 if not found."""
        slots = self._home(hashes)
        positions = self._slots.take(slots)
        pending = np.flatnonzero(
            (positions >= 0) & (self._hashes.take(positions) != hashes)
        )
        while len(pending):
            slots[pending] = self._home(slots[pending] + 1)
            positions[pending] = candidates = self._slots[slots[pending]]
            pending = pending[
                (candidates >= 0) & (self._hashes[candidates] != hashes[pending])
            ]
        return positions

    def _home(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._slots) - 1)


class StringIndex:
    """A :class:`HashIndex` over byte strings. Matches are verified bytewise, so lookups are exact."""

    def __init__(self, strings: pa.Array):
        self._strings = strings
        self._index = HashIndex(_string_hashes(strings))

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the position of each string in the indexed array, or -1 if not found."""
        positions = self._index.find(_string_hashes(strings))
        has_collision = pc.not_equal(
            self._strings.take(pa.array(positions, mask=positions < 0)), strings
        )
        for i in pc.indices_nonzero(has_collision).to_pylist():
            positions[i] = self._strings.index(strings[i]).as_py()
        return positions


def _string_hashes(strings: pa.Array) -> np.ndarray:
    data, bounds = bytes_of(strings)
    return span_hashes(data, bounds[:-1], np.diff(bounds))
