"""A hash table mapping short byte strings to lists of token ids, with vectorised lookups."""

import numpy as np

from pagetrail.llm.arrays import (
    GOLDEN,
    LOW_BYTE_MASKS,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
)

_KEY_PARTS = 3
# A key is the string itself, with its length in the last byte.
MAX_WORD_BYTES = 8 * _KEY_PARTS - 1


def build_word_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A row of integers for each stretch of bytes. Up to ``MAX_WORD_BYTES``, different ones get different rows."""
    view = sliding_uint64(data)
    keys = np.zeros((len(starts), _KEY_PARTS), np.uint64)
    keys[:, 0] = view[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
    for part in range(1, _KEY_PARTS):
        rows = np.flatnonzero(lengths > 8 * part)
        keys[rows, part] = view[starts[rows] + 8 * part] & LOW_BYTE_MASKS.take(
            lengths[rows] - 8 * part, mode="clip"
        )
    keys.view(np.uint8)[:, -1] = np.minimum(lengths, MAX_WORD_BYTES + 1)
    return keys


class WordTable:
    """Stores token ids by 1-based word index. Only the first ``capacity`` short words are cached for lookup."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._size = 0
        self._bits = capacity.bit_length() + 1
        self._slots = np.zeros(2**self._bits, np.int32)
        self._keys = np.zeros((capacity + 1, _KEY_PARTS), np.uint64)
        self._offsets = np.zeros(2, np.int64)
        self._ids = np.zeros(0, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each word, or 0 if it is not cached."""
        slots = self._home(keys)
        word_indices = self._slots.take(slots).astype(np.int64)
        pending = np.flatnonzero(self._is_other(word_indices, keys))
        while len(pending):
            slots[pending] += 1
            word_indices[pending] = self._slots.take(slots[pending], mode="wrap")
            pending = pending[
                self._is_other(word_indices[pending], keys.take(pending, axis=0))
            ]
        return word_indices

    def add(self, keys: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Insert distinct new words and return their indices.

        Indices of words that are too long or exceed the capacity are only valid until the next call.
        """
        is_too_long = keys.view(np.uint8)[:, -1] > MAX_WORD_BYTES
        order = np.argsort(is_too_long, kind="stable")
        first_index = self._size + 1
        lengths = np.diff(offsets)[order]
        write_offset = self._offsets[first_index]
        self._ids = _write_with_resize(
            self._ids, write_offset, ids[concat_ranges(offsets[order], lengths)]
        )
        self._offsets = _write_with_resize(
            self._offsets, first_index, write_offset + lengths_to_offsets(lengths)
        )
        self._size = min(self._capacity, self._size + np.count_nonzero(~is_too_long))
        pending = np.arange(first_index, self._size + 1)
        self._keys[pending] = keys[order[: len(pending)]]
        slots = self._home(self._keys[pending])
        while len(pending):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = pending[is_free]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._slots)
        return first_index + np.argsort(order)

    def ids_of(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the given words, and the offsets that delimit each word."""
        starts = self._offsets.take(word_indices)
        lengths = self._offsets[1:].take(word_indices) - starts
        return self._ids.take(concat_ranges(starts, lengths)), lengths_to_offsets(
            lengths
        )

    def _home(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys[:, 0] * GOLDEN
        for part in keys.T[1:]:
            hashes = (hashes >> 32 ^ hashes ^ part) * GOLDEN
        return (hashes >> 64 - self._bits).view(np.int64)

    def _is_other(self, word_indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        first_differs, second_differs, third_differs = (
            self._keys.take(word_indices, axis=0) != keys
        ).T
        return (first_differs | second_differs | third_differs) & (word_indices > 0)


def _write_with_resize(
    buffer: np.ndarray, start: int, values: np.ndarray
) -> np.ndarray:
    """Write ``values`` at ``start`` and return the buffer, reallocated to 1.5x the required size if too small."""
    stop = start + len(values)
    if stop > len(buffer):
        buffer, old_buffer = np.empty(stop + stop // 2, buffer.dtype), buffer
        buffer[:start] = old_buffer[:start]
    buffer[start:stop] = values
    return buffer
