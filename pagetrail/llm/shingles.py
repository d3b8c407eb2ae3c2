"""Vectorised 64-bit hashing of word shingles for batches of texts."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pagetrail.llm.arrays import (
    GOLDEN,
    LOW_BYTE_MASKS,
    run_start_mask,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    flatten_text_bytes,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_AND_PUNCTUATION = WHITE_SPACE + string.punctuation


class HashLists(NamedTuple):
    """One list of hashes per text, stored as a flat array with offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def as_sets(self) -> "HashLists":
        """Return a copy with each list sorted in ascending order and deduplicated."""
        values = self.values.copy()
        bounds = self.offsets.tolist()
        for start, stop in zip(bounds, bounds[1:]):
            values[start:stop].sort()
        is_first = run_start_mask(values)
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return HashLists(
            values[is_first],
            self.offsets - np.searchsorted(np.flatnonzero(~is_first), self.offsets),
        )


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray, separators: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of each word, a maximal run of a text's bytes without ASCII ``separators``."""
    in_word = np.frombuffer(
        data.tobytes().translate(
            bytes(chr(byte) not in separators for byte in range(256))
        ),
        bool,
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def words(texts: pa.Array, separators: str) -> HashLists:
    """Split each text into words and return their hashes."""
    data, offsets = flatten_text_bytes(texts)
    starts, stops = find_word_spans(data, offsets, separators)
    return HashLists(
        _hash_spans(data, starts, stops - starts), np.searchsorted(starts, offsets)
    )


def hash_shingles(
    texts: pa.Array, width: int, separators: str = WHITE_SPACE
) -> HashLists:
    """Hash each text's shingles of ``width`` words, in order.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    word_hashes = words(texts, separators)
    word_counts = word_hashes.sizes
    starts = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(starts[-1] + width - 1, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes.values
    shingle_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        shingle_hashes *= GOLDEN
        shingle_hashes += padded[shift : shift + len(shingle_hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return HashLists(
        shingle_hashes[concat_ranges(starts[:-1], shingle_counts)],
        lengths_to_offsets(shingle_counts),
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span by summing the hashes of its 8-byte chunks, each salted with the number of bytes remaining."""
    view = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (view[positions] & LOW_BYTE_MASKS.take(remaining, mode="clip"))
            ^ (remaining.view(np.uint64) * GOLDEN)
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, extra_chunks)
    np.add.at(
        hashes,
        span_idx,
        hash_chunks(
            starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
        ),
    )
    return hashes
