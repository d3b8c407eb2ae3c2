"""Numpy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd multipliers of the SplitMix64 generator.
GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
# Masks that keep the first none to eight bytes of a little-endian integer.
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers in which every input bit reaches every output bit."""
    mixed = values.astype(np.uint64) + GOLDEN
    mixed = (mixed ^ (mixed >> 30)) * _FIRST_MIX
    mixed = (mixed ^ (mixed >> 27)) * _SECOND_MIX
    return mixed ^ (mixed >> 31)


def flatten_text_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets between them. A null is an empty text."""
    joined = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(joined, pa.ChunkedArray):
        joined = joined.combine_chunks()
    _, offset_buffer, data_buffer = joined.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        joined.offset : joined.offset + len(joined) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`text_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """At each position, and ``padding`` more, the next eight bytes as a little-endian integer; zeros past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of pieces laid end to end, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def reduce_over_runs(
    reduction: np.ufunc, values: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """For each value, the reduction of its whole run, where ``is_first`` marks the start of every run."""
    firsts = np.flatnonzero(is_first)
    return np.repeat(
        reduction.reduceat(values, firsts), np.diff(firsts, append=len(values))
    )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes add up to at most ``limit``; a larger element stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(
    texts: pa.Array, limit: int, row_bytes: int = 16
) -> Iterator[slice]:
    """Slices of about ``limit`` bytes of text, counting ``row_bytes`` more for every row."""
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + row_bytes, limit
    )


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of ``text``, which bounds the memory of work on one."""
    for batch in batches:
        for rows in slice_texts_by_bytes(batch["text"], limit):
            yield batch[rows]
        release_memory()


def release_memory() -> None:
    """Hand freed memory back. A Python worker outlives its task, and would keep its peak through all later jobs."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


class HashIndex:
    """Sorted 64-bit hashes behind a bitmap, which turns most absent values away with one memory access."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        self._mask = (16 << len(sorted_hashes).bit_length()) - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._occupied[sorted_hashes.view(np.int64) & self._mask] = True

    def matches(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every equal pair of a value and a hash, the position of the value and that of the hash."""
        likely = np.flatnonzero(self._occupied.take(values.view(np.int64) & self._mask))
        first = np.searchsorted(self.hashes, values[likely])
        counts = np.searchsorted(self.hashes, values[likely], "right") - first
        return np.repeat(likely, counts), concat_ranges(first, counts)
