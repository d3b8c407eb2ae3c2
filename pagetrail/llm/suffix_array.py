"""Suffix arrays over one shard of bytes, sorted only up to the length of the substrings being matched."""

from collections.abc import Sequence

import numpy as np

from pagetrail.llm.arrays import run_start_mask, sliding_uint64, lengths_to_offsets


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of all suffixes sorted by their first ``depth`` bytes, breaking ties by position.

    Uses the prefix doubling algorithm of Larsson and Sadakane (2007). Suffixes with the same prefix so far form a
    group, ranked by its start index. Each pass sorts only the groups that still have several members, by the rank
    of the suffix one prefix length ahead, which doubles the sorted depth.
    """
    bits = len(data).bit_length()
    prefix_len = min((63 - bits) // 8, depth)
    keys = (sliding_uint64(data).byteswap() >> (64 - 8 * prefix_len)).view(np.int64)
    suffix_array = np.empty(len(data), np.int64)
    rank = np.zeros(len(data) + depth, np.int32)
    slots = suffixes = np.arange(len(data))
    keys, suffixes = _sort_suffixes_by_key(keys, suffixes, bits, "quicksort")
    while True:
        suffix_array[slots] = suffixes
        if prefix_len >= depth or not len(slots):
            return suffix_array
        is_first = run_start_mask(keys)
        group_ranks = np.maximum.accumulate(slots * is_first) + 1
        rank[suffixes] = group_ranks
        unsorted = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        step = min(prefix_len, depth - prefix_len)
        slots = slots.take(unsorted)
        suffixes = suffixes.take(unsorted)
        keys = group_ranks.take(unsorted) << bits | rank[step:].take(suffixes)
        # The groups are already in order, which speeds up a merge-based stable sort.
        keys, suffixes = _sort_suffixes_by_key(keys, suffixes, bits, "stable")
        prefix_len += step


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor, capped at ``depth``.

    Following Kasai et al. (2001), lengths are computed in text order: dropping the matching first byte of two
    suffixes shortens their LCP by one. Within a run where the suffix and its predecessor advance together, bytes
    are therefore compared at only one position, and the other lengths are derived from it.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_derived = (np.diff(predecessors, append=-1) == 1) & (
        data == data.take(predecessors, mode="clip")
    )
    compare_positions = np.flatnonzero(~is_derived)
    match_lengths = _match_lengths(
        data, compare_positions, predecessors[compare_positions], depth
    )
    lengths = np.repeat(
        compare_positions + match_lengths, np.diff(compare_positions, prepend=-1)
    ) - np.arange(size)
    return np.minimum(lengths, depth).take(suffix_array)


def argsort_sorted_runs(runs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indices that sort the concatenation of sorted runs. Runs are merged pairwise by binary search."""
    offsets = lengths_to_offsets(np.array([len(run) for run in runs]))
    pending = [
        (run, np.arange(len(run)) + offset) for run, offset in zip(runs, offsets)
    ]
    while len(pending) > 1:
        merged = []
        for (left, left_order), (right, right_order) in zip(
            pending[::2], pending[1::2]
        ):
            positions = np.searchsorted(left, right)
            merged.append(
                (
                    np.insert(left, positions, right),
                    np.insert(left_order, positions, right_order),
                )
            )
        pending = merged + pending[2 * len(merged) :]
    return pending[0][1]


def _sort_suffixes_by_key(
    keys: np.ndarray, suffixes: np.ndarray, bits: int, kind: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and suffixes sorted by key.

    When both fit in one integer they are packed and sorted directly, which is several times faster than argsort.
    """
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], suffixes[order]
    packed = keys << bits | suffixes
    packed.sort(kind=kind)
    return packed >> bits, packed & (2**bits - 1)


def _match_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Return the common prefix length at each pair of positions, stopping once it reaches or exceeds ``depth``."""
    view = sliding_uint64(data, depth + 1)
    lengths = np.zeros(len(left), np.int64)
    matching = np.arange(len(left))
    for offset in range(0, depth, 8):
        difference = view[left[matching] + offset] ^ view[right[matching] + offset]
        lengths[matching] += (
            np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        )
        matching = matching[difference == 0]
    return np.minimum(lengths, len(data) - np.maximum(left, right))
