"""Set similarity join within one tile, using adaptive prefix filtering (Wang, Li and Feng, SIGMOD 2012).

Under a global element ordering, two sets that share ``overlap`` elements have their first ``n`` common elements
within the first ``size - overlap + n`` of each. A document can therefore extend its prefix by one element and
require one more match from its candidates. Each extension scans one more inverted list but leaves fewer candidates
to verify, so each document extends its prefix while the estimated saving exceeds the cost.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from pagetrail.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from pagetrail.llm.shingles import HashLists

MAX_MATCHES = 16
# Fixed cost of one prefix extension, measured in set elements scanned, on top of the index entries it reads.
STEP_COST = 200


def min_candidate_size(size, threshold: Fraction):
    """Return the lower bound on both the size and the overlap of any set that meets the threshold."""
    return -(-size * threshold.numerator // threshold.denominator)


def min_required_overlap(size, other_size, threshold: Fraction):
    """Return the minimum overlap for sets of these sizes to meet the Jaccard threshold."""
    return -(
        -(size + other_size)
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


def max_candidate_size(size, overlap, threshold: Fraction):
    """Return the largest set size that can meet the threshold with this overlap."""
    return (
        overlap * (threshold.numerator + threshold.denominator) // threshold.numerator
        - size
    )


class PrefixIndex:
    """Inverted index over the prefixes of non-empty sets, numbered by ascending size with rarest elements first."""

    def __init__(self, sets: HashLists, threshold: Fraction):
        self._threshold = threshold
        self.order = np.argsort(sets.sizes, kind="stable")
        self.sizes = sets.sizes[self.order]
        encoded = pa.array(
            sets.values[concat_ranges(sets.offsets[self.order], self.sizes)]
        ).dictionary_encode()
        element_ids = encoded.indices.to_numpy()
        rank = np.empty(len(encoded.dictionary), np.int32)
        rank[np.argsort(np.bincount(element_ids), kind="stable")] = np.arange(len(rank))
        self._sets = HashLists(
            rank[element_ids], lengths_to_offsets(self.sizes)
        ).as_sets()
        self._is_held = np.zeros(len(rank), bool)

        # A set is only probed by sets at least as large. They require a large overlap, so a short prefix suffices.
        prefix_sizes = np.minimum(
            self.sizes,
            self.sizes
            - min_required_overlap(self.sizes, self.sizes, threshold)
            + MAX_MATCHES,
        )
        set_ids = segment_ids(prefix_sizes)
        positions = concat_ranges(0, prefix_sizes)
        keys = (
            self._sets.values[self._sets.offsets[set_ids] + positions].astype(np.int64)
            * len(self.sizes)
            + set_ids
        )
        key_order = np.argsort(keys)
        self._keys = keys[key_order]
        self._owners = set_ids[key_order]
        self._positions = positions[key_order]

    def candidates(self, probe: int, labels: np.ndarray) -> tuple[np.ndarray, int]:
        """Return earlier candidate sets with a different label, most matches first, and the required match count."""
        set_ids, extensions, min_overlaps = self._matches(probe, labels)
        if not len(set_ids):
            return set_ids, 1
        candidate_ids, first_indices, inverse = np.unique(
            set_ids, return_index=True, return_inverse=True
        )
        match_counts = np.bincount(
            inverse[extensions <= 0], minlength=len(candidate_ids)
        )
        is_viable, min_matches = match_counts >= 1, 1
        while min_matches < MAX_MATCHES:
            # The next extension can only prune candidates at the minimum match count; assume it prunes about half.
            entries = inverse[extensions == min_matches]
            if (
                self.sizes[
                    candidate_ids[is_viable & (match_counts == min_matches)]
                ].sum()
                / 2
                <= len(entries) + STEP_COST
            ):
                break
            match_counts += np.bincount(entries, minlength=len(candidate_ids))
            min_matches += 1
            is_viable &= match_counts >= np.minimum(
                min_matches, min_overlaps[first_indices]
            )
        return (
            candidate_ids[is_viable][
                np.argsort(-match_counts[is_viable], kind="stable")
            ],
            min_matches,
        )

    def similar(self, probe: int, candidate_ids: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to the probe set meets the threshold."""
        sizes = self.sizes[candidate_ids]
        self._is_held[self._sets.of(probe)] = True
        in_probe = self._is_held.take(
            self._sets.values.take(
                concat_ranges(self._sets.offsets[candidate_ids], sizes)
            )
        )
        self._is_held[self._sets.of(probe)] = False
        overlaps = np.add.reduceat(
            in_probe, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidate_ids[
            overlaps >= min_required_overlap(self.sizes[probe], sizes, self._threshold)
        ]

    def _matches(
        self, probe: int, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's set id, the extension both prefixes need to include it, and the required overlap."""
        size = self.sizes[probe]
        min_size = min_candidate_size(size, self._threshold)
        base_keys = self._sets.of(probe)[: size - min_size + MAX_MATCHES].astype(
            np.int64
        ) * len(self.sizes)
        starts = np.searchsorted(
            self._keys, base_keys + np.searchsorted(self.sizes, min_size)
        )
        lengths = np.searchsorted(self._keys, base_keys + probe) - starts
        entries = concat_ranges(starts, lengths)
        label_differs = labels[self._owners[entries]] != labels[probe]
        entries = entries[label_differs]
        positions = segment_ids(lengths)[label_differs]
        set_ids = self._owners[entries]
        overlap = min_required_overlap(size, self.sizes[set_ids], self._threshold)
        return (
            set_ids,
            overlap
            - np.minimum(
                size - positions, self.sizes[set_ids] - self._positions[entries]
            ),
            overlap,
        )


def merge_similar_labels(
    sets: HashLists, labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Merge the labels of similar non-empty sets, keeping the smallest. Sets that share a label are not compared."""
    index = PrefixIndex(sets, threshold)
    merged = labels[index.order]
    for probe in range(1, len(merged)):
        candidate_ids = index.candidates(probe, merged)[0]
        batch_size = 1
        while len(candidate_ids):
            for label in set(
                merged[index.similar(probe, candidate_ids[:batch_size])].tolist()
            ):
                merged[merged == max(label, merged[probe])] = min(label, merged[probe])
            candidate_ids = candidate_ids[batch_size:]
            batch_size = 8 * batch_size
            candidate_ids = candidate_ids[merged[candidate_ids] != merged[probe]]
    return merged[np.argsort(index.order)]
