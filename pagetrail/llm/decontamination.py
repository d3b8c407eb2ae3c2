"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it, so plain MinHash would miss it.
Items are therefore partitioned by size, as in LSH Ensemble (Zhu et al., VLDB 2016), and each document is split into
windows of each partition's size. A window and an item that share any MinHash value form a candidate pair, which is
then verified against the full document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from pagetrail.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    release_memory,
    mix64,
    slice_texts_by_bytes,
)
from pagetrail.llm.sharing import broadcast_with_code
from pagetrail.llm.shingles import WHITE_SPACE_AND_PUNCTUATION, HashLists, hash_shingles
from pagetrail.operators.layout import repartition_small_input
from pagetrail.sources.scratch import ScratchTable, materialise

_BATCH_BYTES = 2**19
# Estimated size of an item's MinHash signature. Its shingles take roughly twice its text size on top of this.
_SIGNATURE_BYTES = 2000
_LEAK_TYPE = pa.struct({"containment": pa.float64(), "item_id": pa.int64()})


@dataclass(frozen=True)
class LeakSettings:
    """Settings for benchmark leak detection.

    A document leaks an item if it contains at least ``threshold`` of the item's distinct ``width``-word shingles.
    ``miss_rate`` bounds the false negative probability, regardless of where the shingles occur in the document.
    ``index_bytes`` limits the size of the broadcast index; larger benchmarks are searched in multiple passes.
    """

    threshold: float = 0.75
    width: int = 5
    miss_rate: float = 1e-6
    index_bytes: int = 128 * 2**20

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1 and self.width >= 1):
            raise ValueError(f"threshold, miss rate or width is out of range in {self}")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``leaks``, an array of (``containment``, ``item_id``) in descending order.

    Documents need ``doc_id`` and ``text``; benchmark items need an integer ``item_id`` and ``text``. Matching ignores
    case and ASCII punctuation. A text shorter than the shingle width forms a single shingle, so such an item only
    matches a document with exactly the same words. Null texts and texts without words match nothing. Null ids pass
    through, items are deduplicated, duplicate documents are preserved, and other columns are ignored. An empty
    benchmark produces no leaks. The search runs map-side, with no join or shuffle.
    """
    return _with_leaks(docs.select("doc_id", "text"), benchmark, settings).select(
        "row.doc_id", "leaks"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` detects a leak, preserving all columns."""
    return (
        _with_leaks(docs, benchmark, settings)
        .filter(size("leaks") == 0)
        .select("row.*")
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> DataFrame:
    distinct_items = (
        benchmark.selectExpr("bigint(item_id) AS item_id", "text")
        .dropna(subset="text")
        .distinct()
    )
    items = ScratchTable(
        distinct_items,
        bytes=F.sum(2 * octet_length("text").cast("long") + _SIGNATURE_BYTES),
    )
    num_passes = max(1, math.ceil((items.metrics["bytes"] or 0) / settings.index_bytes))
    df = repartition_small_input(docs).select(
        struct("*").alias("row"), array().alias("leaks")
    )
    for pass_idx in range(num_passes):
        pass_items = items.rows.filter(
            pmod(xxhash64("item_id", "text"), lit(num_passes)) == pass_idx
        )
        leaks = concat(
            "leaks", _detect_text_leaks(col("row.text"), pass_items, settings)
        )
        df = (materialise(df) if pass_idx else df).withColumn(
            "leaks", sort_array(leaks, asc=False)
        )
    return df


def _detect_text_leaks(
    text: Column, items: DataFrame, settings: LeakSettings
) -> Column:
    index = broadcast_with_code(
        items.sparkSession, ContainmentIndex(items.toArrow(), settings)
    )

    @arrow_udf("array<struct<containment: double, item_id: bigint>>")
    def detect_leaks(texts: pa.Array) -> pa.Array:
        leaks = [
            row
            for batch in slice_texts_by_bytes(texts, _BATCH_BYTES)
            for row in index.value.search(texts[batch])
        ]
        release_memory()
        return pa.array(leaks, pa.list_(_LEAK_TYPE))

    return detect_leaks(text)


class _SizePartition(NamedTuple):
    """MinHash index of the items with more than ``window / 2`` and at most ``window`` shingles."""

    window: int
    functions: int
    values: HashIndex
    items: np.ndarray


class ContainmentIndex:
    """Index of benchmark items for containment search over batches of texts."""

    def __init__(self, items: pa.Table, settings: LeakSettings):
        self._settings = settings
        self._ids = items["item_id"].to_pylist()
        self._sets = self._shingles(items["text"]).as_sets()
        sizes = self._sets.sizes
        windows = np.where(
            sizes > 0, 2 ** np.ceil(np.log2(sizes.clip(min=1))), 0
        ).astype(np.int64)
        self._partitions = [
            self._partition(int(window), np.flatnonzero(windows == window))
            for window in np.unique(windows)
            if window
        ]

    def search(self, texts: pa.Array) -> list[list[tuple[float, int]]]:
        """Return the exact containment and id of every leaked item, for each text."""
        shingles = self._shingles(texts)
        leaks = [[] for _ in texts]
        cached_row, doc_hashes = None, None
        for row, item in sorted(set(self._candidates(shingles))):
            if row != cached_row:
                cached_row = row
                doc_hashes = np.sort(shingles.of(row))
            item_hashes = self._sets.of(item)
            containment = np.mean(
                doc_hashes.take(np.searchsorted(doc_hashes, item_hashes), mode="clip")
                == item_hashes
            )
            if containment >= self._settings.threshold:
                leaks[row].append((containment, self._ids[item]))
        return leaks

    def _shingles(self, texts: pa.Array) -> HashLists:
        return hash_shingles(
            pc.utf8_lower(texts), self._settings.width, WHITE_SPACE_AND_PUNCTUATION
        )

    def _partition(self, window: int, items: np.ndarray) -> _SizePartition:
        sizes = self._sets.sizes[items]
        # Every shingle in the union of an item and its window is equally likely to have the minimum hash.
        collision_prob = self._settings.threshold * sizes.min() / (sizes.min() + window)
        num_hashes = math.ceil(
            math.log(self._settings.miss_rate) / math.log(1 - collision_prob)
        )
        shingles = self._sets.values[concat_ranges(self._sets.offsets[items], sizes)]
        starts = lengths_to_offsets(sizes)[:-1]
        minhashes = np.concatenate(
            [
                np.minimum.reduceat(shingles * factor, starts)
                for factor in _hash_multipliers(num_hashes)
            ]
        )
        order = np.argsort(minhashes)
        return _SizePartition(
            window,
            num_hashes,
            HashIndex(minhashes[order]),
            np.tile(items, num_hashes)[order],
        )

    def _candidates(self, shingles: HashLists) -> Iterator[tuple[int, int]]:
        """Yield candidate (row, item) pairs. Window sizes double, so each level reuses the previous one's MinHashes."""
        levels = []
        prev_starts = np.arange(len(shingles.values))
        for partition in self._partitions:
            window_counts = -(-shingles.sizes // partition.window)
            rows = segment_ids(window_counts)
            starts = shingles.offsets[rows] + partition.window * concat_ranges(
                0, window_counts
            )
            levels.append((partition, rows, np.searchsorted(prev_starts, starts)))
            prev_starts = starts
        num_hashes = max(
            (partition.functions for partition in self._partitions), default=0
        )
        for hash_idx, factor in enumerate(_hash_multipliers(num_hashes)):
            minhashes = shingles.values * factor
            for partition, rows, starts in levels:
                minhashes = np.minimum.reduceat(minhashes, starts)
                if hash_idx < partition.functions:
                    windows, entries = partition.values.matches(minhashes)
                    yield from zip(
                        rows[windows].tolist(), partition.items[entries].tolist()
                    )


def _hash_multipliers(count: int) -> np.ndarray:
    """Return multipliers for the first ``count`` hash functions. Odd multipliers permute the 64-bit shingle hashes."""
    return mix64(np.arange(count)) | np.uint64(1)
