"""Candidate generation: block documents into neighbourhoods so that every similar pair shares at least one.

This uses prefix filtering. All shingles in the corpus follow one global order, with frequent shingles last, so two
similar documents must share a shingle in their prefixes. Each shingle maps to a neighbourhood, identified by the id
of a document containing it. Near-duplicates agree on most of these ids, so a document has few neighbourhoods.

In a large corpus most documents share a shingle with another by chance, and each such match would require
shuffling the text. Prefixes are therefore extended in proportion to that cost, and a document is assigned to a
neighbourhood only if correspondingly many of its prefix shingles match a candidate.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, inline, lit

from pagetrail.llm.adaptive_prefix import max_candidate_size, min_candidate_size
from pagetrail.llm.arrays import (
    HashIndex,
    to_binary_array,
    run_start_mask,
    lengths_to_offsets,
    reduce_over_runs,
    segment_ids,
    concat_ranges,
    mix64,
    rebatch_by_text_bytes,
    slice_texts_by_bytes,
)
from pagetrail.llm.exchange import PAYLOAD_SCHEMA, Exchange, deserialize_payloads
from pagetrail.llm.sharing import broadcast_with_code
from pagetrail.llm.shingles import HashLists, hash_shingles
from pagetrail.sources.scratch import ScratchTable

# Cap the number of ranked shingles because the order is broadcast. Any order produces the same similar pairs.
MAX_FREQUENT_SHINGLES = 2_000_000
SHINGLES_PER_BUCKET = 2**21
_BATCH_BYTES = 16 * 2**20
_HASH_BATCH_BYTES = 2**19
_MIN_REPORTED_DOC_FREQUENCY = 3
_SHINGLES_PER_EXTRA_MATCH = 25
_FREQUENT_FLAG = np.uint64(2**63)
_PROFILE_SCHEMA = "doc_id bigint, n_shingles bigint, fingerprint binary, repeated array<struct<shingle: bigint, docs: bigint>>"
_MAX_SET_SIZE = 2**31 - 1
_ENTRY_COLUMNS = ("doc_id", "size", "position")
_MEMBER_SCHEMA = "neighbourhood bigint, doc_id bigint, size int, reach int"


def build_shingle_sets(texts: pa.Array, width: int) -> HashLists:
    """Return each text's distinct word shingle hashes, lowercasing A to Z and splitting on ASCII whitespace."""
    parts = [
        hash_shingles(pc.ascii_lower(texts[rows]), width).as_sets()
        for rows in slice_texts_by_bytes(texts, _HASH_BATCH_BYTES)
    ]
    sizes = np.concatenate([part.sizes for part in parts])
    return HashLists(
        np.concatenate([part.values for part in parts]), lengths_to_offsets(sizes)
    )


def profile_documents(texts: DataFrame, width: int) -> ScratchTable:
    """Compute each row's ``n_shingles``, 128-bit shingle set ``fingerprint`` and ``repeated`` shingle counts.

    Shingles are counted per batch, and each count is emitted once, on the first row containing that shingle.
    """
    reported_count = aggregate(
        "repeated.docs", lit(0).cast("long"), lambda acc, doc_count: acc + doc_count
    )
    profiles = texts.mapInArrow(
        partial(_profile_batches, width=width), _PROFILE_SCHEMA
    ).withColumn("reported", reported_count)
    return ScratchTable(
        profiles, shingles=F.sum("n_shingles"), reported=F.sum("reported")
    )


def assign_neighbourhoods(
    texts: DataFrame, profiles: ScratchTable, width: int, threshold: Fraction
) -> DataFrame:
    """Return rows of ``neighbourhood``, ``doc_id``, shingle set ``size`` and maximum candidate size (``reach``)."""
    broadcast_order = broadcast_with_code(
        texts.sparkSession, _rank_frequent_shingles(profiles)
    )
    exchange = Exchange(profiles.metrics["shingles"] or 0, SHINGLES_PER_BUCKET)

    def emit_prefix_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
            parts = rebatch_by_text_bytes([batch], _HASH_BATCH_BYTES)
            entries = pa.concat_tables(
                _build_prefix_entries(part, broadcast_order.value, width, threshold)
                for part in parts
            )
            # Entries with a known neighbourhood need no co-location, so partition them by doc_id to avoid skew
            # from frequent shingles.
            keys = np.where(
                entries["is_named"].to_numpy(),
                entries["doc_id"].to_numpy(),
                entries["key"].to_numpy(),
            )
            yield from exchange.pack(entries, mix64(keys)).to_batches()

    def match_entries(payloads: pa.Table) -> pa.Table:
        matched = _match_prefix_entries(deserialize_payloads(payloads), threshold)
        return exchange.pack(matched, mix64(matched["doc_id"].to_numpy()))

    def filter_matches(payloads: pa.Table) -> pa.Table:
        return _apply_positional_filter(deserialize_payloads(payloads), threshold)

    by_shingle = exchange.deliver(
        texts.dropna(subset="doc_id").mapInArrow(emit_prefix_entries, PAYLOAD_SCHEMA)
    )
    return exchange.deliver(
        by_shingle.applyInArrow(match_entries, PAYLOAD_SCHEMA)
    ).applyInArrow(filter_matches, _MEMBER_SCHEMA)


class _ShingleOrder(NamedTuple):
    """Frequent shingles, their ``ranks`` (rarest first) and their neighbourhood ids (``names``), indexed by rank."""

    frequent: HashIndex
    ranks: np.ndarray
    names: np.ndarray

    def arrange(self, shingles: HashLists) -> HashLists:
        """Deduplicate each shingle list and sort it in the global order.

        Frequent shingles are replaced by their rank with the high bit set. Other hashes are shifted to clear that bit.
        """
        values = shingles.values >> 1
        positions, frequent_indices = self.frequent.matches(shingles.values)
        values[positions] = _FREQUENT_FLAG + self.ranks[frequent_indices]
        return HashLists(values, shingles.offsets).as_sets()


def _rank_frequent_shingles(profiles: ScratchTable) -> _ShingleOrder:
    """Rank frequent shingles by document frequency.

    Only those above ``1 / MAX_FREQUENT_SHINGLES`` of the total reported count are ranked, which bounds their number.
    """
    by_shingle = profiles.rows.select("doc_id", inline("repeated")).groupBy("shingle")
    counts = by_shingle.agg(
        F.sum("docs").alias("docs"), coalesce(F.min("doc_id"), lit(0)).alias("name")
    )
    frequent = counts.filter(
        col("docs") > (profiles.metrics["reported"] or 0) / MAX_FREQUENT_SHINGLES
    ).toArrow()
    frequent = frequent.sort_by([("docs", "ascending"), ("shingle", "ascending")])
    hashes = frequent["shingle"].to_numpy().view(np.uint64)
    ranks = np.argsort(hashes)
    return _ShingleOrder(
        HashIndex(hashes[ranks]), ranks.astype(np.uint64), frequent["name"].to_numpy()
    )


def _profile_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
        sets = build_shingle_sets(batch["text"], width)
        sums = np.zeros((len(batch), 2), np.uint64)
        non_empty = sets.sizes > 0
        for half, values in enumerate((sets.values, sets.values * (sets.values >> 29))):
            sums[non_empty, half] = np.add.reduceat(
                values, sets.offsets[:-1][non_empty]
            )
        fingerprints = to_binary_array(
            sums.view(np.uint8).ravel(), 16 * np.arange(len(batch) + 1)
        )
        columns = [
            batch["doc_id"],
            pa.array(sets.sizes),
            fingerprints,
            _count_repeated_shingles(sets),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "n_shingles", "fingerprint", "repeated"]
        )


def _count_repeated_shingles(sets: HashLists) -> pa.ListArray:
    sorted_hashes = np.sort(sets.values)
    lag = _MIN_REPORTED_DOC_FREQUENCY - 1
    repeated = np.unique(
        sorted_hashes[lag:][sorted_hashes[lag:] == sorted_hashes[:-lag]]
    )
    positions, repeated_indices = HashIndex(repeated).matches(sets.values)
    first_positions = np.full(len(repeated), len(sorted_hashes))
    np.minimum.at(first_positions, repeated_indices, positions)
    row_order = np.argsort(first_positions)
    columns = [
        repeated.view(np.int64)[row_order],
        np.bincount(repeated_indices)[row_order],
    ]
    offsets = np.searchsorted(first_positions[row_order], sets.offsets).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, ["shingle", "docs"])
    )


def _prefix_extension_length(size: np.ndarray) -> np.ndarray:
    """Return the number of extra prefix shingles for a set of the given size."""
    return size // _SHINGLES_PER_EXTRA_MATCH


def _build_prefix_entries(
    batch: pa.RecordBatch, order: _ShingleOrder, width: int, threshold: Fraction
) -> pa.Table:
    """Build one entry per prefix shingle. Its ``key`` is the shingle hash, or the neighbourhood id if ``is_named``."""
    sets = order.arrange(hash_shingles(pc.ascii_lower(batch["text"]), width))
    lengths = np.minimum(
        sets.sizes,
        sets.sizes
        - min_candidate_size(sets.sizes, threshold)
        + 1
        + _prefix_extension_length(sets.sizes),
    )
    row = segment_ids(lengths)
    position = concat_ranges(0, lengths)
    values = sets.values[sets.offsets[row] + position]
    size = sets.sizes[row]
    is_frequent = values >= _FREQUENT_FLAG
    keys = values.view(np.int64)
    keys[is_frequent] = order.names[values[is_frequent] - _FREQUENT_FLAG]
    entries = {
        "key": keys,
        "is_named": is_frequent,
        "doc_id": batch["doc_id"].to_numpy()[row],
        "size": size.astype(np.int32),
        "position": position.astype(np.int32),
    }
    return pa.table(entries)


def _match_prefix_entries(entries: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the matched entries, keyed by ``neighbourhood``.

    Entries for frequent shingles are always kept. Those for rare shingles need a candidate of compatible size.
    """
    key = entries["key"].to_numpy()
    is_frequent = entries["is_named"].to_numpy()
    rare_keys = np.sort(key[~is_frequent]).view(np.uint64)
    shared_indices = HashIndex(
        np.unique(rare_keys[~run_start_mask(rare_keys)])
    ).matches(key.view(np.uint64))[0]
    postings = entries.take(shared_indices[~is_frequent[shared_indices]]).sort_by(
        [("key", "ascending"), ("size", "ascending")]
    )
    key, doc_ids, size, position = (
        postings[name].to_numpy().astype(np.int64) for name in ("key", *_ENTRY_COLUMNS)
    )
    max_size = max_candidate_size(
        size,
        np.minimum(size, size - position + _prefix_extension_length(size)),
        threshold,
    )
    # Offset each posting list above the previous one so the comparisons below never match across lists.
    list_offset = np.cumsum(run_start_mask(key)) << 32
    offset_size = list_offset + size
    offset_max_size = list_offset + max_size.clip(max=_MAX_SET_SIZE)
    has_candidate = np.zeros(len(postings), bool)
    has_candidate[:-1] = offset_size[1:] <= offset_max_size[:-1]
    has_candidate[1:] |= offset_size[1:] <= np.maximum.accumulate(offset_max_size)[:-1]
    neighbourhood_ids = reduce_over_runs(
        np.minimum, doc_ids[has_candidate], run_start_mask(key[has_candidate])
    )
    matched = pa.concat_tables(
        [
            postings.filter(has_candidate).set_column(0, "key", [neighbourhood_ids]),
            entries.filter(is_frequent),
        ]
    )
    return matched.select(["key", *_ENTRY_COLUMNS]).rename_columns(
        {"key": "neighbourhood"}
    )


def _apply_positional_filter(matched: pa.Table, threshold: Fraction) -> pa.Table:
    """Return neighbourhood memberships for entries that could be the first shingle shared with a candidate.

    An entry qualifies only if enough matched entries follow it, early enough to reach the required overlap.
    """
    matched = matched.sort_by([(name, "ascending") for name in _ENTRY_COLUMNS])
    doc_ids, size, position = (
        matched[name].to_numpy().astype(np.int64) for name in _ENTRY_COLUMNS
    )
    min_size = min_candidate_size(size, threshold)
    # Even the smallest possible candidate has its prefix extended by this much.
    min_extension = _prefix_extension_length(min_size)
    last_index = np.arange(len(doc_ids)) + min_extension
    overlap = np.minimum(
        size, size - position.take(last_index, mode="clip") + min_extension
    )
    qualifies = (
        last_index
        <= reduce_over_runs(
            np.maximum, np.arange(len(doc_ids)), run_start_mask(doc_ids, size)
        )
    ) & (overlap >= min_size)
    max_size = (
        max_candidate_size(size, overlap, threshold)
        .clip(max=_MAX_SET_SIZE)
        .astype(np.int32)
    )
    members = matched.append_column("reach", [max_size]).filter(qualifies)
    deduplicated = members.group_by(
        ["neighbourhood", "doc_id", "size"], use_threads=False
    ).aggregate([("reach", "max")])
    return deduplicated.rename_columns({"reach_max": "reach"})
