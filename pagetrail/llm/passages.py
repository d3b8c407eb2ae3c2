"""Split a corpus into groups of passages so that identical byte strings always fall in the same group (``family``).

The anchor of a byte window is its minimizer: the lowest hash among its substrings of half the window length.
Identical windows have identical anchors, and adjacent windows usually share one. An anchor found in only one
document cannot be part of a duplicate. Every other anchor gets a family id derived from one of its locations. The
anchors of a duplicated passage agree on that location, so the passage is not split.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import length, xxhash64

from pagetrail.llm.arrays import (
    GOLDEN,
    run_start_mask,
    sliding_uint64,
    mix64,
    rebatch_by_text_bytes,
    flatten_text_bytes,
)
from pagetrail.llm.exchange import PAYLOAD_SCHEMA, Exchange, deserialize_payloads

PASSAGE_SCHEMA = (
    "family int, chunk bigint, doc_id bigint, row_key bigint, start int, text binary"
)
_ROW_BYTES = 64
_SENT_BYTES = 16 * 2**20
# Number of windows hashed per batch, which is also the maximum number of windows in a passage.
_STEP = 2**15
# Size of the document blocks whose locations serve as family ids.
_PLACE_BYTES = 2**12


class DocumentChunks:
    """Documents (``doc_id``, ``row_key``, UTF-8 ``text``) hash-partitioned into chunks of roughly equal size."""

    def __init__(self, docs: DataFrame, chunk_bytes: int):
        texts = docs.selectExpr(
            "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS text"
        )
        (total_bytes,) = texts.select(
            F.sum(length("text").cast("long") + _ROW_BYTES)
        ).first()
        self.exchange = exchange = Exchange(total_bytes or 0, chunk_bytes)

        def pack_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_bytes(batches, _SENT_BYTES):
                yield from exchange.pack(
                    pa.table(batch).drop("chunk"), batch["chunk"].to_numpy()
                ).to_batches()

        keyed_df = texts.withColumns(
            {"row_key": xxhash64("doc_id", "text"), "chunk": F.hash("doc_id", "text")}
        )
        self._parcels = keyed_df.mapInArrow(pack_documents, PAYLOAD_SCHEMA)

    def grouped(self) -> GroupedData:
        return self.exchange.deliver(self._parcels)


def find_shared_passages(chunks: DocumentChunks, window: int) -> DataFrame:
    """Return ``PASSAGE_SCHEMA`` rows covering every string of ``window`` bytes that occurs in multiple documents.

    Each chunk deduplicates its anchors before the shuffle and receives the family ids of the shared ones.
    Documents with a null id are ignored.
    """
    exchange = chunks.exchange

    def emit_anchors(payloads: pa.Table) -> pa.Table:
        anchors = _deduplicate_anchors(
            deserialize_payloads(payloads), window, exchange.buckets
        )
        return exchange.pack(anchors, anchors["anchor"].to_numpy() >> 32)

    def assign_families(payloads: pa.Table) -> pa.Table:
        shared_anchors = _find_shared_anchors(deserialize_payloads(payloads))
        return exchange.pack(
            shared_anchors.drop("chunk"), shared_anchors["chunk"].to_numpy()
        )

    def extract_chunk_passages(
        doc_payloads: pa.Table, anchor_payloads: pa.Table
    ) -> pa.Table:
        return _extract_passages(
            deserialize_payloads(doc_payloads),
            deserialize_payloads(anchor_payloads) if len(anchor_payloads) else None,
            window,
            exchange.buckets,
        )

    by_anchor = exchange.deliver(
        chunks.grouped().applyInArrow(emit_anchors, PAYLOAD_SCHEMA)
    )
    shared_by_chunk = exchange.deliver(
        by_anchor.applyInArrow(assign_families, PAYLOAD_SCHEMA)
    )
    return (
        chunks.grouped()
        .cogroup(shared_by_chunk)
        .applyInArrow(extract_chunk_passages, PASSAGE_SCHEMA)
    )


class _Runs(NamedTuple):
    """Runs of consecutive windows with the same ``row`` and ``anchor``, as byte offsets within a chunk."""

    anchor: np.ndarray
    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def take(self, selection: np.ndarray) -> "_Runs":
        return _Runs(*(column[selection] for column in self))


def _compute_window_anchors(data: np.ndarray, window: int) -> np.ndarray:
    ngram_length = max(window // 16 * 8, min((window + 1) // 2, 8))
    packed_bytes = sliding_uint64(data).copy()
    ngram_count = len(data) - ngram_length + 1
    hashes = (packed_bytes[:ngram_count] << (64 - 8 * min(ngram_length, 8))) * GOLDEN
    for shift in range(8, ngram_length, 8):
        hashes = (
            (hashes >> 32) ^ hashes ^ packed_bytes[shift : shift + ngram_count]
        ) * GOLDEN
    covered = 1
    ngrams_per_window = window - ngram_length + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _find_anchor_runs(
    docs: pa.Table, data: np.ndarray, offsets: np.ndarray, window: int, num_buckets: int
) -> _Runs:
    """Find the runs of consecutive windows that share an anchor.

    Anchors are truncated to a bucket number plus 32 bits. A collision only causes a passage to be shuffled needlessly.
    """
    num_windows = max(len(data) - window + 1, 0)
    ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[ends] = True
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for batch_start in range(0, num_windows, _STEP):
        minimizers = _compute_window_anchors(
            data[batch_start : batch_start + _STEP + window - 1], window
        )
        run_starts = np.flatnonzero(
            run_start_mask(minimizers)
            | is_boundary[batch_start : batch_start + len(minimizers)]
        )
        starts.append(batch_start + run_starts)
        anchors.append(mix64(minimizers[run_starts]) % (num_buckets << 32))
    start = np.concatenate(starts)
    row = np.searchsorted(offsets, start, "right") - 1
    runs = _Runs(
        np.concatenate(anchors).view(np.int64),
        row,
        start,
        np.append(start, num_windows)[1:],
    )
    return runs.take((start < ends[row]) & docs["doc_id"].is_valid().to_numpy()[row])


def _deduplicate_anchors(docs: pa.Table, window: int, num_buckets: int) -> pa.Table:
    """Return a chunk's distinct anchors.

    ``family`` is the anchor's lowest location id, and ``several`` is true if it occurs in multiple rows.
    """
    data, offsets = flatten_text_bytes(docs["text"])
    runs = _find_anchor_runs(docs, data, offsets, window, num_buckets)
    location_ids = (
        docs["row_key"].to_numpy()[runs.row]
        + (runs.start - offsets[runs.row]) // _PLACE_BYTES
    )
    order = np.argsort(runs.anchor)
    anchor, row = runs.anchor[order], runs.row[order]
    group_starts = np.flatnonzero(run_start_mask(anchor))
    return pa.table(
        {
            "anchor": anchor[group_starts],
            "family": np.minimum.reduceat(
                location_ids.astype(np.int32)[order], group_starts
            ),
            "several": np.minimum.reduceat(row, group_starts)
            < np.maximum.reduceat(row, group_starts),
            "chunk": np.full(len(group_starts), docs["bucket"][0].as_py(), np.int32),
        }
    )


def _find_shared_anchors(chunk_anchors: pa.Table) -> pa.Table:
    """Keep the anchors that occur in multiple documents, assigning each the same family id in all its chunks."""
    order = np.argsort(chunk_anchors["anchor"].to_numpy(), kind="stable")
    anchor, family, shared_in_chunk, chunk = (
        chunk_anchors[name].to_numpy()[order]
        for name in ("anchor", "family", "several", "chunk")
    )
    group_starts = np.flatnonzero(run_start_mask(anchor))
    counts = np.diff(group_starts, append=len(anchor))
    min_family = np.repeat(np.minimum.reduceat(family, group_starts), counts)
    is_shared = shared_in_chunk | np.repeat(counts > 1, counts)
    return pa.table(
        {
            "anchor": anchor[is_shared],
            "family": min_family[is_shared],
            "chunk": chunk[is_shared],
        }
    )


def _extract_passages(
    docs: pa.Table, shared_anchors: pa.Table | None, window: int, num_buckets: int
) -> pa.Table:
    """Extract a chunk's maximal runs of windows whose anchors are shared and belong to the same family."""
    if shared_anchors is None:
        shared_anchors = pa.table(
            {"anchor": pa.array([], pa.int64()), "family": pa.array([], pa.int32())}
        )
    data, offsets = flatten_text_bytes(docs["text"])
    runs = _find_anchor_runs(docs, data, offsets, window, num_buckets)
    match_indices = pc.index_in(runs.anchor, shared_anchors["anchor"].combine_chunks())
    runs = runs.take(match_indices.is_valid().to_numpy(zero_copy_only=False))
    family = shared_anchors["family"].take(match_indices.drop_null()).to_numpy()
    is_passage_start = run_start_mask(family, runs.row, runs.start // _STEP)
    is_passage_start[1:] |= runs.start[1:] != runs.stop[:-1]
    row = runs.row[is_passage_start]
    start = runs.start[is_passage_start]
    stop = runs.stop[np.roll(is_passage_start, -1)] + window - 1
    content = data.tobytes()
    return pa.table(
        {
            "family": family[is_passage_start],
            "chunk": docs["bucket"].take(row),
            "doc_id": docs["doc_id"].take(row),
            "row_key": docs["row_key"].take(row),
            "start": (start - offsets[row]).astype(np.int32),
            "text": pa.array(
                [content[a:b] for a, b in zip(start.tolist(), stop.tolist())],
                pa.binary(),
            ),
        }
    )
