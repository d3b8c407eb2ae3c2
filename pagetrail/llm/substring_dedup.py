"""Remove substrings that already occur in an earlier document, using one suffix array per shard.

Passages are sharded by family, so most duplicates are resolved within a single shard. A family too large for one
shard, such as that of a text with millions of copies, is salted across several. Each of those shards emits its
earliest occurrences of each substring in suffix order, and these sorted runs are merged by binary search.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, isnotnull, length, lit, pmod, xxhash64

from pagetrail.llm.arrays import (
    to_binary_array,
    run_start_mask,
    sliding_uint64,
    lengths_to_offsets,
    reduce_over_runs,
    segment_ids,
    mix64,
    flatten_text_bytes,
)
from pagetrail.llm.exchange import PAYLOAD_SCHEMA, Exchange, deserialize_payloads
from pagetrail.llm.passages import DocumentChunks, find_shared_passages
from pagetrail.llm.suffix_array import (
    build_lcp_array,
    argsort_sorted_runs,
    build_suffix_array,
)
from pagetrail.operators.joins import join_lookup
from pagetrail.sources.scratch import ScratchTable, materialise

CHUNK_BYTES = 5 * 2**20
SHARD_BYTES = 2**19
# Approximate number of shards whose occurrences of one substring are merged at a time.
MERGE_FAN_IN = 4096
_FINDINGS_SCHEMA = f"{PAYLOAD_SCHEMA}, is_run boolean"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = SHARD_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    merge_fan_in: int = MERGE_FAN_IN,
) -> DataFrame:
    """Remove every substring of ``text`` of at least ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Returns one row per input row with its ``doc_id``, UTF-8 text length ``n_bytes``, maximal removed ``spans`` as
    ``[start, stop)`` ranges, and remaining bytes ``kept``. ``kept`` is binary because a span may end mid-character.
    Substrings are matched against the original input and never cross document boundaries. The result is exact
    regardless of shard size, chunk size and fan-in.

    Null text is treated as empty. Duplicates within a document, or between rows with the same id, are kept. Rows
    with a null id are left unchanged and do not affect other rows. Other columns are ignored, and empty input
    produces empty output.
    """
    if min_bytes < 1 or merge_fan_in < 2:
        raise ValueError("strings need at least one byte, and merges at least two runs")
    chunks = DocumentChunks(docs, chunk_bytes)
    passages = ScratchTable(
        find_shared_passages(chunks, min_bytes), bytes=F.sum(length("text"))
    )
    family_sizes = passages.rows.groupBy("family").agg(
        ceil(F.sum(length("text")) / shard_bytes).alias("pieces")
    )
    oversized = ScratchTable(
        family_sizes.filter("pieces > 1"), total=F.sum("pieces"), most=F.max("pieces")
    )
    n_shards = max(1, math.ceil((passages.metrics["bytes"] or 0) / shard_bytes))
    salt = pmod(xxhash64("row_key", "start"), "pieces")
    sharded = join_lookup(passages.rows, oversized.rows, "family", "left").withColumns(
        {
            "bucket": pmod(xxhash64("family", salt), lit(n_shards)),
            "is_spread": isnotnull("pieces"),
        }
    )

    merge_exchange = Exchange(4 * (oversized.metrics["total"] or 0), 1)
    step = _DedupStep(
        min_bytes,
        chunks.exchange,
        merge_exchange,
        math.ceil((oversized.metrics["most"] or 0) / merge_fan_in),
    )
    results = materialise(
        sharded.drop("family", "pieces")
        .groupBy("bucket")
        .applyInArrow(step.searcher(), _FINDINGS_SCHEMA)
    )
    passages.discard()
    spans = results.filter("NOT is_run")
    while step.lanes:
        runs = merge_exchange.deliver(results.filter("is_run").drop("is_run"))
        step = _DedupStep(
            min_bytes,
            chunks.exchange,
            merge_exchange,
            math.ceil(step.lanes / merge_fan_in) if step.lanes > 1 else 0,
        )
        results = materialise(runs.applyInArrow(step.merger(), _FINDINGS_SCHEMA))
        spans = spans.union(results.filter("NOT is_run"))
    return (
        chunks.grouped()
        .cogroup(chunks.exchange.deliver(spans.drop("is_run")))
        .applyInArrow(_remove_spans, _RESULT_SCHEMA)
    )


class _DedupStep:
    """One deduplication pass over groups of identical substrings.

    Routes duplicate spans to their document chunks, and each unresolved substring to one of ``lanes`` merge groups.
    """

    def __init__(
        self,
        window: int,
        chunk_exchange: Exchange,
        merge_exchange: Exchange,
        lanes: int,
    ):
        self._window = window
        self._chunks = chunk_exchange
        self._merges = merge_exchange
        self.lanes = lanes

    def searcher(self):
        def search(passages: pa.Table) -> pa.Table:
            return self._findings(*_search_shard(passages, self._window), passages)

        return search

    def merger(self):
        def merge(payloads: pa.Table) -> pa.Table:
            return self._findings(
                *_merge_runs(deserialize_payloads(payloads), self._window), payloads
            )

        return merge

    def _findings(self, spans: pa.Table, run: pa.Table, group: pa.Table) -> pa.Table:
        payloads = [self._chunks.pack(spans.drop("chunk"), spans["chunk"].to_numpy())]
        if self.lanes:
            view = sliding_uint64(
                _fixed_binary_to_numpy(run["string"].combine_chunks()).view(np.uint8)
            )
            keys = np.full(len(run), group["bucket"][0].as_py() % self.lanes, np.uint64)
            for start in range(0, self._window, 8):
                keys = mix64(
                    keys
                    ^ (
                        view[start :: self._window]
                        << 8 * max(start + 8 - self._window, 0)
                    )
                )
            payloads.append(self._merges.pack(run, keys))
        is_run = np.repeat(
            [False, True][: len(payloads)], [len(table) for table in payloads]
        )
        return pa.concat_tables(payloads).append_column("is_run", pa.array(is_run))


def _search_shard(passages: pa.Table, window: int) -> tuple[pa.Table, pa.Table]:
    """Return a shard's duplicate spans and a sorted run of substrings that may occur earlier in other shards."""
    data, offsets = flatten_text_bytes(passages["text"])
    suffixes = build_suffix_array(data, window)
    group_ids = np.cumsum(build_lcp_array(data, suffixes, window) < window)
    byte_to_passage = segment_ids(np.diff(offsets)).astype(np.int32)
    passage_idx = byte_to_passage.take(suffixes)
    full_windows = np.flatnonzero(suffixes + window <= offsets[1:].take(passage_idx))
    suffixes = suffixes.take(full_windows)
    passage_idx = passage_idx.take(full_windows)
    doc_ids = passages["doc_id"].to_numpy().take(passage_idx)
    is_duplicate = doc_ids > reduce_over_runs(
        np.minimum, doc_ids, run_start_mask(group_ids.take(full_windows))
    )
    shifts = passages["start"].to_numpy() - offsets[:-1]

    is_duplicate_start = np.zeros(len(data), bool)
    is_duplicate_start[suffixes[is_duplicate]] = True
    duplicate_starts = np.flatnonzero(is_duplicate_start)
    is_first = run_start_mask(
        duplicate_starts - np.arange(len(duplicate_starts)),
        byte_to_passage[duplicate_starts],
    )
    first = duplicate_starts[is_first]
    last = duplicate_starts[np.roll(is_first, -1)]
    span_passage = byte_to_passage[first]
    spans = _build_span_table(
        passages.select(["chunk", "row_key"]).take(span_passage),
        first + shifts[span_passage],
        last - first + window,
    )

    is_unresolved = ~is_duplicate & passages["is_spread"].to_numpy().take(passage_idx)
    suffixes = suffixes[is_unresolved]
    passage_idx = passage_idx[is_unresolved]
    substrings = np.lib.stride_tricks.sliding_window_view(data, window)[suffixes]
    run = passages.select(["chunk", "row_key", "doc_id"]).take(passage_idx)
    run = run.append_column(
        "start", pa.array((suffixes + shifts[passage_idx]).astype(np.int32))
    )
    fixed_binary = pa.Array.from_buffers(
        pa.binary(window), len(suffixes), [None, pa.py_buffer(substrings.tobytes())]
    )
    return spans, run.append_column("string", fixed_binary)


def _merge_runs(runs: pa.Table, window: int) -> tuple[pa.Table, pa.Table]:
    """Merge sorted runs and return the duplicate spans and a sorted run of the remaining substrings."""
    substrings = [_fixed_binary_to_numpy(chunk) for chunk in runs["string"].chunks]
    order = argsort_sorted_runs(substrings)
    doc_ids = runs["doc_id"].to_numpy()[order]
    is_duplicate = doc_ids > reduce_over_runs(
        np.minimum, doc_ids, run_start_mask(np.concatenate(substrings)[order])
    )
    duplicates = runs.select(["chunk", "row_key", "start"]).take(order[is_duplicate])
    spans = _build_span_table(
        duplicates.drop("start"),
        duplicates["start"].to_numpy(),
        np.full(len(duplicates), window),
    )
    return spans, runs.drop("bucket").take(order[~is_duplicate])


def _fixed_binary_to_numpy(array: pa.FixedSizeBinaryArray) -> np.ndarray:
    width = array.type.byte_width
    return np.frombuffer(
        array.buffers()[1], f"S{width}", len(array), array.offset * width
    )


def _build_span_table(
    rows: pa.Table, starts: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    with_starts = rows.append_column("start", pa.array(starts.astype(np.int32)))
    return with_starts.append_column("length", pa.array(lengths.astype(np.int32)))


def _remove_spans(doc_parcels: pa.Table, span_parcels: pa.Table) -> pa.Table:
    """Remove the duplicate spans from the documents in one chunk."""
    docs = deserialize_payloads(doc_parcels)
    row_keys, unique_idx, inverse_idx = np.unique(
        docs["row_key"].to_numpy(), return_index=True, return_inverse=True
    )
    data, offsets = flatten_text_bytes(docs["text"].take(unique_idx))
    row = start = stop = np.zeros(0, np.int64)
    if len(span_parcels):
        row, start, stop = _merge_overlapping_spans(
            deserialize_payloads(span_parcels), row_keys, offsets
        )
    bounds = np.column_stack([start, stop]).ravel()
    keep_mask = np.repeat(
        np.arange(len(bounds) + 1) % 2 == 0,
        np.diff(bounds, prepend=0, append=len(data)),
    )
    span_offsets = np.searchsorted(row, np.arange(len(row_keys) + 1))
    kept_bytes = to_binary_array(
        data[keep_mask], offsets - lengths_to_offsets(stop - start)[span_offsets]
    )
    spans = pa.StructArray.from_arrays(
        [start - offsets[row], stop - offsets[row]], ["start", "stop"]
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": pc.binary_length(docs["text"]).cast(pa.int64()),
            "spans": pa.ListArray.from_arrays(
                span_offsets.astype(np.int32), spans
            ).take(inverse_idx),
            "kept": kept_bytes.take(inverse_idx),
        }
    ).combine_chunks()


def _merge_overlapping_spans(
    spans: pa.Table, row_keys: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge each row's overlapping or adjacent spans. Return row indices and start/stop byte offsets in the chunk."""
    row = np.searchsorted(row_keys, spans["row_key"].to_numpy())
    start = offsets[row] + spans["start"].to_numpy()
    order = np.argsort(start)
    row, start, max_stop = (
        row[order],
        start[order],
        np.maximum.accumulate((start + spans["length"].to_numpy())[order]),
    )
    is_first = run_start_mask(row)
    is_first[1:] |= start[1:] > max_stop[:-1]
    return row[is_first], start[is_first], max_stop[np.roll(is_first, -1)]
