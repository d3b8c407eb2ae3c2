"""Token co-occurrence counts, the sufficient statistics of a corpus for skip-gram training.

The most frequent tokens, up to the broadcast limit, use their rank as ``id``. Every other token gets a negative id
from 63 bits of its hash. A token's counts are split into rows of bounded size, however many contexts it has.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetrail.functions.text import split_token_lines, to_token_line
from pagetrail.functions.vectors import pack_arrays, iter_slices, unpack_array
from pagetrail.operators.learning.reduction import combine_partials, release_memory

COUNTS_SCHEMA = "id bigint, piece bigint, contexts array<int>, counts array<float>"
_PACKED_SCHEMA = "id bigint, piece bigint, contexts binary, counts binary"
_PARTIALS_SCHEMA = "key binary, contexts binary, counts binary"
CONTEXTS_PER_PIECE = 2**16
# Larger batches mean fewer partial rows to shuffle. Memory usage is about ten times this size.
_TEXT_BYTES_AT_ONCE = 24 * 2**20
# Small enough for each step's pairs to fit in the CPU cache.
_POSITIONS_PER_STEP = 2**14


def token_hashes(tokens: pa.Array) -> np.ndarray:
    """Return a negative 64-bit hash of each token, deterministic across processes."""
    as_bytes = tokens.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return pd.util.hash_array(as_bytes, categorize=False).view(np.int64) | np.int64(
        -(2**63)
    )


def token_ids(tokens: pa.Array, common: pa.Array) -> np.ndarray:
    """Return each token's rank in ``common``, falling back to its hash."""
    ids = pc.index_in(tokens, common).fill_null(-1).to_numpy().astype(np.int64)
    ids[ids < 0] = token_hashes(tokens.filter(ids < 0))
    return ids


def token_counts(texts: DataFrame) -> DataFrame:
    """Count each ``token`` in ``text``, both unweighted (``uses``) and weighted by ``weight`` (``occurrences``)."""
    lines = texts.select(to_token_line("text").alias("line"), "weight")
    partials = lines.mapInArrow(
        _count_tokens, "token string, occurrences bigint, uses bigint"
    )
    return partials.groupBy("token").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("uses").alias("uses")
    )


def context_counts(
    texts: DataFrame, window: int, common: Broadcast, keep_packed: bool = False
) -> DataFrame:
    """Compute exact co-occurrence counts for the tokens in ``text``, weighted by each text's ``weight``.

    A context at distance ``d`` adds ``window + 1 - d``, proportional to the probability that it falls within
    skip-gram's dynamic window. Each row holds one ``piece`` of the counts for an ``id``. Non-negative pieces each
    cover a range of the ``common`` tokens, and every token has piece 0. A negative piece is the id of a single rare
    context. Pairs are pre-aggregated per batch, so raw pairs are never shuffled. With ``keep_packed``, ``contexts``
    and ``counts`` stay in the binary format of :func:`pack_arrays`, which is faster to cache and transfer.
    """
    count_pairs = partial(_count_pairs, window=window, common=common)
    partials = texts.select(to_token_line("text").alias("line"), "weight").mapInArrow(
        count_pairs, _PARTIALS_SCHEMA
    )
    unpack, schema = (
        (_unpack_keys, _PACKED_SCHEMA)
        if keep_packed
        else (_unpack_counts, COUNTS_SCHEMA)
    )
    return combine_partials(partials, "key", _merge_counts).mapInArrow(
        partial(map, unpack), schema
    )


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to amortise a high fixed cost per batch."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _TEXT_BYTES_AT_ONCE:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches):
        tokens, indices, text_indices = _dictionary_encode_tokens(batch["line"])
        occurrences = np.zeros(len(tokens), np.int64)
        np.add.at(occurrences, indices, batch["weight"].to_numpy()[text_indices])
        yield pa.record_batch(
            {"token": tokens, "occurrences": occurrences, "uses": np.bincount(indices)}
        )
        del batch, indices, text_indices
        release_memory()


def _count_pairs(
    batches: Iterator[pa.RecordBatch], window: int, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches):
        yield from _count_batch_pairs(batch, window, common)
        del batch
        release_memory()


def _count_batch_pairs(
    batch: pa.RecordBatch, window: int, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    # Distance 0 pairs every token with id 0 at zero weight, so even a token without neighbours gets a piece 0.
    distances = np.arange(-window, window + 1)[:, None]
    distance_weights = (window + 1 - np.abs(distances)) * (distances != 0)
    tokens, indices, text_indices = _dictionary_encode_tokens(batch["line"])
    ids, local_ids = np.unique(
        np.append(token_ids(tokens, common.value), 0), return_inverse=True
    )
    text_weights = batch["weight"].to_numpy()
    # Concatenate the texts into one sequence, padded so that no window spans two texts.
    pad_id, bits = len(ids), len(ids).bit_length()
    token_positions = np.arange(len(text_indices)) + window * (text_indices + 1)
    sequence = np.full(len(text_indices) + window * (len(batch) + 1), pad_id, np.uint32)
    sequence[token_positions] = local_ids[indices]
    position_weights = None
    if (text_weights != 1).any():
        position_weights = np.zeros(len(sequence), np.int64)
        position_weights[token_positions] = text_weights[text_indices]
    del indices, text_indices, token_positions

    sorted_tokens, positions = sort_with_indices(sequence.astype(np.int64))
    for chunk in iter_slices(
        np.searchsorted(sorted_tokens, pad_id), _POSITIONS_PER_STEP
    ):
        first_token = sorted_tokens[chunk.start]
        windows = sequence.take(positions[chunk] + distances)
        windows[window] = local_ids[-1]
        weights = (
            distance_weights
            if position_weights is None
            else distance_weights * position_weights[positions[chunk]]
        )
        cells, counts = _sum_pairs(
            (sorted_tokens[chunk] - first_token) << bits, windows, weights
        )
        row = cells >> bits
        context = cells & (2**bits - 1)
        is_token = context != pad_id
        yield _build_partial_counts(
            ids[first_token + row[is_token]], ids[context[is_token]], counts[is_token]
        )


def _dictionary_encode_tokens(
    lines: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, plus the dictionary index and line index of each occurrence."""
    token_lists = split_token_lines(lines)
    encoded = token_lists.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(token_lists).to_numpy(),
    )


def _merge_counts(rows: pa.RecordBatch) -> pa.RecordBatch:
    keys = rows["key"].dictionary_encode()
    row = np.repeat(keys.indices.to_numpy().astype(np.int64), _cells_per_row(rows))
    cells, counts = _sum_cells(
        row << 31 | unpack_array(rows["contexts"], np.int32),
        unpack_array(rows["counts"], np.float32),
    )
    starts = np.searchsorted(cells, np.arange(len(keys.dictionary)) << 31)
    return _pack_cells(keys.dictionary, starts, cells & (2**31 - 1), counts)


def _build_partial_counts(
    ids: np.ndarray, contexts: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Build partial rows from cells sorted by token id and context id. Each ``key`` packs an id and a piece."""
    pieces = np.minimum(contexts // CONTEXTS_PER_PIECE, contexts)
    starts = np.flatnonzero(
        np.append(True, (ids[1:] != ids[:-1]) | (pieces[1:] != pieces[:-1]))
    )
    keys = pack_arrays(
        np.column_stack([ids[starts], pieces[starts]]).ravel(),
        2 * np.arange(len(starts) + 1),
    )
    return _pack_cells(keys, starts, contexts.clip(min=0), counts)


def _pack_cells(
    keys: pa.Array, starts: np.ndarray, contexts: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    offsets = np.append(starts, len(counts))
    cells = [
        pack_arrays(contexts.astype(np.int32), offsets),
        pack_arrays(counts.astype(np.float32), offsets),
    ]
    return pa.record_batch([keys, *cells], ["key", "contexts", "counts"])


def _cells_per_row(rows: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(rows["counts"]).to_numpy() // 4


def _unpack_keys(rows: pa.RecordBatch) -> pa.RecordBatch:
    ids, pieces = unpack_array(rows["key"], np.int64).reshape(-1, 2).T
    return pa.record_batch(
        {
            "id": ids,
            "piece": pieces,
            "contexts": rows["contexts"],
            "counts": rows["counts"],
        }
    )


def _unpack_counts(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Convert packed rows to ``COUNTS_SCHEMA``."""
    ids, pieces, *_ = _unpack_keys(rows).columns
    offsets = np.append(0, np.cumsum(_cells_per_row(rows))).astype(np.int32)
    contexts = pa.ListArray.from_arrays(
        offsets, unpack_array(rows["contexts"], np.int32)
    )
    counts = pa.ListArray.from_arrays(offsets, unpack_array(rows["counts"], np.float32))
    return pa.record_batch(
        {"id": ids, "piece": pieces, "contexts": contexts, "counts": counts}
    )


def _sum_pairs(
    high: np.ndarray, low: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum integer weights like :func:`_sum_cells`, with cell keys split into ``high`` and ``low`` bits."""
    weight_bits = int(weights.max()).bit_length()
    total_bits = int(high.max() | low.max()).bit_length() + weight_bits
    if total_bits > 63:
        return _sum_cells(
            (high | low).ravel(), np.broadcast_to(weights, low.shape).ravel()
        )
    # Packing the weight into the sort key avoids a gather afterwards, and narrower integers sort faster.
    dtype = np.uint32 if total_bits <= 32 else np.int64
    packed = np.sort(
        (high.astype(dtype) | low) << weight_bits | weights.astype(dtype), axis=None
    )
    cells = packed >> weight_bits
    starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    return cells[starts], np.add.reduceat(
        packed & (2**weight_bits - 1), starts, dtype=np.int64
    )


def _sum_cells(cells: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cell keys in ascending order and the total weight of each."""
    sorted_cells, positions = sort_with_indices(cells)
    starts = np.flatnonzero(np.diff(sorted_cells, prepend=-1) > 0)
    return sorted_cells[starts], np.add.reduceat(weights[positions], starts)


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative integers in ascending order and return them with their original indices."""
    bits = len(values).bit_length()
    if values.max(initial=0) >= 2 ** (63 - bits):
        positions = np.argsort(values)
        return values[positions], positions
    # Sorting values with their positions in the low bits is several times faster than argsort.
    packed = np.sort(values << bits | np.arange(len(values)))
    return packed >> bits, packed & (2**bits - 1)
