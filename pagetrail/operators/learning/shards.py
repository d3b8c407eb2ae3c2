"""Sharding of word-context counts, so that the counts stay in place and only vectors are shuffled.

Vectors of common tokens are replicated to every shard in blocks. Every other token is rare and has a home shard,
which stores its own counts and those of common tokens that have it as context. A rare vector is therefore sent once
to its home shard and once to each shard where it is a rare token's context, rather than once per pair.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit

from pagetrail.functions.vectors import pack_arrays, pack_matrix, unpack_array
from pagetrail.operators.layout import partition_keys
from pagetrail.operators.learning.cooccurrence import sort_with_indices
from pagetrail.operators.learning.reduction import scatter_add_rows, split_batches

CELLS_PER_SHARD = 2**23
TOKENS_PER_SHARD = 2**16
TOKENS_PER_BLOCK = 2**7
_BAND_BITS = 6
_ROWS_PER_BAND = 2**_BAND_BITS
# This many context vectors fit in the CPU cache.
_CONTEXTS_PER_TILE = 2**10
# A token's vectors take about as much memory as the counts for this many of its occurrences.
_USES_PER_VECTOR = 10
_SCHEMA = "shard bigint, id bigint, piece bigint, contexts binary, counts binary"


@dataclass(frozen=True)
class Shards:
    """Shard layout: ids in ``[0, common)`` are common; later ranks are split at ``bounds`` into one range per key."""

    common: int
    bounds: np.ndarray
    keys: np.ndarray
    block: int = TOKENS_PER_BLOCK

    @classmethod
    def fitting(
        cls, counts: DataFrame, num_tokens: int, common: int, uses: np.ndarray
    ) -> "Shards":
        """Plan shards of bounded size for the packed ``counts``, balanced by each rank's frequency in ``uses``."""
        (num_cells,) = counts.selectExpr(
            "coalesce(sum(octet_length(counts) DIV 4), 0)"
        ).first()
        cores = counts.sparkSession.sparkContext.defaultParallelism
        num_shards = cores * math.ceil(
            max(num_cells / CELLS_PER_SHARD, num_tokens / TOKENS_PER_SHARD, 1) / cores
        )
        cum_sizes = np.cumsum(uses[common:] + _USES_PER_VECTOR)
        bounds = common + np.searchsorted(
            cum_sizes, cum_sizes.max(initial=0) / num_shards * np.arange(1, num_shards)
        )
        return cls(
            common,
            bounds,
            np.array(partition_keys(counts.sparkSession, num_shards)),
            TOKENS_PER_BLOCK,
        )

    def is_common(self) -> Column:
        """Return a predicate that is true where ``id`` belongs to a common token."""
        return col("id").between(0, self.common - 1)

    def are_rare(self, ids: np.ndarray) -> np.ndarray:
        return (ids < 0) | (ids >= self.common)

    def home(self, ids: np.ndarray) -> np.ndarray:
        return self.keys[
            np.where(
                ids < self.common,
                ids % len(self.keys),
                np.searchsorted(self.bounds, ids),
            )
        ]

    def every_key(self) -> Column:
        return lit(self.keys)

    def to_blocks(self, matrix: np.ndarray) -> pa.Table:
        """Pack a matrix with one row per common token into blocks keyed by first ``id``, zero-padding the last."""
        ids = np.arange(0, self.common, self.block)
        padded = np.pad(matrix, [(0, -self.common % self.block), (0, 0)])
        return pa.table(
            {
                "id": ids,
                "vector": pack_matrix(
                    padded.reshape(len(ids), self.block * matrix.shape[1])
                ),
            }
        )

    def from_blocks(self, blocks: pa.Table, width: int) -> np.ndarray:
        """Rebuild the matrix packed by :meth:`to_blocks`, filling missing blocks with zeros."""
        matrix = np.zeros((self.common + self.block, width), np.float32)
        for start, block in zip(blocks["id"].to_pylist(), blocks["vector"]):
            matrix[start : start + self.block] = np.frombuffer(
                block.as_buffer(), np.float32
            ).reshape(-1, width)
        return matrix[: self.common]

    def pinned(self, df: DataFrame) -> DataFrame:
        """Partition by ``shard`` and cache eagerly, so that any two such tables cogroup without a shuffle."""
        cached = (
            df.repartition(len(self.keys), "shard")
            .sortWithinPartitions("shard", "id")
            .persist()
        )
        cached.select().write.format("noop").mode("append").save()
        return cached

    def placed(self, counts: DataFrame) -> DataFrame:
        """Assign packed :func:`context_counts` rows to shards, splitting rows whose cells span several shards."""
        return counts.mapInArrow(partial(_assign_shards, shards=self), _SCHEMA)

    def visits(self, sharded_counts: DataFrame) -> DataFrame:
        """Return, for each rare ``id``, the ``shards`` where it is the context of a rare token."""
        pairs = sharded_counts.filter(~self.is_common()).mapInArrow(
            partial(_get_rare_context_shards, shards=self), "id bigint, shard bigint"
        )
        return pairs.groupBy("id").agg(collect_set("shard").alias("shards"))


@dataclass(frozen=True)
class Tile:
    """A sparse block of the count matrix, covering a subset of contexts by one band of tokens.

    ``held`` contains the context vectors, and ``places`` the flat index of each entry in ``counts``.
    """

    held: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    def products(self, vectors: np.ndarray) -> np.ndarray:
        """Return the dot product of the token and context vectors for each cell."""
        return (self.held @ vectors.T).take(self.places)

    def combined(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each token's context vectors, given one weight per cell."""
        dense_weights = np.zeros(len(self.held) * _ROWS_PER_BAND, np.float32)
        dense_weights[self.places] = weights
        return dense_weights.reshape(-1, _ROWS_PER_BAND).T @ self.held

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-cell ``values`` for each token."""
        return np.bincount(self.places & (_ROWS_PER_BAND - 1), values, _ROWS_PER_BAND)


class CountMatrix:
    """A task-local sparse matrix of sharded counts. ``row_of`` maps ids to rows of the context vectors ``held``.

    Fetching a vector costs far more than multiplying it, so rows are processed in bands that fetch each context
    vector once. The larger the corpus, the more contexts the rows of a band share.
    """

    def __init__(
        self,
        batch: pa.RecordBatch,
        held: np.ndarray,
        row_of: Callable[[np.ndarray], np.ndarray],
    ):
        contexts, lengths = _contexts(batch)
        # Group rows that start at the most frequent token: they cover different contexts than the rows split off them.
        order = np.lexsort((lengths, contexts[np.cumsum(lengths) - lengths] == 0))
        band, row_in_band = np.divmod(np.argsort(order), _ROWS_PER_BAND)
        keys = np.repeat(band * len(held) << _BAND_BITS | row_in_band, lengths)
        keys, positions = sort_with_indices(
            keys + row_of(contexts) * np.int64(_ROWS_PER_BAND)
        )
        is_context_start = np.diff(keys >> _BAND_BITS, prepend=-1) > 0
        self._starts = np.append(np.flatnonzero(is_context_start), len(keys))
        bands, self._contexts = np.divmod(
            keys[self._starts[:-1]] >> _BAND_BITS, len(held)
        )
        self._bands = np.searchsorted(bands, np.arange(bands[-1] + 2))
        self._places = (np.cumsum(is_context_start) - 1) << _BAND_BITS | keys & (
            _ROWS_PER_BAND - 1
        )
        self._held = held
        self._counts = unpack_array(batch["counts"], np.float32)[positions]
        self.ids, token_indices = np.unique(batch["id"].to_numpy(), return_inverse=True)
        # The last band is padded with empty rows.
        self._owners = np.resize(
            token_indices[order], (len(self._bands) - 1, _ROWS_PER_BAND)
        )

    def add_to(
        self,
        sums: np.ndarray,
        term: Callable[..., np.ndarray],
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        """Accumulate ``term(tile, vectors)`` over all tiles into ``sums``.

        ``sums`` and ``vectors`` have one row per entry of ``ids``, which must be in ascending order.
        """
        for token_indices, (start, end) in zip(
            np.searchsorted(ids, self.ids)[self._owners], pairwise(self._bands)
        ):
            band_vectors = vectors[token_indices]
            scatter_add_rows(
                sums,
                token_indices,
                sum(term(tile, band_vectors) for tile in self._tiles(start, end)),
            )

    def _tiles(self, band_start: int, band_end: int) -> Iterator[Tile]:
        for start, stop in pairwise(
            [*range(band_start, band_end, _CONTEXTS_PER_TILE), band_end]
        ):
            cells = slice(self._starts[start], self._starts[stop])
            context_vectors = self._held.take(
                self._contexts[start:stop], axis=0, mode="clip"
            )
            yield Tile(
                context_vectors,
                self._places[cells] - start * _ROWS_PER_BAND,
                self._counts[cells],
            )


def _contexts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the context id of each cell and the number of cells per row in a batch of packed counts."""
    lengths = pc.binary_length(batch["contexts"]).to_numpy() // 4
    ranks = unpack_array(batch["contexts"], np.int32)
    hashes = batch["piece"].to_numpy().clip(max=0)
    return ranks + np.repeat(hashes, lengths) if hashes.any() else ranks, lengths


def _assign_shards(
    batches: Iterator[pa.RecordBatch], shards: Shards
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        contexts, lengths = _contexts(batch)
        ids = batch["id"].to_numpy()
        row = np.repeat(np.arange(len(batch)), lengths)
        shard = shards.home(ids)[row]
        use_context_shard = shards.are_rare(contexts) & ~shards.are_rare(ids)[row]
        shard[use_context_shard] = shards.home(contexts[use_context_shard])
        starts = np.flatnonzero(
            np.append(True, (row[1:] != row[:-1]) | (shard[1:] != shard[:-1]))
        )
        offsets, keys = np.append(starts, len(row)), batch.select(["id", "piece"]).take(
            row[starts]
        )
        cells = [
            pack_arrays(unpack_array(batch[name], np.int32), offsets)
            for name in ("contexts", "counts")
        ]
        yield pa.record_batch(
            [shard[starts], *keys.columns, *cells], ["shard", *batch.schema.names]
        )


def _get_rare_context_shards(
    batches: Iterator[pa.RecordBatch], shards: Shards
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        contexts, lengths = _contexts(batch)
        is_rare = shards.are_rare(contexts)
        shard = np.repeat(batch["shard"].to_numpy(), lengths)
        yield pa.record_batch(
            {"id": contexts[is_rare].astype(np.int64), "shard": shard[is_rare]}
        )
