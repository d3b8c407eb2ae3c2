"""Distributed training of skip-gram word vectors for a vocabulary of any size.

The objective is skip-gram with negative sampling (Mikolov et al., 2013). It depends on a corpus only through its
word-context co-occurrence counts (Levy and Goldberg, 2014), so texts can be weighted without being duplicated. Every
token has a word vector and a context vector. The counts are symmetric, so the same update optimises either embedding
matrix (``own``) while the other is fixed (``held``). Training alternates between them until the loss converges.

The counts are sharded once and never reshuffled. The vectors of the most frequent tokens, up to a byte limit, are
shuffled to every shard, and the rest only to the shards that need them, so a step collects only their moments to the
driver. Vectors are broadcast only if the entire vocabulary fits within that limit. By contrast, Spark ML's
``Word2Vec`` holds all vectors in every task.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    octet_length,
    posexplode,
)

from pagetrail.functions.vectors import (
    round_to_grid,
    pack_matrix,
    to_lists,
    to_matrix,
    unpack_array,
    unpack_matrix,
)
from pagetrail.operators.layout import repartition_small_input
from pagetrail.operators.learning import cooccurrence
from pagetrail.operators.learning.cooccurrence import (
    context_counts,
    token_counts,
    token_hashes,
    token_ids,
)
from pagetrail.operators.learning.reduction import (
    release_memory,
    split_batches,
    sum_packed,
    sum_vectors,
)
from pagetrail.operators.learning.shards import CountMatrix, Shards
from pagetrail.operators.learning.skipgram_step import (
    TOTALS,
    SkipGramConfig,
    TrainingStep,
    moment_sums,
)
from pagetrail.operators.learning.token_vectors import (
    VECTORS_SCHEMA,
    TokenVectors,
    min_broadcast_occurrences,
)
from pagetrail.sources.scratch import ScratchTable, new_scratch_path
from pagetrail.sources.tables import write_table

log = logging.getLogger(__name__)

_COMMON_SCHEMA = "id bigint, vector binary"
_RARE_SCHEMA = "id bigint, vector binary, shards array<bigint>"
_SUMS_SCHEMA = "position int, vector array<double>"


@dataclass
class _EmbeddingState:
    """The word or context embeddings, and the ``step`` that fits the other embedding matrix against them.

    A small vocabulary is broadcast (``shared``); a larger one is written to a scratch table (``stored``). A stored
    row has an ``id`` and a packed ``vector`` in the layout returned by :meth:`TrainingStep.taken`. It holds either a
    block of common tokens, or one rare token with the ``shards`` that need it, home shard first. ``loss`` is the loss
    per co-occurrence before these vectors were updated.
    """

    shared: Broadcast | None
    stored: ScratchTable | None
    step: TrainingStep
    loss: float
    delivered: DataFrame | None = None

    def deliver(self, shards: Shards) -> None:
        """Replicate the vectors to their shards. A rare vector keeps its shard list only on its home shard."""
        target_shards = coalesce("shards", shards.every_key())
        replicas = self.stored.rows.select(
            "*", posexplode(target_shards).alias("place", "shard")
        )
        self.delivered = shards.pinned(
            replicas.selectExpr(
                "shard", "id", "vector", "if(place = 0, shards, NULL) shards"
            )
        )

    def at_home(self) -> DataFrame:
        return self.delivered.filter("shards IS NOT NULL")

    def discard(self) -> None:
        if self.shared is not None:
            self.shared.destroy()
        if self.delivered is not None:
            self.delivered.unpersist()
        if self.stored is not None:
            self.stored.discard()


def learn_word_vectors(
    texts: DataFrame,
    path: str | None = None,
    weight: str | None = None,
    settings: SkipGramConfig = SkipGramConfig(),
) -> TokenVectors:
    """Train a vector for every token in ``text`` and write them to ``path`` (a scratch path by default).

    ``weight`` optionally names a column of positive integers giving the number of times each text is counted.
    """
    weighted_texts = repartition_small_input(
        texts.selectExpr("text", f"bigint({weight or 1}) AS weight")
    )
    with Training(weighted_texts, settings) as training:
        while not training.has_converged():
            training.improve()
        log.info(
            "loss per sighting before each step: %s",
            " ".join(f"{loss:.4f}" for loss in training.losses),
        )
        vectors_df = write_table(
            training.vectors(),
            path or new_scratch_path(texts.sparkSession, "word-vectors"),
        )
    return TokenVectors(vectors_df, settings.dimensions)


class Training:
    """Training state for rows of ``text`` and ``weight``. Use as a context manager to release its resources."""

    def __init__(self, texts: DataFrame, settings: SkipGramConfig):
        self.losses: list[float] = []
        self._settings = settings
        self._context = texts.sparkSession.sparkContext
        self._tokens = ScratchTable(
            token_counts(texts), bytes=F.sum(octet_length("token").cast("long") + 4)
        )
        ranked = _ranked(self._tokens, settings.broadcast_bytes)
        self._ranked = self._context.broadcast(ranked["token"].combine_chunks())
        cumulative_bytes = np.cumsum(
            pc.binary_length(ranked["token"]).to_numpy() + 4 * settings.dimensions
        )
        common = ranked[
            : min(
                np.count_nonzero(cumulative_bytes <= settings.broadcast_bytes),
                cooccurrence.CONTEXTS_PER_PIECE,
            )
        ]
        self._has_rare = len(common) < self._tokens.count

        counts = context_counts(texts, settings.window, self._ranked, keep_packed=True)
        if self._has_rare:
            self._shards = Shards.fitting(
                counts.persist(),
                self._tokens.count,
                len(common),
                ranked["uses"].to_numpy(),
            )
            self._counts = self._shards.pinned(self._shards.placed(counts))
            counts.unpersist()
        else:
            self._shards = Shards(
                len(common), bounds=np.zeros(0), keys=np.zeros(1, np.int64)
            )
            self._counts = self._shards.placed(counts).persist()
        initial = _init_vectors(
            common["token"].combine_chunks(), common["occurrences"].to_numpy(), settings
        )
        self._older, self._newer = None, (
            self._stored_start(initial)
            if self._has_rare
            else self._shared_side(initial)
        )

    def __enter__(self) -> "Training":
        return self

    def __exit__(self, *_) -> None:
        self._counts.unpersist()
        for state in filter(None, (self._older, self._newer)):
            state.discard()
        self._ranked.destroy()
        self._tokens.discard()

    def improve(self) -> None:
        """Update the older embeddings (initially all zeros), which then become the newer ones."""
        fixed = self._newer
        if self._has_rare:
            fixed.deliver(self._shards)
            attraction = ScratchTable(self._common_attraction())
            try:
                updated = self._stored_side(
                    self._common_stepped(attraction.rows), self._rare_stepped()
                )
            finally:
                attraction.discard()
        else:
            # Every token has a single row of counts, so one pass computes both its update direction and step size.
            own = self._older and self._older.shared
            updated_df = self._counts.mapInArrow(
                partial(_update_batches, step=fixed.step, held=fixed.shared, own=own),
                _COMMON_SCHEMA,
            )
            updated = self._shared_side(
                _collect_common_vectors(
                    updated_df, self._settings.dimensions + len(TOTALS)
                )
            )
        if self._older is not None:
            self._older.discard()
        self._older, self._newer = fixed, updated
        self.losses.append(updated.loss)

    def has_converged(self) -> bool:
        """Return whether the loss improvement is within tolerance and no longer growing.

        Improvements grow at first after random initialisation, so a small one alone does not imply convergence.
        """
        if len(self.losses) < 3:
            return False
        oldest, previous, latest = self.losses[-3:]
        return previous - latest <= min(
            max(oldest - previous, 0), self._settings.tolerance * latest
        )

    def vectors(self) -> DataFrame:
        """Return the most recently updated embeddings as the word vectors of all tokens."""
        tokens_df = self._numbered_tokens()
        if self._has_rare:
            vectors = self._newer.stored.rows.drop("shards").mapInArrow(
                partial(_explode_blocks, shards=self._shards), _COMMON_SCHEMA
            )
            tokens_df = tokens_df.join(vectors.hint("merge"), "id", "left")
        return tokens_df.mapInArrow(
            partial(
                _finalise_word_vectors, step=self._older.step, own=self._newer.shared
            ),
            VECTORS_SCHEMA,
        )

    def _numbered_tokens(self) -> DataFrame:
        assign_ids = partial(
            _assign_token_ids, ranked=self._ranked, shards=self._shards
        )
        schema = "token string, occurrences bigint, id bigint, home bigint"
        return self._tokens.rows.drop("uses").mapInArrow(assign_ids, schema)

    def _stored_start(self, common: np.ndarray) -> _EmbeddingState:
        blocks = self._counts.sparkSession.createDataFrame(
            self._shards.to_blocks(common)
        )
        rare_df = self._numbered_tokens().filter(~self._shards.is_common())
        joined_df = rare_df.join(
            self._shards.visits(self._counts).hint("merge"), "id", "left"
        )
        routed_df = joined_df.withColumn(
            "shards", expr("array_union(array(home), coalesce(shards, array()))")
        )
        return self._stored_side(
            blocks,
            routed_df.mapInArrow(
                partial(_init_rare_vectors, settings=self._settings), _RARE_SCHEMA
            ),
        )

    def _common_attraction(self) -> DataFrame:
        width = self._shards.block * (self._settings.dimensions + len(TOTALS))
        return sum_packed(
            self._common_partials(), "id", width, self._context.defaultParallelism
        )

    def _common_stepped(self, attraction: DataFrame) -> DataFrame:
        """Update the common tokens' vectors.

        Their counts span many shards, so one pass computes the attraction term and a second computes the step size.
        """
        inputs = _with_role(attraction, "attraction").union(
            _with_role(self._common_partials(attraction), "curvature")
        )
        if self._older is not None:
            inputs = inputs.union(
                _with_role(
                    self._older.stored.rows.filter(self._shards.is_common()).drop(
                        "shards"
                    ),
                    "own",
                )
            )
        step = self._newer.step
        blocks = inputs.repartition(self._context.defaultParallelism, "id").groupBy(
            "id"
        )
        return blocks.applyInArrow(
            lambda block: _update_block(block, step), _COMMON_SCHEMA
        )

    def _common_partials(self, attraction: DataFrame | None = None) -> DataFrame:
        """Compute per-shard partial sums for common tokens: attraction, or curvature if ``attraction`` is given."""
        shards = self._shards
        vectors = _with_role(
            self._newer.delivered.filter(shards.is_common() | isnotnull("shards")),
            "held",
        )
        if self._older is not None:
            vectors = vectors.union(
                _with_role(self._older.delivered.filter(shards.is_common()), "own")
            )
        vectors = vectors.drop("shards")
        if attraction is not None:
            replicas = attraction.select(
                explode(shards.every_key()).alias("shard"), "*"
            )
            vectors = vectors.union(
                _with_role(
                    replicas.repartition(len(shards.keys), "shard"), "attraction"
                )
            )
        sum_partials = partial(
            _sum_common_partials, step=self._newer.step, shards=shards
        )
        return _apply_per_shard(
            self._counts.filter(shards.is_common()),
            vectors,
            sum_partials,
            _COMMON_SCHEMA,
        )

    def _rare_stepped(self) -> DataFrame:
        vectors = _with_role(self._newer.delivered, "held")
        if self._older is not None:
            vectors = vectors.union(_with_role(self._older.at_home(), "own"))
        update_shard = partial(
            _update_shard, step=self._newer.step, shards=self._shards
        )
        return _apply_per_shard(
            self._counts.filter(~self._shards.is_common()),
            vectors,
            update_shard,
            _RARE_SCHEMA,
        )

    def _shared_side(self, rows: np.ndarray) -> _EmbeddingState:
        broadcast = self._context.broadcast(
            np.ascontiguousarray(rows[:, : -len(TOTALS)])
        )
        return self._side(broadcast, None, _compute_statistics(rows, self._settings))

    def _stored_side(self, blocks: DataFrame, rare_df: DataFrame) -> _EmbeddingState:
        settings = self._settings
        table = ScratchTable(rare_df.unionByName(blocks, allowMissingColumns=True))
        partial_sums = table.rows.select("vector").mapInArrow(
            partial(_compute_batch_statistics, settings=settings), _SUMS_SCHEMA
        )
        sums = (
            sum_vectors(partial_sums, "position", settings.dimensions)
            .toArrow()
            .sort_by("position")
        )
        return self._side(None, table, to_matrix(sums["vector"], settings.dimensions))

    def _side(
        self, broadcast: Broadcast | None, table: ScratchTable | None, sums: np.ndarray
    ) -> _EmbeddingState:
        pair_count, loss = sums[-2:, 0]
        return _EmbeddingState(
            broadcast,
            table,
            TrainingStep(self._settings, sums[:-2], pair_count),
            loss / max(pair_count, 1),
        )


def _ranked(token_table: ScratchTable, broadcast_bytes: int) -> pa.Table:
    """Return the most used tokens whose strings fit in ``broadcast_bytes``, sorted by ``uses`` descending."""
    tokens_df = token_table.rows
    if (token_table.metrics["bytes"] or 0) > broadcast_bytes:
        min_uses = min_broadcast_occurrences(
            tokens_df.selectExpr("token", "uses AS occurrences"), 1, broadcast_bytes
        )
        tokens_df = tokens_df.filter(col("uses") >= min_uses)
    return tokens_df.toArrow().sort_by([("uses", "descending"), ("token", "ascending")])


def _assign_token_ids(
    batches: Iterator[pa.RecordBatch], ranked: Broadcast, shards: Shards
) -> Iterator[pa.RecordBatch]:
    for batch in cooccurrence.coalesce_batches(batches):
        ids = token_ids(batch["token"], ranked.value)
        yield pa.record_batch(
            [*batch.columns, ids, shards.home(ids)], [*batch.schema.names, "id", "home"]
        )


def _with_role(vectors: DataFrame, role: str) -> DataFrame:
    return vectors.withColumn("role", lit(role))


def _apply_per_shard(
    counts: DataFrame, vectors: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    def apply_and_release(shard_counts: pa.Table, shard_vectors: pa.Table) -> pa.Table:
        result = func(shard_counts, shard_vectors)
        release_memory()
        return result

    return (
        counts.groupBy("shard")
        .cogroup(vectors.groupBy("shard"))
        .applyInArrow(apply_and_release, schema)
    )


def _collect_common_vectors(df: DataFrame, width: int) -> np.ndarray:
    """Collect the packed ``vector`` of every common token into a matrix ordered by ``id``."""
    table = df.toArrow()
    return unpack_matrix(table["vector"], width)[np.argsort(table["id"].to_numpy())]


def _broadcast_value_or_zeros(vectors: Broadcast | None, like: Broadcast) -> np.ndarray:
    return np.zeros_like(like.value) if vectors is None else vectors.value


def _compute_statistics(rows: np.ndarray, settings: SkipGramConfig) -> np.ndarray:
    """Return :func:`moment_sums` plus two rows holding the total co-occurrence count and loss in column 0."""
    pair_counts, loss = rows[:, -len(TOTALS) :].astype(np.float64).T
    sums = np.pad(
        moment_sums(
            rows[:, : -len(TOTALS)], pair_counts, pair_counts + settings.shrinkage
        ),
        [(0, 2), (0, 0)],
    )
    sums[-2:, 0] = pair_counts.sum(), loss.sum()
    return sums


def _compute_batch_statistics(
    batches: Iterator[pa.RecordBatch], settings: SkipGramConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = _compute_statistics(
            unpack_array(batch["vector"], np.float32).reshape(
                -1, settings.dimensions + len(TOTALS)
            ),
            settings,
        )
        yield pa.record_batch(
            {"position": np.arange(len(sums), dtype=np.int32), "vector": to_lists(sums)}
        )


def _random_token_vectors(tokens: pa.Array, settings: SkipGramConfig) -> np.ndarray:
    """Return a deterministic pseudo-random vector per token, with components uniform between -0.5 and 0.5."""
    multipliers = np.random.default_rng(settings.seed).integers(
        2**64, size=settings.dimensions, dtype=np.uint64
    )
    return (np.outer(token_hashes(tokens).view(np.uint64), multipliers) >> 40).astype(
        np.float32
    ) / 2**24 - 0.5


def _init_vectors(
    tokens: pa.Array, occurrences: np.ndarray, settings: SkipGramConfig
) -> np.ndarray:
    totals = [(settings.window + 1.0) * occurrences, np.ones(len(tokens))]
    return np.column_stack([_random_token_vectors(tokens, settings), *totals]).astype(
        np.float32
    )


def _init_rare_vectors(
    batches: Iterator[pa.RecordBatch], settings: SkipGramConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = _init_vectors(batch["token"], batch["occurrences"].to_numpy(), settings)
        yield pa.record_batch(
            {"id": batch["id"], "vector": pack_matrix(rows), "shards": batch["shards"]}
        )


def _iter_count_matrices(
    counts: pa.Table, common: np.ndarray, rare: pa.Table
) -> Iterator[CountMatrix]:
    """Pair each batch of a shard's counts with the fixed vectors: all ``common`` ones and the shard's ``rare`` ones."""
    ids, row_indices = np.unique(rare["id"].to_numpy(), return_index=True)
    fixed_vectors = np.vstack([common, _unpack_vectors(rare, common.shape[1])])
    row_by_rank = np.arange(max(len(common), ids.max(initial=0) + 1), dtype=np.int32)
    row_by_rank[ids[ids >= 0]] = len(common) + row_indices[ids >= 0]

    def lookup_rows(context_ids: np.ndarray) -> np.ndarray:
        rows = row_by_rank.take(context_ids, mode="clip")
        hashed = np.flatnonzero(context_ids < 0)
        rows[hashed] = len(common) + row_indices.take(
            np.searchsorted(ids, context_ids[hashed]), mode="clip"
        )
        return rows

    return (
        CountMatrix(batch, fixed_vectors, lookup_rows)
        for batch in split_batches(counts.to_batches())
    )


def _unpack_vectors(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    return unpack_matrix(rows["vector"], dimensions + len(TOTALS))[:, :dimensions]


def _summed(
    parts: Iterable[CountMatrix],
    term: Callable[..., np.ndarray],
    ids: np.ndarray,
    vectors: np.ndarray,
    width: int,
) -> np.ndarray:
    sums = np.zeros((len(ids), width), np.float32)
    for matrix in parts:
        matrix.add_to(sums, term, ids, vectors)
    return sums


def _compute_updated_vectors(
    parts: list[CountMatrix], step: TrainingStep, ids: np.ndarray, own: np.ndarray
) -> pa.Array:
    """Return the packed, updated vectors of tokens whose counts are all contained in ``parts``."""
    attraction = _summed(parts, step.attraction, ids, own, own.shape[1] + len(TOTALS))
    return pack_matrix(
        step.taken(
            own, attraction, partial(_summed, parts, step.curvature, ids, width=1)
        )
    )


def _update_batches(
    batches: Iterator[pa.RecordBatch],
    step: TrainingStep,
    held: Broadcast,
    own: Broadcast | None,
) -> Iterator[pa.RecordBatch]:
    vectors = _broadcast_value_or_zeros(own, held)
    for batch in split_batches(batches):
        matrix = CountMatrix(batch, held.value, row_of=np.asarray)
        yield pa.record_batch(
            {
                "id": matrix.ids,
                "vector": _compute_updated_vectors(
                    [matrix], step, matrix.ids, vectors[matrix.ids]
                ),
            }
        )


def _get_vectors_by_role(
    vectors: pa.Table, role: str, shards: Shards, dimensions: int
) -> tuple[np.ndarray, pa.Table]:
    """Return a shard's vectors with the given ``role``, as a matrix of common vectors and a table of rare ones."""
    has_role = pc.equal(vectors["role"], role).to_numpy()
    is_rare = shards.are_rare(vectors["id"].to_numpy())
    common = shards.from_blocks(
        vectors.filter(has_role & ~is_rare), dimensions + len(TOTALS)
    )
    return common[:, :dimensions], vectors.filter(has_role & is_rare)


def _update_shard(
    counts: pa.Table, vectors: pa.Table, *, step: TrainingStep, shards: Shards
) -> pa.Table:
    dimensions = step.settings.dimensions
    common, rare = _get_vectors_by_role(vectors, "held", shards, dimensions)
    home_tokens = (
        rare.drop_columns("vector").filter(pc.field("shards").is_valid()).sort_by("id")
    )
    previous = vectors.filter(pc.field("role") == "own").sort_by("id")
    own = (
        _unpack_vectors(previous, dimensions)
        if len(previous)
        else np.zeros((len(home_tokens), dimensions), np.float32)
    )
    updated = _compute_updated_vectors(
        list(_iter_count_matrices(counts, common, rare)),
        step,
        home_tokens["id"].to_numpy(),
        own,
    )
    return pa.table(
        {"id": home_tokens["id"], "vector": updated, "shards": home_tokens["shards"]}
    )


def _sum_common_partials(
    counts: pa.Table, vectors: pa.Table, *, step: TrainingStep, shards: Shards
) -> pa.Table:
    dimensions = step.settings.dimensions
    ids = np.arange(shards.common)
    matrices = _iter_count_matrices(
        counts, *_get_vectors_by_role(vectors, "held", shards, dimensions)
    )
    own, _ = _get_vectors_by_role(vectors, "own", shards, dimensions)
    attraction = vectors.filter(pc.equal(vectors["role"], "attraction"))
    if len(attraction) == 0:
        return shards.to_blocks(
            _summed(matrices, step.attraction, ids, own, dimensions + len(TOTALS))
        )
    direction = step.direction(
        own, shards.from_blocks(attraction, dimensions + len(TOTALS))
    )
    return shards.to_blocks(_summed(matrices, step.curvature, ids, direction, 1))


def _update_block(parts: pa.Table, step: TrainingStep) -> pa.Table:
    def unpack_role(role: str) -> np.ndarray:
        return unpack_array(
            parts["vector"].filter(pc.equal(parts["role"], role)), np.float32
        )

    attraction = unpack_role("attraction").reshape(
        -1, step.settings.dimensions + len(TOTALS)
    )
    previous = unpack_role("own")
    own = (
        previous.reshape(attraction.shape)
        if len(previous)
        else np.zeros_like(attraction)
    )
    curvature = (
        unpack_role("curvature")
        .reshape(-1, len(own), 1)
        .sum(axis=0, dtype=np.float64)
        .astype(np.float32)
    )
    updated = step.taken(own[:, : -len(TOTALS)], attraction, lambda _: curvature)
    return pa.table(
        {"id": parts["id"][:1], "vector": pack_matrix(updated.reshape(1, -1))}
    )


def _explode_blocks(
    batches: Iterator[pa.RecordBatch], shards: Shards
) -> Iterator[pa.RecordBatch]:
    """Explode blocks of common vectors into one row per token, passing rare-token rows through unchanged."""
    for batch in batches:
        is_rare = shards.are_rare(batch["id"].to_numpy())
        yield batch.filter(is_rare)
        if not is_rare.all():
            blocks = batch.filter(~is_rare)
            ids = (blocks["id"].to_numpy()[:, None] + np.arange(shards.block)).ravel()
            vectors = pack_matrix(
                unpack_array(blocks["vector"], np.float32).reshape(len(ids), -1)
            )
            yield pa.record_batch({"id": ids, "vector": vectors}).filter(
                ids < shards.common
            )


def _finalise_word_vectors(
    batches: Iterator[pa.RecordBatch], step: TrainingStep, own: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = (
            _unpack_vectors(batch, step.settings.dimensions)
            if own is None
            else own.value[batch["id"].to_numpy()]
        )
        # Add a small per-token jitter so that even a token with no co-occurrences has a non-zero vector.
        vectors = step.whitened(vectors) + 1e-3 * _random_token_vectors(
            batch["token"], step.settings
        )
        yield batch.select(["token", "occurrences"]).append_column(
            "vector", to_lists(round_to_grid(vectors))
        )
