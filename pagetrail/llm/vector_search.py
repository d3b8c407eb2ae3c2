"""Exact top-k inner product search, using branch and bound over one ball tree per shard."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from pagetrail.llm.arrays import run_start_mask, segment_ids, concat_ranges
from pagetrail.llm.ball_tree import NO_ID, NO_SCORE, BallTree, BestRows
from pagetrail.operators.ranking import top_k
from pagetrail.session import shuffle_partitions
from pagetrail.sources.scratch import ScratchTable, materialise

SHARD_ROWS = 8192
LEAF_ROWS = 64
QUERIES_PER_BLOCK = 2048
WAVE_GROWTH = 16
_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``. Return null if any component is null, infinite or NaN."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``vector``, an integer array. Shards are searched in waves of increasing size,
    with each query starting at the shard its id hashes to. A query's kth score after one wave is the lower bound
    for all shards in the next, which use it to prune their trees and return only better rows. Nothing is broadcast.

    Ties go to the smaller id, and a query never matches its own id. Rows with a null id, vector or component are
    dropped. Shorter vectors are zero-padded. Duplicate candidates are kept, duplicate queries are deduplicated,
    and different queries with the same id share a ranking. Other columns are ignored, and an empty input returns
    no rows. Vectors large enough that a score could overflow 64 bits raise an error.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    corpus = ScratchTable(_filter_valid_vectors(candidates))
    valid_queries = materialise(_filter_valid_vectors(queries).distinct())
    num_shards = max(1, math.ceil(corpus.count / shard_rows))
    shard_id = pmod(xxhash64("vec_id"), lit(num_shards))
    sharded = corpus.rows.withColumns({"shard": shard_id, "is_query": lit(False)})
    bounded_queries = valid_queries.withColumns(
        {name: lit(None).cast("long") for name in ("kth_score", "kth_id")}
    )
    top_hits, wave_start = None, 0
    while wave_start < num_shards:
        wave_end = min(num_shards, max(1, wave_start * WAVE_GROWTH))
        probes = bounded_queries.withColumn(
            "shard", explode(sequence(shard_id + wave_start, shard_id + (wave_end - 1)))
        )
        probes = probes.withColumns(
            {"shard": col("shard") % num_shards, "is_query": lit(True)}
        )
        hits = (
            sharded.unionByName(probes, allowMissingColumns=True)
            .repartition(shuffle_partitions(queries.sparkSession), "shard")
            .sortWithinPartitions("shard", "is_query")
            .mapInArrow(partial(_search_shards, k=k), _HIT_SCHEMA)
        )
        merged_hits = (
            hits if top_hits is None else hits.unionByName(top_hits.drop("place"))
        )
        top_hits = materialise(
            top_k(merged_hits, ["query_id"], [desc("score"), "vec_id"], k)
        )
        kth_hits = top_hits.filter(col("place") == k).selectExpr(
            "query_id AS vec_id", "score AS kth_score", "vec_id AS kth_id"
        )
        bounded_queries = valid_queries.join(kth_hits, "vec_id", "left")
        wave_start = wave_end
    return top_hits.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    return typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer one shard's candidates at a time, build its ball tree and stream its queries through it."""
    shard, candidate_blocks, tree = None, [], None
    for block in _blocks(batches):
        if block["shard"][0].as_py() != shard:
            shard = block["shard"][0].as_py()
            candidate_blocks = []
            tree = None
        if not block["is_query"][0].as_py():
            candidate_blocks.append(block)
        elif candidate_blocks:
            if tree is None:
                candidates = pa.concat_batches(candidate_blocks)
                tree = BallTree.build(
                    candidates["vec_id"].to_numpy(),
                    _to_padded_matrix(candidates["vector"]),
                    LEAF_ROWS,
                )
            yield _search_query_block(tree, block, k)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into size-limited blocks, each with only candidates or only queries from a single shard."""
    for batch in batches:
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(
            run_start_mask(
                batch["shard"].to_numpy(),
                is_query,
                np.arange(len(batch)) // QUERIES_PER_BLOCK,
            )
        )
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch[start:stop]


def _search_query_block(
    tree: BallTree, block: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    kth_scores = block["kth_score"].fill_null(NO_SCORE)
    kth_ids = block["kth_id"].fill_null(NO_ID)
    top_hits = BestRows(
        block["vec_id"].to_numpy(), k, kth_scores.to_numpy(), kth_ids.to_numpy()
    )
    width = tree.vectors.shape[1]
    tree.search(_to_padded_matrix(block["vector"], width)[:, :width], top_hits)
    rows, cols = np.nonzero(top_hits.scores > NO_SCORE)
    return pa.record_batch(
        {
            "query_id": top_hits.query_ids[rows],
            "vec_id": top_hits.ids[rows, cols],
            "score": top_hits.scores[rows, cols],
        }
    )


def _to_padded_matrix(vectors: pa.ListArray, min_width: int = 1) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[segment_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix
