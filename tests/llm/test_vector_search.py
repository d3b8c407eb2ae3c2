"""Tests for top-k inner product search against a brute-force reference."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from pagetrail.llm.ball_tree import NO_ID, NO_SCORE, BallTree, BestRows
from pagetrail.llm.vector_search import quantise, top_inner_products
from tests.llm.corpora import create_df_with_conflicting_columns
from tests.support import assert_rows, frame

SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_search(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in candidates
        ]
        top_k = sorted(pair for pair in scored if pair[1] != query_id)[:k]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


@pytest.mark.parametrize("shard_rows", [20, 10_000], ids=["three waves", "one shard"])
def test_search_handles_ties_duplicates_and_edge_case_vectors(spark, shard_rows):
    rng = random.Random(1)
    vectors = [[rng.randint(-3, 3) for _ in range(4)] for _ in range(400)] + [
        [3, 3, 3, 3]
    ] * 200
    rows = list(
        enumerate(
            [
                *vectors,
                [],
                [0, 0, 0, 0],
                [-9],
                [1, 1, 1, 1, 50],
                [0, 0, 0, 0, 2**30 + 1],
            ],
            -300,
        )
    )
    rows += [(500, [0, 0, 0, 0, 2**30 + 3]), rows[-3]]
    queries = rows[::15][:-1] + rows[-7:-1]
    invalid_rows = [(None, [9, 9, 9, 9]), (900, None), (901, [9, None, 9, 9])]
    input_dfs = [
        create_df_with_conflicting_columns(spark, valid_rows + invalid_rows, SCHEMA)
        for valid_rows in (queries * 2, rows)
    ]
    assert_rows(
        top_inner_products(*input_dfs, 5, shard_rows),
        reference_search(queries, rows, 5),
    )


def test_search_with_fewer_than_k_candidates(spark):
    vectors_df = frame(spark, [(1, [1]), (2, [-4])], SCHEMA)
    empty_df = frame(spark, [], SCHEMA)
    assert_rows(
        top_inner_products(vectors_df, vectors_df, 5, shard_rows=1),
        [(1, 1, 2, -4), (2, 1, 1, -4)],
    )
    assert_rows(top_inner_products(vectors_df, empty_df, 5), [])
    assert_rows(top_inner_products(empty_df, vectors_df, 5), [])


def test_quantise_floors_values_and_returns_null_for_non_finite_vectors(spark):
    cases = [([0.999, -0.001], [255, -1]), ([], []), (None, None)]
    cases += [
        ([1.0, invalid_value], None)
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    vectors_df = frame(
        spark,
        [(vec_id, vector) for vec_id, (vector, _) in enumerate(cases)],
        "id int, x array<float>",
    )
    assert_rows(
        vectors_df.select("id", quantise(col("x"), 256)),
        enumerate(expected for _, expected in cases),
    )


def test_bounds_prune_clustered_vectors_and_shared_threshold_prunes_more():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-1000, 1000, (32, 8)), 128, axis=0) + rng.integers(
        -20, 20, (4096, 8)
    )
    tree = BallTree.build(np.arange(4096), vectors, 16)
    queries = vectors[::128]

    def search(kth_scores: np.ndarray) -> tuple[BestRows, int]:
        top_k = BestRows(np.full(32, -1), 3, kth_scores, np.full(32, NO_ID))
        return top_k, tree.search(queries, top_k)

    top_k, num_products = search(np.full(32, NO_SCORE))
    assert (top_k.scores == -np.sort(-queries @ vectors.T)[:, :3]).all()
    assert search(top_k.kth_scores * 11 // 10)[1] < num_products < 32 * 4096 / 4


def test_search_raises_on_potential_score_overflow():
    vectors = np.array([[2**40], [2**40]])
    top_k = BestRows(np.arange(2), 1, np.full(2, NO_SCORE), np.full(2, NO_ID))
    with pytest.raises(OverflowError):
        BallTree.build(np.arange(2), vectors, 16).search(vectors, top_k)
