"""An inverted file (IVF) index: unit vectors grouped into cells around centroids.

The number of cells to probe is calibrated by running an exact search for sample queries and choosing the
probe count that achieves the requested recall of their true nearest neighbours.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, lit, pmod, xxhash64

from pagetrail.functions.vectors import iter_slices, to_lists, to_matrix, normalize_rows
from pagetrail.operators.learning.reduction import sum_vectors
from pagetrail.operators.ranking import top_k
from pagetrail.sources.scratch import ScratchTable

# Centroids and calibration queries are sent to every task; these limits keep them within a few tens of megabytes.
MAX_CELLS = 2**15
CALIBRATION_QUERIES = 256
MIN_CELL_ROWS = 256
_PRODUCTS_PER_STEP = 2**20


def with_probe_cells(
    points: ScratchTable, dimensions: int, k: int, recall: float
) -> DataFrame:
    """Add the ``cells`` to probe for ``k`` neighbours to each (``id``, ``vector``) row, with its own cell first."""
    cell_count = min(
        math.ceil(points.count / MIN_CELL_ROWS), math.isqrt(points.count), MAX_CELLS
    )
    sample = _sample_vectors(points, cell_count + CALIBRATION_QUERIES, dimensions)
    centroids = _update_centroids(points.rows, sample[:cell_count])
    probe_count = _estimate_probe_count(
        points.rows, centroids, sample[-CALIBRATION_QUERIES:], k, recall
    )
    return points.rows.withColumn("cells", _nearest_cells(centroids, probe_count))


def top_k_indices(queries: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return up to ``k`` candidate indices per query, by descending dot product with ties broken by index."""
    k = min(k, len(candidates))
    top_indices = np.empty((len(queries), k), np.int32)
    if k == 0:
        return top_indices
    for chunk in iter_slices(len(queries), 1 + _PRODUCTS_PER_STEP // len(candidates)):
        products = queries[chunk] @ candidates.T
        for rank in range(k):
            top_indices[chunk, rank] = products.argmax(axis=1)
            products[np.arange(len(products)), top_indices[chunk, rank]] = -np.inf
    return top_indices


def _sample_vectors(
    points: ScratchTable, sample_size: int, dimensions: int
) -> np.ndarray:
    """Sample up to ``sample_size`` vectors deterministically by hashing their IDs."""
    hashed = points.rows.select(
        pmod(xxhash64("id"), lit(points.count)).alias("lot"), "id", "vector"
    )
    sample = (
        hashed.filter(col("lot") < 2 * sample_size)
        .orderBy("lot", "id")
        .limit(sample_size)
    )
    return to_matrix(sample.toArrow()["vector"], dimensions)


def _nearest_cells(centroids: np.ndarray, count: int) -> Column:
    @arrow_udf("array<int>")
    def nearest_cells(vectors: pa.Array) -> pa.Array:
        return to_lists(
            top_k_indices(to_matrix(vectors, centroids.shape[1]), centroids, count)
        )

    return nearest_cells("vector")


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the normalised mean of the points nearest to it."""
    dimensions = centroids.shape[1]
    assigned = points.withColumn("cell", _nearest_cells(centroids, 1)[0])
    sums = sum_vectors(assigned, "cell", dimensions).toArrow()
    return normalize_rows(to_matrix(sums.sort_by("cell")["vector"], dimensions)).astype(
        np.float32
    )


def _estimate_probe_count(
    points: DataFrame, centroids: np.ndarray, queries: np.ndarray, k: int, recall: float
) -> int:
    """Estimate how many cells must be probed to reach the target ``recall`` on the calibration queries."""
    cell_ranks = (
        np.argsort(np.argsort(-queries @ centroids.T, axis=1), axis=1).astype(np.int32)
        + 1
    )

    def run_exact_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["vector"], centroids.shape[1])
            top_indices = top_k_indices(queries, vectors, k + 1)
            query_ids = np.repeat(np.arange(len(queries)), top_indices.shape[1])
            neighbours = vectors[top_indices.ravel()]
            probe_ranks = cell_ranks[
                query_ids, top_k_indices(neighbours, centroids, 1)[:, 0]
            ]
            similarity = np.einsum("ij,ij->i", queries[query_ids], neighbours)
            yield pa.record_batch(
                {"trial": query_ids, "similarity": similarity, "visit": probe_ranks}
            )

    candidates = points.select("vector").mapInArrow(
        run_exact_search, "trial bigint, similarity float, visit int"
    )
    nearest = top_k(candidates, ["trial"], [desc("similarity"), "visit"], k + 1)
    # A query's top match is itself, and a zero vector has no true neighbours.
    probe_counts = [
        row.visit for row in nearest.filter("place > 1 AND similarity != 0").collect()
    ]
    return int(np.quantile(probe_counts or [1], recall, method="higher"))
