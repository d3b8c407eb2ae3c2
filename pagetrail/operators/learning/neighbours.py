"""Approximate nearest-neighbour search by cosine similarity. Each vector probes only nearby cells."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    array_append,
    broadcast,
    ceil,
    col,
    concat_ws,
    count_if,
    desc,
    explode,
    when,
)

from pagetrail.functions.vectors import to_matrix, normalize_rows, unit_vector
from pagetrail.operators.joins import join_lookup
from pagetrail.operators.layout import task_count
from pagetrail.operators.learning.cells import top_k_indices, with_probe_cells
from pagetrail.operators.learning.reduction import sum_vectors
from pagetrail.operators.learning.token_vectors import TokenVectors
from pagetrail.operators.ranking import top_k
from pagetrail.sources.scratch import ScratchTable, materialise

TILE_ROWS = 20_000
_COMMON_CELL = -1


def find_similar_pages(
    articles: DataFrame, token_vectors: TokenVectors, k: int = 5
) -> DataFrame:
    """Return the ``k`` most similar other pages for each ``id``, based on the sum of its article vectors."""
    pages = sum_vectors(
        token_vectors.with_sum(articles.select("id", "text")),
        "id",
        token_vectors.dimensions,
    )
    return nearest_neighbours(pages, token_vectors.dimensions, k)


def nearest_neighbours(
    vectors: DataFrame,
    dimensions: int,
    k: int,
    recall: float = 0.95,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``k`` neighbours of each ``vector`` as ``place``, ``similar_id`` and ``similarity``.

    ``id`` must be unique. Similarities are exact to single precision; ``recall`` is the approximate fraction of
    results that are true nearest neighbours.
    """
    unit_vectors = vectors.select(
        "id", unit_vector("vector", dimensions).alias("vector")
    )
    # Deduplicate identical vectors by a 128-bit hash. Each group needs only one query, and only its first k + 1
    # rows can appear in any result.
    points = materialise(
        unit_vectors.selectExpr(
            "*", "concat(xxhash64(vector), '/', xxhash64(0, vector)) AS twins"
        )
    )
    candidates = ScratchTable(
        top_k(points, ["twins"], ["id"], k + 1).withColumn(
            "searches", col("place") == 1
        )
    )
    if candidates.count == 0:
        return points.selectExpr(
            "id", "1 AS place", "id AS similar_id", "0D AS similarity"
        )

    matches = _search_cells(
        materialise(with_probe_cells(candidates, dimensions, k, recall)),
        dimensions,
        k + 1,
        tile_rows,
    )
    order = [desc("similarity"), "similar_id"]
    top_matches = materialise(top_k(matches, ["twins"], order, k + 1).drop("place"))
    neighbours = join_lookup(points.select("id", "twins"), top_matches, "twins").filter(
        "id != similar_id"
    )
    return top_k(neighbours, ["id"], order, k).select(
        "id", "place", "similar_id", "similarity"
    )


def _search_cells(
    points: DataFrame, dimensions: int, k: int, tile_rows: int
) -> DataFrame:
    """Return each query's top ``k`` candidates from every tile of the cells it probes.

    The ``k`` smallest ids form a shared cell that every query probes. This guarantees enough results, and gives
    a zero vector, for which all candidates tie, the smallest ids.
    """
    smallest_ids = [
        row.id for row in points.select("id").orderBy("id").limit(k).collect()
    ]
    assigned_cell = when(col("id").isin(smallest_ids), _COMMON_CELL).otherwise(
        col("cells")[0]
    )
    members = points.select(assigned_cell.alias("cell"), "id", "vector")
    queries = points.filter("searches").select(
        explode(array_append("cells", _COMMON_CELL)).alias("cell"),
        "twins",
        col("vector").alias("query"),
    )
    query_tiles, member_tiles = _partition_into_tiles(queries, members, tile_rows)
    return query_tiles.cogroup(member_tiles).applyInArrow(
        partial(_search_tile, dimensions=dimensions, k=k),
        "twins string, similar_id string, similarity double",
    )


def _partition_into_tiles(
    visitors: DataFrame, members: DataFrame, tile_rows: int
) -> tuple[GroupedData, GroupedData]:
    """Split each cell into tiles with at most about ``tile_rows`` queries (``visitors``) and as many members."""
    cell_rows = members.selectExpr("cell", "true AS is_member").union(
        visitors.selectExpr("cell", "false")
    )
    grid_sizes = cell_rows.groupBy("cell").agg(
        ceil(count_if("is_member") / tile_rows).alias("across"),
        ceil(count_if(~col("is_member")) / tile_rows).alias("down"),
    )
    # Small enough to broadcast: one row per cell, so at most MAX_CELLS + 1 rows.
    grid_sizes = broadcast(grid_sizes.filter("across > 0 AND down > 0"))
    num_partitions = task_count(members)

    def group_by_tile(df: DataFrame, x: str, y: str) -> GroupedData:
        with_coords = df.join(grid_sizes, "cell").selectExpr(
            "*", f"{x} AS x", f"{y} AS y"
        )
        tiled = with_coords.select(
            concat_ws("/", "cell", "x", "y").alias("tile"), *df.drop("cell").columns
        )
        return tiled.repartition(num_partitions, "tile").groupBy("tile")

    return (
        group_by_tile(
            visitors,
            x="explode(sequence(0, across - 1))",
            y="pmod(xxhash64(twins), down)",
        ),
        group_by_tile(
            members, x="pmod(xxhash64(id), across)", y="explode(sequence(0, down - 1))"
        ),
    )


def _search_tile(
    visitors: pa.Table, members: pa.Table, *, dimensions: int, k: int
) -> pa.Table:
    members = members.sort_by("id")
    queries = to_matrix(visitors["query"], dimensions)
    candidates = to_matrix(members["vector"], dimensions)
    # Single-precision dot products can misorder ties and near-ties, so over-fetch candidates and rerank them.
    shortlist = top_k_indices(queries, candidates, 2 * k)
    # Recompute similarities element-wise so that they are exactly symmetric.
    queries = normalize_rows(queries)
    candidates = normalize_rows(candidates)
    exact_scores = np.empty(shortlist.shape)
    for rank, indices in enumerate(shortlist.T):
        exact_scores[:, rank] = (queries * candidates[indices]).sum(axis=1)
    order = np.lexsort((shortlist, -exact_scores))[:, :k]
    top_indices = np.take_along_axis(shortlist, order, 1)
    similarity = np.take_along_axis(exact_scores, order, 1)
    return pa.table(
        {
            "twins": visitors["twins"].take(
                np.repeat(np.arange(len(visitors)), top_indices.shape[1])
            ),
            "similar_id": members["id"].take(top_indices.ravel()),
            "similarity": similarity.ravel().clip(-1, 1),
        }
    )
