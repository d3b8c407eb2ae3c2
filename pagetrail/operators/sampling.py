"""Deterministic page sampling that is consistent across tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

_RESOLUTION = 2**32


def sample_by_page(df: DataFrame, id_col: str, fraction: float, seed: int) -> DataFrame:
    """Return all rows for a fraction of the pages, sampled by hashing the id and seed to avoid a join."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie from 0 to 1, not {fraction}")
    hash_bucket = pmod(xxhash64(lit(seed), id_col), lit(_RESOLUTION))
    return df.filter(hash_bucket < int(fraction * _RESOLUTION))


def rows_per_page(edges: DataFrame, articles: DataFrame) -> DataFrame:
    """Count the incoming edges and articles for each page."""
    targets = edges.selectExpr("curr_id AS page_id", "true AS is_edge")
    return (
        targets.union(articles.selectExpr("id", "false"))
        .groupBy("page_id")
        .agg(
            expr("count_if(is_edge) AS edge_count"),
            expr("count_if(NOT is_edge) AS article_count"),
        )
    )
