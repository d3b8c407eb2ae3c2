"""Exact set-similarity join that finds pages sharing most of their traffic sources.

A full self-join on source is infeasible because the front page links to nearly every page. When each page's sources
are sorted rarest first, similar pages must share two sources in their prefixes (prefix and positional filtering,
Xiao et al., 2008). Only those rare sources generate candidate pairs, which are then verified with an exact count.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, least

from pagetrail.functions.ids import from_page_key
from pagetrail.operators.graph.links import to_keyed_edges
from pagetrail.operators.joins import join_many_to_many, join_lookup
from pagetrail.operators.ranking import with_row_number
from pagetrail.sources.scratch import materialise

_MIN_PREFIX_MATCHES = 2


@dataclass(frozen=True)
class _SimilarityThreshold:
    """Minimum overlap and Jaccard similarity. Uses integer arithmetic so pairs exactly at the threshold are kept."""

    min_shared: int
    min_similarity: Fraction

    def met(self, overlap_col: str, size_col: str, other_size_col: str) -> Column:
        """Check whether the overlap meets both thresholds for source sets of the given sizes."""
        numerator, denominator = self.min_similarity.as_integer_ratio()
        overlap = col(overlap_col)
        union_size = col(size_col) + col(other_size_col) - overlap
        return (overlap >= self.min_shared) & (
            overlap * denominator >= union_size * numerator
        )


def find_related_pages(
    edges: DataFrame, min_shared: int = 3, min_similarity: float = 0.5
) -> DataFrame:
    """Return all page pairs with at least ``min_shared`` common sources and ``min_similarity`` Jaccard similarity."""
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"the similarity must be above 0 and at most 1, not {min_similarity}"
        )
    threshold = _SimilarityThreshold(
        min_shared, Fraction(min_similarity).limit_denominator()
    )
    links = materialise(to_keyed_edges(edges.filter("prev_id != curr_id")).distinct())
    candidates = materialise(_generate_candidate_pairs(links, threshold))
    # Verify each candidate pair by looking up the sources of the smaller set in the larger set.
    pairs = (
        join_many_to_many(
            links.withColumnRenamed("target", "other"), candidates, "other"
        )
        .join(links, ["source", "target"], "left_semi")
        .groupBy("target", "size", "other", "other_size")
        .agg(count("*").alias("shared_sources"))
        .filter(threshold.met("shared_sources", "size", "other_size"))
    )
    return pairs.select(
        from_page_key("least(target, other)").alias("page_a"),
        from_page_key("greatest(target, other)").alias("page_b"),
        "shared_sources",
        expr("shared_sources / (size + other_size - shared_sources) AS similarity"),
    )


def _generate_candidate_pairs(
    links: DataFrame, threshold: _SimilarityThreshold
) -> DataFrame:
    """Pair each ``target`` with every ``other`` page of equal or smaller ``size`` that could meet the threshold."""
    degrees = links.groupBy("source").agg(count("*").alias("degree"))
    ranked_sources = with_row_number(
        join_lookup(links, degrees, "source"), "target", ["degree", "source"]
    )
    min_matches = min(max(threshold.min_shared, 1), _MIN_PREFIX_MATCHES)
    # If a source is among a pair's first matches, the overlap is bounded by those plus each page's remaining sources.
    overlap_bounds = ranked_sources.selectExpr(
        "source",
        "target",
        "size",
        f"least(size - position + {min_matches}, size) AS left",
    )
    probe_prefixes = materialise(
        overlap_bounds.filter(threshold.met("left", "size", "left"))
    )
    index_prefixes = probe_prefixes.filter(threshold.met("left", "size", "size"))
    other_prefixes = index_prefixes.toDF("source", "other", "other_size", "other_left")
    return (
        join_many_to_many(probe_prefixes, other_prefixes, "source")
        .filter("other_size < size OR (other_size = size AND other < target)")
        .withColumn("at_most", least("left", "other_left"))
        .filter(threshold.met("at_most", "size", "other_size"))
        .groupBy("target", "size", "other", "other_size")
        .count()
        .filter(col("count") >= min_matches)
        .drop("count")
    )
