"""Drift between a new batch of click edges and the edges already loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pagetrail.operators.cleaning import filter_edges_with_clicks
from pagetrail.operators.joins import join_lookup
from pagetrail.sources.scratch import materialise


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop the line with the lowest ``line_no`` in each ``file_name``."""
    first_lines = materialise(
        lines.groupBy("file_name").agg(F.min("line_no").alias("first_line"))
    )
    return (
        join_lookup(lines, first_lines, "file_name")
        .filter("line_no > first_line")
        .drop("first_line")
    )


def source_drift(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return old and new click totals, gained and lost source counts, and ``overlap`` for each target page.

    The overlap is the sum over sources of the smaller of the old and new click shares. It is 1 if the source
    distribution is unchanged, 0 if no sources are shared, and null if the page appears in only one input.
    """
    old_clicks = filter_edges_with_clicks(old_edges).selectExpr(
        "curr_id AS page_id", "prev_id", "clicks AS old", "0 AS new"
    )
    combined = old_clicks.union(
        filter_edges_with_clicks(new_edges).selectExpr(
            "curr_id", "prev_id", "0", "clicks"
        )
    )
    link_totals = combined.groupBy("page_id", "prev_id").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new")
    )
    links = materialise(link_totals.drop("prev_id"))
    page_totals = links.groupBy("page_id").agg(
        F.sum("old").alias("old_clicks"),
        F.sum("new").alias("new_clicks"),
        expr("count_if(old = 0) AS gained_sources"),
        expr("count_if(new = 0) AS lost_sources"),
    )
    shared_links = join_lookup(
        links.filter("old > 0 AND new > 0"), page_totals, "page_id"
    )
    page_overlaps = shared_links.groupBy("page_id").agg(
        expr("sum(least(old / old_clicks, new / new_clicks)) AS overlap")
    )
    overlap = expr("if(old_clicks > 0 AND new_clicks > 0, coalesce(overlap, 0), NULL)")
    return page_totals.join(page_overlaps, "page_id", "left").withColumn(
        "overlap", overlap
    )
