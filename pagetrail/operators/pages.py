"""Page frequencies and title variants in the click edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from pagetrail.operators.cleaning import clean_edges
from pagetrail.operators.joins import join_lookup
from pagetrail.operators.ranking import top_k, with_running_totals
from pagetrail.sources.scratch import materialise


def explode_mentions(edges: DataFrame) -> DataFrame:
    """Unpivot the source and target of each edge into ``side``, ``page_id`` and ``title`` in one pass."""
    return edges.selectExpr(
        "stack(2, 'prev_id', prev_id, prev_title, 'curr_id', curr_id, curr_title) AS (side, page_id, title)"
    )


def mention_counts(edges: DataFrame) -> DataFrame:
    """Count edge rows by side, page and title, ignoring ``n``. A renamed page has one row per title."""
    return (
        explode_mentions(edges)
        .groupBy("side", "page_id", "title")
        .agg(expr("count(*) AS row_count"))
    )


def top_mentions(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` :func:`mention_counts` rows per side, breaking ties by ascending id, then title."""
    ranked = top_k(counts, ["side"], [desc("row_count"), "page_id", "title"], k)
    return ranked.select("side", "place", "page_id", "title", "row_count")


def most_frequent_pages(edges: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent source pages and the ``k`` most frequent target pages."""
    return top_mentions(mention_counts(edges), k)


def top_pages(edges: DataFrame, side: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent pages for one side (``prev`` or ``curr``), using that side's column names."""
    id_col = f"{side}_id"
    title_col = f"{side}_title"
    count_col = f"count_{side}_id"
    counts = edges.groupBy(id_col, title_col).agg(count("*").alias(count_col))
    return counts.orderBy(desc(count_col), id_col, title_col).limit(k)


def page_frequencies(edges: DataFrame) -> DataFrame:
    """Return all :func:`mention_counts` with their rank per side as ``place``. Equal counts share a rank."""
    counts = materialise(mention_counts(edges))
    histogram = counts.groupBy("side", "row_count").count()
    running_totals = with_running_totals(
        histogram, ["side"], "row_count", {"above": "count"}
    )
    join_key_expr = "concat(side, row_count) AS level"
    ranks = materialise(running_totals.selectExpr(join_key_expr, "above + 1 AS place"))
    return join_lookup(counts.selectExpr("*", join_key_expr), ranks, "level").drop(
        "level"
    )


def page_directory(clickstream: DataFrame) -> DataFrame:
    """Summarise bronze click rows by cleaned id: most common title, and mention, title and raw id spelling counts."""
    # Wrap the raw ids in brackets so that cleaning does not trim their whitespace.
    edges = clean_edges(
        clickstream.selectExpr(
            "*",
            "'[' || prev_id || ']' AS prev_raw",
            "'[' || curr_id || ']' AS curr_raw",
        )
    )
    variants = edges.selectExpr(
        "stack(2, prev_id, prev_title, prev_raw, curr_id, curr_title, curr_raw) AS (page_id, title, spelling)"
    )
    counts = variants.groupBy("page_id", "title", "spelling").count()
    variant_counts = counts.groupingSets(
        [["page_id", "title"], ["page_id", "spelling"]], "page_id", "title", "spelling"
    ).agg(F.sum("count").alias("uses"))
    return variant_counts.groupBy("page_id").agg(
        expr(
            "min_by(title, struct(-uses, title)) FILTER (WHERE title IS NOT NULL) AS title"
        ),
        expr("sum(uses) FILTER (WHERE title IS NOT NULL) AS mention_count"),
        count("title").alias("title_count"),
        count("spelling").alias("spelling_count"),
    )
