"""Article length statistics and joins between articles and click edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from pagetrail.functions.numbers import (
    power_of_two_floor,
    rounded_mean,
    parse_click_count,
)
from pagetrail.operators.cleaning import filter_edges_with_clicks
from pagetrail.operators.joins import join_large, join_lookup
from pagetrail.operators.layout import text_fits_broadcast
from pagetrail.operators.ranking import with_running_totals
from pagetrail.sources.scratch import materialise


def length_stats(articles: DataFrame) -> DataFrame:
    """Compute the article count and the mean, minimum and maximum ``length`` per ``topic``."""
    totals = articles.groupBy("topic").agg(
        expr("count(*) AS article_count"),
        F.sum("length").alias("avg_length"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
    )
    return totals.withColumn("avg_length", rounded_mean("avg_length", "article_count"))


def join_target_articles(edges: DataFrame, articles: DataFrame) -> DataFrame:
    """Inner join edges to their target's ``text``, giving one row per matching article and dropping unmatched edges."""
    texts = articles.selectExpr("id AS curr_id", "text")
    if text_fits_broadcast(texts):
        joined = edges.join(broadcast(texts), "curr_id")
    else:
        joined = join_large(edges, texts, "curr_id")
    return joined.select(*edges.columns, "text")


def count_incoming_edges(edges: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Count ``incoming_edges`` per target page ``id``, optionally weighting each row by ``weight_col``."""
    return edges.groupBy(expr("curr_id AS id")).agg(
        expr(f"sum({weight_col or 1}) AS incoming_edges")
    )


def with_incoming_edges(articles: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``incoming_edges``, the in-degree of each article's page."""
    return join_lookup(articles, count_incoming_edges(edges), "id", "left").fillna(
        {"incoming_edges": 0}
    )


def find_coverage_gaps(edges: DataFrame, articles: DataFrame) -> DataFrame:
    """Find clicked pages without an article (``no_article``) and articles without clicks (``no_clicks``)."""
    clicked_pages = edges.select(
        "curr_id", lit(True), "curr_title", parse_click_count()
    )
    article_pages = articles.selectExpr(
        "id AS page_id", "false AS clicked", "title", "0 AS n"
    )
    per_title = (
        article_pages.union(clicked_pages)
        .groupBy("page_id", "clicked", "title")
        .agg(expr("count(*) AS row_count"), F.sum("n").alias("n"))
    )
    pages = per_title.groupBy("page_id").agg(
        expr(
            "CASE WHEN every(clicked) THEN 'no_article' WHEN NOT any(clicked) THEN 'no_clicks' END AS gap"
        ),
        F.min("title").alias("title"),
        F.sum("row_count").alias("row_count"),
        expr("coalesce(sum(n), 0) AS total_n"),
    )
    return pages.filter("gap IS NOT NULL")


def length_versus_traffic(edges: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute the mean and exact median clicks per article for each power-of-two bucket of text length."""
    page_clicks = (
        filter_edges_with_clicks(edges)
        .groupBy(expr("curr_id AS id"))
        .agg(F.sum("clicks").alias("clicks"))
    )
    bucketed = articles.select(
        "id", power_of_two_floor("length(text)").alias("length_band")
    )
    article_clicks = join_lookup(bucketed, page_clicks, "id", "left").fillna(
        {"clicks": 0}
    )
    histogram = materialise(article_clicks.groupBy("length_band", "clicks").count())
    # Safe to broadcast: 32-bit lengths produce at most 32 buckets.
    bucket_sizes = broadcast(
        histogram.groupBy("length_band").agg(F.sum("count").alias("article_count"))
    )
    cumulative = with_running_totals(
        histogram, ["length_band"], "clicks", {"above": "count"}
    )
    is_median_row = (
        "2 * above <= article_count AND 2 * (above + count) >= article_count"
    )
    return (
        cumulative.join(bucket_sizes, "length_band")
        .groupBy("length_band", "article_count")
        .agg(
            expr("sum(double(clicks) * count) / article_count AS mean_clicks"),
            expr(f"avg(clicks) FILTER (WHERE {is_median_row}) AS median_clicks"),
        )
    )
