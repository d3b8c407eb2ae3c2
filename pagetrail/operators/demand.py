"""Demand for pages that readers request but that do not exist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, translate, trim, when

from pagetrail.functions.ids import extract_id_digits, is_valid_id
from pagetrail.operators.cleaning import filter_edges_with_clicks
from pagetrail.operators.joins import join_lookup
from pagetrail.operators.ranking import with_running_totals
from pagetrail.sources.scratch import materialise


def missing_page_demand(clickstream: DataFrame, articles: DataFrame) -> DataFrame:
    """Return total clicks and distinct source counts per ``title`` for bronze edges with no target id.

    Titles that match a silver article get the smallest matching ``article_id``. Unmatched titles are ranked by
    clicks in ``place``, with ties sharing a rank. Ranks are computed from a histogram to avoid a global sort.
    """
    requests = filter_edges_with_clicks(clickstream.filter("curr_id IS NULL")).select(
        _normalize_title("curr_title"),
        when(is_valid_id("prev_id"), extract_id_digits("prev_id")).alias("source"),
        "clicks",
    )
    by_title = requests.filter("title != ''").groupBy("title")
    demand = by_title.agg(
        F.sum("clicks").alias("total_clicks"),
        count_distinct("source").alias("source_count"),
    )
    article_ids = articles.groupBy(_normalize_title("title")).agg(
        F.min("id").alias("article_id")
    )
    titles = materialise(demand.join(article_ids, "title", "left"))
    histogram = titles.filter("article_id IS NULL").groupBy("total_clicks").count()
    rank_offsets = materialise(
        with_running_totals(histogram, [], "total_clicks", {"above": "count"}).drop(
            "count"
        )
    )
    with_offsets = join_lookup(titles, rank_offsets, "total_clicks", "left")
    return with_offsets.selectExpr(
        *titles.columns, "if(article_id IS NULL, above + 1, NULL) AS place"
    )


def _normalize_title(title_col: str) -> Column:
    return trim(translate(title_col, "_", " ")).alias("title")
