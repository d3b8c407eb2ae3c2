"""Aggregations over the click feed, in which counters report new clicks incrementally."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, desc, expr, lit, unix_date

from pagetrail.functions.dates import utc_date, utc_week_start
from pagetrail.operators.cleaning import clean_reports, filter_edges_with_clicks
from pagetrail.operators.crossings import aggregate_by_topic_pair
from pagetrail.operators.labels import UNKNOWN_TOPIC
from pagetrail.operators.ranking import top_k


def deduplicate_reports(feed: DataFrame, *columns: str) -> DataFrame:
    """Return one cleaned report per ``record_id`` with the given columns. Resent reports are exact duplicates."""
    return clean_reports(feed).select("record_id", *columns).distinct()


def daily_page_clicks(reports: DataFrame) -> DataFrame:
    """Count reports and sum clicks per target page and UTC date. Reports with a null ``counted_at`` are excluded."""
    dated_reports = filter_edges_with_clicks(reports).filter("counted_at IS NOT NULL")
    return dated_reports.groupBy(
        utc_date("counted_at").alias("click_date"), "curr_id"
    ).agg(count("*").alias("report_count"), F.sum("clicks").alias("total_clicks"))


def weekly_topic_clicks(reports: DataFrame, labels: DataFrame) -> DataFrame:
    """Count reports and sum clicks per topic pair and UTC week, using ``received_at`` if ``counted_at`` is null."""
    weekly = filter_edges_with_clicks(reports).withColumn(
        "week_start", utc_week_start(coalesce("counted_at", "received_at"))
    )
    totals = aggregate_by_topic_pair(
        weekly, labels, "clicks", UNKNOWN_TOPIC, by=["week_start"]
    )
    return totals.withColumnsRenamed(
        {"edge_count": "report_count", "clicks": "total_clicks"}
    )


def trending_pages(reports: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rising pages per day, ranked by 7 times daily clicks minus the previous 7 days' total."""
    previous_week = (
        Window.partitionBy("curr_id")
        .orderBy(unix_date("click_date"))
        .rangeBetween(-7, -1)
    )
    rising_pages = (
        daily_page_clicks(reports)
        .withColumn(
            "week_before", coalesce(F.sum("total_clicks").over(previous_week), lit(0))
        )
        .withColumn("rise", expr("7 * total_clicks - week_before"))
        .filter("rise > 0")
    )
    top_pages = top_k(rising_pages, ["click_date"], [desc("rise"), "curr_id"], k)
    return top_pages.select(
        "click_date", "place", "curr_id", "total_clicks", "week_before", "rise"
    )
