"""Queries for changes over time: click feed trends, article revisions and drift between data deliveries."""

from pyspark.sql import DataFrame, SparkSession

from pagetrail.operators import drift, feed, revisions, sketches
from pagetrail.operators.cleaning import clean_edges, clean_revisions
from pagetrail.queries.inputs import load_silver_edges, with_clause_sql
from pagetrail.sources.raw_files import parse_click_lines
from pagetrail.sources.tables import load


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 10 pages by increase in clicks over their average for the previous 7 days."""
    reports = feed.deduplicate_reports(
        load(spark, data_dir, "click_feed"), "counted_at", "curr_id", "n"
    )
    return feed.trending_pages(reports)


TRENDING_PAGES_SQL = f"""{with_clause_sql("reports")},
    days AS (
        SELECT timezone('UTC', counted_at)::DATE AS click_date, curr_id, sum(clicks)::BIGINT AS total_clicks
        FROM reports WHERE clicks > 0 AND counted_at IS NOT NULL GROUP BY 1, 2),
    compared AS (
        SELECT today.*, coalesce(sum(earlier.total_clicks), 0)::BIGINT AS week_before,
            7 * today.total_clicks - week_before AS rise
        FROM days today LEFT JOIN days earlier
            ON earlier.curr_id = today.curr_id AND today.click_date - earlier.click_date BETWEEN 1 AND 7
        GROUP BY 1, 2, 3)
    SELECT click_date, (row_number() OVER (PARTITION BY click_date ORDER BY rise DESC, curr_id))::INTEGER AS place,
        curr_id, total_clicks, week_before, rise
    FROM compared WHERE rise > 0 QUALIFY place <= 10"""


def approx_active_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct page-to-page links used per day and per trailing week."""
    reports = feed.deduplicate_reports(
        load(spark, data_dir, "click_feed"), "counted_at", "prev_id", "curr_id"
    )
    return sketches.active_links(reports)


def article_length_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text length and validity interval of each article revision."""
    return revisions.length_history(
        clean_revisions(load(spark, data_dir, "article_revisions"))
    )


ARTICLE_LENGTH_HISTORY_SQL = f"""{with_clause_sql("revisions")}
    SELECT revision_id, id, timezone('UTC', edited_at) AS valid_from,
        timezone('UTC', lead(edited_at) OVER history) AS valid_to,
        text_length, text_length - lag(text_length) OVER history AS length_change
    FROM (SELECT *, CASE WHEN NOT deleted THEN length(text)::INTEGER END AS text_length FROM revisions)
    WINDOW history AS (PARTITION BY id ORDER BY edited_at, revision_id)
    QUALIFY NOT deleted"""


def clicks_by_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute clicks to the article revision in effect when they were counted, including deletions."""
    reports = feed.deduplicate_reports(
        load(spark, data_dir, "click_feed"), "counted_at", "curr_id", "n"
    )
    return revisions.clicks_by_revision(
        reports, clean_revisions(load(spark, data_dir, "article_revisions"))
    )


CLICKS_BY_REVISION_SQL = f"""{with_clause_sql("reports", "revisions")},
    credited AS (
        SELECT curr_id AS id, revision_id, clicks
        FROM reports LEFT JOIN revisions ON curr_id = id AND edited_at <= counted_at
        WHERE clicks > 0 AND counted_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY edited_at DESC, revision_id DESC) = 1)
    SELECT id, revision_id,
        CASE WHEN deleted THEN 'deleted' WHEN NOT deleted THEN 'edited' ELSE 'unrevised' END AS state,
        count(clicks) AS report_count, coalesce(sum(clicks), 0)::BIGINT AS total_clicks
    FROM revisions FULL JOIN credited USING (id, revision_id) GROUP BY ALL"""


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page's clicks and traffic sources between the silver edges and a new delivery of click files."""
    new_edges = parse_click_lines(
        drift.drop_header_lines(load(spark, data_dir, "clickstream_lines"))
    )
    return drift.source_drift(
        load_silver_edges(spark, data_dir), clean_edges(new_edges)
    )


DELIVERY_DRIFT_SQL = f"""{with_clause_sql("counted", "delivered")},
    links AS (
        SELECT curr_id AS page_id, sum(old) AS old, sum(new) AS new FROM (
            SELECT prev_id, curr_id, clicks AS old, 0 AS new FROM counted
            UNION ALL SELECT prev_id, curr_id, 0, clicks FROM delivered WHERE clicks > 0)
        GROUP BY prev_id, curr_id),
    totals AS (SELECT page_id, sum(old)::BIGINT AS old_clicks, sum(new)::BIGINT AS new_clicks FROM links GROUP BY 1)
    SELECT page_id, old_clicks, new_clicks, count(*) FILTER (old = 0) AS gained_sources,
        count(*) FILTER (new = 0) AS lost_sources,
        sum(least(old / old_clicks, new / new_clicks)) FILTER (old_clicks > 0 AND new_clicks > 0) AS overlap
    FROM links JOIN totals USING (page_id) GROUP BY 1, 2, 3"""
