"""Queries for click traffic by source and destination."""

from pyspark.sql import DataFrame, SparkSession

from pagetrail.operators import demand, traffic
from pagetrail.queries.inputs import (
    USABLE_COUNT_SQL,
    digits_sql,
    load_editor_labels,
    load_silver_articles,
    load_silver_edges,
    sound_id_sql,
    with_clause_sql,
)
from pagetrail.sources.tables import load

_WITH_LINKS = f"""{with_clause_sql("counted")},
    links AS (
        SELECT prev_id, curr_id, sum(clicks)::BIGINT AS clicks,
            sum(sum(clicks)) OVER (PARTITION BY prev_id) AS leaving
        FROM counted GROUP BY prev_id, curr_id)"""


def page_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's inbound clicks, outbound clicks and outbound-to-inbound ratio."""
    return traffic.page_traffic(load_silver_edges(spark, data_dir))


PAGE_TRAFFIC_SQL = f"""{_WITH_LINKS},
    arriving AS (SELECT curr_id AS page_id, sum(clicks)::BIGINT AS clicks, count(*) AS pages FROM links GROUP BY 1),
    leaving AS (SELECT prev_id AS page_id, sum(clicks)::BIGINT AS clicks, count(*) AS pages FROM links GROUP BY 1)
    SELECT page_id, coalesce(arriving.clicks, 0) AS in_clicks, coalesce(leaving.clicks, 0) AS out_clicks,
        coalesce(arriving.pages, 0) AS source_count, coalesce(leaving.pages, 0) AS target_count,
        out_clicks / arriving.clicks AS onward_ratio
    FROM arriving FULL JOIN leaving USING (page_id)"""


def top_next_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five target pages by clicks for each source page."""
    return traffic.top_next_pages(load_silver_edges(spark, data_dir))


TOP_NEXT_PAGES_SQL = f"""{_WITH_LINKS}
    SELECT prev_id, (row_number() OVER (PARTITION BY prev_id ORDER BY clicks DESC, curr_id))::INTEGER AS place,
        curr_id, clicks AS total_clicks, clicks / leaving AS share
    FROM links QUALIFY place <= 5"""


def reciprocal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page pairs with clicks in both directions, and the ratio of the smaller count to the larger."""
    return traffic.reciprocal_links(load_silver_edges(spark, data_dir))


RECIPROCAL_LINKS_SQL = f"""{_WITH_LINKS}
    SELECT ab.prev_id AS page_a, ab.curr_id AS page_b, ab.clicks AS clicks_ab, ba.clicks AS clicks_ba,
        least(clicks_ab, clicks_ba) / greatest(clicks_ab, clicks_ba) AS balance
    FROM links ab JOIN links ba ON ab.prev_id = ba.curr_id AND ab.curr_id = ba.prev_id
    WHERE ab.prev_id < ab.curr_id"""


def two_step_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three two-hop paths through each page, ranked by expected clicks."""
    return traffic.two_step_paths(load_silver_edges(spark, data_dir))


TWO_STEP_PATHS_SQL = f"""{_WITH_LINKS}
    SELECT a.curr_id AS middle_id,
        (row_number() OVER (
            PARTITION BY a.curr_id ORDER BY a.clicks::HUGEINT * b.clicks DESC, a.prev_id, b.curr_id
        ))::INTEGER AS place,
        a.prev_id AS first_id, b.curr_id AS last_id, a.clicks::HUGEINT * b.clicks / b.leaving AS expected_clicks
    FROM links a JOIN links b ON a.curr_id = b.prev_id
    WHERE a.prev_id != a.curr_id AND b.prev_id != b.curr_id AND a.prev_id != b.curr_id
    QUALIFY place <= 3"""


def top_pages_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most clicked pages for each editor-assigned topic."""
    return traffic.top_pages_per_topic(
        load_silver_edges(spark, data_dir), load_editor_labels(spark, data_dir)
    )


TOP_PAGES_PER_LABEL_SQL = f"""{with_clause_sql("counted")},
    targets AS (
        SELECT coalesce(topic, 'unknown') AS topic, curr_id AS page_id, min(curr_title) AS title,
            sum(clicks)::BIGINT AS total_clicks
        FROM counted LEFT JOIN article_labels ON id = curr_id GROUP BY 1, 2)
    SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY total_clicks DESC, page_id))::INTEGER AS place,
        page_id, title, total_clicks, total_clicks / sum(total_clicks) OVER (PARTITION BY topic) AS share
    FROM targets QUALIFY place <= 10"""


def outside_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate external traffic, which cleaning filters out, by referrer and target topic."""
    return traffic.outside_referrers(
        load(spark, data_dir, "clickstream"), load_editor_labels(spark, data_dir)
    )


OUTSIDE_REFERRERS_SQL = rf"""
    WITH outside AS (
        SELECT trim(prev_title, ' ') AS referrer, {digits_sql("curr_id")} AS id,
            try_cast(regexp_extract(n, '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1) AS INTEGER) AS clicks
        FROM clickstream
        WHERE prev_id IS NULL AND {sound_id_sql("curr_id")}
            AND prev_title IS NOT NULL AND curr_title IS NOT NULL AND type IS NOT NULL)
    SELECT referrer, coalesce(topic, 'unknown') AS topic, sum(clicks)::BIGINT AS total_clicks,
        count(DISTINCT id) AS page_count, sum(clicks) / sum(sum(clicks)) OVER (PARTITION BY referrer) AS share
    FROM outside LEFT JOIN article_labels USING (id) WHERE clicks > 0 GROUP BY 1, 2"""


def missing_page_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks with no target page by title, and rank the titles that match no article."""
    return demand.missing_page_demand(
        load(spark, data_dir, "clickstream"), load_silver_articles(spark, data_dir)
    )


MISSING_PAGE_DEMAND_SQL = f"""{with_clause_sql("texts")},
    asked AS (
        SELECT trim(replace(curr_title, '_', ' '), ' ') AS title, sum({USABLE_COUNT_SQL})::BIGINT AS total_clicks,
            count(DISTINCT {digits_sql("prev_id")}) FILTER {sound_id_sql("prev_id")} AS source_count
        FROM clickstream WHERE curr_id IS NULL AND {USABLE_COUNT_SQL} > 0 AND title != '' GROUP BY 1),
    written AS (SELECT trim(replace(title, '_', ' '), ' ') AS title, min(id) AS article_id FROM texts GROUP BY 1)
    SELECT *, CASE WHEN article_id IS NULL
        THEN rank() OVER (PARTITION BY article_id IS NULL ORDER BY total_clicks DESC) END AS place
    FROM asked LEFT JOIN written USING (title)"""
