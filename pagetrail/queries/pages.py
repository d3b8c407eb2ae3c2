"""Queries for page rankings and the long-tail distribution of click counts."""

from pyspark.sql import DataFrame, SparkSession

from pagetrail.operators import long_tail, pages, sketches
from pagetrail.plans import gold
from pagetrail.queries.inputs import load_silver_edges, with_clause_sql
from pagetrail.sources.scratch import new_scratch_path
from pagetrail.sources.tables import load


def mention_counts_sql(edges: str) -> str:
    """Return SQL that counts rows per side, page and title in a table of cleaned edges."""
    return f"""
        SELECT 'prev_id' AS side, prev_id AS page_id, prev_title AS title, count(*) AS row_count
        FROM {edges} GROUP BY ALL
        UNION ALL SELECT 'curr_id', curr_id, curr_title, count(*) FROM {edges} GROUP BY ALL"""


def top_mentions_sql(edges: str) -> str:
    """Return SQL that selects the top 10 source and top 10 target pages from a table of cleaned edges."""
    return f"""
        SELECT side,
            (row_number() OVER (PARTITION BY side ORDER BY row_count DESC, page_id, title))::INTEGER AS place,
            page_id, title, row_count
        FROM ({mention_counts_sql(edges)})
        QUALIFY place <= 10"""


def most_frequent_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent source pages and the 10 most frequent target pages."""
    return gold.most_frequent_pages(
        spark, load_silver_edges(spark, data_dir), new_scratch_path(spark, "gold")
    )


MOST_FREQUENT_PAGES_SQL = with_clause_sql("edges") + top_mentions_sql("edges")


def top_prev_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 source pages in descending order of frequency."""
    return pages.top_pages(load_silver_edges(spark, data_dir), "prev")


TOP_PREV_PAGES_SQL = f"""{with_clause_sql("edges")}
    SELECT prev_id, prev_title, count(*) AS count_prev_id FROM edges GROUP BY ALL ORDER BY 3 DESC, 1, 2 LIMIT 10"""


def top_curr_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 target pages in descending order of frequency."""
    return pages.top_pages(load_silver_edges(spark, data_dir), "curr")


TOP_CURR_PAGES_SQL = f"""{with_clause_sql("edges")}
    SELECT curr_id, curr_title, count(*) AS count_curr_id FROM edges GROUP BY ALL ORDER BY 3 DESC, 1, 2 LIMIT 10"""


def page_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pages by outgoing edge count and, separately, by incoming edge count."""
    return pages.page_frequencies(load_silver_edges(spark, data_dir))


PAGE_FREQUENCIES_SQL = f"""{with_clause_sql("edges")}
    SELECT *, rank() OVER (PARTITION BY side ORDER BY row_count DESC) AS place
    FROM ({mention_counts_sql("edges")})"""


def approx_frequent_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find heavy hitters: pages accounting for about 0.2% or more of edge sources or targets."""
    return sketches.frequent_pages(load_silver_edges(spark, data_dir))


def page_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's most frequent title, with counts that reveal renames and raw id variants merged by cleaning."""
    return pages.page_directory(load(spark, data_dir, "clickstream"))


PAGE_DIRECTORY_SQL = f"""{with_clause_sql("edges")},
    mentions AS (
        SELECT prev_id AS page_id, prev_title AS title, raw_prev_id AS spelling FROM edges
        UNION ALL SELECT curr_id, curr_title, raw_curr_id FROM edges)
    SELECT page_id, first(title ORDER BY uses DESC, title) AS title, count(*) AS mention_count,
        count(DISTINCT title) AS title_count, count(DISTINCT spelling) AS spelling_count
    FROM (SELECT *, count(*) OVER (PARTITION BY page_id, title) AS uses FROM mentions)
    GROUP BY page_id"""


def long_tail_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click count at each rank, with edges ranked by descending clicks."""
    return gold.long_tail_curve(
        spark, load_silver_edges(spark, data_dir), new_scratch_path(spark, "gold")
    )


LONG_TAIL_CURVE_SQL = f"""{with_clause_sql("edges")}
    SELECT row_number() OVER (ORDER BY clicks DESC) - 1 AS edge_rank, clicks AS n
    FROM edges WHERE clicks IS NOT NULL"""


def long_tail_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-tail curve as one rank range per distinct click count."""
    return long_tail.curve_steps(
        long_tail.count_histogram(load_silver_edges(spark, data_dir))
    )


LONG_TAIL_STEPS_SQL = f"""
    SELECT n, min(edge_rank) AS rank_start, max(edge_rank) AS rank_end FROM ({LONG_TAIL_CURVE_SQL}) GROUP BY n"""


def click_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure click concentration per edge type: Gini coefficient, top 1% share and edges covering 80% of clicks."""
    return long_tail.click_concentration(load_silver_edges(spark, data_dir))


CLICK_CONCENTRATION_SQL = f"""{with_clause_sql("counted")},
    ranked AS (
        SELECT type, clicks, row_number() OVER ascending AS i, sum(clicks) OVER ascending AS up_to,
            count(*) OVER (PARTITION BY type) AS m, sum(clicks) OVER (PARTITION BY type) AS total
        FROM counted WINDOW ascending AS (PARTITION BY type ORDER BY clicks ROWS UNBOUNDED PRECEDING))
    SELECT type, m AS edge_count, total::BIGINT AS total_clicks,
        sum((2 * i - m - 1)::HUGEINT * clicks) / (m * total) AS gini,
        sum(clicks) FILTER (m - i < ceil(m / 100)) / total AS head_share,
        count(*) FILTER (5 * (total - up_to) < 4 * total) AS edges_for_80
    FROM ranked GROUP BY type, m, total"""


def long_tail_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to the long-tail curve of each edge type."""
    return long_tail.power_law_fit(load_silver_edges(spark, data_dir))


LONG_TAIL_FIT_SQL = f"""{with_clause_sql("counted")}
    SELECT type, count(*) AS edge_count, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
        regr_r2(y, x) AS r_squared
    FROM (
        SELECT type, ln(clicks) AS y, ln(row_number() OVER (PARTITION BY type ORDER BY clicks DESC)) AS x
        FROM counted)
    GROUP BY type HAVING count(DISTINCT y) > 1"""


def approx_click_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate quantiles of the click counts per edge type."""
    return sketches.click_quantiles(load_silver_edges(spark, data_dir))
