"""Graph queries over the click edges."""

from pyspark.sql import DataFrame, SparkSession

from pagetrail.operators.graph import (
    communities,
    components,
    related,
    routes,
    suggestions,
    walks,
    waves,
)
from pagetrail.operators.labels import with_label
from pagetrail.queries.inputs import (
    load_editor_labels,
    load_silver_edges,
    with_clause_sql,
)


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank: each page's stationary probability in a random walk over the click graph."""
    return walks.page_rank(load_silver_edges(spark, data_dir))


def page_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the click graph to identify isolated groups of pages."""
    return components.find_page_components(load_silver_edges(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's distance in clicks from the front page."""
    return waves.click_depth(load_silver_edges(spark, data_dir))


def likeliest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of the most probable click path from the front page to each reachable page."""
    return routes.find_most_probable_paths(load_silver_edges(spark, data_dir))


def label_spreading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer topics for unlabelled pages by label propagation over the click edges, excluding held-out labels."""
    seed_labels = load_editor_labels(spark, data_dir).filter("NOT held_out")
    return waves.propagate_labels(load_silver_edges(spark, data_dir), seed_labels)


def page_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the click graph. Editor labels are joined for comparison only."""
    assignments = communities.detect_page_communities(
        load_silver_edges(spark, data_dir)
    )
    labelled = with_label(
        assignments, load_editor_labels(spark, data_dir), "page_id", may_be_hot=False
    )
    return labelled.select("page_id", "label", "community_id", "community_size")


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page pairs with at least 3 shared sources and a source-set Jaccard similarity of at least 0.5."""
    return related.find_related_pages(load_silver_edges(spark, data_dir))


RELATED_PAGES_SQL = f"""{with_clause_sql("edges")},
    sources AS (
        SELECT prev_id, curr_id, count(*) OVER (PARTITION BY curr_id) AS size
        FROM edges WHERE prev_id != curr_id GROUP BY prev_id, curr_id)
    SELECT a.curr_id AS page_a, b.curr_id AS page_b, count(*) AS shared_sources,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sources a JOIN sources b ON a.prev_id = b.prev_id AND a.curr_id < b.curr_id
    GROUP BY a.curr_id, b.curr_id, a.size, b.size
    HAVING shared_sources >= 3 AND similarity >= 0.5"""


def link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to 5 new link targets for each page."""
    return suggestions.suggest_links(load_silver_edges(spark, data_dir))
