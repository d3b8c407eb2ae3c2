"""Breadth-first traversals from seed pages, which assign each page its values on the first visit."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from pagetrail.functions.ids import from_page_key
from pagetrail.operators.cleaning import filter_edges_with_clicks
from pagetrail.operators.graph.links import (
    add_reverse_links,
    find_top_source,
    to_keyed_edges,
    linked_pages,
)
from pagetrail.operators.joins import HotKeys, join_lookup
from pagetrail.operators.layout import task_count
from pagetrail.sources.scratch import ScratchTable, materialise

LEVELS_PER_PRUNING = 4


def click_depth(edges: DataFrame) -> DataFrame:
    """Return each page's distance in clicks from the busiest source, and its smallest shortest-path predecessor."""
    links = materialise(
        to_keyed_edges(edges).groupBy("source", "target").agg(count("*").alias("edges"))
    )
    root = find_top_source(links).selectExpr("page", "bigint(NULL) AS via")
    visited = breadth_first_search(
        links.select("source", "target"), root, _select_min_source
    )
    pages = linked_pages(links).join(visited, "page", "left")
    return pages.select(
        from_page_key("page").alias("page_id"),
        col("wave").alias("depth"),
        from_page_key("via").alias("via_id"),
    )


def _select_min_source(offers: DataFrame) -> DataFrame:
    return offers.groupBy(col("target").alias("page")).agg(F.min("source").alias("via"))


def propagate_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagate topics from labelled pages over the undirected click graph.

    Each page is assigned the topic it shares the most clicks with among previously visited neighbours, and is
    never relabelled. ``round_no`` is its distance from the nearest labelled page.
    """
    clicks = add_reverse_links(
        to_keyed_edges(filter_edges_with_clicks(edges), "clicks")
    )
    links = materialise(
        clicks.groupBy("source", "target").agg(F.sum("clicks").alias("clicks"))
    )
    pages = (
        links.selectExpr("source AS page")
        .distinct()
        .withColumn("id", from_page_key("page"))
    )
    visited = breadth_first_search(
        links, pages.join(labels, "id").select("page", "topic"), _select_topic_by_clicks
    )
    return pages.join(visited, "page", "left").selectExpr(
        "id AS page_id", "topic", "wave AS round_no"
    )


def _select_topic_by_clicks(offers: DataFrame) -> DataFrame:
    votes = offers.groupBy("target", "topic").agg(F.sum("clicks").alias("clicks"))
    return votes.groupBy(col("target").alias("page")).agg(
        expr("min(struct(-clicks, topic)).topic AS topic")
    )


def breadth_first_search(
    links: DataFrame, seeds: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return every ``page`` reachable from the seeds, with its values and its BFS level as ``wave``.

    ``aggregate`` receives the frontier's outgoing links joined with its values, and returns one row of new
    values per ``page``. Only the frontier is expanded. Links to visited pages are pruned periodically, so the
    long tail of a search reads very little, and completed levels are compacted into a few tables.
    """
    hot_keys = HotKeys(links, "source")
    frontier = ScratchTable(seeds)
    compacted, recent_levels = [], {0: frontier}
    while frontier.count:
        visited = _union_levels(recent_levels).select("page")
        depth = max(recent_levels) + 1
        messages = join_lookup(
            links,
            frontier.rows.withColumnRenamed("page", "source"),
            "source",
            hot=hot_keys,
        )
        frontier = ScratchTable(aggregate(messages).join(visited, "page", "left_anti"))
        if frontier.count and len(recent_levels) == LEVELS_PER_PRUNING:
            links = materialise(
                join_lookup(links, visited.toDF("target"), "target", "left_anti")
            )
            compacted, recent_levels = _compact_levels(compacted, recent_levels), {}
        recent_levels[depth] = frontier
    return reduce(
        DataFrame.union,
        [table.rows for table in compacted],
        _union_levels(recent_levels),
    )


def _union_levels(levels: dict[int, ScratchTable]) -> DataFrame:
    return reduce(
        DataFrame.union,
        [level.rows.withColumn("wave", lit(depth)) for depth, level in levels.items()],
    )


def _compact_levels(
    compacted: list[ScratchTable], levels: dict[int, ScratchTable]
) -> list[ScratchTable]:
    """Merge levels and similarly sized earlier tables into one. Each table stays over twice the size of the next."""
    tables, to_merge = list(compacted), []
    while tables and tables[-1].count <= 2 * sum(
        table.count for table in (*levels.values(), *to_merge)
    ):
        to_merge.append(tables.pop())
    merged = reduce(
        DataFrame.union, [table.rows for table in to_merge], _union_levels(levels)
    )
    tables.append(ScratchTable(merged.coalesce(task_count(merged))))
    for table in (*levels.values(), *to_merge):
        table.discard()
    return tables
