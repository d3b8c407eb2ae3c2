"""Helpers for links, the edge list format used by graph jobs: rows of ``source`` and ``target`` page keys."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from pagetrail.functions.ids import to_page_key
from pagetrail.operators.cleaning import filter_edges_with_clicks
from pagetrail.operators.joins import HotKeys, join_lookup
from pagetrail.session import bind_to_session, shuffle_partitions, clone_session
from pagetrail.sources.scratch import ScratchTable, materialise

LINKS_PER_TASK = 1_000_000

# Every iteration over pinned links has the same plan, so re-optimising it at runtime gains nothing.
# Omitting the codegen stage id from class names lets all iterations share one compiled class.
_ITERATIVE_JOB_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


def to_keyed_edges(edges: DataFrame, *columns: Column | str) -> DataFrame:
    """Convert edges to ``source`` and ``target`` page keys, plus any extra ``columns``."""
    return edges.select(
        to_page_key("prev_id").alias("source"),
        to_page_key("curr_id").alias("target"),
        *columns,
    )


def add_reverse_links(links: DataFrame) -> DataFrame:
    """Return every link in both directions."""
    other_cols = [name for name in links.columns if name not in ("source", "target")]
    return links.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", *other_cols
    )


def to_undirected(links: DataFrame) -> DataFrame:
    """Deduplicate links to one per unordered page pair, with the smaller key as ``source``."""
    return links.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    ).distinct()


def find_hubs(links: ScratchTable) -> HotKeys:
    """Find the hot keys across both endpoints of materialised links, for reuse by all joins on those links."""
    return HotKeys(add_reverse_links(links.rows), "source", count=2 * links.count)


def estimate_task_count(links: ScratchTable) -> int:
    """Estimate the tasks for a pass over the links: one per core or more, capped at the shuffle partition count."""
    spark = links.rows.sparkSession
    return min(
        max(spark.sparkContext.defaultParallelism, links.count // LINKS_PER_TASK),
        shuffle_partitions(spark),
    )


def linked_pages(links: DataFrame) -> DataFrame:
    """Return each distinct ``page`` that appears as a source or target."""
    return links.selectExpr("stack(2, source, target) AS page").distinct()


def find_top_source(links: DataFrame) -> DataFrame:
    """Return the ``page`` with the most outgoing ``edges`` (usually the front page), breaking ties by smallest id."""
    totals = links.groupBy(col("source").alias("page")).agg(
        F.sum("edges").alias("edges")
    )
    return totals.orderBy(desc("edges"), "page").limit(1).select("page")


def aggregate_clicked_links(edges: DataFrame) -> DataFrame:
    """Aggregate edges that have clicks into materialised links with ``edges`` and ``clicks`` totals."""
    links = to_keyed_edges(filter_edges_with_clicks(edges), "clicks").groupBy(
        "source", "target"
    )
    return materialise(
        links.agg(count("*").alias("edges"), F.sum("clicks").alias("clicks"))
    )


def with_link_probabilities(links: DataFrame) -> DataFrame:
    """Compute each link's transition probability, ``chance``, as its share of the source's outgoing clicks."""
    totals = links.groupBy("source").agg(F.sum("clicks").alias("leaving"))
    return join_lookup(links, totals, "source").selectExpr(
        "source", "target", "clicks / leaving AS chance"
    )


def create_iteration_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Clone the session and configure it for iterative jobs with ``num_partitions`` shuffle partitions."""
    return clone_session(
        spark,
        {**_ITERATIVE_JOB_CONF, "spark.sql.shuffle.partitions": str(num_partitions)},
    )


@contextmanager
def pinned_links(links: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Partition and cache links for iterative message passing.

    Yields a function that joins a DataFrame keyed by ``page`` to those pages' outgoing links. The links are
    partitioned and cached once, with hub pages salted across tasks, so each iteration shuffles only its
    messages. Cached partitions lost to executor failure are recomputed from the materialised links.

    Iterations run in a separate session so its config does not affect other jobs. Use ``bind_to_session`` to bind
    results to the original session.
    """
    link_table = ScratchTable(links)
    links_df, join_keys = bind_to_session(
        create_iteration_session(links.sparkSession, estimate_task_count(link_table)),
        link_table.rows,
    ), ["source"]
    # Salting adds a second shuffle per iteration, so only salt hubs that would double a task's workload.
    hubs = HotKeys(link_table.rows, "source", tolerated=1, count=link_table.count)
    if hubs.salts:
        links_df, join_keys = hubs.salted(links_df, "source"), ["source", "salt"]
    cached_links = links_df.repartition(*join_keys).persist()

    def join_outgoing_links(pages: DataFrame) -> DataFrame:
        sources = pages.withColumnRenamed("page", "source")
        if hubs.salts:
            sources = hubs.copied_per_salt(sources, "source")
        return cached_links.join(sources.hint("shuffle_hash"), join_keys)

    try:
        yield join_outgoing_links
    finally:
        cached_links.unpersist()
        link_table.discard()
