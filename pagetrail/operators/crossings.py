"""Topic-to-topic click transitions, for both learned and editor-assigned topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log1p,
    when,
)

from pagetrail.functions.numbers import parse_click_count
from pagetrail.operators.articles import count_incoming_edges
from pagetrail.operators.cleaning import filter_edges_with_clicks
from pagetrail.operators.joins import join_lookup
from pagetrail.operators.labels import UNKNOWN_TOPIC, with_label
from pagetrail.operators.layout import fits_broadcast
from pagetrail.sources.scratch import ScratchTable, materialise


def _with_parsed_clicks(edges: DataFrame) -> DataFrame:
    return edges.select(
        "prev_id", "curr_id", coalesce(parse_click_count(), lit(0)).alias("n")
    )


def aggregate_link_totals(edges: DataFrame) -> DataFrame:
    """Materialise the ``edge_count`` and the sum of valid ``n`` values per ``prev_id`` and ``curr_id``."""
    links = _with_parsed_clicks(edges).groupBy("prev_id", "curr_id")
    return materialise(links.agg(count("*").alias("edge_count"), F.sum("n").alias("n")))


def arrival_weighted_transitions(links: DataFrame, articles: DataFrame) -> DataFrame:
    """Aggregate clicks between topics, weighting each edge by the arrivals at its source page.

    ``links`` comes from :func:`aggregate_link_totals`, and ``articles`` has each article's ``id`` and ``topic``.
    An arrival is an edge joined to one article of its target page. Each arrival is left-joined to all arrivals at
    its source, with a null ``previous_topic`` if there are none, and contributes its ``n`` once per joined row.

    That self-join would produce in-degree times out-degree rows per page. Only the match count is needed, so each
    page's arrivals and departures are pre-aggregated by topic and the totals multiplied. For hub pages on a large
    site the products overflow 64 bits, so ``match_count`` and ``total_n`` are decimals.
    """
    pages = materialise(
        articles.groupBy("id", "topic")
        .agg(count("*").alias("articles"))
        .join(count_incoming_edges(links, "edge_count"), "id")
    )
    targets = pages.selectExpr("id AS curr_id", "topic AS current_topic", "articles")
    outgoing_totals = (
        join_lookup(links, targets, "curr_id")
        .groupBy("prev_id", "current_topic")
        .agg(
            expr("sum(articles * edge_count) AS departures"),
            expr("sum(articles * n) AS clicks"),
        )
    )
    sources = pages.selectExpr(
        "id AS prev_id",
        "topic AS previous_topic",
        "articles * incoming_edges AS arrivals",
    )
    arrival_weight = coalesce("arrivals", lit(1)).cast("decimal(19, 0)")
    return (
        outgoing_totals.join(sources, "prev_id", "left")
        .groupBy("previous_topic", "current_topic")
        .agg(
            F.sum(col("departures") * arrival_weight).alias("match_count"),
            F.sum(col("clicks") * arrival_weight).alias("total_n"),
        )
    )


def aggregate_by_topic_pair(
    edges: DataFrame,
    page_topics: DataFrame,
    value_col: str,
    default: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``edge_count`` and the sum of ``value_col`` per ``previous_topic`` and ``current_topic``.

    ``page_topics`` has one ``topic`` per ``id``; unmatched pages get ``default``. Edges are pre-aggregated right
    after joining the target topic, which reduces even a hot key such as the front page to one row per topic.
    """

    def sum_by(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*by, *keys).agg(
            F.sum("edge_count").alias("edge_count"), F.sum(value_col).alias(value_col)
        )

    links = edges.selectExpr(*by, "prev_id", "curr_id", "1 AS edge_count", value_col)
    if not fits_broadcast(page_topics):
        # The join will shuffle, so pre-aggregate duplicate edges.
        links = materialise(sum_by(links, "prev_id", "curr_id"))
    with_target_topic = with_label(
        links, page_topics, "curr_id", "current_topic", default
    )
    per_source = sum_by(with_target_topic, "prev_id", "current_topic")
    with_both_topics = with_label(
        per_source, page_topics, "prev_id", "previous_topic", default, may_be_hot=False
    )
    return sum_by(with_both_topics, "previous_topic", "current_topic")


def edge_topic_transitions(edges: DataFrame, page_topics: DataFrame) -> DataFrame:
    """Aggregate clicks between topics, counting each edge once. ``page_topics`` has one ``topic`` per ``id``.

    Edges whose target has no topic are dropped; edges whose source has none get a null ``previous_topic``.
    """
    totals = aggregate_by_topic_pair(_with_parsed_clicks(edges), page_topics, "n")
    return totals.filter("current_topic IS NOT NULL").withColumnRenamed("n", "total_n")


def transition_probabilities(edges: DataFrame, page_topics: DataFrame) -> DataFrame:
    """Compute each topic pair's transition probability and its lift over the target topic's overall click share."""
    totals = aggregate_by_topic_pair(
        filter_edges_with_clicks(edges), page_topics, "clicks", UNKNOWN_TOPIC
    )
    transitions = ScratchTable(
        totals.withColumnRenamed("clicks", "total_clicks"), clicks=F.sum("total_clicks")
    )
    outgoing_clicks = F.sum("total_clicks").over(Window.partitionBy("previous_topic"))
    incoming_clicks = F.sum("total_clicks").over(Window.partitionBy("current_topic"))
    shares = transitions.rows.withColumn("share", col("total_clicks") / outgoing_clicks)
    return shares.withColumn(
        "lift", col("share") / (incoming_clicks / lit(transitions.metrics["clicks"]))
    )


def heat_map_cells(transitions: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Expand transitions to a dense grid over the ``topics`` present, with zero-filled ``total_n`` and its ``log_n``."""
    # Explode each cell across all topics in its row, with a null total for the other topics.
    cell_total = when(col("column") == col("current_topic"), col("total_n"))
    grid = (
        transitions.withColumn("column", explode(array_distinct(lit(list(topics)))))
        .groupBy("previous_topic", col("column").alias("current_topic"))
        .agg(F.sum(cell_total).alias("total_n"))
    )
    is_topic_present = count("total_n").over(Window.partitionBy("current_topic")) > 0
    cells = (
        grid.withColumn("occurs", is_topic_present)
        .filter("occurs")
        .drop("occurs")
        .fillna({"total_n": 0})
    )
    return cells.withColumn("log_n", log1p("total_n"))


def transition_matrix(
    transitions: DataFrame, topics: Sequence[str], log_scale: bool = False
) -> DataFrame:
    """Pivot transitions that end in ``topics`` to one row per ``previous_topic`` and a zero-filled column per topic."""
    matrix = (
        transitions.filter(col("current_topic").isin(*topics))
        .groupBy("previous_topic")
        .pivot("current_topic", list(topics))
        .sum("total_n")
    )
    totals = {topic: coalesce(f"`{topic}`", lit(0)) for topic in topics}
    return matrix.withColumns(
        {topic: log1p(total) if log_scale else total for topic, total in totals.items()}
    )
