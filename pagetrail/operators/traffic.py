"""Incoming and outgoing click traffic per page."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, try_divide

from pagetrail.operators.cleaning import clean_external_edges, filter_edges_with_clicks
from pagetrail.operators.labels import UNKNOWN_TOPIC, with_label
from pagetrail.operators.ranking import top_k
from pagetrail.sources.scratch import materialise


def aggregate_link_clicks(edges: DataFrame) -> DataFrame:
    """Sum ``clicks`` by ``prev_id`` and ``curr_id``, across types, titles and dumps."""
    return (
        filter_edges_with_clicks(edges)
        .groupBy("prev_id", "curr_id")
        .agg(F.sum("clicks").alias("clicks"))
    )


def page_traffic(edges: DataFrame) -> DataFrame:
    """Return each page's incoming and outgoing clicks, distinct source and target counts, and out/in click ratio."""
    endpoints = aggregate_link_clicks(edges).selectExpr(
        "stack(2, curr_id, clicks, 0L, prev_id, 0L, clicks) AS (page_id, arriving, leaving)"
    )
    traffic = endpoints.groupBy("page_id").agg(
        F.sum("arriving").alias("in_clicks"),
        F.sum("leaving").alias("out_clicks"),
        expr("count_if(arriving > 0) AS source_count"),
        expr("count_if(leaving > 0) AS target_count"),
    )
    return traffic.withColumn("onward_ratio", try_divide("out_clicks", "in_clicks"))


def _sum_outgoing_clicks(links: DataFrame) -> DataFrame:
    return links.groupBy("prev_id").agg(F.sum("clicks").alias("leaving"))


def top_next_pages(edges: DataFrame, k: int = 5) -> DataFrame:
    """Return each page's ``k`` most clicked targets, with their share of its outgoing clicks."""
    links = aggregate_link_clicks(edges)
    top_links = top_k(links, ["prev_id"], [desc("clicks"), "curr_id"], k)
    return top_links.join(_sum_outgoing_clicks(links), "prev_id").selectExpr(
        "prev_id",
        "place",
        "curr_id",
        "clicks AS total_clicks",
        "clicks / leaving AS share",
    )


def reciprocal_links(edges: DataFrame) -> DataFrame:
    """Return page pairs with clicks in both directions. ``balance`` is the smaller count divided by the larger."""
    pairs = (
        filter_edges_with_clicks(edges)
        .groupBy(
            expr("least(prev_id, curr_id) AS page_a"),
            expr("greatest(prev_id, curr_id) AS page_b"),
        )
        .agg(
            expr("sum(if(prev_id < curr_id, clicks, 0)) AS clicks_ab"),
            expr("sum(if(prev_id > curr_id, clicks, 0)) AS clicks_ba"),
        )
    )
    return pairs.filter("clicks_ab > 0 AND clicks_ba > 0").selectExpr(
        "*", "least(clicks_ab, clicks_ba) / greatest(clicks_ab, clicks_ba) AS balance"
    )


def two_step_paths(edges: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` two-hop paths of three distinct pages for each middle page.

    Paths are ranked by the product of the clicks on both hops, so the top paths use the top links. The path
    using a page's ``i``-th incoming and ``j``-th outgoing link ranks last among ``i * j`` candidates, of which
    at most ``min(i, j)`` are cycles. Joining only the top ``k + 1`` links on each side is therefore exact, and
    a high-degree page costs no more than any other.
    """
    links = materialise(aggregate_link_clicks(edges))
    non_self_links = links.filter("prev_id != curr_id")
    incoming = top_k(
        non_self_links, ["curr_id"], [desc("clicks"), "prev_id"], k + 1
    ).selectExpr(
        "prev_id AS first_id",
        "curr_id AS middle_id",
        "clicks AS entering",
        "place AS i",
    )
    outgoing = (
        top_k(non_self_links, ["prev_id"], [desc("clicks"), "curr_id"], k + 1)
        .join(_sum_outgoing_clicks(links), "prev_id")
        .selectExpr(
            "prev_id AS middle_id",
            "curr_id AS last_id",
            "clicks",
            "leaving",
            "place AS j",
        )
    )
    paths = (
        incoming.join(outgoing, "middle_id")
        .filter(f"first_id != last_id AND i * j - least(i, j) <= {k}")
        .withColumn("strength", expr("CAST(entering AS decimal(19, 0)) * clicks"))
    )
    return top_k(
        paths, ["middle_id"], [desc("strength"), "first_id", "last_id"], k
    ).selectExpr(
        "middle_id",
        "place",
        "first_id",
        "last_id",
        "double(strength) / leaving AS expected_clicks",
    )


def top_pages_per_topic(edges: DataFrame, labels: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most clicked pages per topic, with their share of the topic's incoming clicks."""
    # min() on strings requires a sort aggregate, so pre-aggregate with a hash aggregate to reduce its input.
    title_clicks = (
        filter_edges_with_clicks(edges)
        .groupBy("curr_id", "curr_title")
        .agg(F.sum("clicks").alias("clicks"))
    )
    page_clicks = title_clicks.groupBy(expr("curr_id AS page_id")).agg(
        F.min("curr_title").alias("title"), F.sum("clicks").alias("total_clicks")
    )
    labelled = materialise(
        with_label(
            page_clicks, labels, "page_id", "topic", UNKNOWN_TOPIC, may_be_hot=False
        )
    )
    totals = labelled.groupBy("topic").agg(F.sum("total_clicks").alias("topic_clicks"))
    top_pages = top_k(labelled, ["topic"], [desc("total_clicks"), "page_id"], k)
    return top_pages.join(totals, "topic").selectExpr(
        "topic",
        "place",
        "page_id",
        "title",
        "total_clicks",
        "total_clicks / topic_clicks AS share",
    )


def outside_referrers(clickstream: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate bronze click rows by external referrer and target topic."""
    landing_clicks = (
        filter_edges_with_clicks(clean_external_edges(clickstream))
        .groupBy(expr("prev_title AS referrer"), "curr_id")
        .agg(F.sum("clicks").alias("clicks"))
    )
    totals = (
        with_label(landing_clicks, labels, "curr_id", "topic", UNKNOWN_TOPIC)
        .groupBy("referrer", "topic")
        .agg(F.sum("clicks").alias("total_clicks"), expr("count(*) AS page_count"))
    )
    referrer_total = F.sum("total_clicks").over(Window.partitionBy("referrer"))
    return totals.withColumn("share", col("total_clicks") / referrer_total)
