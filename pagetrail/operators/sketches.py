"""Approximate aggregations using mergeable sketches, so shuffle size does not grow with key cardinality."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    struct,
    xxhash64,
)

from pagetrail.functions.dates import utc_date
from pagetrail.functions.numbers import parse_click_count
from pagetrail.functions.text import tokenize
from pagetrail.operators.labels import UNKNOWN_TOPIC, with_label
from pagetrail.operators.layout import repartition_small_input
from pagetrail.operators.pages import explode_mentions

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14
_KLL_K = 2**15
_PARTITIONS_PER_MERGE = 512


def _merge_group() -> Column:
    """Return the grouping key for a two-stage merge, so no task receives a sketch from every input partition."""
    return expr(f"spark_partition_id() DIV {_PARTITIONS_PER_MERGE}")


def frequent_pages(edges: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters per side: all pages with at least ``min_share`` of the edges, and none below half that.

    The count error is less than ``min_share / 4`` of the total number of edges.
    """
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(16 / min_share)
    partial_sketches = (
        explode_mentions(edges)
        .withColumn("merge_group", _merge_group())
        .groupBy("side", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(page_id, {max_tracked}) AS sketch"),
            expr("count(*) AS edges"),
        )
    )
    merged = partial_sketches.groupBy("side").agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("edges").alias("edges"),
    )
    estimates = merged.selectExpr(
        "side",
        "edges",
        f"inline(approx_top_k_estimate(sketch, {k})) AS (page_id, approx_count)",
    )
    return estimates.filter(f"approx_count >= {0.75 * min_share}D * edges").drop(
        "edges"
    )


def click_quantiles(
    edges: DataFrame, per_mille: Sequence[int] = (250, 500, 900, 990, 999)
) -> DataFrame:
    """Estimate quantiles of valid ``n`` values per edge type, with a rank error within about 0.01%."""
    values = edges.select("type", parse_click_count().alias("n")).dropna(subset="n")
    grouped = values.withColumn("merge_group", _merge_group()).groupBy(
        "type", "merge_group"
    )
    partial_sketches = grouped.agg(kll_sketch_agg_bigint("n", _KLL_K).alias("sketch"))
    merged = partial_sketches.groupBy("type").agg(
        kll_merge_agg_bigint("sketch", _KLL_K).alias("sketch")
    )
    estimates = merged.select(
        "type",
        kll_sketch_get_n_bigint("sketch").alias("edge_count"),
        lit(list(per_mille)).alias("per_mille"),
        kll_sketch_get_quantile_bigint(
            "sketch", lit([rank / 1000 for rank in per_mille])
        ).alias("approx_n"),
    )
    quantiles = estimates.select(
        "type", "edge_count", inline(arrays_zip("per_mille", "approx_n"))
    )
    return quantiles.selectExpr(
        "type", "per_mille", "edge_count", "int(approx_n) AS approx_n"
    )


def _distinct_sketches(df: DataFrame, group_col: str, item: Column) -> DataFrame:
    """Return each group's exact row ``count`` and a HyperLogLog ``sketch`` of its distinct items."""
    partial_sketches = (
        df.withColumn("merge_group", _merge_group())
        .groupBy(group_col, "merge_group")
        .agg(
            expr("count(*) AS count"),
            hll_sketch_agg(xxhash64(item), _HLL_BITS).alias("sketch"),
        )
    )
    return partial_sketches.groupBy(group_col).agg(
        F.sum("count").alias("count"), hll_union_agg("sketch").alias("sketch")
    )


def active_links(reports: DataFrame) -> DataFrame:
    """Count reports per UTC date and estimate the distinct links for that day and its trailing 7-day window."""
    dated = reports.filter("counted_at IS NOT NULL").withColumn(
        "day", utc_date("counted_at")
    )
    daily_sketches = _distinct_sketches(dated, "day", struct("prev_id", "curr_id"))
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(expr("date_add(day, age) AS click_date"))
        .agg(
            expr("sum(count) FILTER (WHERE age = 0) AS report_count"),
            expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS day_links"
            ),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS week_links"),
        )
        .filter("report_count IS NOT NULL")
    )


def vocabulary_sizes(articles: DataFrame, labels: DataFrame) -> DataFrame:
    """Count tokens and estimate vocabulary size per topic, with a grand total row whose topic is null."""
    labelled = with_label(articles, labels, name="topic", default=UNKNOWN_TOPIC).select(
        "topic", "text"
    )
    occurrences = repartition_small_input(labelled).select(
        "topic", explode(tokenize("text")).alias("token")
    )
    topic_sketches = _distinct_sketches(occurrences, "topic", col("token"))
    default_total = articles.sparkSession.range(0, 1, 1, 1).selectExpr(
        "string(NULL) AS topic", "0L AS count"
    )
    return (
        topic_sketches.withColumn("topic", expr("explode(array(topic, NULL))"))
        .unionByName(default_total, allowMissingColumns=True)
        .groupBy("topic")
        .agg(
            F.sum("count").alias("token_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_vocabulary"),
        )
    )
