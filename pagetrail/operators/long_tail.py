"""Long-tail analysis: the rank-frequency distribution of edge click counts.

To avoid sorting the edges, they are aggregated by click count, which needs only a small shuffle. Ranks are then
derived from running totals over that histogram.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regr_intercept, regr_r2, regr_slope

from pagetrail.functions.numbers import parse_click_count
from pagetrail.operators.cleaning import filter_edges_with_clicks
from pagetrail.operators.layout import task_count
from pagetrail.operators.ranking import with_running_totals
from pagetrail.sources.scratch import materialise

RANKS_PER_CHUNK = 2**16


def count_histogram(edges: DataFrame) -> DataFrame:
    """Return the ``count`` of edges per integer ``n``. Edges with an invalid ``n`` are counted under null."""
    raw_counts = edges.groupBy("n").count()
    return raw_counts.groupBy(parse_click_count().alias("n")).agg(
        F.sum("count").alias("count")
    )


def curve_steps(histogram: DataFrame) -> DataFrame:
    """Run-length encode the rank curve: return the first and last zero-based rank per ``n``, ranked descending."""
    steps = with_running_totals(
        histogram.filter("n IS NOT NULL"), [], "n", {"rank_start": "count"}
    )
    return steps.selectExpr("n", "rank_start", "rank_start + count - 1 AS rank_end")


def expand_steps(
    steps: DataFrame, tasks: int, ranks_per_piece: int = RANKS_PER_CHUNK
) -> DataFrame:
    """Explode each step into one row per ``edge_rank`` from ``rank_start`` to ``rank_end``.

    Rank ranges are first split into chunks and distributed across ``tasks`` partitions.
    """
    other_columns = [
        name for name in steps.columns if name not in ("rank_start", "rank_end")
    ]
    chunks = steps.withColumn(
        "rank_start",
        expr(f"explode(sequence(rank_start, rank_end, {ranks_per_piece}))"),
    )
    ranks = f"sequence(rank_start, least(rank_end, rank_start + {ranks_per_piece - 1}))"
    return chunks.repartition(tasks).selectExpr(
        f"explode({ranks}) AS edge_rank", *other_columns
    )


def _steps_per_type(edges: DataFrame) -> DataFrame:
    """Return ``edges`` and ``volume`` per type and click count, with running totals over higher click counts."""
    raw_counts = filter_edges_with_clicks(edges.groupBy("type", "n").count())
    histogram = raw_counts.groupBy("type", "clicks").agg(F.sum("count").alias("edges"))
    totals = {"edges_above": "edges", "volume_above": "volume"}
    return with_running_totals(
        histogram.selectExpr("*", "edges * clicks AS volume"),
        ["type"],
        "clicks",
        totals,
    )


def click_concentration(edges: DataFrame) -> DataFrame:
    """Compute click concentration metrics per edge type.

    These are the Gini coefficient, the click share of the top 1% of edges, and the number of edges that account
    for 80% of clicks.
    """
    steps = materialise(_steps_per_type(edges))
    totals = steps.groupBy("type").agg(
        F.sum("edges").alias("edge_count"), F.sum("volume").alias("total_clicks")
    )
    # Each edge's clicks are added once per edge with fewer clicks and subtracted once per edge with more.
    # Cast to decimal because these products can overflow 64 bits.
    gini_term = (
        "CAST(volume AS decimal(19, 0)) * (edge_count - edges - 2 * edges_above)"
    )
    edges_in_head = "greatest(0, least(edges, (edge_count + 99) DIV 100 - edges_above))"
    remaining_clicks = "total_clicks - total_clicks DIV 5 - volume_above"
    return (
        steps.join(totals, "type")
        .groupBy("type", "edge_count", "total_clicks")
        .agg(
            expr(f"double(sum({gini_term})) / edge_count / total_clicks AS gini"),
            expr(f"sum({edges_in_head} * clicks) / total_clicks AS head_share"),
            expr(
                f"sum(greatest(0, least(edges, ({remaining_clicks} + clicks - 1) DIV clicks))) AS edges_for_80"
            ),
        )
    )


def power_law_fit(edges: DataFrame) -> DataFrame:
    """Fit ln(clicks) on ln(rank) by least squares for each edge type with at least two distinct click counts."""
    steps = _steps_per_type(edges).selectExpr(
        "type",
        "ln(clicks) AS y",
        "edges_above + 1 AS rank_start",
        "edges_above + edges AS rank_end",
    )
    fits = (
        expand_steps(steps, task_count(edges))
        .selectExpr("type", "y", "ln(edge_rank) AS x")
        .groupBy("type")
        .agg(
            expr("count(*) AS edge_count"),
            regr_slope("y", "x").alias("slope"),
            regr_intercept("y", "x").alias("intercept"),
            regr_r2("y", "x").alias("r_squared"),
            expr("min(y) < max(y) AS varies"),
        )
    )
    return fits.filter("varies").drop("varies")
