"""Most probable click paths from the front page."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit

from pagetrail.functions.ids import from_page_key
from pagetrail.operators.graph.links import (
    find_top_source,
    aggregate_clicked_links,
    with_link_probabilities,
    pinned_links,
)
from pagetrail.session import bind_to_session
from pagetrail.sources.scratch import ScratchTable

# Number of relaxation steps run as one job before the result is materialised and checked for convergence.
STEPS_PER_CYCLE = 4


def find_most_probable_paths(edges: DataFrame) -> DataFrame:
    """Return the ``probability`` of the most probable path to each page reachable from the top source.

    Uses Bellman-Ford with multiplicative weights: pages whose probability improved in one step propagate it to
    their targets in the next, until no page improves.
    """
    links = aggregate_clicked_links(edges)
    with pinned_links(with_link_probabilities(links)) as join_outgoing_links:
        start = find_top_source(links).selectExpr(
            "page", "1D AS probability", "true AS rose"
        )
        reached = ScratchTable(start, rising=count_if("rose"))
        while reached.metrics["rising"]:
            reached = reached.replaced_by(
                _run_relaxation_cycle(reached.rows, join_outgoing_links)
            )
    return bind_to_session(edges.sparkSession, reached.rows).select(
        from_page_key("page").alias("page_id"), "probability"
    )


def _run_relaxation_cycle(
    reached: DataFrame, join_outgoing_links: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``STEPS_PER_CYCLE`` relaxation steps and return all pages reached so far.

    Only the frontier (pages that improved on their stored probability) is joined to the links.
    """
    previous_best = reached.selectExpr("page", "probability AS stored").hint(
        "shuffle_hash"
    )
    frontier, updates = reached.filter("rose"), []
    for step in range(1, STEPS_PER_CYCLE + 1):
        candidates = (
            join_outgoing_links(frontier)
            .groupBy("target")
            .agg(expr("max(probability * chance)"))
        )
        joined = candidates.toDF("page", "probability").join(
            previous_best, "page", "left"
        )
        frontier = joined.filter("probability > coalesce(stored, -1)").drop("stored")
        updates.append(frontier.withColumn("is_last", lit(step == STEPS_PER_CYCLE)))
    combined = reduce(
        DataFrame.union, [*updates, reached.withColumn("rose", lit(False))]
    )
    improved_in_last_step = expr(
        "max(if(is_last, probability, -1)) > max(if(is_last, -1, probability))"
    )
    return combined.groupBy("page").agg(
        F.max("probability").alias("probability"), improved_in_last_step.alias("rose")
    )
