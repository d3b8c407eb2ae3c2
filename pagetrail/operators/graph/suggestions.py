"""Link prediction. Each missing link is assigned the probability of its highest-scoring path.

A path's score is the sum of a first-hop term and a second-hop term, so each page's second hops can be ranked
once and expanded only while the next one could still enter the source's top ``k``. This gives an exact top
``k`` without enumerating every pair of a hub's neighbours. Paths that score below the known lower bound on
their source's ``k``-th score are pruned before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, max_by, xxhash64

from pagetrail.functions.ids import from_page_key
from pagetrail.operators.graph.link_model import (
    PATHS_PER_NEIGHBOUR,
    build_neighbour_pairs,
    with_hop_scores,
)
from pagetrail.operators.joins import HotKeys, join_lookup
from pagetrail.operators.layout import repartition_small_input
from pagetrail.operators.ranking import top_k, with_row_number
from pagetrail.sources.scratch import ScratchTable, materialise

# Second hops are grouped into blocks of this size, so that fetching a page's top N is an equi-join.
_LEGS_PER_BLOCK = 8
# Factor by which the maximum second-hop rank grows on each pass.
_GROWTH = 8
# Number of first hops per page whose paths set the initial pruning threshold.
_SCOUTS = 3
_COULD_ENTER = "kth IS NULL OR first_leg - cost >= kth"


def suggest_links(
    edges: DataFrame, k: int = 5, routes_per_tie: int = PATHS_PER_NEIGHBOUR
) -> DataFrame:
    """Return each page's ``k`` most likely missing links, with the best path's intermediate page as ``via_id``.

    ``via_id`` is null where the suggested page already links back. ``routes_per_tie`` only limits the paths
    sampled to fit the model; suggestions are selected from all paths.
    """
    top_links = top_k_missing_links(
        with_hop_scores(build_neighbour_pairs(edges), routes_per_tie), k
    )
    return top_links.select(
        from_page_key("source").alias("page_id"),
        "place",
        from_page_key("target").alias("suggested_id"),
        from_page_key("nullif(via, target)").alias("via_id"),
        expr("1 / (1 + exp(-score)) AS probability"),
    )


def top_k_missing_links(ties: DataFrame, k: int) -> DataFrame:
    """Return each source's top ``k`` unlinked targets and the best path to each, given scored neighbour pairs."""
    ranked = with_row_number(
        ties.selectExpr("source", "target", "-second_leg AS cost"),
        "source",
        ["cost", "target"],
    )
    block_expr = f"xxhash64(source, (position - 1) DIV {_LEGS_PER_BLOCK}) AS block"
    second_hops = materialise(
        ranked.selectExpr(block_expr, "source AS middle", "position", "target", "cost")
    )
    # In the worst case a pair needs one second hop per outgoing link of its source, one for the source, and k more.
    first_hops = repartition_small_input(ties).selectExpr(
        "source",
        "target AS via",
        "first_leg",
        f"least(source_out + 1 + {k}, target_ties) AS needed",
    )
    top_links = ties.filter("sent = 0").selectExpr(
        "source", "target", "target AS via", "returned AS score"
    )
    hot_keys, offset = HotKeys(ties, "source"), 0
    kth_hops = second_hops.filter(f"position = {k}").selectExpr("middle AS via", "cost")
    first_hops = materialise(join_lookup(first_hops, kth_hops, "via", "left", hot_keys))
    seed_hops = top_k(
        first_hops, ["source"], [expr("first_leg - cost").desc(), "via"], _SCOUTS
    )
    seed_links = _best_missing(
        _routes(materialise(seed_hops.drop("cost")), second_hops, 0, _LEGS_PER_BLOCK),
        ties,
        k,
    )
    first_hops = materialise(
        join_lookup(
            first_hops.drop("cost"),
            materialise(_get_kth_score(seed_links, k)),
            "source",
            "left",
            hot_keys,
        )
    )
    while True:
        max_rank = max(_LEGS_PER_BLOCK, _GROWTH * offset)
        paths = _routes(first_hops, second_hops, offset, max_rank, _COULD_ENTER)
        top_links = materialise(
            _best_missing(paths.unionByName(top_links.drop("place")), ties, k)
        )
        next_hops = second_hops.filter(f"position = {max_rank + 1}").selectExpr(
            "middle AS via", "cost"
        )
        pending = join_lookup(
            first_hops.filter(f"needed > {max_rank}"), next_hops, "via", hot=hot_keys
        ).filter(_COULD_ENTER)
        candidates = join_lookup(
            pending.drop("kth"),
            _get_kth_score(top_links, k),
            "source",
            "left",
            hot_keys,
        ).filter(_COULD_ENTER)
        remaining = ScratchTable(candidates.select(first_hops.columns))
        if not remaining.count:
            return top_links
        first_hops = repartition_small_input(remaining.rows)
        offset = max_rank


def _get_kth_score(top_links: DataFrame, k: int) -> DataFrame:
    return top_links.filter(f"place = {k}").selectExpr("source", "score AS kth")


def _routes(
    first_hops: DataFrame,
    second_hops: DataFrame,
    offset: int,
    max_rank: int,
    kept: str = "true",
) -> DataFrame:
    """Join each first hop to the second hops it needs, from rank ``offset + 1`` through ``max_rank``."""
    last_block = f"(least(needed, {max_rank}) - 1) DIV {_LEGS_PER_BLOCK}"
    blocks = first_hops.withColumn(
        "block", expr(f"explode(sequence({offset // _LEGS_PER_BLOCK}, {last_block}))")
    )
    return (
        join_lookup(
            blocks.withColumn("block", xxhash64("via", "block")), second_hops, "block"
        )
        .filter(
            f"middle = via AND position <= needed AND target != source AND ({kept})"
        )
        .selectExpr("source", "target", "via", "first_leg - cost AS score")
    )


def _best_missing(routes: DataFrame, ties: DataFrame, k: int) -> DataFrame:
    # Existing links get an infinite score, so they win the aggregation and their pairs can be filtered out.
    existing_links = ties.filter("sent > 0").selectExpr(
        "source", "target", "target AS via", "double('inf') AS score"
    )
    pairs = routes.unionByName(existing_links).groupBy("source", "target")
    scored = pairs.agg(
        max_by("via", "score").alias("via"), F.max("score").alias("score")
    )
    return top_k(
        scored.filter("score < double('inf')"), ["source"], [desc("score"), "target"], k
    )
