"""Page community detection using the Louvain method (Blondel et al., 2008) with parallel node moves."""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, max_by, pmod, when, xxhash64

from pagetrail.operators.graph.components import find_connected_components
from pagetrail.operators.graph.groups import (
    map_links_to_groups,
    compose_levels,
    label_groups,
    with_endpoint_groups,
)
from pagetrail.operators.graph.links import (
    add_reverse_links,
    find_hubs,
    to_keyed_edges,
    pinned_links,
    to_undirected,
)
from pagetrail.operators.joins import HotKeys, join_lookup
from pagetrail.session import bind_to_session
from pagetrail.sources.scratch import ScratchTable

# Parallel moves can cancel out, so a single sweep without improvement does not end a level.
_MAX_STALLED_SWEEPS = 2
# One in N nodes skips each sweep so that neighbours do not keep swapping groups.
_MOVE_SKIP_MODULUS = 4
# When gains are within this relative margin, all nodes prefer the same groups, which helps those groups grow.
_SELECTION_BIAS = 0.05


def detect_page_communities(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Label each linked page with its community's id (the smallest page id) and size.

    Links are undirected and unweighted. In each sweep, pages move to the neighbouring community with the highest
    modularity gain; the resulting communities become the nodes of the next level. Sweeps and levels both repeat
    until modularity improves by at most ``tolerance``. Moves can disconnect a community, so each final community
    is split into its connected components.
    """
    pairs = ScratchTable(
        to_undirected(to_keyed_edges(edges.filter("prev_id != curr_id")))
    )
    internal_links = add_reverse_links(pairs.rows)
    hubs = find_hubs(pairs)
    levels = (
        _build_community_levels(internal_links, hubs, 2 * pairs.count, tolerance)
        if pairs.count
        else []
    )
    if levels:
        # Replace inter-community links with self-loops to retain pages that have no other links.
        internal_links = add_reverse_links(
            with_endpoint_groups(pairs.rows, compose_levels(levels), hubs)
        ).selectExpr(
            "source", "if(source_group = target_group, target, source) AS target"
        )
    return label_groups(find_connected_components(internal_links), "community")


def _build_community_levels(
    links: DataFrame, hubs: HotKeys, total_degree: int, tolerance: float
) -> list[DataFrame]:
    """Return successively coarser group assignments, or an empty list if none improves on a single community."""
    links = links.withColumn("weight", lit(1))
    nodes = _compute_node_stats(links, total_degree)
    levels, modularity = [], 0.0
    while True:
        groups = _move_nodes(links, nodes.rows, hubs, total_degree, tolerance)
        by_group_pair = map_links_to_groups(links, groups, hubs).groupBy(
            "source", "target"
        )
        contracted = ScratchTable(by_group_pair.agg(F.sum("weight").alias("weight")))
        links = contracted.rows
        hubs = find_hubs(contracted)
        nodes = _compute_node_stats(links, total_degree)
        gain = nodes.metrics["modularity"] - modularity
        if gain > 0:
            levels.append(groups)
            modularity += gain
        if gain <= tolerance:
            return levels


def _compute_node_stats(links: DataFrame, total_degree: int) -> ScratchTable:
    """Compute the ``degree`` of each ``page`` and the ``modularity`` with every node in its own community."""
    nodes = links.groupBy(col("source").alias("page")).agg(
        F.sum("weight").alias("degree"),
        expr("sum(if(source = target, weight, 0)) AS inner_weight"),
    )
    internal_fraction = col("inner_weight") / total_degree
    degree_fraction = col("degree") / total_degree
    return ScratchTable(nodes, modularity=F.sum(internal_fraction - degree_fraction**2))


def _move_nodes(
    links: DataFrame,
    nodes: DataFrame,
    hubs: HotKeys,
    total_degree: int,
    tolerance: float,
) -> DataFrame:
    """Run the local moving phase from singleton communities and return the best ``group`` assignments found."""
    degrees = nodes.selectExpr("page AS target", "degree")
    # Give every node a zero-weight self-loop so that its current group is also a candidate.
    self_loops = degrees.selectExpr(
        "target AS source", "target", "0L AS weight", "degree"
    )
    adjacency = join_lookup(
        links.filter("source != target"), degrees, "target", hot=hubs
    ).unionByName(self_loops)

    assignments = nodes.selectExpr("page", "page AS group", "degree")
    best_assignments = assignments
    best_modularity = -math.inf
    stalled_sweeps = 0
    with pinned_links(adjacency) as join_outgoing_links:
        for sweep in itertools.count():
            candidates = join_outgoing_links(
                _with_group_volumes(assignments)
                if sweep
                else assignments.withColumnRenamed("degree", "volume")
            )
            selections = _select_best_groups(candidates, hubs, total_degree, sweep)
            sweep_result = ScratchTable(
                selections,
                restless=count_if("restless"),
                modularity=F.sum("held_share"),
            )
            stalled_sweeps = (
                0
                if sweep_result.metrics["modularity"] > best_modularity + tolerance
                else stalled_sweeps + 1
            )
            if sweep_result.metrics["modularity"] > best_modularity:
                best_assignments, best_modularity = (
                    assignments,
                    sweep_result.metrics["modularity"],
                )
            if (
                stalled_sweeps == _MAX_STALLED_SWEEPS
                or not sweep_result.metrics["restless"]
            ):
                return bind_to_session(
                    links.sparkSession, best_assignments.select("page", "group")
                )
            assignments = sweep_result.rows.select("page", "group", "degree")


def _with_group_volumes(assignments: DataFrame) -> DataFrame:
    """Replace each node's ``degree`` with its group's ``volume``, the sum of the members' degrees."""
    volumes = assignments.groupBy("group").agg(F.sum("degree").alias("volume"))
    return join_lookup(assignments.drop("degree"), volumes, "group")


def _select_best_groups(
    candidates: DataFrame, hubs: HotKeys, total_degree: int, sweep: int
) -> DataFrame:
    """Select each node's next ``group``; ``restless`` flags nodes whose best candidate is not their current group.

    ``held_share`` is the node's modularity contribution before the move, excluding its self-loop.
    """
    if sweep == 0:
        # Groups start as singletons. Only allow moves to a higher hash so that no two nodes swap groups.
        candidates = candidates.filter("hash(group) >= hash(target)")
        can_move = lit(True)
    else:
        can_move = (
            pmod(xxhash64("page"), lit(_MOVE_SKIP_MODULUS))
            != sweep % _MOVE_SKIP_MODULUS
        )
    candidates, partition_cols = _partition_by_target(candidates, hubs)
    per_group = candidates.groupBy(*partition_cols, "degree", "group", "volume").agg(
        F.sum("weight").alias("weight"), expr("any(weight = 0) AS present")
    )
    volume_without_node = expr("volume - if(present, degree, 0)")
    gain = col("weight") - col("degree") / total_degree * volume_without_node
    tie_breaker = when(col("present"), 1.0).otherwise(F.hash("group") / 2**32 + 0.5)
    score = gain + _SELECTION_BIAS * tie_breaker * F.abs(gain)
    selections = per_group.groupBy(*partition_cols, "degree").agg(
        max_by("group", score).alias("best"),
        F.max(score).alias("appeal"),
        expr("max(if(present, group, NULL)) AS held"),
        expr(
            f"sum(if(present, weight - degree / {total_degree} * volume, 0)) / {total_degree} AS held_share"
        ),
    )
    if hubs.salts:
        selections = selections.groupBy("page", "degree").agg(
            max_by("best", "appeal").alias("best"),
            expr("max(held) AS held"),
            expr("sum(held_share) held_share"),
        )
    next_group = when(can_move, col("best")).otherwise(col("held"))
    return selections.select(
        "page",
        next_group.alias("group"),
        "degree",
        "held_share",
        expr("best != held AS restless"),
    )


def _partition_by_target(
    candidates: DataFrame, hubs: HotKeys
) -> tuple[DataFrame, list[str]]:
    """Repartition candidates by target ``page`` and return them with the partition columns.

    Each page's candidates can then be aggregated and compared without a second shuffle. Hubs are salted by group.
    """
    candidates = candidates.selectExpr(
        "target AS page", "degree", "group", "volume", "weight"
    )
    partition_cols = ["page", "salt"] if hubs.salts else ["page"]
    if hubs.salts:
        candidates = hubs.salted_by(candidates, "page", "group")
    return candidates.repartition(*partition_cols), partition_cols
