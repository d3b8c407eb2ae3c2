"""Connected components by graph contraction.

Every node points to the member of its neighbourhood with the lowest hash, follows those pointers for a few
steps and merges into the node it reaches. Each iteration shrinks the graph by a constant factor, so even
long chains need only a logarithmic number of iterations, each cheaper than the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, xxhash64

from pagetrail.operators.graph.groups import (
    map_links_to_groups,
    compose_levels,
    label_groups,
)
from pagetrail.operators.graph.links import (
    add_reverse_links,
    find_hubs,
    to_keyed_edges,
    estimate_task_count,
    to_undirected,
)
from pagetrail.sources.scratch import ScratchTable, materialise

POINTER_JUMP_STEPS = 4


def find_page_components(edges: DataFrame) -> DataFrame:
    """Label each page with its weakly connected component's id (the smallest page id) and size."""
    return label_groups(find_connected_components(to_keyed_edges(edges)), "component")


def find_connected_components(links: DataFrame) -> DataFrame:
    """Assign each linked ``page`` a ``group`` that identifies its connected component."""
    remaining_links = ScratchTable(to_undirected(links))
    levels = []
    while remaining_links.count or not levels:
        hubs = find_hubs(remaining_links)
        num_tasks = estimate_task_count(remaining_links)
        pointers = materialise(
            _min_hash_neighbours(remaining_links.rows).coalesce(num_tasks)
        )
        levels.append(compose_levels([pointers] * POINTER_JUMP_STEPS, hubs))
        contracted = map_links_to_groups(remaining_links.rows, levels[-1], hubs).filter(
            "source != target"
        )
        remaining_links = remaining_links.replaced_by(
            to_undirected(contracted).coalesce(num_tasks)
        )
    return compose_levels(levels)


def _min_hash_neighbours(links: DataFrame) -> DataFrame:
    """Set the ``group`` of each ``page`` to the node with the lowest hash among itself and its neighbours."""
    candidates = add_reverse_links(links).selectExpr(
        "source AS page", "stack(2, source, target) AS choice"
    )
    return candidates.groupBy("page").agg(
        min_by("choice", xxhash64("choice")).alias("group")
    )
