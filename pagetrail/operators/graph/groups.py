"""Helpers for the ``page`` to ``group`` assignments produced by connected components and community detection."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from pagetrail.functions.ids import from_page_key
from pagetrail.operators.joins import HotKeys, join_lookup
from pagetrail.operators.layout import fits_broadcast
from pagetrail.sources.scratch import materialise


def with_endpoint_groups(
    links: DataFrame, groups: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Add ``source_group`` and ``target_group``, using ``hubs`` as the hot keys for both joins."""
    for endpoint in ("source", "target"):
        endpoint_groups = groups.select(
            col("page").alias(endpoint), col("group").alias(f"{endpoint}_group")
        )
        links = join_lookup(links, endpoint_groups, endpoint, hot=hubs)
    return links


def map_links_to_groups(
    links: DataFrame, groups: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Replace each link endpoint with its group."""
    column_mapping = {"source_group": "source", "target_group": "target"}
    return (
        with_endpoint_groups(links, groups, hubs)
        .drop("source", "target")
        .withColumnsRenamed(column_mapping)
    )


def compose_levels(
    levels: Sequence[DataFrame], hot_keys: HotKeys | None = None
) -> DataFrame:
    """Resolve each page's final group from materialised levels, each of which merges groups of the previous one.

    Levels are joined in reverse order, smallest first, so every join key is a column of a materialised table.
    Pass ``hot_keys`` to skip skew detection if the hot groups are already known.
    """
    groups = levels[-1]
    for parent_level, level in pairwise(reversed(levels)):
        group_mapping = groups.selectExpr("page AS group", "group AS merged")
        # The mapping has as many rows as the parent level, but the optimiser only knows the parent level's size.
        if fits_broadcast(parent_level):
            joined = level.join(broadcast(group_mapping), "group", "left")
        else:
            joined = join_lookup(level, group_mapping, "group", "left", hot_keys)
        groups = joined.selectExpr("page", "coalesce(merged, group) AS group")
    return materialise(groups) if len(levels) > 1 else groups


def label_groups(groups: DataFrame, prefix: str) -> DataFrame:
    """Label each ``page_id`` with its group's smallest page id (``<prefix>_id``) and size (``<prefix>_size``)."""
    summary = groups.groupBy("group").agg(
        F.min("page").alias("smallest"), count("*").alias(f"{prefix}_size")
    )
    return join_lookup(groups, summary, "group").select(
        from_page_key("page").alias("page_id"),
        from_page_key("smallest").alias(f"{prefix}_id"),
        f"{prefix}_size",
    )
