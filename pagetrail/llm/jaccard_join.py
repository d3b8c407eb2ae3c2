"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

Documents with identical shingle sets are matched by fingerprint. The rest are grouped into neighbourhoods, which are
packed into size-bounded tiles. Each tile is self-joined using adaptive prefix filtering and emits at most one edge
per document instead of enumerating pairs.

A neighbourhood too large for one tile is first hash-partitioned, with each member assigned to two tiles. This
connects any large cluster of near-duplicates at linear cost. A second pass over pairs of blocks compares only the
members that are still disconnected, so no edge is missed.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    every,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pagetrail.llm.adaptive_prefix import merge_similar_labels
from pagetrail.llm.arrays import lengths_to_offsets
from pagetrail.llm.neighbourhoods import (
    assign_neighbourhoods,
    profile_documents,
    build_shingle_sets,
)
from pagetrail.llm.shingles import HashLists
from pagetrail.operators.graph.components import find_connected_components
from pagetrail.operators.graph.links import estimate_task_count
from pagetrail.operators.joins import HotKeys, join_lookup
from pagetrail.operators.layout import repartition_small_input
from pagetrail.operators.ranking import first_per_group
from pagetrail.sources.scratch import ScratchTable, materialise

TILE_SHINGLES = 2**18
# Broadcast narrow tables (a few integers per row) up to this row count to avoid shuffling the texts.
MAX_BROADCAST_ROWS = 500_000
# Fixed per-document overhead, in shingles, so that tile capacity also bounds the number of documents.
_DOCUMENT_WEIGHT = 64


def find_near_duplicate_components(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Each document is represented by the set of ``width``-word shingles in its ``text``, split on ASCII whitespace
    and with ASCII letters lowercased. Shorter texts form a single shingle. Two documents share an edge if the Jaccard
    similarity of their sets is at least ``threshold``. Shingles are compared by their 64-bit hashes.

    Null texts and texts without words have an empty set and no edges. Rows with a null id have no edges and a null
    component. Rows with the same id share a component. Other columns are ignored. Empty input produces empty output.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and shingles need at least one word"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = repartition_small_input(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    profiles = profile_documents(texts, width)
    join = _JaccardJoin(profiles, width, exact_threshold, tile_shingles)
    duplicates = join.equal_sets()
    members = join.needed_members(
        assign_neighbourhoods(texts, profiles, width, exact_threshold), duplicates
    )
    member_texts = materialise(_join_on_doc_id(texts, members, "left_semi"))

    edges = join.links_within_blocks(member_texts, members).union(
        duplicates.drop("is_redundant")
    )
    components = join.components(edges)
    result = _with_component_id(
        profiles.rows.select("doc_id", "n_shingles"), components
    )
    if (members.metrics["most_blocks"] or 0) > 1:
        multi_block_members = _with_component_id(
            members.rows.filter("blocks > 1").drop("blocks"), components
        )
        cross_block_edges = ScratchTable(
            join.links_across_blocks(member_texts, multi_block_members)
        )
        if cross_block_edges.count:
            merged_ids = join.components(cross_block_edges.rows).toDF(
                "component_id", "merged_id"
            )
            result = join_lookup(
                result,
                merged_ids,
                "component_id",
                "left",
                HotKeys(components, "component_id"),
            )
            result = result.withColumn(
                "component_id", coalesce("merged_id", "component_id")
            )
    return result.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each component found by :func:`find_near_duplicate_components`.

    Ties are broken by the smallest text. Rows with a null id are always kept, and all columns are preserved.
    """
    components = find_near_duplicate_components(docs, threshold, width).dropna(
        subset="doc_id"
    )
    id_counts = components.groupBy(
        "doc_id", (col("doc_id") == col("component_id")).alias("stays")
    ).count()
    duplicate_ids = ScratchTable(
        id_counts.filter("NOT stays OR count > 1").drop("count"),
        repeated=count_if("stays"),
    )
    df = docs.select("doc_id", struct("*").alias("row"))
    deduped = _join_on_doc_id(df, duplicate_ids, "left_anti")
    if duplicate_ids.metrics["repeated"]:
        tied_rows = (
            _join_on_doc_id(df, duplicate_ids, "inner").filter("stays").drop("stays")
        )
        deduped = deduped.unionByName(
            first_per_group(tied_rows, ["doc_id"], [col("row.text").asc_nulls_last()])
        )
    return deduped.select("row.*")


class _JaccardJoin:
    """Stages of the Jaccard join, which work on narrow id tables and join in texts only to compare them per tile."""

    def __init__(
        self, profiles: ScratchTable, width: int, threshold: Fraction, capacity: int
    ):
        self._profiles = profiles
        self._width = width
        self._threshold = threshold
        self._capacity = capacity

    def equal_sets(self) -> DataFrame:
        """Map each duplicate ``doc_id`` to its ``original``, the smallest id with an identical shingle set.

        ``is_redundant`` is true if every non-empty set under that ``doc_id`` is a duplicate.
        """
        valid_profiles = self._profiles.rows.filter(
            "n_shingles > 0 AND doc_id IS NOT NULL"
        )
        fingerprints = valid_profiles.selectExpr("doc_id", "hex(fingerprint) AS set")
        groups = fingerprints.groupBy("set").agg(
            F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
        )
        originals = self._store(groups.filter("original < last").drop("last")).rows
        hot_keys = HotKeys(fingerprints, "set", count=self._profiles.count)
        by_doc_id = join_lookup(
            fingerprints, originals, "set", "left", hot_keys
        ).groupBy("doc_id")
        is_dup = coalesce(col("original") < col("doc_id"), lit(False))
        duplicates = by_doc_id.agg(
            collect_set(when(is_dup, col("original"))).alias("of"),
            every(is_dup).alias("is_redundant"),
        )
        return self._store(
            duplicates.select("doc_id", explode("of").alias("original"), "is_redundant")
        ).rows

    def needed_members(self, members: DataFrame, duplicates: DataFrame) -> ScratchTable:
        """Return candidate members with their ``weight`` and the number of ``blocks`` in their neighbourhood.

        Excludes redundant duplicates and members with no neighbour small enough to match.
        """
        # Force a shuffle so that the coalesce in _store does not reduce the parallelism of computing members.
        stored = self._store(
            members.join(
                duplicates.filter("is_redundant").hint("merge"), "doc_id", "left_anti"
            )
        )
        weighted = stored.rows.withColumn("weight", col("size") + _DOCUMENT_WEIGHT)
        stats = weighted.groupBy("neighbourhood").agg(
            F.min("size").alias("smallest"), count("*").alias("members"), self._blocks()
        )
        hot_keys = HotKeys(weighted, "neighbourhood", count=stored.count)
        candidates = join_lookup(
            weighted, stats.filter("members > 1"), "neighbourhood", hot=hot_keys
        ).filter("reach >= smallest")
        projected = candidates.select("neighbourhood", "doc_id", "weight", "blocks")
        return self._store(
            projected, weight=F.sum("weight"), most_blocks=F.max("blocks")
        )

    def links_within_blocks(self, texts: DataFrame, members: ScratchTable) -> DataFrame:
        """Find all edges in neighbourhoods that fit in one tile, and edges within random blocks of larger ones."""
        num_tiles = 2 * max(
            1, math.ceil((members.metrics["weight"] or 0) / self._capacity)
        )
        blocks = [_hash_bucket(seed, 2 * col("blocks") - 1) for seed in (1, 2)]
        tile = explode(
            array(
                *(
                    pmod(xxhash64("neighbourhood", block), lit(num_tiles))
                    for block in blocks
                )
            )
        )
        return self._links(texts, members.rows.select(tile, "doc_id", "doc_id"))

    def links_across_blocks(self, texts: DataFrame, members: DataFrame) -> DataFrame:
        """Find edges between components in neighbourhoods that span multiple blocks.

        Each component larger than a block gets its own ``side``; all others share the null side. Every pair of
        blocks forms a tile, unless both belong to the same component.
        """
        keyed = self._store(
            members.withColumn("key", concat_ws(" ", "neighbourhood", "component_id"))
        )
        weights = keyed.rows.groupBy("key", "neighbourhood", "component_id").agg(
            F.sum("weight").alias("weight")
        )
        side = when(col("weight") > self._capacity, col("component_id")).alias("side")
        sides = self._store(
            weights.groupBy("neighbourhood", side).agg(self._blocks())
        ).rows
        large_sides = sides.dropna().selectExpr(
            "concat_ws(' ', neighbourhood, side) AS key", "side", "blocks"
        )
        mixed_sides = sides.filter("side IS NULL").selectExpr(
            "neighbourhood", "blocks AS mixed_blocks"
        )
        enriched = keyed.rows
        for join_key, lookup in {
            "key": large_sides,
            "neighbourhood": mixed_sides,
        }.items():
            enriched = join_lookup(
                enriched,
                lookup,
                join_key,
                "left",
                HotKeys(keyed.rows, join_key, count=keyed.count),
            )

        def make_block_id(block_idx: Column) -> Column:
            return xxhash64("neighbourhood", isnull("side"), "side", block_idx).alias(
                "block"
            )

        numbered_blocks = sides.withColumn(
            "number", explode(sequence(lit(0), col("blocks") - 1))
        )
        blocks = numbered_blocks.select(
            "neighbourhood", "side", make_block_id(col("number"))
        )
        block_pairs = blocks.join(
            blocks.toDF("neighbourhood", "other_side", "other"), "neighbourhood"
        )
        tiles = block_pairs.filter(
            "block <= other AND coalesce(side != other_side, true)"
        ).selectExpr(
            "xxhash64(block, other) AS tile", "explode(array(block, other)) AS block"
        )
        doc_blocks = enriched.select(
            "doc_id",
            "component_id",
            make_block_id(_hash_bucket(3, coalesce("blocks", "mixed_blocks"))),
        )
        return self._links(
            texts,
            doc_blocks.join(tiles, "block").select("tile", "doc_id", "component_id"),
        )

    def components(self, edges: DataFrame) -> DataFrame:
        """Return the ``component_id`` of each ``doc_id`` that appears in ``edges``."""
        groups = find_connected_components(edges)
        min_ids = self._store(
            groups.groupBy("group").agg(F.min("page").alias("component_id"))
        ).rows
        return self._store(
            join_lookup(groups, min_ids, "group").selectExpr(
                "page AS doc_id", "component_id"
            )
        ).rows

    def _links(self, texts: DataFrame, tile_assignments: DataFrame) -> DataFrame:
        """Compare the documents in each tile and return (``source``, ``target``) edges between their labels."""
        width, threshold = self._width, self._threshold

        def find_edges(tile: pa.Table) -> pa.Table:
            return _find_tile_links(tile, width, threshold)

        stored = self._store(
            tile_assignments.toDF("tile", "doc_id", "label").distinct()
        )
        return (
            _join_on_doc_id(texts, stored, "inner")
            .groupBy("tile")
            .applyInArrow(find_edges, "source long, target long")
        )

    def _blocks(self) -> Column:
        return ceil(F.sum("weight") / self._capacity).alias("blocks")

    def _store(self, df: DataFrame, **metrics: Column) -> ScratchTable:
        """Coalesce and materialise an id table. Shuffle partitions are sized for the texts; ids need far fewer."""
        return ScratchTable(df.coalesce(estimate_task_count(self._profiles)), **metrics)


def _hash_bucket(seed: int, num_buckets: Column) -> Column:
    return pmod(xxhash64(lit(seed), "doc_id"), num_buckets)


def _find_tile_links(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    sets = build_shingle_sets(tile["text"].combine_chunks(), width)
    non_empty = sets.sizes > 0
    labels = tile["label"].to_numpy()[non_empty]
    merged = merge_similar_labels(
        HashLists(sets.values, lengths_to_offsets(sets.sizes[non_empty])),
        labels,
        threshold,
    )
    source, target = np.unique(np.stack([labels, merged])[:, labels != merged], axis=1)
    return pa.table({"source": source, "target": target})


def _join_on_doc_id(df: DataFrame, lookup: ScratchTable, how: str) -> DataFrame:
    """Join documents to a narrow lookup table on ``doc_id``, broadcasting the table if it is small enough."""
    return df.join(
        broadcast(lookup.rows) if lookup.count <= MAX_BROADCAST_ROWS else lookup.rows,
        "doc_id",
        how,
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
