"""Block-partitioned links for iterative message passing, where each page sends a value along its outgoing links.

A block contains a subset of pages and their outgoing links. Messages are pre-aggregated per target before the shuffle
and always sent in the same order, so blocks exchange target keys once and only values after that.
Hub pages are replicated to every block, and their links are partitioned by target.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, pmod, when

from pagetrail.functions.vectors import pack_arrays, unpack_array
from pagetrail.operators.graph.links import create_iteration_session
from pagetrail.operators.joins import HotKeys
from pagetrail.operators.layout import partition_keys
from pagetrail.session import bind_to_session
from pagetrail.sources.scratch import ScratchTable

LINKS_PER_BLOCK = 2**22
MESSAGE_SCHEMA = "block bigint, sender bigint, numbers binary"
# Page keys end in zero padding and a length, so take them modulo a prime to spread them across blocks.
_HASH_MULTIPLIER = 1_000_003
_ARRAY_DTYPES = {
    "pages": np.int64,
    "is_own": np.bool_,
    "sources": np.int32,
    "targets": np.int32,
    "chances": np.float64,
    "departures": np.int32,
    "bounds": np.int32,
    "receivers": np.int64,
    "arrivals": np.int32,
}


def pack_single_array(values: np.ndarray) -> pa.Array:
    """Serialise an array into a single-row binary column."""
    return pack_arrays(values, np.array([0, len(values)]))


class Block:
    """Task-local view of a block. Values align with ``pages``; ``is_own`` is true in only one block per page."""

    def __init__(self, row: pa.Table):
        self.key = row["block"][0].as_py()
        self._row = row
        self.pages, self.is_own = self._array("pages"), self._array("is_own")

    def send(self, values: np.ndarray) -> pa.Table:
        """Return ``MESSAGE_SCHEMA`` rows that propagate each page's value along its links, weighted by ``chance``."""
        target_sums = np.bincount(
            self._array("targets"),
            values[self._array("sources")] * self._array("chances"),
        )
        payload = target_sums[self._array("departures")].astype(np.float64)
        return _build_messages(
            self.key, self._array("receivers"), payload, self._array("bounds")
        )

    def received(self, messages: pa.Table) -> np.ndarray:
        """Sum the incoming message values for each page."""
        return np.bincount(
            self._array("arrivals"),
            _unpack_messages(messages, np.float64),
            len(self.pages),
        )

    def _array(self, name: str) -> np.ndarray:
        return unpack_array(self._row[name], _ARRAY_DTYPES[name])


@dataclass(frozen=True)
class LinkBlocks:
    """Cached blocks, each stored as one row in its own partition."""

    rows: DataFrame

    def each(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""
        return self.rows.groupBy("block").applyInArrow(
            lambda row: func(Block(row)), schema
        )

    def given(
        self, df: DataFrame, func: Callable[[Block, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup the blocks with ``df`` on ``block`` and apply ``func`` to each group. Only ``df`` is shuffled."""
        cogrouped = self.rows.groupBy("block").cogroup(df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda row, matching_rows: func(Block(row), matching_rows), schema
        )


@contextmanager
def link_blocks(links: DataFrame) -> Iterator[LinkBlocks]:
    """Partition rows of ``source``, ``target`` and ``chance`` into cached blocks of bounded size.

    Iterations run in a separate session so its config does not affect other jobs. Use ``bind_to_session`` to bind
    results to the original session.
    """
    spark = links.sparkSession
    link_table = ScratchTable(links)
    num_cores = spark.sparkContext.defaultParallelism
    num_blocks = num_cores * math.ceil(
        max(link_table.count, 1) / LINKS_PER_BLOCK / num_cores
    )
    session = create_iteration_session(spark, num_blocks)
    links_df = bind_to_session(session, link_table.rows)
    hubs = HotKeys(links_df, "source", tolerated=1 / 4, count=link_table.count).salts
    layout = _BlockLayout(
        np.array(partition_keys(spark, num_blocks)), np.array(list(hubs), np.int64)
    )

    def group_by_block():
        return links_df.withColumn("block", layout.block_of_link()).groupBy("block")

    routing_messages = group_by_block().applyInArrow(
        lambda block_links: layout.announce(block_links), MESSAGE_SCHEMA
    )
    schema = ", ".join(["block bigint", *(f"{name} binary" for name in _ARRAY_DTYPES)])
    cogrouped = group_by_block().cogroup(routing_messages.groupBy("block"))
    blocks = cogrouped.applyInArrow(
        lambda block_links, messages: layout.pack(block_links, messages), schema
    )
    cached_blocks = blocks.repartition("block").sortWithinPartitions("block").persist()
    try:
        yield LinkBlocks(cached_blocks)
    finally:
        cached_blocks.unpersist()
        link_table.discard()


@dataclass(frozen=True)
class _BlockLayout:
    """Partitioning scheme: the block ``keys`` and the ``hubs`` replicated to every block."""

    keys: np.ndarray
    hubs: np.ndarray

    def block_of_link(self) -> Column:
        page = when(col("source").isin(self.hubs.tolist()), col("target")).otherwise(
            col("source")
        )
        return get(
            lit(self.keys),
            (pmod(page, lit(_HASH_MULTIPLIER)) % len(self.keys)).cast("int"),
        )

    def announce(self, links: pa.Table) -> pa.Table:
        """Return ``MESSAGE_SCHEMA`` rows listing the target page of each value that a block will send."""
        targets = np.unique(links["target"].to_numpy())
        send_indices, offsets = self._routes(targets)
        return _build_messages(
            links["block"][0].as_py(), self.keys, targets[send_indices], offsets
        )

    def pack(self, links: pa.Table, routing_messages: pa.Table) -> pa.Table:
        """Build the row for a :class:`Block`, encoding page references as array indices."""
        key = routing_messages["block"][0].as_py()
        incoming_targets = _unpack_messages(routing_messages, np.int64)
        pages, page_indices = np.unique(
            np.concatenate([links["source"].to_numpy(), self.hubs, incoming_targets]),
            return_inverse=True,
        )
        targets, target_indices = np.unique(
            links["target"].to_numpy(), return_inverse=True
        )
        send_indices, offsets = self._routes(targets)
        arrays = {
            "pages": pages,
            "is_own": ~np.isin(pages, self.hubs) | (key == self.keys[0]),
            "sources": page_indices[: len(links)],
            "targets": target_indices,
            "chances": links["chance"].to_numpy(),
            "departures": send_indices,
            "bounds": offsets,
            "receivers": self.keys,
            "arrivals": page_indices[len(links) + len(self.hubs) :],
        }
        return pa.table(
            {
                "block": [key],
                **{
                    name: pack_single_array(arrays[name].astype(_ARRAY_DTYPES[name]))
                    for name in arrays
                },
            }
        )

    def _routes(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return indices into ``targets`` sorted by destination block, and the offsets of each block's slice."""
        num_blocks = len(self.keys)
        is_hub = np.isin(targets, self.hubs)
        target_indices = np.append(
            np.flatnonzero(~is_hub), np.repeat(np.flatnonzero(is_hub), num_blocks)
        )
        block_indices = np.append(
            targets[~is_hub] % _HASH_MULTIPLIER % num_blocks,
            np.tile(np.arange(num_blocks), is_hub.sum()),
        )
        order = np.argsort(block_indices, kind="stable")
        return target_indices[order], np.searchsorted(
            block_indices[order], np.arange(num_blocks + 1)
        )


def _build_messages(
    sender: int, receivers: np.ndarray, payload: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "block": receivers,
            "sender": np.full_like(receivers, sender),
            "numbers": pack_arrays(payload, offsets),
        }
    )


def _unpack_messages(messages: pa.Table, dtype: type) -> np.ndarray:
    return unpack_array(
        messages.select(["sender", "numbers"]).sort_by("sender")["numbers"], dtype
    )
