"""PageRank, with links weighted by their clicks."""

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from pagetrail.functions.ids import from_page_key
from pagetrail.functions.vectors import unpack_array
from pagetrail.operators.graph.blocks import (
    MESSAGE_SCHEMA,
    Block,
    LinkBlocks,
    link_blocks,
    pack_single_array,
)
from pagetrail.operators.graph.links import (
    aggregate_clicked_links,
    with_link_probabilities,
)
from pagetrail.session import bind_to_session
from pagetrail.sources.scratch import ScratchTable, materialise
from pagetrail.sources.tables import empty_dataframe

# Number of iterations run as one job before the result is written and checked for convergence.
STEPS_PER_CYCLE = 8
# Number of recent cycles whose ``result`` and ``change`` are retained.
CYCLE_HISTORY_SIZE = 4
_CYCLE_SCHEMA = "block bigint, result binary, change binary, unsettled bigint, total double, products array<double>"


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-7
) -> DataFrame:
    """Compute each page's PageRank ``score``: its stationary probability in a click-weighted random walk.

    The walk follows a link with probability ``damping``; otherwise, and at dangling nodes, it teleports to a
    random page. Scores are proportional to the expected ``visits`` of one walk started from every page and
    stopped at its first teleport, which avoids summing over dangling nodes in each iteration. Iteration stops
    when every page's estimated remaining error, relative to its visits, is within ``tolerance``.

    Disconnected components and short loops slow down power iteration, so each cycle of iterations starts from
    a weighted combination of the last few results (Anderson acceleration).
    """
    if not (0 <= damping < 1 and tolerance >= 1e-12):
        raise ValueError(
            "the damping must be at least 0 and below 1, and the tolerance at least 1e-12"
        )
    contraction = damping**STEPS_PER_CYCLE
    build_result = partial(
        _build_cycle_result,
        to_come=contraction / (1 - contraction),
        tolerance=tolerance,
    )
    products = array(
        *(F.sum(col("products")[index]) for index in range(CYCLE_HISTORY_SIZE**2))
    )
    cycles, weights = [], np.zeros(0)
    with link_blocks(with_link_probabilities(aggregate_clicked_links(edges))) as blocks:
        while True:
            cycle_result = _run_cycle(blocks, cycles, weights, damping, build_result)
            latest = ScratchTable(
                cycle_result,
                unsettled=F.sum("unsettled"),
                products=products,
                total=F.sum("total"),
            )
            cycles.insert(0, latest)
            if len(cycles) > CYCLE_HISTORY_SIZE:
                cycles.pop().discard()
            if not latest.metrics["unsettled"]:
                break
            weights = _solve_extrapolation_weights(latest.metrics["products"])
        visits = materialise(
            blocks.given(
                latest.rows.select("block", "result"),
                _unpack_page_visits,
                "page bigint, visits double",
            )
        )
    for cycle in cycles:
        cycle.discard()

    score = col("visits") / lit(latest.metrics["total"])
    page_visits = bind_to_session(edges.sparkSession, visits)
    return page_visits.select(
        from_page_key("page").alias("page_id"), score.alias("score")
    )


def _run_cycle(
    blocks: LinkBlocks,
    previous_cycles: list[ScratchTable],
    weights: np.ndarray,
    damping: float,
    build_result: Callable,
) -> DataFrame:
    """Run one cycle, starting from a weighted combination of ``previous_cycles`` (ordered newest first)."""

    def initial_visits(block: Block, history: pa.Table) -> np.ndarray:
        return (
            weights @ _stack_history(block, history, "result")
            if len(weights)
            else np.ones(len(block.pages))
        )

    def update_visits(block: Block, messages: pa.Table) -> np.ndarray:
        return 1.0 + damping * block.received(messages)

    def finish_cycle(block: Block, table: pa.Table) -> pa.Table:
        history = table.filter(pc.field("age").is_valid())
        messages = table.filter(pc.field("age").is_null())
        return build_result(
            block,
            initial_visits(block, history),
            update_visits(block, messages),
            _stack_history(block, history, "change"),
        )

    if previous_cycles:
        cycle_dfs = [
            cycle.rows.withColumn("age", lit(age))
            for age, cycle in enumerate(previous_cycles)
        ]
        history_df = reduce(DataFrame.union, cycle_dfs).select(
            "block", "age", "result", "change"
        )
        messages_df = blocks.given(
            history_df.drop("change"),
            lambda block, history: block.send(initial_visits(block, history)),
            MESSAGE_SCHEMA,
        )
    else:
        history_df = empty_dataframe(
            blocks.rows.sparkSession,
            "block bigint, age int, result binary, change binary",
        )
        messages_df = blocks.each(
            lambda block: block.send(np.ones(len(block.pages))), MESSAGE_SCHEMA
        )
    for _ in range(STEPS_PER_CYCLE - 1):
        messages_df = blocks.given(
            messages_df,
            lambda block, messages: block.send(update_visits(block, messages)),
            MESSAGE_SCHEMA,
        )
    return blocks.given(
        messages_df.unionByName(history_df, allowMissingColumns=True),
        finish_cycle,
        _CYCLE_SCHEMA,
    )


def _stack_history(block: Block, history: pa.Table, column: str) -> np.ndarray:
    """Stack ``column`` into one row per cycle, newest first, zero-padded to ``CYCLE_HISTORY_SIZE`` rows."""
    values = unpack_array(history.sort_by("age")[column], np.float64).reshape(
        len(history), len(block.pages)
    )
    return np.pad(values, [(0, CYCLE_HISTORY_SIZE - len(history)), (0, 0)])


def _build_cycle_result(
    block: Block,
    start: np.ndarray,
    result: np.ndarray,
    earlier_changes: np.ndarray,
    to_come: float,
    tolerance: float,
) -> pa.Table:
    """Build a block's result row. ``products`` is weighted by 1 / visits, under which each step is a contraction."""
    visits = result[block.is_own]
    changes = np.vstack([result - start, earlier_changes[:-1]])[:, block.is_own]
    return pa.table(
        {
            "block": [block.key],
            "result": pack_single_array(result),
            "change": pack_single_array(result - start),
            "unsettled": [
                np.count_nonzero(np.abs(changes[0]) * to_come > tolerance * visits)
            ],
            "total": [visits.sum()],
            "products": [((changes / np.maximum(visits, 1)) @ changes.T).ravel()],
        }
    )


def _unpack_page_visits(block: Block, cycle: pa.Table) -> pa.Table:
    return pa.table(
        {"page": block.pages, "visits": unpack_array(cycle["result"], np.float64)}
    ).filter(block.is_own)


def _solve_extrapolation_weights(change_products: list[float]) -> np.ndarray:
    """Solve for the weights of the retained results that sum to 1 and minimise their combined residual."""
    gram_matrix = np.reshape(change_products, (CYCLE_HISTORY_SIZE, CYCLE_HISTORY_SIZE))
    ages = np.flatnonzero(np.diag(gram_matrix))
    # Residuals decay quickly and are nearly collinear, so the system is scaled and lightly regularised.
    scale = 1 / np.sqrt(np.diag(gram_matrix)[ages])
    scaled = gram_matrix[np.ix_(ages, ages)] * np.outer(scale, scale) + 1e-12 * np.eye(
        len(ages)
    )
    weights = scale * np.linalg.solve(scaled, scale)
    return np.bincount(ages, weights / weights.sum(), CYCLE_HISTORY_SIZE)
