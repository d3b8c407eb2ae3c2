"""Reduce-by-key in NumPy, for values too wide for Spark's built-in aggregates."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from pagetrail.functions.vectors import (
    pack_matrix,
    iter_slices,
    to_lists,
    to_matrix,
    unpack_matrix,
)
from pagetrail.operators.layout import task_count

# Reduces a batch to one row per key, in order of first occurrence.
Combine = Callable[[pa.RecordBatch], pa.RecordBatch]

# Up to this many tasks, even the hottest key has fewer partial rows than an average task processes.
TASKS_PER_SALT = 256
# Processing a batch takes several times its size in memory, which the worker tends to retain.
BATCH_BYTES = 4 * 2**20


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to at most about ``BATCH_BYTES`` each, dropping empty ones."""
    for batch in batches:
        if batch.nbytes > BATCH_BYTES and len(batch) > 1:
            yield from split_batches(
                batch[half] for half in iter_slices(len(batch), (len(batch) + 1) // 2)
            )
        elif len(batch):
            yield batch


def release_memory() -> None:
    """Return unused memory to the OS. Python workers outlive their tasks and would retain peak memory while idle."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def combine_partials(
    partials: DataFrame, key: str, combine: Combine, tasks: int | None = None
) -> DataFrame:
    """Merge per-batch partial aggregates into one row per key.

    Sorted rows stream through ``combine``, so a key's rows need not all fit in memory. On a large cluster they
    are first aggregated in several salted groups per key to limit skew.
    """
    tasks = tasks or task_count(partials)

    def reduce_by_key(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(key).mapInArrow(
            partial(_combine_sorted, combine=combine), partials.schema
        )

    if tasks > TASKS_PER_SALT:
        partials = reduce_by_key(
            partials.repartition(
                tasks, key, spark_partition_id() % (1 + tasks // TASKS_PER_SALT)
            )
        )
    return reduce_by_key(partials.repartition(tasks, key))


def sum_vectors(df: DataFrame, key: str, dimensions: int) -> DataFrame:
    """Sum ``vector`` element-wise per key, in double precision."""
    combine = partial(add_vectors, dimensions=dimensions)
    schema = f"{key} {df.schema[key].dataType.simpleString()}, vector array<double>"
    return combine_partials(
        df.select(key, "vector").mapInArrow(partial(map, combine), schema), key, combine
    )


def add_vectors(batch: pa.RecordBatch, dimensions: int) -> pa.RecordBatch:
    """Sum the vectors per key in a batch of (key, vector) rows."""
    keys = batch.column(0).dictionary_encode(null_encoding="encode")
    sums = np.zeros((len(keys.dictionary), dimensions))
    scatter_add_rows(
        sums, keys.indices.to_numpy(), to_matrix(batch.column(1), dimensions)
    )
    return pa.record_batch([keys.dictionary, to_lists(sums)], batch.schema.names)


def sum_packed(partials: DataFrame, key: str, dimensions: int, tasks: int) -> DataFrame:
    """Sum a packed ``vector`` column per key, given rows that are pre-aggregated within each task."""
    return combine_partials(
        partials.select(key, "vector"),
        key,
        partial(_sum_packed_batch, dimensions=dimensions),
        tasks,
    )


def scatter_add_rows(sums: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add ``rows`` to the contiguous matrix ``sums`` at ``indices``, which may repeat.

    Uses a flat view, on which NumPy is much faster.
    """
    flat_indices = indices.astype(np.int64)[:, None] * sums.shape[1] + np.arange(
        sums.shape[1]
    )
    np.add.at(
        sums.reshape(-1, copy=False),
        flat_indices.ravel(),
        rows.astype(sums.dtype, copy=False).ravel(),
    )


def _sum_packed_batch(batch: pa.RecordBatch, dimensions: int) -> pa.RecordBatch:
    keys, starts = np.unique(batch.column(0).to_numpy(), return_index=True)
    sums = np.add.reduceat(
        unpack_matrix(batch.column(1), dimensions).astype(np.float64), starts
    )
    return pa.record_batch([keys, pack_matrix(sums)], batch.schema.names)


def _combine_sorted(
    batches: Iterator[pa.RecordBatch], combine: Combine
) -> Iterator[pa.RecordBatch]:
    """Combine key-sorted batches, carrying over the last row of each in case its key continues in the next."""
    pending = []
    for batch in split_batches(batches):
        combined = combine(pa.concat_batches([*pending, batch])).cast(batch.schema)
        yield combined[:-1]
        pending = [combined[-1:]]
    yield from pending
    release_memory()
