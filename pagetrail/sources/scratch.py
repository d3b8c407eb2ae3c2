"""Intermediate tables in the cluster's shared checkpoint directory.

Writing an intermediate result truncates its lineage, protects it from executor loss and gives the optimiser
its actual size, so downstream joins are not planned from estimates.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from pagetrail.sources.filesystem import resolve_hadoop_path
from pagetrail.sources.tables import write_table

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is not None:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="pagetrail-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Generate a unique path under the checkpoint directory, grouped by application for easy cleanup."""
    parent = (
        _scope_folder.get()
        or f"{get_checkpoint_dir(spark)}/pagetrail/{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory and delete it on exit. Consume or save results before leaving the context."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        _remove_scratch(spark, scope_dir)


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it can be reused without recomputation."""
    return write_table(df, new_scratch_path(df.sparkSession, "rows"), "error")


class ScratchTable:
    """A DataFrame in scratch storage, with its row ``count`` and any other metrics observed during the write."""

    def __init__(self, df: DataFrame, **metrics: Column):
        observation = Observation()
        aggregates = [metric.alias(name) for name, metric in metrics.items()]
        observed = df.observe(observation, count("*").alias("count"), *aggregates)
        self._path = new_scratch_path(df.sparkSession, "rows")
        self._metric_columns = metrics
        self.rows = write_table(observed, self._path, "error")
        self.metrics = observation.get
        self.count = self.metrics["count"]

    def replaced_by(self, df: DataFrame) -> "ScratchTable":
        """Write the next iteration's table with the same metric expressions, then discard this one."""
        next_table = ScratchTable(df, **self._metric_columns)
        self.discard()
        return next_table

    def discard(self) -> None:
        """Delete the table's files. Call only when nothing will read them again."""
        _remove_scratch(self.rows.sparkSession, self._path)


def _remove_scratch(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Only for paths this module got from :func:`new_scratch_path` in this run."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)
