"""Helpers for reading and writing Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from pagetrail.sources import schemas
from pagetrail.sources.filesystem import require_disjoint_paths

SAVE_MODES = ("append", "overwrite", "ignore", "error", "errorifexists", "default")

# A job input: either a Parquet table path or an existing DataFrame.
Table = str | DataFrame


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a standard table from ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_input(spark: SparkSession, table: Table, *targets: str) -> DataFrame:
    """Resolve a job input to a DataFrame, rejecting an input path that overlaps any target path."""
    if isinstance(table, DataFrame):
        return table
    for target in targets:
        require_disjoint_paths(spark, table, target)
    return spark.read.parquet(table)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimiser prune it from unions and joins."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a DataFrame as Parquet and read back the resulting table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
