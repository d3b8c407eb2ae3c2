"""Parquet directories bucketed and sorted by key, so joins on that key avoid shuffling them.

Spark only reads bucketing metadata from its catalogue. Each directory is registered as an external table just
long enough to write it or plan its scan. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pagetrail.sources.filesystem import qualify_path


def write_bucketed(
    df: DataFrame, path: str, key: Sequence[str], num_buckets: int
) -> None:
    """Write bucketed Parquet. Input partitioned by key into ``num_buckets`` produces one file per bucket."""
    with _temp_table_name(df.sparkSession) as table_name:
        writer = df.write.bucketBy(num_buckets, *key).sortBy(*key)
        writer.saveAsTable(
            table_name,
            format="parquet",
            mode="overwrite",
            path=qualify_path(df.sparkSession, path),
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read a table written by :func:`write_bucketed` with the same key and bucket count."""
    columns = ", ".join(key)
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""
            CREATE TABLE {table_name} ({schema}) USING parquet
            CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {num_buckets} BUCKETS LOCATION '{location}'"""
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"pagetrail_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
