"""Raw files to bronze: ingest source values unchanged into evenly sized Parquet files."""

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from pagetrail.operators.layout import repartition_round_robin
from pagetrail.sources import schemas
from pagetrail.sources.filesystem import require_disjoint_paths
from pagetrail.sources.raw_files import read_article_files, read_click_files
from pagetrail.sources.tables import write_table

log = logging.getLogger(__name__)

DEFAULT_PARTITIONS = 2


def ingest_clickstream(
    spark: SparkSession,
    source: str,
    target: str,
    partitions: int | None = DEFAULT_PARTITIONS,
    delimiter: str = "\t",
    mode: str = "overwrite",
    header: bool = True,
    columns_from_header: bool = False,
) -> DataFrame:
    """Load a directory of delimited click files into a bronze table using the given save mode.

    With ``partitions=None`` the table keeps one partition per file split. Prefer this for large loads: it
    avoids a shuffle, and splits are already evenly sized and scale in number with the input.
    """
    require_disjoint_paths(spark, source, target)
    schema = None if columns_from_header else schemas.CLICKS_SCHEMA
    return _write_bronze(
        read_click_files(spark.read, source, delimiter, header, schema),
        target,
        partitions,
        mode,
    )


def offer_delivery(
    spark: SparkSession, source: str, target: str, mode: str = "append"
) -> DataFrame:
    """Try to load tab-separated click files into a bronze table and return a one-row report.

    ``refused`` is true if the write failed because the target already exists. The report also includes the
    table's resulting ``row_count`` and its number of distinct target pages as ``target_count``.
    """
    write_rejected = False
    try:
        ingest_clickstream(spark, source, target, partitions=None, mode=mode)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        write_rejected = True
    table = spark.read.schema(schemas.CLICKS_SCHEMA).parquet(target)
    return table.select(
        lit(mode).alias("save_mode"),
        lit(write_rejected).alias("refused"),
        count("*").alias("row_count"),
        count_distinct("curr_id").alias("target_count"),
    )


def ingest_articles(
    spark: SparkSession,
    source: str,
    target: str,
    partitions: int | None = DEFAULT_PARTITIONS,
    extra_members: Sequence[str] = (),
) -> DataFrame:
    """Load a directory of JSON Lines article files into a bronze table, overwriting existing data."""
    require_disjoint_paths(spark, source, target)
    return _write_bronze(
        read_article_files(spark.read, source, extra_members),
        target,
        partitions,
        "overwrite",
    )


def _write_bronze(
    df: DataFrame, target: str, partitions: int | None, mode: str
) -> DataFrame:
    if partitions is not None:
        df = repartition_round_robin(df, partitions)
    log.info(
        "loading %s in %d partitions (mode %s)",
        target,
        partitions or df.rdd.getNumPartitions(),
        mode,
    )
    return write_table(df, target, mode)
