"""DataFrame size estimation and partitioning helpers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from pagetrail.session import shuffle_partitions

_STORED_BYTES_PER_TASK = 8 * 2**20


def repartition_round_robin(df: DataFrame, partitions: int) -> DataFrame:
    """Repartition round-robin into exactly the given number of partitions, avoiding key skew."""
    if partitions < 1:
        raise ValueError(f"the partition count must be at least 1, not {partitions}")
    return df.repartition(partitions)


def partition_sizes(df: DataFrame, partitions: int) -> DataFrame:
    """Repartition round-robin and return the actual row count of each partition, including empty ones."""
    row_partitions = repartition_round_robin(df, partitions).selectExpr(
        "spark_partition_id() AS partition_no", "1 AS held"
    )
    all_partitions = df.sparkSession.range(0, partitions, 1, 1).selectExpr(
        "int(id) AS partition_no", "0 AS held"
    )
    sizes = (
        row_partitions.unionByName(all_partitions)
        .groupBy("partition_no")
        .agg(F.sum("held").alias("row_count"))
    )
    return sizes.select(lit(partitions).alias("partition_count"), "*")


def partition_keys(spark: SparkSession, partitions: int) -> list[int]:
    """Return one bigint key per hash partition. Consecutive keys would leave a third of the partitions empty."""
    candidates = spark.range(0, 64 * partitions, 1, 1).groupBy(
        pmod(F.hash("id"), lit(partitions))
    )
    return sorted(key for _, key in candidates.min("id").collect())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimated_bytes(_plan(df)) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def text_fits_broadcast(df: DataFrame) -> bool:
    """Like :func:`fits_broadcast`, but also measure ``text``, since compression hides the size of repeated values."""
    if not fits_broadcast(df):
        return False
    (text_bytes,) = df.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    return text_bytes <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def task_count(df: DataFrame) -> int:
    """Return the task count for expensive work: one per core, more for large inputs, capped at shuffle partitions."""
    spark = df.sparkSession
    target_tasks = max(
        spark.sparkContext.defaultParallelism,
        _input_bytes(df) // _STORED_BYTES_PER_TASK,
    )
    return min(target_tasks, shuffle_partitions(spark))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work if the input has less than one full file split per four cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = _input_bytes(df) < cores / 4 * _get_sql_conf(df).filesMaxPartitionBytes()
    return df.repartition(cores) if is_small else df


def _input_bytes(df: DataFrame) -> int:
    """Return the total size of the plan's leaf nodes, which unlike the output estimate is not inflated by joins."""
    leaves = _plan(df).collectLeaves()
    return sum(_estimated_bytes(leaves.apply(index)) for index in range(leaves.size()))


def _plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _estimated_bytes(plan) -> int:
    """Return the optimiser's estimate of a plan's output size, based on the underlying file sizes."""
    return int(str(plan.stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame):
    """Return the session's ``SQLConf``, which parses sizes such as ``10MB`` into bytes."""
    return df.sparkSession._jsparkSession.sessionState().conf()
