"""Skew-aware joins for tables in which one key, such as the front page, accounts for many of the rows."""

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from pagetrail.operators.layout import fits_broadcast
from pagetrail.session import shuffle_partitions
from pagetrail.sources.scratch import ScratchTable

# Keys with at most this many rows are never salted.
HOT_KEY_ROWS_SETTING = "spark.pagetrail.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
# Salt buckets are hash-partitioned; several small buckets per partition even out the collisions.
_SALTS_PER_PARTITION = 8
_SAMPLES_PER_HOT_KEY = 50
# Shuffling one row costs about as much as this many joined pairs that are immediately filtered or counted.
_PAIRS_PER_ROW = 50
_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


class HotKeys:
    """Keys with too many rows for one task, each with a salt count proportional to its row count.

    Hot keys are estimated from a sample on first use. The estimate affects only how evenly a join is distributed,
    never its result. A key is not salted unless it exceeds ``tolerated`` times the mean partition size.
    The input is not scanned if its row ``count`` is known to be too small to contain a hot key.
    """

    def __init__(
        self,
        df: DataFrame,
        column: str,
        tolerated: float = 1 / _SALTS_PER_PARTITION,
        count: float = math.inf,
    ):
        self._keys = df.select(col(column).alias("key"))
        self._tolerated = tolerated
        self._count = count

    @cached_property
    def salts(self) -> dict:
        """Salt count per hot key, most frequent key first. Scales with cluster size, not data volume."""
        spark = self._keys.sparkSession
        row_threshold = _get_hot_key_threshold(spark)
        if self._count <= row_threshold:
            return {}
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / row_threshold)
        sample_counts = (
            self._keys.sample(fraction, seed=0).dropna().rollup("key").count()
        )
        # At most this many keys can each fill a salt bucket; one extra row holds the rollup total.
        max_keys = _SALTS_PER_PARTITION * shuffle_partitions(spark)
        top_counts = dict(
            sample_counts.orderBy(desc("count"), "key").limit(max_keys + 1).collect()
        )
        rows_per_partition = top_counts.pop(None, 0) / shuffle_partitions(spark)
        rows_per_salt = max(
            row_threshold * fraction, rows_per_partition / _SALTS_PER_PARTITION
        )
        skew_threshold = max(rows_per_salt, self._tolerated * rows_per_partition)
        return {
            key: math.ceil(count / rows_per_salt)
            for key, count in top_counts.items()
            if count > skew_threshold
        }

    def salted(self, df: DataFrame, key: str, salt_column: str = "salt") -> DataFrame:
        """Add a salt column that distributes each hot key's rows across buckets and is 0 for other keys."""
        # The partition ID separates exact duplicates and, unlike rand(), is stable across retries.
        salt = pmod(F.hash(spark_partition_id(), *df.columns), self._salt_count(key))
        return df.withColumn(salt_column, self._if_hot(key, salt))

    def salted_by(self, df: DataFrame, key: str, column: str) -> DataFrame:
        """Like :meth:`salted`, but rows with the same key and ``column`` value get the same salt."""
        return df.withColumn(
            "salt", self._if_hot(key, pmod(xxhash64(column), self._salt_count(key)))
        )

    def copied_per_salt(
        self, df: DataFrame, key: str, salt_column: str = "salt"
    ) -> DataFrame:
        """Replicate each row once for every salt value of its key."""
        max_salt = self._if_hot(key, self._salt_count(key) - 1)
        return df.withColumn(salt_column, explode(sequence(lit(0), max_salt)))

    def _salt_count(self, key: str) -> Column:
        position = array_position(lit(list(self.salts)), col(key)).cast("int")
        return get(lit(list(self.salts.values())), position - 1)

    def _if_hot(self, key: str, value: Column) -> Column:
        return when(col(key).isin(list(self.salts)), value).otherwise(0)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise hot keys are salted, and only their lookup
    rows are replicated. Detecting hot keys takes an extra scan of ``df``; if it is expensive to compute or
    joined repeatedly, pass the ``hot`` keys of the materialised table it derives from.
    """
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(f"a lookup must be one of {_LOOKUP_JOIN_TYPES}, not {how}")
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), key, how)
    hot = hot or HotKeys(df, key)
    if not hot.salts:
        return df.join(lookup, key, how)
    return (
        hot.salted(df, key)
        .join(hot.copied_per_salt(lookup, key), [key, "salt"], how)
        .drop("salt")
    )


def join_large(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner-join without broadcasting, salting keys that are hot on either or both sides."""
    join_keys = [key]
    hot_left = HotKeys(left, key)
    hot_right = HotKeys(right, key)
    if hot_left.salts:
        join_keys.append("left_salt")
        left = hot_left.salted(left, key, "left_salt")
        right = hot_left.copied_per_salt(right, key, "left_salt")
    if hot_right.salts:
        join_keys.append("right_salt")
        right = hot_right.salted(right, key, "right_salt")
        left = hot_right.copied_per_salt(left, key, "right_salt")
    return left.join(right.hint("merge"), join_keys).drop("left_salt", "right_salt")


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner-join materialised, deduplicated inputs where a key's cost is the product of its two row counts.

    Keys with a large product are split into blocks on both sides, and each pair of blocks is joined independently.
    """
    spark = left.sparkSession
    block_size = math.isqrt(_PAIRS_PER_ROW * _get_hot_key_threshold(spark))
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    counts = tagged_keys.groupBy(key).agg(
        expr("count_if(is_left) AS lefts"), expr("count_if(NOT is_left) AS rights")
    )
    skewed_keys = ScratchTable(
        counts.filter(f"double(lefts) * rights > {block_size**2}")
    )
    if not skewed_keys.count:
        return left.join(right, key)
    join_keys = [key, "lefts_block", "rights_block"]

    def partition_into_blocks(
        df: DataFrame, this_side: str, other_side: str
    ) -> DataFrame:
        block_counts = {
            side: expr(f"coalesce(ceil({side} / {block_size}), 1)")
            for side in (this_side, other_side)
        }
        replicated = join_lookup(df, skewed_keys.rows, key, "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), block_counts[this_side]).alias(
                f"{this_side}_block"
            ),
            explode(sequence(lit(0), block_counts[other_side] - 1)).alias(
                f"{other_side}_block"
            ),
        )
        return replicated.repartition(shuffle_partitions(spark), *join_keys).hint(
            "merge"
        )

    return (
        partition_into_blocks(left, "lefts", "rights")
        .join(partition_into_blocks(right, "rights", "lefts"), join_keys)
        .drop(*join_keys[1:])
    )


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
