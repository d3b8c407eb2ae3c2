"""Skew-resistant ranking, running totals and lag/lead that avoid processing a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    lag,
    last,
    lead,
    max_by,
    min_by,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from pagetrail.operators.layout import task_count
from pagetrail.sources.scratch import materialise

_BAND_BITS = 16


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number as ``place``.

    For ``k`` up to 1000, Spark applies the limit within each input partition before the shuffle, so even a
    hot key contributes at most ``k`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, group_cols, order_by, 1).drop("place")


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], value: str, totals: Mapping[str, str]
) -> DataFrame:
    """Add exclusive running totals to a histogram with one row per group and integer ``value``.

    ``totals`` maps each output column to the input column summed over the group's rows with a greater value.
    Values are bucketed into bands of 65,536. One window runs within each band and another over the band
    totals, so for 32-bit values no window partition exceeds 65,536 rows.
    """
    banded = df.withColumn(
        "band", struct(*group_cols, shiftright(value, _BAND_BITS).alias("number"))
    )
    band_sums = banded.groupBy("band").agg(
        *[F.sum(column).alias(name) for name, column in totals.items()]
    )
    group_window = Window.partitionBy(*[f"band.{name}" for name in group_cols]).orderBy(
        desc("band.number")
    )
    band_window = Window.partitionBy("band").orderBy(desc(value))
    band_offsets = band_sums.withColumns(
        {name: _sum_preceding(name, group_window) for name in totals}
    )
    running_totals = {
        name: col(name) + _sum_preceding(column, band_window)
        for name, column in totals.items()
    }
    return banded.join(band_offsets, "band").withColumns(running_totals).drop("band")


def with_row_number(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add the 1-based row number within each key as ``position`` and the key's row count as ``size``.

    ``order_by`` must be unique within a key. Only per-partition row counts are aggregated across tasks.
    """
    partitioned = _range_partition(df, key, order_by)
    key_window = Window.partitionBy(key)
    local_window = Window.partitionBy(key, "piece").orderBy(*order_by)
    partition_counts = partitioned.groupBy(key, "piece").count()
    offsets = partition_counts.withColumns(
        {
            "earlier": _sum_preceding("count", key_window.orderBy("piece")),
            "size": F.sum("count").over(key_window),
        }
    )
    row_number = col("earlier") + F.row_number().over(local_window)
    return partitioned.join(offsets, [key, "piece"]).select(
        *df.columns, row_number.alias("position"), "size"
    )


def with_lag_lead(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add the lag and lead of ``columns`` within each key as the structs ``before`` and ``after``.

    ``order_by`` must be unique within a key. Only a key's first and last row per partition are passed across tasks.
    """
    partitioned = _range_partition(df, key, order_by)
    values = struct(*columns)
    sort_key = struct(*order_by)
    key_window = Window.partitionBy(key).orderBy("piece")
    local_window = Window.partitionBy(key, "piece").orderBy(*order_by)
    boundaries = partitioned.groupBy(key, "piece").agg(
        min_by(values, sort_key).alias("first"), max_by(values, sort_key).alias("last")
    )
    adjacent_rows = boundaries.select(
        key,
        "piece",
        lag("last").over(key_window).alias("before"),
        lead("first").over(key_window).alias("after"),
    ).filter("before IS NOT NULL OR after IS NOT NULL")
    return partitioned.join(adjacent_rows, [key, "piece"], "left").select(
        *df.columns,
        coalesce(lag(values).over(local_window), "before").alias("before"),
        coalesce(lead(values).over(local_window), "after").alias("after"),
    )


def forward_fill(
    df: DataFrame, key: str, order_by: Sequence[str], column: str
) -> DataFrame:
    """Fill nulls in ``column`` with the last preceding non-null value for the same key, if any.

    ``order_by`` must be unique within a key. Only a key's last value per partition is passed across tasks.
    """
    partitioned = _range_partition(df, key, order_by)
    preceding = (
        Window.partitionBy(key)
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sort_key = when(isnotnull(column), struct(*order_by))
    last_values = partitioned.groupBy(key, "piece").agg(
        max_by(column, sort_key).alias("last")
    )
    fill_values = last_values.select(
        key, "piece", last("last", ignorenulls=True).over(preceding).alias("carried")
    )
    local_fill = last(column, ignorenulls=True).over(
        Window.partitionBy(key, "piece").orderBy(*order_by)
    )
    joined = partitioned.join(
        fill_values.dropna(subset="carried"), [key, "piece"], "left"
    )
    return joined.withColumn(column, coalesce(local_fill, "carried")).select(df.columns)


def _sum_preceding(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(column)


def _range_partition(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``key`` and ``order_by`` to split hot keys, adding the partition id as ``piece``."""
    partitioned = df.repartitionByRange(task_count(df), key, *order_by)
    # Range bounds are sampled, so materialise the result to give both consumers the same partitioning.
    return materialise(partitioned.withColumn("piece", spark_partition_id()))
