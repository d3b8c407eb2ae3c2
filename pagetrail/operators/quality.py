"""Data quality reports: rejected rows, rejection reasons and raw data profiles."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    isnull,
    length,
    lit,
    posexplode_outer,
    struct,
    when,
)

from pagetrail.functions.ids import is_valid_id
from pagetrail.functions.json_lines import member_types
from pagetrail.functions.text import digest, is_blank
from pagetrail.operators.layout import repartition_small_input
from pagetrail.sources.raw_files import with_parsed_article
from pagetrail.sources.schemas import ARTICLE_COLUMNS, ARTICLE_IDS, CLICK_IDS
from pagetrail.sources.scratch import ScratchTable

_DIGEST_LENGTH = 32


def first_rejection_reason(
    columns: Sequence[str], id_cols: Sequence[str], null_reason: str = "null_value"
) -> Column:
    """Return a row's first failed cleaning check as ``(reason, bad_column)``, or null if the row is valid."""
    checks = [(null_reason, name, isnull(name)) for name in columns]
    checks += [("no_digits", name, ~col(name).rlike("[0-9]")) for name in id_cols]
    checks += [("id_too_large", name, ~is_valid_id(name)) for name in id_cols]
    failures = [
        when(failed, struct(lit(reason).alias("reason"), lit(name).alias("bad_column")))
        for reason, name, failed in checks
    ]
    return coalesce(*failures)


def rejected_edges(clickstream: DataFrame) -> DataFrame:
    """Return the original bronze click rows that cleaning rejects, with ``reason`` and ``bad_column``."""
    checked = clickstream.withColumn(
        "fault", first_rejection_reason(clickstream.columns, CLICK_IDS)
    )
    return checked.filter("fault IS NOT NULL").select(*clickstream.columns, "fault.*")


def rejected_article_lines(lines: DataFrame) -> DataFrame:
    """Return the original rows whose raw ``line`` is excluded from the silver articles, with a ``reason``."""
    reason = (
        when(is_blank("line"), "blank")
        .when(isnull("article"), "malformed")
        .otherwise(
            first_rejection_reason(ARTICLE_COLUMNS, ARTICLE_IDS, "missing_value")[
                "reason"
            ]
        )
    )
    parsed = with_parsed_article(lines).select("*", "article.*")
    return parsed.select(*lines.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def cleaning_funnel(bronze: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Return a one-row bronze-to-silver reconciliation: counts of rows dropped per step, retained and modified."""
    value_cols = [name for name in bronze.columns if name not in id_cols]
    outcomes = bronze.select(
        first_rejection_reason(bronze.columns, id_cols)["reason"].alias("reason"),
        concat(*id_cols).rlike("[^0-9]").alias("stripped"),
        expr(" OR ".join(f"`{name}` != trim(`{name}`)" for name in value_cols)).alias(
            "padded"
        ),
    )
    return outcomes.selectExpr(
        "count(*) AS rows_in",
        "count_if(reason = 'null_value') AS dropped_null",
        "count_if(reason != 'null_value') AS dropped_id",
        "count_if(reason IS NULL) AS rows_out",
        "count_if(reason IS NULL AND stripped) AS id_repaired",
        "count_if(reason IS NULL AND padded) AS trimmed",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each string column: null, blank and exact distinct counts, and minimum and maximum length."""
    unpivoted = df.unpivot([], df.columns, "column_name", "value").withColumn(
        "length", length("value")
    )
    value_key = when(col("length") > _DIGEST_LENGTH, digest("value")).otherwise(
        expr("binary(value)")
    )
    value_counts = unpivoted.groupBy(
        "column_name",
        "length",
        value_key.alias("identity"),
        expr("trim(value) = '' AS blank"),
    ).count()
    all_columns = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    return (
        value_counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            expr(
                "coalesce(sum(count) FILTER (WHERE identity IS NULL), 0) AS null_count"
            ),
            expr("coalesce(sum(count) FILTER (WHERE blank), 0) AS blank_count"),
            count("identity").alias("distinct_count"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
        )
    )


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table reports that share a schema, adding ``table_name`` as the first column."""
    named_reports = [
        report.select(lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    ]
    return reduce(DataFrame.unionByName, named_reports)


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Return the count and share of JSON objects in ``line`` that contain each field and value type."""
    objects = with_parsed_article(repartition_small_input(lines.select("line"))).filter(
        "article IS NOT NULL"
    )
    fields = objects.select(
        posexplode_outer(member_types("line")).alias("position", "entry")
    )
    # Each object yields exactly one row at position 0 (null if empty), so the same pass also counts the objects.
    counts = fields.groupBy("entry.member", "entry.json_type").agg(
        expr("count(*) AS line_count"),
        expr("count_if(coalesce(position, 0) = 0) AS objects"),
    )
    field_stats = ScratchTable(counts, objects=F.sum("objects"))
    share = col("line_count") / lit(field_stats.metrics["objects"])
    return (
        field_stats.rows.filter("member IS NOT NULL")
        .drop("objects")
        .withColumn("share", share)
    )
