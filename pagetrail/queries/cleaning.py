"""Queries for individual cleaning steps, end-to-end cleaning and bronze data quality reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagetrail.operators import cleaning, layout, quality
from pagetrail.plans import silver
from pagetrail.queries.inputs import (
    digits_sql,
    load_silver_articles,
    load_silver_edges,
    sound_id_sql,
    with_clause_sql,
)
from pagetrail.sources.schemas import (
    ARTICLE_COLUMNS,
    ARTICLE_IDS,
    CLICK_COLUMNS,
    CLICK_IDS,
)
from pagetrail.sources.scratch import new_scratch_path
from pagetrail.sources.tables import load

_BRONZE_IDS = {"clickstream": CLICK_IDS, "articles": ARTICLE_IDS}
_BRONZE_COLUMNS = {"clickstream": CLICK_COLUMNS, "articles": ARTICLE_COLUMNS}


def _not_null_sql(columns: Sequence[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click rows after cleaning step 1: rows with any null dropped, the rest unchanged."""
    return cleaning.drop_incomplete(load(spark, data_dir, "clickstream"))


DROP_INCOMPLETE_SQL = f"SELECT * FROM clickstream WHERE {_not_null_sql(CLICK_COLUMNS)}"


def normalise_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click rows after cleaning step 2: ids stripped of non-digits, but not yet validated."""
    return cleaning.normalize_ids(drop_incomplete(spark, data_dir), CLICK_IDS)


NORMALISE_IDS_SQL = f"""
    SELECT * REPLACE ({digits_sql("prev_id")} AS prev_id, {digits_sql("curr_id")} AS curr_id)
    FROM ({DROP_INCOMPLETE_SQL})"""


def valid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click rows after cleaning step 3: both ids fit a 32-bit integer, and only trimming remains."""
    return cleaning.normalize_ids(
        cleaning.keep_valid_ids(drop_incomplete(spark, data_dir), CLICK_IDS), CLICK_IDS
    )


VALID_IDS_SQL = f"""
    SELECT * FROM ({NORMALISE_IDS_SQL})
    WHERE try_cast(prev_id AS INTEGER) IS NOT NULL AND try_cast(curr_id AS INTEGER) IS NOT NULL"""


def clean_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver click table: drop rows with nulls or invalid ids, normalise ids and trim strings."""
    return silver.clean_clickstream(
        spark, load(spark, data_dir, "clickstream"), new_scratch_path(spark, "silver")
    )


CLEAN_CLICKSTREAM_SQL = (
    f"{with_clause_sql('edges')} SELECT {', '.join(CLICK_COLUMNS)} FROM edges"
)


def clean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver article table: drop rows with nulls or invalid ids, normalise ids and trim strings."""
    return silver.clean_articles(
        spark, load(spark, data_dir, "articles"), new_scratch_path(spark, "silver")
    )


CLEAN_ARTICLES_SQL = f"{with_clause_sql('texts')} SELECT * FROM texts"


def clickstream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected click rows, each with its first rejection reason and the failing column."""
    bronze = load(spark, data_dir, "clickstream")
    return silver.split_clickstream(
        spark,
        bronze,
        new_scratch_path(spark, "silver"),
        new_scratch_path(spark, "quarantine"),
    )


CLICKSTREAM_QUARANTINE_SQL = f"""
    SELECT * EXCLUDE (fault), fault[1] AS reason, fault[2] AS bad_column
    FROM (
        SELECT *, CASE
            {" ".join(f"WHEN {name} IS NULL THEN ['null_value', '{name}']" for name in CLICK_COLUMNS)}
            WHEN {digits_sql("prev_id")} = '' THEN ['no_digits', 'prev_id']
            WHEN {digits_sql("curr_id")} = '' THEN ['no_digits', 'curr_id']
            WHEN NOT {sound_id_sql("prev_id")} THEN ['id_too_large', 'prev_id']
            WHEN NOT {sound_id_sql("curr_id")} THEN ['id_too_large', 'curr_id'] END AS fault
        FROM clickstream)
    WHERE fault IS NOT NULL"""


def article_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file name, line number and rejection reason of each invalid raw article line."""
    lines = load(spark, data_dir, "article_lines")
    return silver.quarantine_article_lines(
        spark, lines, new_scratch_path(spark, "quarantine")
    ).drop("line")


_OBJECT = (
    "CASE WHEN json_valid(line) AND ltrim(line, ' \t') LIKE '{%' THEN line::JSON END"
)

ARTICLE_LINE_QUARANTINE_SQL = f"""
    SELECT file_name, line_no, CASE
        WHEN trim(line, ' \t') = '' THEN 'blank'
        WHEN parsed IS NULL THEN 'malformed'
        WHEN (parsed->>'id') IS NULL OR (parsed->>'text') IS NULL OR (parsed->>'title') IS NULL
            THEN 'missing_value'
        WHEN {digits_sql("parsed->>'id'")} = '' THEN 'no_digits'
        WHEN NOT {sound_id_sql("parsed->>'id'")} THEN 'id_too_large' END AS reason
    FROM (SELECT *, {_OBJECT} AS parsed FROM article_lines)
    WHERE reason IS NOT NULL"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped or modified by each cleaning step, per bronze table."""
    return quality.union_reports(
        {
            name: quality.cleaning_funnel(load(spark, data_dir, name), id_columns)
            for name, id_columns in _BRONZE_IDS.items()
        }
    )


def _funnel_sql(table: str) -> str:
    columns = _BRONZE_COLUMNS[table]
    id_columns = _BRONZE_IDS[table]
    is_complete = _not_null_sql(columns)
    has_valid_ids = " AND ".join(map(sound_id_sql, id_columns))
    needs_id_repair = " OR ".join(
        f"{name} != {digits_sql(name)}" for name in id_columns
    )
    needs_trim = " OR ".join(
        f"{name} != trim({name}, ' ')" for name in columns if name not in id_columns
    )
    return f"""
        SELECT '{table}' AS table_name, count(*) AS rows_in,
            count(*) FILTER (NOT ({is_complete})) AS dropped_null,
            count(*) FILTER ({is_complete} AND NOT ({has_valid_ids})) AS dropped_id,
            count(*) FILTER ({is_complete} AND {has_valid_ids}) AS rows_out,
            count(*) FILTER ({is_complete} AND {has_valid_ids} AND ({needs_id_repair})) AS id_repaired,
            count(*) FILTER ({is_complete} AND {has_valid_ids} AND ({needs_trim})) AS trimmed
        FROM {table}"""


CLEANING_FUNNEL_SQL = " UNION ALL ".join(map(_funnel_sql, _BRONZE_IDS))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze column: null, blank and distinct counts, and minimum and maximum length."""
    return quality.union_reports(
        {
            name: quality.profile_columns(load(spark, data_dir, name))
            for name in _BRONZE_COLUMNS
        }
    )


BRONZE_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) - count({name}) AS null_count,
        count(*) FILTER (trim({name}, ' ') = '') AS blank_count, count(DISTINCT {name}) AS distinct_count,
        min(length({name}))::INTEGER AS min_length, max(length({name}))::INTEGER AS max_length
    FROM {table}""" for table, columns in _BRONZE_COLUMNS.items() for name in columns)


def article_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and value types in the raw article lines to detect schema drift before loading."""
    return quality.profile_json_fields(load(spark, data_dir, "article_lines"))


ARTICLE_JSON_SCHEMA_SQL = f"""
    WITH objects AS (SELECT {_OBJECT} AS parsed FROM article_lines WHERE parsed IS NOT NULL)
    SELECT entry.key AS member,
        CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN regexp_full_match(entry.value::VARCHAR, '-?[0-9]+') THEN 'integer'
            WHEN entry.type = 'DOUBLE' THEN 'decimal' ELSE lower(entry.type) END AS json_type,
        count(*) AS line_count, count(*) / (SELECT count(*) FROM objects) AS share
    FROM objects, json_each(parsed) AS entry
    GROUP BY 1, 2"""


def partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition sizes after repartitioning the click rows into 2 and into 16 partitions."""
    bronze = load(spark, data_dir, "clickstream")
    return layout.partition_sizes(bronze, 2).union(layout.partition_sizes(bronze, 16))


def sample_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample of the pages and return its edge and article counts per page."""
    edges = load_silver_edges(spark, data_dir)
    articles = load_silver_articles(spark, data_dir)
    return silver.sample_pages(
        spark, edges, articles, new_scratch_path(spark, "sample")
    )
