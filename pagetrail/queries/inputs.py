"""Cleaned query inputs: DataFrame loaders and their equivalent SQL definitions."""

from pyspark.sql import DataFrame, SparkSession

from pagetrail.operators.cleaning import clean_articles, clean_edges
from pagetrail.operators.labels import collect_topics
from pagetrail.sources.schemas import CLICK_COLUMNS
from pagetrail.sources.tables import load

USABLE_COUNT_SQL = (
    r"try_cast(regexp_extract(n, '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1) AS INTEGER)"
)


def load_silver_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the click edges."""
    return clean_edges(load(spark, data_dir, "clickstream"))


def load_silver_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the articles."""
    return clean_articles(load(spark, data_dir, "articles"))


def load_editor_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the editor-assigned topic labels."""
    return load(spark, data_dir, "article_labels")


def load_topic_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Load the topic words in tie-breaking order."""
    return collect_topics(load(spark, data_dir, "topics"))


def digits_sql(column: str) -> str:
    """Return a SQL expression that keeps only the ASCII digits of an id."""
    return f"regexp_replace({column}, '[^0-9]', '', 'g')"


def sound_id_sql(column: str) -> str:
    """Return a SQL predicate that checks whether a raw id's digits form a valid 32-bit integer."""
    return f"(try_cast({digits_sql(column)} AS INTEGER) IS NOT NULL)"


def parsed_clicks_sql(delimiter: str = "\t") -> str:
    """Return SQL that parses each non-header click line into six fields, after replacing tabs with ``delimiter``."""
    field_pattern = f'("[^"]*"|[^{delimiter}]*){delimiter}'
    columns = ", ".join(
        f"""nullif(regexp_replace(fields[{index}], '^"(.*)"$', '\\1'), '') AS {name}"""
        for index, name in enumerate(CLICK_COLUMNS, 1)
    )
    return f"""
        SELECT {columns} FROM (
            SELECT regexp_extract_all(delimited || '{delimiter}', '{field_pattern}', 1) AS fields
            FROM (
                SELECT replace(line, '\t', '{delimiter}') AS delimited FROM clickstream_lines
                QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name))
            WHERE trim(delimited, ' \t') != '')"""


def _clean_edges_sql(table: str) -> str:
    return f"""
        SELECT * REPLACE (
                {digits_sql("prev_id")} AS prev_id, {digits_sql("curr_id")} AS curr_id, trim(n, ' ') AS n,
                trim(prev_title, ' ') AS prev_title, trim(curr_title, ' ') AS curr_title,
                trim(type, ' ') AS type),
            {USABLE_COUNT_SQL} AS clicks,
            prev_id AS raw_prev_id, curr_id AS raw_curr_id
        FROM {table}
        WHERE {sound_id_sql("prev_id")} AND {sound_id_sql("curr_id")}
            AND n IS NOT NULL AND prev_title IS NOT NULL AND curr_title IS NOT NULL AND type IS NOT NULL"""


_CLEAN_ARTICLE_SQL = (
    f"{digits_sql('id')} AS id, trim(text, ' ') AS text, trim(title, ' ') AS title"
)

_CTE_DEFINITIONS = {
    "edges": _clean_edges_sql("clickstream"),
    "counted": f"SELECT * FROM ({_clean_edges_sql('clickstream')}) WHERE clicks > 0",
    "delivered": _clean_edges_sql(f"({parsed_clicks_sql()})"),
    "reports": _clean_edges_sql("(SELECT DISTINCT * FROM click_feed)"),
    "texts": f"""
        SELECT {_CLEAN_ARTICLE_SQL} FROM articles
        WHERE {sound_id_sql("id")} AND text IS NOT NULL AND title IS NOT NULL""",
    "tokenised": r"""
        SELECT *, CASE WHEN regexp_full_match(text, '[ \t-\r]+') THEN []
            ELSE string_split(rtrim(regexp_replace(lower(text), '[\t-\r]', ' ', 'g'), ' '), ' ') END AS tokens
        FROM texts""",
    "revisions": f"""
        SELECT DISTINCT * REPLACE ({_CLEAN_ARTICLE_SQL}) FROM article_revisions
        WHERE {sound_id_sql("id")} AND (deleted OR (text IS NOT NULL AND title IS NOT NULL))""",
}


def with_clause_sql(*cte_names: str) -> str:
    """Build a ``WITH`` clause that defines the named cleaned tables as CTEs."""
    return "WITH RECURSIVE " + ", ".join(
        f"{name} AS ({_CTE_DEFINITIONS[name]})" for name in cte_names
    )
