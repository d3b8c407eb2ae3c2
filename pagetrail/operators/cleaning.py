"""Bronze-to-silver cleaning rules.

The rule order is fixed and affects the results: rows with nulls are dropped first and trimming runs last, so
a title of only spaces is kept as an empty string. Cleaning needs no shuffle, preserves duplicates and works
on both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim

from pagetrail.functions.ids import extract_id_digits, is_valid_id
from pagetrail.functions.numbers import parse_click_count
from pagetrail.sources.schemas import (
    ARTICLE_COLUMNS,
    ARTICLE_IDS,
    CLICK_COLUMNS,
    CLICK_IDS,
)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of the given columns (default: all). Empty strings do not count as null."""
    return df.dropna(subset=columns)


def normalize_ids(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Keep only the ASCII digits in the id columns. Ids remain strings, preserving leading zeros."""
    return df.withColumns({name: extract_id_digits(name) for name in id_cols})


def keep_valid_ids(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Keep rows in which the digits of every id form a number up to 2147483647."""
    for name in id_cols:
        df = df.filter(is_valid_id(name))
    return df


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces. Tabs, line breaks and non-breaking spaces are preserved."""
    return df.withColumns({name: trim(name) for name in columns})


def _clean_rows(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    valid_df = normalize_ids(keep_valid_ids(df, id_cols), id_cols)
    return trim_columns(valid_df, [name for name in columns if name not in id_cols])


def clean_edges(clickstream: DataFrame) -> DataFrame:
    """Build silver click edges. All columns must be non-null and are trimmed; ``n`` stays an unvalidated string."""
    return _clean_rows(drop_incomplete(clickstream), clickstream.columns, CLICK_IDS)


def clean_articles(articles: DataFrame) -> DataFrame:
    """Build silver articles. Extra columns are dropped first, so nulls in them do not filter out rows."""
    return _clean_rows(
        drop_incomplete(articles.select(*ARTICLE_COLUMNS)), ARTICLE_COLUMNS, ARTICLE_IDS
    )


def clean_reports(reports: DataFrame) -> DataFrame:
    """Clean click reports with the edge rules. ``counted_at`` may be null, and resent reports are not deduplicated."""
    return _clean_rows(
        drop_incomplete(reports, CLICK_COLUMNS), CLICK_COLUMNS, CLICK_IDS
    )


def clean_revisions(revisions: DataFrame) -> DataFrame:
    """Clean revisions with the article rules, allowing a null text or title for deletions."""
    complete = revisions.filter("deleted OR (text IS NOT NULL AND title IS NOT NULL)")
    return _clean_rows(complete, ARTICLE_COLUMNS, ARTICLE_IDS)


def clean_external_edges(clickstream: DataFrame) -> DataFrame:
    """Clean edges from external referrers, which have no ``prev_id`` and are therefore excluded from silver."""
    external_edges = clickstream.filter("prev_id IS NULL").drop("prev_id")
    return _clean_rows(
        drop_incomplete(external_edges), external_edges.columns, ["curr_id"]
    )


def filter_edges_with_clicks(edges: DataFrame) -> DataFrame:
    """Keep edges whose ``n`` is a positive 32-bit integer, and add the parsed value as ``clicks``."""
    return edges.filter(parse_click_count() > 0).withColumn(
        "clicks", col("n").try_cast("int")
    )
