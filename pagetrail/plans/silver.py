"""Bronze-to-silver jobs: clean tables, quarantine rejected rows and sample the results."""

from pyspark.sql import DataFrame, SparkSession

from pagetrail.operators import cleaning, quality, sampling
from pagetrail.plans.concurrency import run_concurrently
from pagetrail.sources.filesystem import require_disjoint_paths
from pagetrail.sources.raw_files import read_numbered_lines
from pagetrail.sources.tables import Table, read_input, write_table


def clean_clickstream(spark: SparkSession, source: Table, target: str) -> DataFrame:
    """Clean the bronze click edges and overwrite the silver table."""
    return write_table(cleaning.clean_edges(read_input(spark, source, target)), target)


def clean_articles(spark: SparkSession, source: Table, target: str) -> DataFrame:
    """Clean the bronze articles and overwrite the silver table."""
    return write_table(
        cleaning.clean_articles(read_input(spark, source, target)), target
    )


def split_clickstream(
    spark: SparkSession, source: Table, target: str, quarantine: str
) -> DataFrame:
    """Write cleaned click rows to silver and rejected rows to quarantine; return the rejected rows."""
    require_disjoint_paths(spark, target, quarantine)
    bronze = read_input(spark, source, target, quarantine)
    _, rejected = run_concurrently(
        spark,
        lambda: clean_clickstream(spark, bronze, target),
        lambda: write_table(quality.rejected_edges(bronze), quarantine),
    )
    return rejected


def quarantine_article_lines(
    spark: SparkSession, source: Table, quarantine: str
) -> DataFrame:
    """Quarantine invalid rows from a table of raw article lines, verbatim and with the rejection reason."""
    return write_table(
        quality.rejected_article_lines(read_input(spark, source, quarantine)),
        quarantine,
    )


def quarantine_article_files(
    spark: SparkSession, source: str, quarantine: str
) -> DataFrame:
    """Quarantine invalid lines from a directory of article files, with file name, position and rejection reason."""
    require_disjoint_paths(spark, source, quarantine)
    return quarantine_article_lines(
        spark, read_numbered_lines(spark, source), quarantine
    )


def sample_pages(
    spark: SparkSession,
    clickstream: Table,
    articles: Table,
    target: str,
    fraction: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Write a sample of the silver pages, each with all its articles and incoming edges, for test runs.

    Writes the ``clickstream`` and ``articles`` tables under ``target`` and returns their row counts per page.
    """

    def write_sample(table: Table, page_id_column: str, table_name: str) -> DataFrame:
        sampled = sampling.sample_by_page(
            read_input(spark, table, target), page_id_column, fraction, seed
        )
        return write_table(sampled, f"{target}/{table_name}")

    samples = run_concurrently(
        spark,
        lambda: write_sample(clickstream, "curr_id", "clickstream"),
        lambda: write_sample(articles, "id", "articles"),
    )
    return sampling.rows_per_page(*samples)
