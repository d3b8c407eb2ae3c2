"""CLI and scheduler entry points that run each streaming job on a landing directory.

Without an ``interval``, a call processes the available files and returns the result. With one, it runs
until stopped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagetrail.operators.labels import STANDARD_TOPICS
from pagetrail.sources.schemas import ARTICLE_REVISIONS_SCHEMA, CLICK_FEED_SCHEMA
from pagetrail.streaming.feed import DailyPageClicks, FrequentPages, WeeklyTopicClicks
from pagetrail.streaming.files import ArticleFileLoader, ClickFileLoader
from pagetrail.streaming.launch import read_parquet_stream
from pagetrail.streaming.revisions import CurrentWordCounts, RevisionTopics


def _run_streaming_job(
    job, folder: str, schema: str, files_per_batch: int | None, interval: str | None
) -> DataFrame:
    job.start(
        read_parquet_stream(job.spark, folder, schema, files_per_batch), interval
    ).awaitTermination()
    return job.result()


def stream_click_files(
    spark: SparkSession,
    folder: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    delimiter: str = "\t",
    header: bool = True,
) -> DataFrame:
    """Clean and ingest delimited click files into silver as they arrive."""
    job = ClickFileLoader(spark, output)
    job.start(folder, files_per_batch, interval, delimiter, header).awaitTermination()
    return job.result()


def stream_article_files(
    spark: SparkSession,
    folder: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Clean and ingest JSON Lines article files into silver as they arrive, quarantining malformed lines."""
    job = ArticleFileLoader(spark, output)
    job.start(folder, files_per_batch, interval).awaitTermination()
    return job.result()


def stream_frequent_pages(
    spark: SparkSession,
    folder: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain rankings of the most frequent source and target pages in the click feed."""
    job = FrequentPages(spark, output)
    return _run_streaming_job(job, folder, CLICK_FEED_SCHEMA, files_per_batch, interval)


def stream_daily_page_clicks(
    spark: SparkSession,
    folder: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily click totals per page from the click feed, routing late reports to a side table."""
    job = DailyPageClicks(spark, output)
    return _run_streaming_job(job, folder, CLICK_FEED_SCHEMA, files_per_batch, interval)


def stream_weekly_topic_clicks(
    spark: SparkSession,
    folder: str,
    labels: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain weekly click totals between editor-assigned topics from the click feed."""
    job = WeeklyTopicClicks(spark, output, spark.read.parquet(labels))
    return _run_streaming_job(job, folder, CLICK_FEED_SCHEMA, files_per_batch, interval)


def stream_word_counts(
    spark: SparkSession,
    folder: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain word counts for the latest article versions as revisions arrive."""
    return _run_streaming_job(
        CurrentWordCounts(spark, output),
        folder,
        ARTICLE_REVISIONS_SCHEMA,
        files_per_batch,
        interval,
    )


def stream_revision_topics(
    spark: SparkSession,
    folder: str,
    word_vectors: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    topics: Sequence[str] = STANDARD_TOPICS,
) -> DataFrame:
    """Assign a topic to each incoming revision using saved word vectors."""
    job = RevisionTopics(spark, output, word_vectors, topics)
    return _run_streaming_job(
        job, folder, ARTICLE_REVISIONS_SCHEMA, files_per_batch, interval
    )
