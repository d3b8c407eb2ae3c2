"""Streaming ingestion of raw files from a landing directory into cleaned silver tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagetrail.operators.cleaning import clean_articles, clean_edges
from pagetrail.sources import schemas
from pagetrail.sources.raw_files import read_article_files, read_click_files
from pagetrail.streaming import launch


@dataclass(frozen=True)
class ClickFileLoader:
    """Ingests delimited click files into the ``silver`` table under ``output``, with exactly-once semantics."""

    spark: SparkSession
    output: str

    def start(
        self,
        folder: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
        delimiter: str = "\t",
        header: bool = True,
    ) -> StreamingQuery:
        """Start or resume ingesting files from ``folder``."""
        raw_clicks = read_click_files(
            launch.file_stream_reader(self.spark, files_per_batch),
            folder,
            delimiter,
            header,
        )
        writer = (
            clean_edges(raw_clicks)
            .writeStream.format("parquet")
            .option("path", f"{self.output}/silver")
        )
        return launch.start(writer, self.output, interval)

    def result(self) -> DataFrame:
        """Return the silver edges ingested so far."""
        return self.spark.read.schema(schemas.CLICKS_SCHEMA).parquet(
            f"{self.output}/silver"
        )


@dataclass(frozen=True)
class ArticleFileLoader:
    """Ingests JSON Lines articles into ``silver`` under ``output``, routing malformed lines to ``quarantine``."""

    spark: SparkSession
    output: str

    def start(
        self,
        folder: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume ingesting files from ``folder``."""
        raw_articles = read_article_files(
            launch.file_stream_reader(self.spark, files_per_batch), folder
        )
        return launch.start_foreach_batch(
            raw_articles, self._store, self.output, interval
        )

    def result(self) -> DataFrame:
        """Return the silver articles ingested so far."""
        return launch.read_appended(
            self.spark, f"{self.output}/silver", schemas.ARTICLES_SCHEMA
        )

    def quarantine(self) -> DataFrame:
        """Return the malformed lines quarantined so far, verbatim."""
        return launch.read_appended(
            self.spark, f"{self.output}/quarantine", "corrupt_record string"
        )

    def _store(self, raw_articles: DataFrame, batch_id: int) -> None:
        launch.append_batch(
            clean_articles(raw_articles), f"{self.output}/silver", batch_id
        )
        launch.append_batch(
            raw_articles.select("corrupt_record").dropna(),
            f"{self.output}/quarantine",
            batch_id,
        )
