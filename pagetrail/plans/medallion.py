"""End-to-end medallion pipeline: a health check, then raw files to bronze, silver and the four gold tables."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from pagetrail.operators.labels import STANDARD_TOPICS
from pagetrail.operators.vocabulary import word_counts
from pagetrail.plans import bronze, gold, silver
from pagetrail.plans.concurrency import run_concurrently
from pagetrail.sources.filesystem import create_marker, list_matching

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Job:
    """A job that builds one table. ``write`` takes the output path; ``control_total`` is a SQL aggregate."""

    layer: str
    table_name: str
    write: Callable[[str], object]
    control_total: str = "count(*)"

    @property
    def folder(self) -> str:
        return f"{self.layer}/{self.table_name}"


class RunLog:
    """Track which attempt completed each table, using marker files under ``_attempts`` in the output directory."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.folder = f"{output}/_attempts"

    def begin(self, resume: bool) -> int:
        """Record a new attempt and return its number. Without ``resume``, all earlier progress is invalidated."""
        attempt = max((number for number, _ in self._entries()), default=0) + 1
        create_marker(
            self.spark, f"{self.folder}/{attempt}/{'resumed' if resume else 'fresh'}"
        )
        return attempt

    def finish(self, attempt: int, job: Job) -> None:
        """Mark the job's table as complete."""
        create_marker(
            self.spark, f"{self.folder}/{attempt}/{job.layer}.{job.table_name}"
        )

    def finished(self) -> dict[str, int]:
        """Map each completed table's relative path to the attempt that wrote it."""
        markers = self._entries()
        last_fresh = max(
            (number for number, name in markers if name == "fresh"), default=0
        )
        return {
            name.replace(".", "/"): number
            for number, name in markers
            if number >= last_fresh and "." in name
        }

    def _entries(self) -> list[tuple[int, str]]:
        path_parts = (
            path.split("/")
            for path in list_matching(self.spark, self.folder, "*/[a-z]*")
        )
        return sorted((int(number), name) for number, name in path_parts)


def check_health(spark: SparkSession) -> DataFrame:
    """Run a word count on every core to fail fast if the cluster cannot run tasks or shuffle."""
    num_tasks = spark.sparkContext.defaultParallelism
    counts = word_counts(
        spark.range(0, num_tasks, 1, num_tasks).selectExpr("'page to page' AS text")
    )
    actual_counts = dict(counts.collect())
    if actual_counts != {"page": 2 * num_tasks, "to": num_tasks}:
        raise RuntimeError(
            f"the health check counted {actual_counts} in {num_tasks} tasks"
        )
    return counts


def build_medallion_jobs(
    spark: SparkSession,
    source: str,
    output: str,
    topics: Sequence[str] = STANDARD_TOPICS,
    partitions: int | None = None,
) -> list[Job]:
    """Build the eight raw-to-gold jobs for the ``clickstream`` and ``articles`` directories in ``source``."""
    clicks_path = f"{output}/silver/clickstream"
    articles_path = f"{output}/silver/articles"
    load_clicks = partial(
        bronze.ingest_clickstream, spark, f"{source}/clickstream", partitions=partitions
    )
    load_articles = partial(
        bronze.ingest_articles, spark, f"{source}/articles", partitions=partitions
    )
    write_length_stats = partial(
        gold.article_length_by_topic, spark, articles_path, topics=topics
    )
    write_transitions = partial(
        gold.topic_crossings, spark, clicks_path, articles_path, topics=topics
    )
    return [
        Job("bronze", "clickstream", load_clicks),
        Job("bronze", "articles", load_articles),
        Job(
            "silver",
            "clickstream",
            partial(silver.clean_clickstream, spark, f"{output}/bronze/clickstream"),
        ),
        Job(
            "silver",
            "articles",
            partial(silver.clean_articles, spark, f"{output}/bronze/articles"),
        ),
        Job(
            "gold",
            "most_frequent_pages",
            partial(gold.most_frequent_pages, spark, clicks_path),
            "sum(row_count)",
        ),
        Job(
            "gold",
            "long_tail_curve",
            partial(gold.long_tail_curve, spark, clicks_path),
            "sum(n)",
        ),
        Job(
            "gold", "article_length_by_topic", write_length_stats, "sum(article_count)"
        ),
        Job("gold", "topic_crossings", write_transitions, "sum(total_n)"),
    ]


def run_layers(
    spark: SparkSession, jobs: Sequence[Job], output: str, resume: bool = False
) -> DataFrame:
    """Run layers in order and each layer's jobs concurrently. A failure stops downstream layers from running.

    Returns each table's ``control_total``, computed from the written output, and the ``attempt`` that wrote it.
    """
    check_health(spark)
    run_log = RunLog(spark, output)
    attempt = run_log.begin(resume)
    previously_completed = run_log.finished()

    def run_job(job: Job) -> None:
        job.write(f"{output}/{job.folder}")
        run_log.finish(attempt, job)
        log.info("attempt %d finished %s", attempt, job.folder)

    for layer in LAYERS:
        pending = [
            job
            for job in jobs
            if job.layer == layer and job.folder not in previously_completed
        ]
        run_concurrently(spark, *[partial(run_job, job) for job in pending])

    completed = run_log.finished()
    totals = [
        spark.read.parquet(f"{output}/{job.folder}").selectExpr(
            f"'{job.layer}' AS layer",
            f"'{job.table_name}' AS table_name",
            f"coalesce({job.control_total}, 0) AS control_total",
            f"{completed[job.folder]} AS attempt",
        )
        for job in jobs
    ]
    return reduce(DataFrame.union, totals)


def run_medallion(
    spark: SparkSession,
    source: str,
    output: str,
    topics: Sequence[str] = STANDARD_TOPICS,
    partitions: int | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the full pipeline from raw files to gold and return control totals.

    With ``resume``, completed tables are skipped and all others are overwritten before they are read.
    """
    return run_layers(
        spark,
        build_medallion_jobs(spark, source, output, topics, partitions),
        output,
        resume,
    )
