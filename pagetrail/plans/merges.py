"""Tables updated incrementally from change batches. Merges are idempotent under full or partial batch replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from pagetrail.functions.dates import utc_date
from pagetrail.functions.numbers import parse_click_count
from pagetrail.operators.cleaning import clean_revisions
from pagetrail.operators.feed import deduplicate_reports
from pagetrail.operators.revisions import (
    VERSION_SCHEMA,
    initial_versions,
    latest_versions,
    get_newer_versions,
)
from pagetrail.sources.filesystem import create_marker, list_matching
from pagetrail.sources.keyed_table import KeyedTable, TotalsTable
from pagetrail.sources.tables import Table, read_input, write_table

_EDGE_KEY = ("prev_id", "curr_id", "type")
_TOTALS_SCHEMA = "prev_id string, curr_id string, type string, total_n bigint, feed_records bigint, last_received_at timestamp"


def _next_batch_id(table: KeyedTable) -> int:
    batch_id = table.next_batch()
    if batch_id == 0:
        raise RuntimeError(
            f"{table.path} must be started before anything is merged into it"
        )
    return batch_id


class ClickTotals:
    """Total clicks per source, target and type.

    Each merge first writes the new reports and then adds them to the totals. Written reports are used for
    deduplication only after the totals are committed, so a failure in between cannot lose or double-count clicks.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.totals = TotalsTable(
            spark,
            f"{path}/totals",
            _TOTALS_SCHEMA,
            _EDGE_KEY,
            greatest=["last_received_at"],
        )
        self._reports_path = f"{path}/reports"
        self._days_path = f"{path}/batches_by_day"

    def start(self, edges: DataFrame) -> None:
        """Initialise the totals from the silver edges. No-op if the table is already initialised."""
        self.totals.apply(
            0,
            _aggregate_edge_totals(
                edges, "0L AS feed_records", "timestamp(NULL) AS last_received_at"
            ),
        )

    def merge(self, feed: DataFrame) -> None:
        """Add raw reports to the totals, skipping any ``record_id`` that has already been merged."""
        batch_id = _next_batch_id(self.totals)
        reports = deduplicate_reports(feed, *_EDGE_KEY, "n", "received_at")
        days = [
            day
            for (day,) in feed.select(utc_date("received_at").cast("string"))
            .distinct()
            .collect()
        ]
        committed_paths = self._folders_with(days, batch_id)
        if committed_paths:
            reports = reports.join(
                self.spark.read.schema("record_id bigint").parquet(*committed_paths),
                "record_id",
                "anti",
            )
        new_reports = write_table(reports, f"{self._reports_path}/batch={batch_id}")
        for day in days:
            create_marker(self.spark, f"{self._days_path}/{day}/{batch_id}")
        increments = _aggregate_edge_totals(
            new_reports,
            "count(*) AS feed_records",
            "max(received_at) AS last_received_at",
        )
        self.totals.apply(batch_id, increments)

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self.totals.read()

    def _folders_with(self, days: list[str], before_batch_id: int) -> list[str]:
        """Return the paths of earlier batches that contain reports received on the given days.

        A redelivered report keeps its ``received_at``, so only these batches need checking for duplicates.
        """
        batch_ids = {
            int(name)
            for day in days
            for name in list_matching(self.spark, f"{self._days_path}/{day}", "*")
        }
        return [
            f"{self._reports_path}/batch={batch_id}"
            for batch_id in sorted(batch_ids)
            if batch_id < before_batch_id
        ]


def _aggregate_edge_totals(edges: DataFrame, *extra_agg_exprs: str) -> DataFrame:
    total_n = coalesce(F.sum(parse_click_count()), lit(0)).alias("total_n")
    return edges.groupBy(*_EDGE_KEY).agg(total_n, *map(expr, extra_agg_exprs))


class CurrentArticles:
    """The latest version of each silver article, keyed by id. Handles out-of-order edits and deletions."""

    def __init__(self, spark: SparkSession, path: str):
        self.versions = KeyedTable(spark, path, VERSION_SCHEMA, ["id"])

    def start(self, articles: DataFrame) -> None:
        """Initialise the table from the silver articles. No-op if it is already initialised."""
        self.versions.apply(0, initial_versions(articles))

    def merge(self, revisions: DataFrame) -> None:
        """Clean the raw revisions and upsert those newer than the stored version."""
        batch_id = _next_batch_id(self.versions)
        incoming = latest_versions(clean_revisions(revisions))
        self.versions.apply(
            batch_id,
            get_newer_versions(incoming, self.versions.read(matching=incoming)).drop(
                "replaces"
            ),
        )

    def read(self) -> DataFrame:
        """Return the non-deleted articles; ``revision_id`` is null for those never revised."""
        return (
            self.versions.read()
            .filter("NOT deleted")
            .select("id", "text", "title", "revision_id")
        )


def merge_click_feed(
    spark: SparkSession, clickstream: Table, changes: Table, output: str
) -> DataFrame:
    """Merge a batch of click reports into the totals table, initialising it from the silver edges if needed."""
    totals = ClickTotals(spark, output)
    totals.start(read_input(spark, clickstream, output))
    totals.merge(read_input(spark, changes, output))
    return totals.read()


def merge_article_revisions(
    spark: SparkSession, articles: Table, changes: Table, output: str
) -> DataFrame:
    """Merge a batch of revisions into the current articles table, initialising it from silver if needed."""
    current_articles = CurrentArticles(spark, output)
    current_articles.start(read_input(spark, articles, output))
    current_articles.merge(read_input(spark, changes, output))
    return current_articles.read()
