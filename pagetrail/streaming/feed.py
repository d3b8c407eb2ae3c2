"""Incremental aggregations over a stream of raw click reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetrail.operators.cleaning import clean_reports, filter_edges_with_clicks
from pagetrail.operators.feed import daily_page_clicks, weekly_topic_clicks
from pagetrail.operators.pages import mention_counts, top_mentions
from pagetrail.plans.concurrency import run_concurrently
from pagetrail.sources import schemas
from pagetrail.sources.keyed_table import KeyedTable, TotalsTable
from pagetrail.streaming import launch


def deduplicate_reports(feed: DataFrame) -> DataFrame:
    """Clean a stream of reports and deduplicate it by ``record_id``.

    Ids stay in state indefinitely. A watermark would bound the state, but drop reports from late-arriving files.
    """
    return clean_reports(feed).dropDuplicates(["record_id"])


@dataclass(frozen=True)
class FrequentPages:
    """Tracks the ``k`` most frequent source pages and target pages in the feed."""

    spark: SparkSession
    output: str
    k: int = 10

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query that updates the rankings."""
        counts = mention_counts(deduplicate_reports(feed))
        return launch.start_foreach_batch(counts, self._refresh, self.output, interval)

    def result(self) -> DataFrame:
        """Return the current source and target page rankings."""
        return self._lists.read()

    @property
    def _lists(self) -> KeyedTable:
        schema = (
            "side string, place int, page_id string, title string, row_count bigint"
        )
        return KeyedTable(self.spark, f"{self.output}/lists", schema, ["side", "place"])

    def _refresh(self, updated_counts: DataFrame, batch_id: int) -> None:
        # Counts only increase, so the new top k must come from the previous top k and the pages updated in this batch.
        candidates = updated_counts.unionByName(self.result().drop("place"))
        latest_counts = candidates.groupBy("side", "page_id", "title").agg(
            F.max("row_count").alias("row_count")
        )
        self._lists.apply(batch_id, top_mentions(latest_counts, self.k))


@dataclass(frozen=True)
class DailyPageClicks:
    """Aggregates clicks per page and UTC day. Reports that are late or missing a timestamp go to a side table.

    Lateness is computed from each report's ``counted_at`` and ``received_at`` rather than a watermark, so it
    does not depend on micro-batch boundaries.
    """

    spark: SparkSession
    output: str
    late_after_hours: int = 24

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query that updates the daily totals."""
        reports = deduplicate_reports(filter_edges_with_clicks(feed).drop("clicks"))
        return launch.start_foreach_batch(reports, self._add, self.output, interval)

    def result(self) -> DataFrame:
        """Return the current daily totals."""
        return self._totals.read()

    def set_aside(self) -> DataFrame:
        """Return the reports that were late or missing a timestamp."""
        return launch.read_appended(
            self.spark, f"{self.output}/set_aside", schemas.CLICK_FEED_SCHEMA
        )

    @property
    def _totals(self) -> TotalsTable:
        schema = (
            "click_date date, curr_id string, report_count bigint, total_clicks bigint"
        )
        return TotalsTable(
            self.spark, f"{self.output}/totals", schema, ["click_date", "curr_id"]
        )

    def _add(self, reports: DataFrame, batch_id: int) -> None:
        delay_micros = "unix_micros(received_at) - unix_micros(counted_at)"
        is_on_time = f"coalesce({delay_micros} <= {self.late_after_hours * 3_600_000_000}, false)"
        run_concurrently(
            self.spark,
            lambda: launch.append_batch(
                reports.filter(f"NOT {is_on_time}"),
                f"{self.output}/set_aside",
                batch_id,
            ),
            lambda: self._totals.apply(
                batch_id, daily_page_clicks(reports.filter(is_on_time))
            ),
        )


@dataclass(frozen=True)
class WeeklyTopicClicks:
    """Aggregates clicks between the topics in ``labels`` per UTC week. Late reports update their event-time week."""

    spark: SparkSession
    output: str
    labels: DataFrame

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query that updates the weekly totals."""
        return launch.start_foreach_batch(
            deduplicate_reports(feed), self._add, self.output, interval
        )

    def result(self) -> DataFrame:
        """Return the current weekly totals."""
        return self._totals.read()

    @property
    def _totals(self) -> TotalsTable:
        schema = "week_start date, previous_topic string, current_topic string, report_count bigint, total_clicks bigint"
        key = ["week_start", "previous_topic", "current_topic"]
        return TotalsTable(self.spark, f"{self.output}/totals", schema, key)

    def _add(self, reports: DataFrame, batch_id: int) -> None:
        self._totals.apply(batch_id, weekly_topic_clicks(reports, self.labels))
