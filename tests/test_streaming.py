"""Tests for streaming jobs across restarts and batch replays. Malformed input lines are synthetic."""

import re
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pagetrail.sources import schemas
from pagetrail.streaming import commands
from pagetrail.streaming.feed import DailyPageClicks, FrequentPages, deduplicate_reports
from pagetrail.streaming.files import ArticleFileLoader
from pagetrail.streaming.launch import read_parquet_stream
from tests.corpus import THEMES
from tests.support import (
    arrow_table,
    assert_rows,
    frame,
    get_physical_plan,
    report,
    revision,
    write_lines,
)


class StreamHarness:
    """Write input files to a landing directory and run a streaming job after each one."""

    def __init__(self, folder: Path):
        self.landing = folder / "landing"
        self.output = folder / "output"
        self.landing.mkdir()

    def run(self, job, batches: list[list], schema: str | None = None):
        """Return the job's final result. Each restart replays the previous batch, which is written but uncommitted."""
        for batch_index, rows in enumerate(batches):
            if schema is None:
                write_lines(self.landing / f"{batch_index}.txt", rows)
            else:
                pq.write_table(
                    arrow_table(rows, schema), self.landing / f"{batch_index}.parquet"
                )
            if batch_index:
                self._forget_last_commit()
            result = job(str(self.landing), str(self.output))
        return result

    def _forget_last_commit(self) -> None:
        last_commit = max((self.output / "progress/commits").glob("[0-9]"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def stream(tmp_path):
    return StreamHarness(tmp_path)


def test_click_files_are_loaded_exactly_once(spark, stream):
    header = "\t".join(schemas.CLICK_COLUMNS)
    line = "id:1\t2\t 30\tA\tB\tlink"
    batches = [
        [header, line, line, "", header, "1\t2"],
        [header, line, '3\t4\t5\t"C\tD"\tE\tother'],
    ]
    silver_df = stream.run(partial(commands.stream_click_files, spark), batches)
    assert_rows(
        silver_df,
        [("1", "2", "30", "A", "B", "link")] * 3
        + [("3", "4", "5", "C\tD", "E", "other")],
    )


def test_article_files_are_loaded_exactly_once_and_malformed_lines_quarantined(
    spark, stream
):
    line = '{"id": 7, "text": " caf\\u00e9 ", "title": "T", "more": []}'
    batches = [[line, '{"id": "cut', " ", '{"id": 8}'], [line, "not json"]]
    silver_df = stream.run(partial(commands.stream_article_files, spark), batches)
    assert_rows(silver_df, [("7", "café", "T")] * 2)
    assert_rows(
        ArticleFileLoader(spark, str(stream.output)).quarantine(),
        [('{"id": "cut',), ("not json",)],
    )


def test_page_outside_top_k_retains_count_and_can_enter_top_k(spark, stream):
    def job(landing: str, output: str):
        frequent_pages = FrequentPages(spark, output, k=1)
        frequent_pages.start(
            read_parquet_stream(spark, landing, schemas.CLICK_FEED_SCHEMA)
        ).awaitTermination()
        return frequent_pages.result()

    first_batch = [
        report(1, 3, target="5"),
        report(2, 3, target="5"),
        report(3, 3, target="4", n="n/a"),
    ]
    result_df = stream.run(
        job,
        [first_batch, [first_batch[0], report(4, 2, target="4", hours_late=None)]],
        schemas.CLICK_FEED_SCHEMA,
    )
    assert_rows(result_df, [("prev_id", 1, "1", "A", 4), ("curr_id", 1, "4", "B", 2)])


def test_daily_clicks_quarantine_late_and_undated_reports(spark, stream):
    first_batch = [
        report(1, 4, "1", hours_late=24),
        report(2, 4, "2", hours_late=25),
        report(3, 4, "4", hours_late=None),
    ]
    second_batch = [
        *first_batch,
        report(4, 3, "8"),
        report(5, 5, "16", hours_late=-30),
        report(6, 5, "0"),
    ]
    totals_df = stream.run(
        partial(commands.stream_daily_page_clicks, spark),
        [first_batch, second_batch],
        schemas.CLICK_FEED_SCHEMA,
    )
    assert_rows(
        totals_df, [(date(2025, 3, 3), "2", 2, 9), (date(2025, 3, 6), "2", 1, 16)]
    )
    assert_rows(DailyPageClicks(spark, str(stream.output)).set_aside(), first_batch[1:])


def test_daily_clicks_include_out_of_order_files(spark, stream):
    days = (5, 6, 4)
    batches = [[report(day, day, str(day))] for day in days]
    totals_df = stream.run(
        partial(commands.stream_daily_page_clicks, spark),
        batches,
        schemas.CLICK_FEED_SCHEMA,
    )
    assert_rows(totals_df, [(date(2025, 3, day), "2", 1, day) for day in days])


def test_deduplication_uses_no_python_udfs(spark):
    deduplicated_df = deduplicate_reports(
        frame(spark, [report(1, 3)] * 2, schemas.CLICK_FEED_SCHEMA)
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(deduplicated_df))


def test_running_stream_reads_one_file_per_batch_and_drops_duplicates(spark, stream):
    for batch_index, reports in enumerate(
        [[report(1, 3, "1")] * 900, [report(1, 3, "1"), report(2, 3, "2")]]
    ):
        pq.write_table(
            arrow_table(reports, schemas.CLICK_FEED_SCHEMA),
            stream.landing / f"{batch_index}.parquet",
        )
    job = DailyPageClicks(spark, str(stream.output))
    feed_df = read_parquet_stream(
        spark, str(stream.landing), schemas.CLICK_FEED_SCHEMA, files_per_batch=1
    )
    query = job.start(feed_df, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_rows(job.result(), [(date(2025, 3, 3), "2", 2, 3)])
    state_operators = [
        progress.stateOperators[0]
        for progress in query.recentProgress
        if progress.numInputRows
    ]
    assert [
        operator.customMetrics["numDroppedDuplicateRows"]
        for operator in state_operators
    ] == [899, 1]


def test_late_report_updates_its_event_week(spark, stream, tmp_path):
    frame(spark, [("2", "art", True)], schemas.ARTICLE_LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels"
    )
    first_batch = [report(1, 9, "1"), report(2, 10, "2", hours_late=None)]
    second_batch = [
        first_batch[0],
        report(3, 30, "4", hours_late=27 * 24),
        report(4, 10, "8", target="3"),
    ]

    def job(landing: str, output: str):
        return commands.stream_weekly_topic_clicks(
            spark, landing, f"{tmp_path}/labels", output
        )

    expected = [
        (date(2025, 3, 3), "unknown", "art", 2, 5),
        (date(2025, 3, 10), "unknown", "art", 1, 2),
        (date(2025, 3, 10), "unknown", "unknown", 1, 8),
    ]
    assert_rows(
        stream.run(job, [first_batch, second_batch], schemas.CLICK_FEED_SCHEMA),
        expected,
    )


def test_word_counts_retract_superseded_and_deleted_revisions(spark, stream):
    batches = [
        [
            revision(1, "1", 5, "old old both"),
            revision(2, "2", 5, "both gone"),
            revision(3, "3", 5, "stays"),
        ],
        [
            revision(4, "1", 6, "New  both"),
            revision(5, "2", 7, None),
            revision(6, "3", 4, "too old"),
        ],
        [revision(7, "2", 6, "not revived"), revision(4, "1", 6, "New  both")],
    ]
    counts_df = stream.run(
        partial(commands.stream_word_counts, spark),
        batches,
        schemas.ARTICLE_REVISIONS_SCHEMA,
    )
    assert_rows(counts_df, [("New", 1), ("", 1), ("both", 1), ("stays", 1)])


def test_revisions_are_scored_exactly_once(spark, stream, corpus_words_path):
    first_batch = [
        revision(1, "1", 3, "m1 M2 the"),
        revision(2, "1", 4, None),
        revision(3, "2", 3, "never seen"),
    ]

    def job(landing: str, output: str):
        return commands.stream_revision_topics(
            spark, landing, corpus_words_path, output, topics=THEMES
        )

    scored_df = stream.run(
        job,
        [first_batch, [first_batch[0], revision(4, "id:3", 3, "s1 unseen s2")]],
        schemas.ARTICLE_REVISIONS_SCHEMA,
    )
    assert_rows(scored_df, [(1, "1", "music"), (3, "2", "art"), (4, "3", "science")])
