"""Tests for queries on a small synthetic dataset against hand-computed results."""

import math
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from pagetrail.operators.labels import STANDARD_TOPICS
from pagetrail.queries.catalogue import all_queries
from tests.support import assert_rows, report, revision, write_tables

INCREMENTAL_BATCH = [
    "the header",
    "1\t3\t1\tA\tC\tlink",
    "9\t3\t3\tI\tC\tlink",
    "9\t2\t5\tI\tB\tlink",
]
TABLES = {
    "clickstream": [
        ("1", "2", "12", "A", "B", "link"),
        ("id:1", "3", "6", "A", "C", "link"),
        ("2", "1", "4", "B", "A", "link"),
        ("2", "3", "3", "Old_B", "C", "link"),
        ("3", "3", "n/a", "C", "C", "other"),
        (None, "2", "5", " web ", "B", "external"),
        (None, "3", "15", "web", "C", "external"),
        ("1", None, "7", "A", "New_page", "redlink"),
        ("x", None, "2", "A", " New page", "redlink"),
        ("2", None, "9", "B", "Other", "redlink"),
        ("2", None, "1", "B", "D", "redlink"),
    ],
    "clickstream_lines": [
        ("a.tsv", line_no, line) for line_no, line in enumerate(INCREMENTAL_BATCH, 1)
    ],
    "articles": [("1", "Art and art", "A"), ("2", "art song", "B"), ("4", "song", "D")],
    "article_labels": [("1", "art", False), ("2", "art", True), ("4", "music", False)],
    "topics": [("art", 1), ("music", 2)],
    "click_feed": [
        *[report(1, day=3, n="70")] * 2,
        report(2, day=4, n="10"),
        report(3, day=11, n="2"),
        report(4, day=6, n="5", hours_late=None),
        report(5, day=6, n="1", target="3"),
    ],
    "article_revisions": [
        revision(2, "2", 4, "abcde"),
        revision(1, "2", 4, "abc"),
        revision(3, "2", 9, None),
        revision(4, "2", 12, "a"),
    ],
}

EXPECTED = {
    "article_coverage_gaps": [
        ("3", "no_article", "C", 3, 9),
        ("4", "no_clicks", "D", 1, 0),
    ],
    "article_length_history": [
        (1, "2", datetime(2025, 3, 4), datetime(2025, 3, 4), 3, None),
        (2, "2", datetime(2025, 3, 4), datetime(2025, 3, 9), 5, 2),
        (4, "2", datetime(2025, 3, 12), None, 1, None),
    ],
    "bronze_column_profile": [
        ("clickstream", "prev_id", 2, 0, 5, 1, 4),
        ("clickstream", "curr_id", 4, 0, 3, 1, 1),
        ("clickstream", "n", 0, 0, 11, 1, 3),
        ("clickstream", "prev_title", 0, 0, 6, 1, 5),
        ("clickstream", "curr_title", 0, 0, 7, 1, 9),
        ("clickstream", "type", 0, 0, 4, 4, 8),
        ("articles", "id", 0, 0, 3, 1, 1),
        ("articles", "text", 0, 0, 3, 4, 11),
        ("articles", "title", 0, 0, 3, 1, 1),
    ],
    "click_concentration": [("link", 4, 25, 0.29, 0.48, 3)],
    "clicks_by_revision": [
        ("2", None, "unrevised", 1, 70),
        ("2", 1, "edited", 0, 0),
        ("2", 2, "edited", 1, 10),
        ("2", 3, "deleted", 1, 2),
        ("2", 4, "edited", 0, 0),
        ("3", None, "unrevised", 1, 1),
    ],
    "corpus_vocabulary": [
        ("art", 3, 2, 3, True),
        ("and", 1, 1, 1, False),
        ("song", 2, 2, 1, False),
        ("music", 0, 0, 0, True),
    ],
    "delivery_drift": [
        ("1", 4, 0, 0, 1, None),
        ("2", 12, 5, 1, 1, 0.0),
        ("3", 9, 4, 1, 1, 0.25),
    ],
    "label_keywords": [
        ("art", 1, "art", 2, 2, 2.0),
        ("art", 2, "and", 1, 1, 1.0),
        ("art", 3, "song", 1, 2, 0.5),
        ("music", 1, "song", 1, 2, 0.5),
    ],
    "label_transition_matrix": [
        ("art", *(math.log(17) * (topic == "art") for topic in STANDARD_TOPICS))
    ],
    "label_transition_shares": [
        ("art", "art", 2, 16, 0.64, 1.0),
        ("art", "unknown", 2, 9, 0.36, 1.0),
    ],
    "length_versus_traffic": [(8, 2, 8.0, 8.0), (4, 1, 0.0, 0.0)],
    "long_tail_fit": [("link", 4, -1.0, math.log(12), 1.0)],
    "missing_page_demand": [
        ("New page", 9, 1, None, 1),
        ("Other", 9, 1, None, 1),
        ("D", 1, 1, "4", None),
    ],
    "outside_referrers": [("web", "art", 5, 1, 0.25), ("web", "unknown", 15, 1, 0.75)],
    "page_directory": [("1", "A", 3, 1, 2), ("2", "B", 3, 2, 1), ("3", "C", 4, 1, 1)],
    "page_frequencies": [
        ("prev_id", "1", "A", 2, 1),
        ("prev_id", "2", "B", 1, 2),
        ("prev_id", "2", "Old_B", 1, 2),
        ("prev_id", "3", "C", 1, 2),
        ("curr_id", "3", "C", 3, 1),
        ("curr_id", "1", "A", 1, 2),
        ("curr_id", "2", "B", 1, 2),
    ],
    "page_traffic": [
        ("1", 4, 18, 1, 2, 4.5),
        ("2", 12, 7, 1, 2, 7 / 12),
        ("3", 9, 0, 2, 0, 0.0),
    ],
    "reciprocal_links": [("1", "2", 12, 4, 1 / 3)],
    "top_next_pages": [
        ("1", 1, "2", 12, 2 / 3),
        ("1", 2, "3", 6, 1 / 3),
        ("2", 1, "1", 4, 4 / 7),
        ("2", 2, "3", 3, 3 / 7),
    ],
    "top_pages_per_label": [
        ("art", 1, "2", "B", 12, 0.75),
        ("art", 2, "1", "A", 4, 0.25),
        ("unknown", 1, "3", "C", 9, 1.0),
    ],
    "top_prev_pages": [("1", "A", 2), ("2", "B", 1), ("2", "Old_B", 1), ("3", "C", 1)],
    "trending_pages": [
        (date(2025, 3, 3), 1, "2", 70, 0, 490),
        (date(2025, 3, 6), 1, "3", 1, 0, 7),
        (date(2025, 3, 11), 1, "2", 2, 10, 4),
    ],
    "two_step_paths": [("2", 1, "1", "3", 12 * 3 / 7), ("1", 1, "2", "3", 4 * 6 / 18)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, TABLES, tmp_path_factory.mktemp("examples"))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    assert_rows(all_queries()[name](spark, folder), EXPECTED[name])


def test_bigint_overflow_error_includes_path_to_exact_totals(spark, tmp_path):
    edges = [("1", "1", "2147483647", "A", "A", "link")] * 70_000
    tables = {name: TABLES[name] for name in ("articles", "article_labels", "topics")}
    data_dir = write_tables(spark, {**tables, "clickstream": edges}, tmp_path)
    for query_name in ("label_crossings", "topic_crossings"):
        with pytest.raises(SparkRuntimeException, match="beyond 64 bits") as exc_info:
            all_queries()[query_name](spark, data_dir).collect()
        totals_path = exc_info.value.getMessageParameters()["errorMessage"].split(
            "stored at "
        )[1]
        assert_rows(
            spark.read.parquet(totals_path).selectExpr("sum(total_n)"),
            [(70_000**2 * 2147483647,)],
        )
