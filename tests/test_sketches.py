"""Test that approximate results are within their error bounds of the exact results."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from pagetrail.operators import sketches
from pagetrail.queries.articles import approx_vocabulary_size
from pagetrail.queries.changes import approx_active_links
from pagetrail.queries.pages import approx_click_quantiles, approx_frequent_pages
from tests.support import (
    as_rows,
    reference_cleaned_rows,
    data_dir,
    labels_by_page,
    split_tokens,
)


@pytest.fixture(params=["odd rows", "sf0.1"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd rows" else data_dir(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=3)


def assert_heavy_hitters(result, exact_counts: Counter, edge_count: int) -> None:
    estimates = {(side, page): count for side, page, count in as_rows(result)}
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * edge_count
    } <= set(estimates)
    for key, count in estimates.items():
        assert exact_counts[key] >= 0.001 * edge_count
        assert abs(count - exact_counts[key]) <= 0.0005 * edge_count


def test_frequent_pages(spark, folder):
    edges = reference_cleaned_rows(folder, "edges", "prev_id, curr_id")
    exact_counts = Counter(
        endpoint for edge in edges for endpoint in zip(("prev_id", "curr_id"), edge)
    )
    assert_heavy_hitters(approx_frequent_pages(spark, folder), exact_counts, len(edges))


def test_frequent_pages_when_cardinality_exceeds_sketch_capacity(spark):
    page_expr = "string(CASE WHEN id % 3 = 0 THEN 0 WHEN id % 450 = 1 THEN 1 WHEN id % 1200 = 2 THEN 2 ELSE id END)"
    edges = spark.range(0, 360_000, 1, 6).selectExpr(
        f"{page_expr} AS prev_id",
        "string(id) AS curr_id",
        "'' AS prev_title",
        "'' AS curr_title",
    )
    exact_counts = Counter(
        {("prev_id", "0"): 120_000, ("prev_id", "1"): 800, ("prev_id", "2"): 300}
    )
    assert_heavy_hitters(sketches.frequent_pages(edges), exact_counts, 360_000)


def test_click_quantiles(spark, folder):
    values = defaultdict(list)
    for edge_type, clicks in sorted(
        row
        for row in reference_cleaned_rows(folder, "edges", "type, clicks")
        if row[1] is not None
    ):
        values[edge_type].append(clicks)
    rows = as_rows(approx_click_quantiles(spark, folder))
    assert len(rows) == 5 * len(values)
    for edge_type, per_mille, edge_count, approx_n in rows:
        assert edge_count == len(values[edge_type])
        rank, tolerance = edge_count * per_mille / 1000, 0.0005 * edge_count + 1
        assert approx_n in {
            n
            for position, n in enumerate(values[edge_type], 1)
            if abs(position - rank) <= tolerance
        }


def test_active_links(spark, folder):
    links = defaultdict(list)
    for day, *link in reference_cleaned_rows(
        folder, "reports", "timezone('UTC', counted_at)::DATE, prev_id, curr_id"
    ):
        links[day].append(tuple(link))
    links.pop(None)

    def count_distinct(day, window_days: int) -> int:
        return len(
            {
                link
                for offset in range(window_days)
                for link in links.get(day - timedelta(offset), [])
            }
        )

    expected = [
        (
            day,
            len(links[day]),
            approx_count(count_distinct(day, 1)),
            approx_count(count_distinct(day, 7)),
        )
        for day in sorted(links)
    ]
    assert sorted(as_rows(approx_active_links(spark, folder))) == expected


def test_vocabulary_size(spark, folder):
    labels = labels_by_page(folder)
    tokens = defaultdict(Counter)
    for page, text in reference_cleaned_rows(folder, "texts", "id, text"):
        for topic in (None, labels.get(page, "unknown")):
            tokens[topic].update(split_tokens(text))
    expected = {
        topic: [counts.total(), approx_count(len(counts))]
        for topic, counts in tokens.items()
        if counts
    }
    assert {
        topic: sizes for topic, *sizes in as_rows(approx_vocabulary_size(spark, folder))
    } == expected
