"""Test incremental batch merges, including crash recovery and idempotent replays."""

import shutil
from datetime import date, datetime

import pytest

from pagetrail.plans import merges
from pagetrail.sources import keyed_table, schemas
from pagetrail.sources.keyed_table import KeyedTable, TotalsTable
from tests.support import (
    SimulatedCrash,
    assert_rows,
    edge_frame,
    frame,
    get_physical_plan,
    report,
    revision,
    stop,
)


def test_keyed_table_ignores_replays_and_compacts(spark, tmp_path):
    schema = "day date, total bigint"
    table = TotalsTable(spark, str(tmp_path), schema, ["day"], compact_every=3)
    day1, day2, day3 = (date(2025, 3, day) for day in (3, 4, 5))
    assert_rows(table.read(), [])
    batches = [
        [(day1, 1), (day2, 2)],
        [(day2, 10), (day3, 20)],
        [(day2, 100)],
        [],
        [(day1, 1000)],
    ]
    for batch_id in (0, 1, 1, 2, 0):
        table.apply(batch_id, frame(spark, batches[batch_id], schema))
    assert_rows(table.read(), [(day1, 1), (day2, 112), (day3, 20)])
    assert table.superseded_folders() == []

    for batch_id in (3, 4):
        table.apply(batch_id, frame(spark, batches[batch_id], schema))
    assert_rows(table.read(), [(day1, 1001), (day2, 112), (day3, 20)])
    assert table.superseded_folders() == [
        f"{tmp_path}/batch={batch_id}" for batch_id in range(3)
    ]
    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    assert_rows(table.read(), [(day1, 1001), (day2, 112), (day3, 20)])


def test_bucketed_base_table_is_not_shuffled(spark, tmp_path, salted):
    table = KeyedTable(
        spark, f"{tmp_path}/it's here", "id bigint, value bigint", ["id"]
    )
    table.apply(0, spark.range(1000).selectExpr("id", "id AS value"))
    for batch_id in (1, 2):
        table.apply(
            batch_id,
            frame(spark, [(batch_id, -1), (5, None), (1000, batch_id)], table.schema),
        )
    lookup_keys = spark.range(7)
    for plan in (
        get_physical_plan(table.read()),
        get_physical_plan(table.read(matching=lookup_keys)),
    ):
        assert "Bucketed: true" in plan and "ENSURE_REQUIREMENTS" not in plan
    assert_rows(table.read(matching=lookup_keys), enumerate([0, -1, -1, 3, 4, None, 6]))
    assert_rows(table.read().filter("id > 998"), [(999, 999), (1000, 2)])
    assert not spark.catalog.listTables(pattern="pagetrail_*")


def test_reports_count_exactly_once_despite_crash_and_overlapping_batches(
    spark, tmp_path, monkeypatch
):
    def merge(*reports: tuple):
        edges = edge_frame(spark, [(1, 2, 10), (1, 2, 10), (2, 3, "n/a")])
        return merges.merge_click_feed(
            spark,
            edges,
            frame(spark, list(reports), schemas.CLICK_FEED_SCHEMA),
            str(tmp_path),
        )

    existing = report(1, day=9, n="5")
    new = report(2, day=4, n="7", target="id:9")
    invalid = report(3, day=3, n="1.5")
    merge(existing, existing, report(4, day=5, target=None))
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(keyed_table, "create_marker", stop)
        merge(new, existing)
    assert merges.ClickTotals(spark, str(tmp_path)).read().count() == 2
    expected = [
        ("1", "2", "link", 25, 2, datetime(2025, 3, 9)),
        ("1", "9", "link", 7, 1, datetime(2025, 3, 4)),
        ("2", "3", "link", 0, 0, None),
    ]
    assert_rows(merge(invalid, new, existing), expected)


def test_keeps_latest_revision_regardless_of_arrival_order(spark, tmp_path):
    snapshot = [
        ("1", "a", "T"),
        ("2", "b", "T"),
        ("3", "c", "Z"),
        ("3", "d", "A"),
        ("3", "d", "B"),
        ("4", "e", "T"),
    ]
    early = [
        revision(5, "1", day=6, text=None),
        revision(7, "2", day=5, text=" tie "),
        revision(1, "4", 3, None),
    ]
    late = [
        revision(9, "1", day=4, text="older"),
        revision(6, "2", day=5, text="loses"),
        revision(2, "4", 4, "back"),
    ]
    for batch in (
        early,
        [*late, revision(3, " 08 ", 3, ""), revision(4, "unknown", 3, "rejected")],
        early,
    ):
        articles = frame(spark, snapshot, schemas.ARTICLES_SCHEMA)
        changes = frame(spark, batch, schemas.ARTICLE_REVISIONS_SCHEMA)
        current = merges.merge_article_revisions(
            spark, articles, changes, str(tmp_path)
        )
    assert_rows(
        current,
        [
            ("2", "tie", "T", 7),
            ("3", "d", "B", None),
            ("4", "back", "T", 2),
            ("08", "", "T", 3),
        ],
    )


def test_merge_into_uninitialised_table_raises(spark, tmp_path):
    with pytest.raises(RuntimeError, match="must be started"):
        merges.CurrentArticles(spark, str(tmp_path)).merge(
            frame(spark, [], schemas.ARTICLE_REVISIONS_SCHEMA)
        )
