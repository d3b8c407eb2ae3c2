"""Tests for the bronze-to-silver cleaning rules and related jobs."""

import json
from collections import Counter

import pytest

from pagetrail.operators.cleaning import clean_articles, clean_edges, drop_incomplete
from pagetrail.operators.sampling import sample_by_page
from pagetrail.plans import silver
from pagetrail.queries.cleaning import partition_report, sample_pages
from pagetrail.session import temporary_settings
from pagetrail.sources import schemas
from pagetrail.sources.tables import load
from tests.support import (
    as_rows,
    assert_rows,
    reference_cleaned_rows,
    data_dir,
    frame,
    get_physical_plan,
    write_lines,
)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_cleaning_rules_apply_in_fixed_order(spark, ansi):
    bronze_rows = [
        ("-5", "3.7", " n/a ", "  ", "\tTab ", "link"),
        ("007", "2147483647", "1", "", "\xa0", " LINK"),
        ("007", "2147483647", "1", "", "\xa0", " LINK"),
        ("1", "2147483648", "1", "A", "B", "link"),
        ("none", "1", "1", "A", "B", "link"),
        ("1", "2", "1", "A", "B", None),
    ]
    expected = [("5", "37", "n/a", "", "\tTab", "link")] + [
        ("007", "2147483647", "1", "", "\xa0", "LINK")
    ] * 2
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rows(
            clean_edges(frame(spark, bronze_rows, schemas.CLICKS_SCHEMA)), expected
        )


def test_articles_with_null_extra_column_are_dropped_only_by_drop_incomplete(spark):
    bronze_df = frame(
        spark,
        [("1", "a", "A", None), ("2", "b", "B", "x")],
        f"{schemas.ARTICLES_SCHEMA}, note string",
    )
    assert_rows(clean_articles(bronze_df), [("1", "a", "A"), ("2", "b", "B")])
    assert_rows(clean_articles(drop_incomplete(bronze_df)), [("2", "b", "B")])


def test_inferred_numeric_ids_are_cast_to_string(spark):
    bronze_df = frame(
        spark,
        [(-7, "a", "A"), (2**31, "b", "B")],
        "id bigint, text string, title string",
    )
    assert_rows(clean_articles(bronze_df), [("7", "a", "A")])


@pytest.mark.parametrize(
    "table, clean", [("clickstream", clean_edges), ("articles", clean_articles)]
)
def test_cleaning_is_shuffle_free_and_idempotent(spark, odd_dir, table, clean):
    cleaned_df = clean(load(spark, odd_dir, table))
    assert "Exchange" not in get_physical_plan(cleaned_df)
    assert_rows(clean(cleaned_df), as_rows(cleaned_df))


def test_silver_and_quarantine_row_counts_sum_to_input(spark, odd_dir, tmp_path):
    source_path = f"{odd_dir}/clickstream.parquet"
    quarantine_df = silver.split_clickstream(
        spark, source_path, f"{tmp_path}/silver", f"{tmp_path}/quarantine"
    )
    silver_df = spark.read.parquet(f"{tmp_path}/silver")
    assert silver_df.count() == len(reference_cleaned_rows(odd_dir, "edges", "n"))
    assert (
        silver_df.count() + quarantine_df.count()
        == spark.read.parquet(source_path).count()
    )


@pytest.mark.parametrize("target", ["bronze", "bronze/inner", "", "other/../bronze/"])
def test_job_rejects_overlapping_input_and_output_paths(spark, tmp_path, target):
    frame(spark, [("1", "a", "A")], schemas.ARTICLES_SCHEMA).write.parquet(
        f"{tmp_path}/bronze"
    )
    with pytest.raises(ValueError, match="overlaps"):
        silver.clean_articles(spark, f"{tmp_path}/bronze", f"{tmp_path}/{target}")
    assert spark.read.parquet(f"{tmp_path}/bronze").count() == 1


def test_invalid_article_lines_are_quarantined_with_line_numbers(spark, tmp_path):
    # Synthetic corrupt lines, in a file large enough to span several input splits.
    invalid_lines = {
        1: ("", "blank"),
        150: ('{"id": ', "malformed"),
        300: ('{"id": "1"}', "missing_value"),
    }
    valid_line = json.dumps({"id": "1", "text": "some text", "title": "Title"})
    for name in ("a.jsonl", "b.jsonl"):
        write_lines(
            tmp_path / "raw" / name,
            [invalid_lines.get(line_no, [valid_line])[0] for line_no in range(1, 301)],
        )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        quarantine_df = silver.quarantine_article_files(
            spark, f"{tmp_path}/raw", f"{tmp_path}/quarantine"
        )
    actual = [
        (row.file_name[-7:], row.line_no, row.line, row.reason)
        for row in quarantine_df.collect()
    ]
    assert sorted(actual) == [
        (name, line_no, *entry)
        for name in ("a.jsonl", "b.jsonl")
        for line_no, entry in invalid_lines.items()
    ]


def test_partitions_are_balanced_despite_page_skew(spark, odd_dir):
    row_count = load(spark, odd_dir, "clickstream").count()
    report = partition_report(spark, odd_dir).collect()
    for num_partitions in (2, 16):
        sizes = {
            row.partition_no: row.row_count
            for row in report
            if row.partition_count == num_partitions
        }
        assert sorted(sizes) == list(range(num_partitions))
        assert sum(sizes.values()) == row_count
        assert max(sizes.values()) - min(sizes.values()) <= 2


def test_sampled_pages_include_all_their_edges_and_articles(spark):
    folder = data_dir("sf0.01")
    edge_counts = Counter(
        page_id for (page_id,) in reference_cleaned_rows(folder, "edges", "curr_id")
    )
    article_counts = Counter(
        page_id for (page_id,) in reference_cleaned_rows(folder, "texts", "id")
    )
    sample = as_rows(sample_pages(spark, folder))
    num_pages = len(edge_counts | article_counts)
    assert abs(len(sample) - num_pages / 10) <= num_pages**0.5
    assert_rows(
        sample_pages(spark, folder),
        [
            (page_id, edge_counts[page_id], article_counts[page_id])
            for page_id, *_ in sample
        ],
    )


def test_sampling_depends_only_on_id_and_seed(spark):
    pages_df = spark.range(1000).selectExpr("string(id) AS page")
    sample = set(sample_by_page(pages_df, "page", 0.2, seed=1).collect())
    assert sample == set(
        sample_by_page(pages_df.repartition(3), "page", 0.2, seed=1).collect()
    )
    assert sample != set(sample_by_page(pages_df, "page", 0.2, seed=2).collect())
    assert [
        sample_by_page(pages_df, "page", fraction, seed=1).count()
        for fraction in (0, 1)
    ] == [0, 1000]
