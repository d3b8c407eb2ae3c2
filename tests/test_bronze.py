"""Tests for ingesting raw files into the bronze layer. The malformed lines are synthetic."""

import json

import pytest
from pyspark.errors import AnalysisException

from pagetrail.plans import bronze
from pagetrail.session import temporary_settings
from pagetrail.sources import schemas
from pagetrail.sources.raw_files import read_click_files
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_rows, get_physical_plan, write_lines

HEADER = "\t".join(schemas.CLICK_COLUMNS)
EDGE = ("1", "2", "30", "A", "B", "link")


def test_click_lines_are_parsed_into_fields(spark, tmp_path):
    expected_by_line = {
        HEADER: schemas.CLICK_COLUMNS,
        " 1 \t2": (" 1 ", "2", None, None, None, None),
        "1\t2\t30\tA\tB\tlink\tsurplus": EDGE,
        '"1"\t\t""\t"Tab\tinside"\tSaid_"so"\t"C:\\"': (
            "1",
            None,
            None,
            "Tab\tinside",
            'Said_"so"',
            "C:\\",
        ),
        "#1;2\tNULL\t\\N": ("#1;2", "NULL", "\\N", None, None, None),
    }
    write_lines(tmp_path / "raw/a.tsv", [HEADER, "", " \t ", *expected_by_line])
    write_lines(tmp_path / "raw/later/b.tsv", [HEADER, "\t".join(EDGE)])
    assert_rows(
        bronze.ingest_clickstream(spark, f"{tmp_path}/raw", f"{tmp_path}/bronze"),
        [*expected_by_line.values(), EDGE],
    )


@pytest.mark.parametrize("delimiter, header", [("\t", True), (";", False)])
def test_clickstream_round_trip(spark, tmp_path, delimiter, header):
    csv_safe_rows = [
        row
        for row in generate_edge_case_tables()["clickstream"]
        if not set("".join(filter(None, row))) & set('"\n')
    ]
    lines = [
        delimiter.join(f'"{value or ""}"' for value in row) for row in csv_safe_rows
    ]
    write_lines(tmp_path / "raw/clicks.txt", [HEADER] * header + lines)
    bronze_df = bronze.ingest_clickstream(
        spark, f"{tmp_path}/raw", f"{tmp_path}/bronze", 3, delimiter, header=header
    )
    assert_rows(bronze_df, [[value or None for value in row] for row in csv_safe_rows])


@pytest.mark.parametrize("header", [True, False])
def test_control_character_lines_are_preserved_for_any_split_size(
    spark, tmp_path, header
):
    lines = ["\x0b", "\x0c", " \x1a", HEADER, "1"] * 20
    for name in ("a.tsv", "b.tsv", "c.tsv"):
        write_lines(tmp_path / name, [HEADER] * header + lines)
    expected = [[*line.split("\t"), *[None] * 5][:6] for line in lines] * 3
    for split_bytes in ("200", "1g"):
        settings = {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.minPartitionNum": "1",
        }
        with temporary_settings(
            spark, {**settings, "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
        ):
            clicks_df = read_click_files(spark.read, str(tmp_path), header=header)
            assert "Exchange" not in get_physical_plan(clicks_df)
            assert_rows(clicks_df, expected)


def test_reads_column_names_from_header(spark, tmp_path):
    write_lines(tmp_path / "raw/a.tsv", ["curr_id\tprev_id\tmonth", "2\t1\t03"])
    bronze_df = bronze.ingest_clickstream(
        spark, f"{tmp_path}/raw", f"{tmp_path}/bronze", columns_from_header=True
    )
    assert [row.asDict() for row in bronze_df.collect()] == [
        {"curr_id": "2", "prev_id": "1", "month": "03"}
    ]


@pytest.mark.parametrize("partitions, files", [(1, 1), (5, 5), (None, 1)])
def test_rows_are_evenly_distributed_across_requested_partitions(
    spark, tmp_path, caplog, partitions, files
):
    write_lines(tmp_path / "raw/a.tsv", [HEADER] + ["\t".join(EDGE)] * 20)
    with caplog.at_level("INFO", "pagetrail"):
        bronze_df = bronze.ingest_clickstream(
            spark, f"{tmp_path}/raw", f"{tmp_path}/bronze", partitions
        )
    assert [
        row_count
        for _, row_count in bronze_df.groupBy("_metadata.file_path").count().collect()
    ] == [20 // files] * files
    assert f"in {files} partitions" in caplog.text


def test_rejects_partition_count_below_one(spark, tmp_path):
    write_lines(tmp_path / "raw/a.tsv", [HEADER])
    with pytest.raises(ValueError, match="at least 1"):
        bronze.ingest_clickstream(spark, f"{tmp_path}/raw", f"{tmp_path}/bronze", 0)


def test_save_modes(spark, tmp_path):
    def ingest(source: str, mode: str) -> list[str]:
        write_lines(tmp_path / source / "a.tsv", [HEADER, source])
        bronze_df = bronze.ingest_clickstream(
            spark, f"{tmp_path}/{source}", f"{tmp_path}/bronze", mode=mode
        )
        return sorted(row.prev_id for row in bronze_df.collect())

    assert ingest("1", "error") == ["1"]
    assert ingest("2", "append") == ["1", "2"]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        ingest("3", "error")
    assert ingest("4", "ignore") == ["1", "2"]
    assert ingest("5", "overwrite") == ["5"]


def test_offer_delivery_reports_rejected_write_but_raises_other_errors(spark, tmp_path):
    write_lines(tmp_path / "raw/a.tsv", [HEADER, "1\t2", "3\t2", "4"])
    for mode, is_rejected, row_count in [
        ("error", False, 3),
        ("append", False, 6),
        ("error", True, 6),
    ]:
        result_df = bronze.offer_delivery(
            spark, f"{tmp_path}/raw", f"{tmp_path}/bronze", mode
        )
        assert_rows(result_df, [(mode, is_rejected, row_count, 1)])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        bronze.offer_delivery(spark, f"{tmp_path}/missing", f"{tmp_path}/bronze")


def test_preserves_requested_extra_json_fields(spark, tmp_path):
    write_lines(
        tmp_path / "raw/a.jsonl", ['{"id": 1, "views": 20, "tags": ["a"], "other": 0}']
    )
    bronze_df = bronze.ingest_articles(
        spark, f"{tmp_path}/raw", f"{tmp_path}/bronze", extra_members=["views", "tags"]
    )
    assert_rows(bronze_df, [("1", None, None, "20", '["a"]', None)])


def test_articles_round_trip_with_malformed_lines(spark, tmp_path):
    articles = generate_edge_case_tables()["articles"]
    malformed_lines = ['{"id": "1", "text": "cut of', "not json", '{"id": "1"} junk']
    lines = [
        json.dumps({"title": title, "extra": [1], "text": text, "id": page_id})
        for page_id, text, title in articles
    ]
    write_lines(
        tmp_path / "raw/a.jsonl",
        [malformed_lines[0], *lines, "", " \t", *malformed_lines[1:], '{"id": 12}'],
    )
    expected = [(*article, None) for article in articles] + [
        (None, None, None, line) for line in malformed_lines
    ]
    for _ in range(2):
        bronze_df = bronze.ingest_articles(
            spark, f"{tmp_path}/raw", f"{tmp_path}/bronze"
        )
        assert_rows(bronze_df, [*expected, ("12", None, None, None)])
