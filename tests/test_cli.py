"""Tests for the command-line interface."""

import inspect

import pytest

from pagetrail import cli
from pagetrail.operators.learning.skipgram import SkipGramConfig
from tests.support import assert_rows, data_dir, write_lines


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


@pytest.mark.parametrize("command", cli.JOBS)
def test_parser_exposes_all_job_parameters(command):
    _, *parameters = inspect.signature(cli.JOBS[command]).parameters.values()
    required_args = [
        "word_count" for parameter in parameters if parameter.default is parameter.empty
    ]
    parsed = vars(cli.build_parser().parse_args([command, *required_args]))
    assert {parameter.name for parameter in parameters} <= set(parsed)


def test_word_vector_settings_are_parsed():
    arguments = ["train-word-vectors", "articles", "model", "--settings"]
    parsed = cli.build_parser().parse_args([*arguments, "dimensions=50,shrinkage=2.5"])
    assert parsed.settings == SkipGramConfig(dimensions=50, shrinkage=2.5)
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([*arguments, "colour=3"])


def test_raw_to_gold_pipeline_end_to_end(spark, tmp_path, capsys):
    raw, bronze, silver, gold = (
        f"{tmp_path}/{layer}" for layer in ("raw", "bronze", "silver", "gold")
    )
    write_lines(
        tmp_path / "raw/a.csv",
        ["1;2;10;From;To;link", " 1;3;20;From ;Other;link", ";3;5;Outside;Other;link"],
    )
    cli.main(
        [
            "ingest-clickstream",
            raw,
            bronze,
            "--partitions",
            "3",
            "--delimiter",
            ";",
            "--no-header",
        ]
    )
    cli.main(["clean-clickstream", bronze, silver])
    cli.main(["most-frequent-pages", silver, gold, "--k", "1"])
    assert_rows(
        spark.read.parquet(gold),
        [("prev_id", 1, "1", "From", 2), ("curr_id", 1, "2", "To", 1)],
    )
    assert "row_count" in capsys.readouterr().out


def test_query_result_is_written_to_target(spark, tmp_path):
    cli.main(
        [
            "--show",
            "0",
            "query",
            "cleaning_funnel",
            data_dir("sf0.001"),
            "--target",
            f"{tmp_path}/funnel",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/funnel").select("table_name"),
        [("clickstream",), ("articles",)],
    )
