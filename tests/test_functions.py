"""Tests for the column expression functions."""

import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql.functions import col

from pagetrail.functions.dates import utc_date, utc_week_start
from pagetrail.functions.ids import (
    from_page_key,
    extract_id_digits,
    is_valid_id,
    to_page_key,
)
from pagetrail.functions.json_lines import member_types, parse_object
from pagetrail.functions.numbers import (
    power_of_two_floor,
    rounded_mean,
    parse_click_count,
)
from pagetrail.functions.text import token_count, tokenize, words
from pagetrail.functions.vectors import argmax_choice, cosine_similarities
from tests.odd_tables import VALID_IDS, TEXTS, WORDS
from tests.support import frame, split_tokens


def evaluate_expression(spark, expression, values, data_type="string") -> list:
    """Evaluate an expression on a ``value`` column built from ``values``, returning results in input order."""
    df = frame(spark, list(enumerate(values)), f"position int, value {data_type}")
    return [
        result
        for _, result in sorted(
            df.select("position", expression).collect(), key=lambda row: row[0]
        )
    ]


def assert_expression_results(
    spark, expression, cases: dict, data_type="string"
) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def test_ids_keep_only_ascii_digits(spark):
    cases = {
        "51": "51",
        " 51 ": "51",
        "id:51": "51",
        "-5": "5",
        "3.7": "37",
        "٣51": "51",
        "007": "007",
        "x": "",
    }
    assert_expression_results(
        spark, extract_id_digits("value"), cases | {"": "", None: None}
    )


def test_ids_must_fit_32_bits(spark):
    valid_ids = [
        "0",
        "7x",
        "x7",
        "999999999",
        "2147483647",
        "-2147483647",
        "0" * 40 + "1",
    ]
    invalid_ids = ["", " ", ":", "unknown", "٣", "2147483648", "-2147483648", "9" * 40]
    assert_expression_results(
        spark,
        is_valid_id("value"),
        dict.fromkeys(valid_ids, True) | dict.fromkeys(invalid_ids, False),
    )


def test_page_keys_preserve_lexicographic_order_and_round_trip(spark):
    rng = random.Random(1)
    random_ids = [
        "0" * rng.choice([0, 0, 1, 5]) + str(rng.randrange(10 ** rng.randint(1, 9)))
        for _ in range(500)
    ]
    ids = sorted({*VALID_IDS, *random_ids, "10", "100", "000", "0001", "1000000000"})
    keys = evaluate_expression(spark, to_page_key("value"), ids)
    assert keys == sorted(set(keys))
    assert evaluate_expression(
        spark, from_page_key("value"), [*keys, None], "bigint"
    ) == [*ids, None]


def test_parse_click_count_accepts_only_32_bit_integers(spark):
    valid_counts = {
        "12": 12,
        " 12 ": 12,
        "\t+12\n": 12,
        "0012": 12,
        "0": 0,
        "-1": -1,
        "2147483647": 2**31 - 1,
    }
    invalid_counts = [
        "",
        "12.5",
        "12.0",
        "1e3",
        "12,000",
        "n/a",
        "2147483648",
        "1 2",
        "\xa012",
        "\x0112",
        "٣",
        None,
    ]
    assert_expression_results(
        spark, parse_click_count("value"), valid_counts | dict.fromkeys(invalid_counts)
    )


def test_rounded_mean_rounds_half_up(spark):
    assert_expression_results(
        spark,
        rounded_mean("value", "200"),
        {201: 1.01, 535: 2.68, 200: 1.0, 1: 0.01, 0: 0.0},
        "bigint",
    )


def test_power_of_two_floor(spark):
    assert_expression_results(
        spark,
        power_of_two_floor("value"),
        {0: 0, 1: 1, 3: 2, 4: 4, 1023: 512, 2**31 - 1: 2**30},
        "int",
    )


def test_words_preserves_empty_strings_case_and_tabs(spark):
    assert_expression_results(
        spark, words("value"), {"": [""], " A  b\tc. ": ["", "A", "", "b\tc.", ""]}
    )


def test_tokenize_matches_spark_ml_tokenizer(spark):
    texts = [text for text in TEXTS if text is not None] + [
        " ".join(WORDS),
        "İSTANBUL ΟΔΟΣ\r\nI\x0c\x0c",
    ]
    tokenised_df = Tokenizer(inputCol="text", outputCol="expected").transform(
        frame(spark, [(text,) for text in texts], "text string")
    )
    for text, expected, actual, count in tokenised_df.select(
        "*", tokenize("text"), token_count("text")
    ).collect():
        assert actual == expected == split_tokens(text)
        assert count == len(expected)


def test_date_and_week_start_use_utc(spark):
    sunday_night = datetime(2025, 3, 9, 23, 59, 59, 999999)
    monday = datetime(2025, 3, 10)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500000)
    expected_dates = {
        sunday_night: date(2025, 3, 9),
        monday: date(2025, 3, 10),
        before_epoch: date(1969, 12, 31),
        None: None,
    }
    assert_expression_results(spark, utc_date("value"), expected_dates, "timestamp")
    assert_expression_results(
        spark,
        utc_week_start("value"),
        {sunday_night: date(2025, 3, 3), monday: monday.date()},
        "timestamp",
    )


def test_parse_object_requires_single_complete_json_object(spark):
    # The malformed lines are synthetic.
    non_objects = [
        "",
        "7",
        '"id"',
        "null",
        "true",
        "[]",
        '[{"id": "1"}]',
        "{'id': '1'}",
        '{"id": NaN}',
        '{"id": 01}',
    ]
    malformed_lines = [
        '{"id": "1"',
        '{"id": "1"} x',
        '{"id": "1"}{"id": "2"}',
        '{"id": "1"},{"id": "2"}',
        '{"id": "1"}]',
    ]
    valid_objects = {
        ' {"id": "a\\u0042"}\t': ("aB",),
        '{"id": 12, "more": [1]}': ("12",),
        "{}": (None,),
    }
    assert_expression_results(
        spark,
        parse_object("value", ("id",)),
        valid_objects | dict.fromkeys(non_objects + malformed_lines),
    )


def test_member_types_distinguishes_quoted_and_unquoted_values(spark):
    line = '{"a": "12", "b": 12, "c": 1e2, "d": "true", "e": true, "f": null, "g": ["x"], "h": {"i": 1}, "q\\"": "{"}'
    expected_types = [
        "string",
        "integer",
        "decimal",
        "string",
        "boolean",
        "null",
        "array",
        "object",
        "string",
    ]
    assert evaluate_expression(spark, member_types("value"), [line]) == [
        list(zip([*"abcdefgh", 'q"'], expected_types))
    ]


def test_cosine_is_zero_for_zero_vectors_and_argmax_returns_first_on_ties(spark):
    prototypes = np.array([[0.0, 0.0], [2.0, 0.0], [5.0, 0.0], [0.0, 1.0]])
    vectors_df = frame(
        spark, [([0.0, 0.0],), ([4.0, 3.0],), ([-1.0, 9.0],)], "vector array<double>"
    )
    scored_df = vectors_df.withColumn(
        "scores", cosine_similarities("vector", prototypes)
    ).orderBy(col("vector")[1])
    zero_row, tied_row, near_y_axis_row = scored_df.select(
        "scores", argmax_choice("scores", list("abcd"))
    ).collect()
    assert tuple(zero_row) == ([0, 0, 0, 0], "a")
    assert tuple(tied_row) == (pytest.approx([0, 0.8, 0.8, 0.6]), "b")
    assert near_y_axis_row[1] == "d"
