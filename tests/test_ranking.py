"""Test that the skew-resistant ranking operators match the equivalent window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from pagetrail.operators.long_tail import expand_steps
from pagetrail.operators.ranking import (
    top_k,
    with_lag_lead,
    with_row_number,
    with_running_totals,
)
from tests.support import as_rows, assert_rows, frame, get_physical_plan


@pytest.fixture
def rows(spark):
    rng = random.Random(3)
    keys = ["hot"] * 200 + [rng.choice("abcdefgh") for _ in range(99)] + ["alone"]
    values = rng.sample(range(-(2**18), 2**18), len(keys) - 2) + [2**31 - 1, -(2**31)]
    amounts = [rng.choice([None, 1, 5]) for _ in keys]
    return frame(
        spark, list(zip(keys, values, amounts)), "key string, value int, amount bigint"
    )


def test_row_number_matches_window_across_hot_key_buckets(rows):
    key_window = Window.partitionBy("key")
    expected = rows.select(
        "*", row_number().over(key_window.orderBy("value")), count("*").over(key_window)
    )
    assert_rows(with_row_number(rows, "key", ["value"]), as_rows(expected))


def test_lag_lead_matches_window_across_hot_key_buckets(rows):
    window = Window.partitionBy("key").orderBy("value")
    payload = struct("amount")
    expected = rows.select("*", lag(payload).over(window), lead(payload).over(window))
    assert_rows(with_lag_lead(rows, "key", ["value"], ["amount"]), as_rows(expected))


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_match_window_across_value_buckets(rows, by):
    histogram = rows.fillna(0)
    window = (
        Window.partitionBy(*by)
        .orderBy(desc("value"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = histogram.select("*", coalesce(F.sum("amount").over(window), lit(0)))
    assert_rows(
        with_running_totals(histogram, by, "value", {"above": "amount"}),
        as_rows(expected),
    )


def test_top_k_applies_partial_limit_before_shuffle(rows):
    assert "Partial" in get_physical_plan(top_k(rows, ["key"], ["value"], 3))


def test_long_rank_ranges_are_expanded_in_chunks(spark):
    steps = frame(
        spark,
        [(9, 0, 0), (5, 1, 8), (2, 9, 30)],
        "n int, rank_start bigint, rank_end bigint",
    )
    assert_rows(
        expand_steps(steps, tasks=3, ranks_per_piece=4),
        enumerate([9] + [5] * 8 + [2] * 22),
    )
