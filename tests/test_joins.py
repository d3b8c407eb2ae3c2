"""Test that joins on hot keys match plain joins and balance rows across partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from pagetrail.operators.articles import join_target_articles
from pagetrail.operators.joins import (
    HOT_KEY_ROWS_SETTING,
    HotKeys,
    join_large,
    join_many_to_many,
    join_lookup,
)
from pagetrail.session import temporary_settings
from pagetrail.sources.scratch import materialise
from tests.support import as_rows, assert_rows, edge_frame, frame, get_physical_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, either_join, how):
    keys = ["hot"] * 40 + ["absent"] * 20 + [None] * 20 + ["cold", "twice", "twice"]
    df = frame(
        spark, [(key, i % 9) for i, key in enumerate(keys)], "key string, value int"
    )
    lookup_rows = [
        ("hot", 1),
        ("hot", 2),
        ("cold", 3),
        ("twice", 4),
        ("twice", 4),
        ("unused", 5),
        (None, 6),
    ]
    lookup_df = frame(spark, lookup_rows, "key string, found int")
    assert_rows(
        join_lookup(df, lookup_df, "key", how), as_rows(df.join(lookup_df, "key", how))
    )


def test_large_join_matches_plain_join_with_hot_keys_on_either_side(spark, salted):
    left_keys = ["both", "left"] * 20 + ["right", None]
    right_keys = ["both", "right"] * 15 + ["left", "unused"]
    left = frame(
        spark, [(key, i % 7) for i, key in enumerate(left_keys)], "key string, one int"
    )
    right = frame(
        spark, [(key, i) for i, key in enumerate(right_keys)], "key string, other int"
    )
    assert_rows(join_large(left, right, "key"), as_rows(left.join(right, "key")))


def test_many_to_many_join_spreads_hot_key_across_partitions(spark):
    df = materialise(spark.range(600).selectExpr("if(id < 500, -1, id) AS key", "id"))
    with temporary_settings(spark, {HOT_KEY_ROWS_SETTING: "100"}):
        pairs = join_many_to_many(df, df.toDF("key", "other"), "key")
    partition_sizes = [
        size for _, size in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 500**2 + 100
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        join_lookup(spark.range(1), spark.range(1), "id", "full")


def test_broadcasts_only_tables_within_threshold(spark):
    df = spark.range(10**7)
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(df, spark.range(100), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookup(df, spark.range(10**9), "id")
    )


def test_highly_compressed_texts_are_not_broadcast(spark):
    articles = materialise(
        spark.range(0, 200, 1, 1).selectExpr(
            "string(id) AS id", "repeat('copy ', 20000) AS text"
        )
    )
    assert "Broadcast" not in get_physical_plan(
        join_target_articles(edge_frame(spark, [(1, 2)]), articles)
    )


def test_salt_count_is_proportional_to_key_frequency(spark):
    df = spark.range(1_200_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 12 = 1 THEN -2 ELSE id END AS key"
    )
    salts = HotKeys(df, "key").salts
    assert list(salts) == [-1, -2]
    assert 3 * salts[-2] <= salts[-1] <= 30


@pytest.mark.parametrize("payload", ["id", "0"], ids=["different rows", "exact copies"])
def test_lookup_spreads_hot_key_across_partitions(spark, payload):
    df = spark.range(0, 240_000, 1, 48).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", f"{payload} AS payload"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
        HOT_KEY_ROWS_SETTING: "1000",
    }
    with temporary_settings(spark, settings):
        joined = join_lookup(df, spark.range(240_000).toDF("key"), "key")
        partition_sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 240_000
    assert max(partition_sizes) < 240_000 / 6
