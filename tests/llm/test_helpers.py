"""Tests for shingle hashing, shuffling packed records and Arrow batch sizing."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pagetrail.llm.exchange import PAYLOAD_SCHEMA, Exchange, deserialize_payloads
from pagetrail.llm.neighbourhoods import build_shingle_sets
from pagetrail.llm.sharing import with_arrow_batch_bytes
from tests.llm.corpora import EDGE_CASE_TEXTS, shingle_set
from tests.support import assert_rows


@pytest.mark.parametrize("width", [1, 2, 5])
def test_hashing_preserves_shingle_overlap(width):
    rng = random.Random(1)
    fragments = [
        "a",
        "A",
        "b",
        "\x00",
        "é",
        "É",
        "abcdefgh",
        "x" * 17,
        " ",
        " ",
        "\n",
        "\x1c",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(200)),
    ]
    actual = build_shingle_sets(pa.array(["unused", *texts])[1:], width)
    hashed = [set(actual.of(row).tolist()) for row in range(len(texts))]
    expected = [shingle_set(text, width) for text in texts]
    assert actual.sizes.tolist() == list(map(len, expected))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


@pytest.mark.parametrize("direct_buckets", [100, 4], ids=["direct", "relayed"])
def test_exchange_routes_every_record_to_its_bucket(spark, direct_buckets):
    exchange = Exchange(1000, 50, direct_buckets)

    def pack_batches(batches):
        for batch in batches:
            yield from exchange.pack(
                pa.table(batch), batch["id"].to_numpy()
            ).to_batches()

    def sum_bucket(payloads: pa.Table) -> pa.Table:
        records = deserialize_payloads(payloads)
        return pa.table(
            {
                "bucket": records["bucket"].unique(),
                "total": [np.sum(records["id"].to_numpy())],
            }
        )

    grouped = exchange.deliver(
        spark.range(-500, 500, 1, 3).mapInArrow(pack_batches, PAYLOAD_SCHEMA)
    )
    expected = [(bucket, sum(range(bucket - 500, 500, 20))) for bucket in range(20)]
    assert_rows(grouped.applyInArrow(sum_bucket, "bucket long, total long"), expected)


def test_arrow_batch_limit_preserves_rows_and_session_config(spark):
    def get_batch_sizes(batches):
        yield pa.record_batch({"size": [len(batch) for batch in batches]})

    texts = spark.range(0, 1000, 1, 1).selectExpr("lpad(id, 1000) AS text")
    original_conf = spark.conf.getAll
    batch_sizes = with_arrow_batch_bytes(texts, 50_000).mapInArrow(
        get_batch_sizes, "size long"
    )
    assert_rows(batch_sizes.selectExpr("sum(size)", "max(size) <= 51"), [(1000, True)])
    assert spark.conf.getAll == original_conf
