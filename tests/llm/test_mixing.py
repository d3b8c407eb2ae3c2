"""Tests for source mixing against reference targets computed by iteratively redistributing the budget."""

import random
import re
from collections import Counter

import pytest

from pagetrail.llm import mixing
from pagetrail.llm.mixing import SourceMix, cyclic_weights, named_weights
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    append_conflicting_values,
    create_df_with_conflicting_columns,
)
from tests.support import as_rows, assert_rows, frame, get_physical_plan

SCHEMA = "doc_id bigint, text string, source string"


def documents() -> list[tuple]:
    rng = random.Random(1)
    sources = (
        ["hot"] * 900
        + ["B"] * 300
        + ["é"] * 200
        + [None] * 150
        + [""] * 60
        + ["tiny"] * 3
    )
    rows = [("w " * rng.randint(1, 40), source) for source in sources]
    rows += [(text, "hot") for text in EDGE_CASE_TEXTS] + [
        ("long " * 5000, "hot"),
        (None, "wordless"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)] + [
        (0, *rows[0]),
        (None, "no id", "B"),
    ]


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / (
            sum(weights[source] for source in uncapped) or 1
        )
        newly_capped = {
            source: 3.0 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def test_sources_meet_targets_and_smaller_mixes_are_subsets_of_larger(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 6)
    rows = documents()
    budgets = [0.2, 1.0, 5.0]
    sizes = Counter()
    max_doc_sizes = Counter()
    for _, text, source in rows:
        size = len((text or "").encode().split())
        sizes[source], max_doc_sizes[source] = sizes[source] + size, max(
            max_doc_sizes[source], size
        )
    weights = {
        source: 1 + i % 3
        for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    mix = SourceMix(
        create_df_with_conflicting_columns(spark, rows, SCHEMA),
        cyclic_weights([1, 2, 3]),
        budgets,
    )
    previous_copies = Counter()

    for budget in budgets:
        report, targets = mix.report(budget).collect(), reference_targets(
            sizes, weights, budget
        )
        assert Counter(row.doc_id for row in report) == Counter(
            doc_id for doc_id, *_ in rows
        )
        for row in report:
            assert (row.source_size, row.target) == (
                sizes[row.source],
                pytest.approx(targets[row.source]),
            )
            assert (
                previous_copies[row.doc_id] <= row.copies <= 3
                and row.taken == row.copies * row["size"]
            )
        for source, target in targets.items():
            assert (
                abs(sum(row.taken for row in report if row.source == source) - target)
                <= max_doc_sizes[source] / 2 + 1
            )
        previous_copies = {row.doc_id: row.copies for row in report}


def test_mix_matches_reported_copies_regardless_of_partitioning(spark):
    docs = create_df_with_conflicting_columns(spark, documents(), SCHEMA)
    weights = named_weights({"hot": 1, None: 0.3, "B": 0})
    copies = dict(
        as_rows(
            SourceMix(docs.repartition(5), weights, [0.5])
            .report()
            .select("doc_id", "copies")
        )
    )
    mixed = SourceMix(docs, weights, [0.5]).documents()
    assert_rows(
        mixed,
        append_conflicting_values(
            [row for row in documents() for _ in range(copies[row[0]])]
        ),
    )
    assert {source for doc_id, _, source in documents() if copies[doc_id]} == {
        "hot",
        None,
    }
    assert not re.search("Python|Arrow|Pandas|Sort", get_physical_plan(mixed))


def test_empty_input_returns_empty_mix(spark):
    assert_rows(SourceMix(frame(spark, [], SCHEMA), cyclic_weights([1])).report(), [])
