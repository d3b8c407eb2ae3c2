"""End-to-end tests for the corpus pipeline, and checks of reports against their reference SQL."""

import random
from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from pagetrail.llm import queries
from pagetrail.llm.stages import TOKENIZER_FILE
from pagetrail.llm.tables import SCHEMAS
from pagetrail.queries.catalogue import get_reference_sql
from tests.llm.corpora import (
    SYLLABLES,
    apply_random_edits,
    generate_text,
    tokenizer_file,
)
from tests.support import assert_matches_sql, data_dir, frame


def run_pipeline(spark, folder, documents: list[tuple], benchmark: list[tuple]) -> list:
    tokenizer_file(TOKENIZER_FILE)
    for name, rows in {"documents": documents, "benchmark": benchmark}.items():
        frame(spark, rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return sorted(
        corpus_pipeline.run(spark, str(folder)).collect(), key=lambda row: row.start
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    benchmark_item = generate_text(rng, 20)
    clean = [
        (generate_text(rng, 100, lang), lang, "a" if i < 40 else None)
        for i, lang in enumerate([*SYLLABLES] * 20)
    ]
    rejected = [
        None,
        "",
        "123",
        clean[50][0],
        apply_random_edits(rng, clean[51][0], 1),
        f"{generate_text(rng, 9000)} {benchmark_item}",
    ]
    rows = [
        (doc_id, *row, None)
        for doc_id, row in enumerate(clean + [(text, None, None) for text in rejected])
    ]
    output_rows = run_pipeline(
        spark, tmp_path, [*rows, rows[55]], [(1, benchmark_item), (None, None)]
    )

    copies = Counter(row.doc_id for row in output_rows)
    assert [copies[doc_id] for doc_id in range(40, len(rows))] == [2] * 20 + [0] * len(
        rejected
    )
    assert Counter(copies[doc_id] for doc_id in range(40)) == {0: 20, 1: 20}
    assert [row.doc_id for row in output_rows] == sorted(copies.elements())
    assert [row.start for row in output_rows] == [
        0,
        *accumulate(row.n_tokens for row in output_rows),
    ][:-1]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []) == []


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_leaks, queries.nearest_vectors, queries.near_duplicate_groups],
)
def test_reports_match_reference_sql(spark, query):
    assert_matches_sql(
        query(spark, data_dir("sf0.01")), get_reference_sql(query), data_dir("sf0.01")
    )
