"""Tests for substring deduplication against a brute-force sliding window reference."""

import os
import random
import re

import numpy as np
import pytest

from pagetrail.llm.substring_dedup import remove_repeated_substrings
from pagetrail.llm.suffix_array import (
    build_lcp_array,
    argsort_sorted_runs,
    build_suffix_array,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    apply_random_edits,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import assert_rows, frame


def reference_substring_dedup(docs: list[tuple], length: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_ids = {}
    rows = []
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    for doc_id, data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + length]] < doc_id
            ):
                duplicate_mask[start : start + length] = b"x" * length
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, masked in zip(data, duplicate_mask) if not masked),
            )
        )
    return rows


@pytest.mark.parametrize("depth", [1, 7, 50])
@pytest.mark.parametrize(
    "alphabet", [b"a", b"ab", b"\x01\x7f\xff", bytes(range(1, 256))], ids=len
)
def test_suffix_and_lcp_arrays_match_reference(depth, alphabet):
    rng = random.Random(depth)
    fragments = [bytes(rng.choices(alphabet, k=rng.randint(1, 70))) for _ in range(6)]
    text = b"".join(rng.choices(fragments, k=25))
    expected_order = sorted(
        range(len(text)), key=lambda start: text[start : start + depth]
    )
    prefixes = [text[start : start + depth] for start in expected_order]
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    assert suffix_array.tolist() == expected_order
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


def test_sorted_runs_are_merged():
    rng = np.random.default_rng(1)
    runs = [
        np.sort(rng.choice(np.uint8([0, 1, 255]), 3 * size).view("S3"))
        for size in (40, 0, 1, 25, 9)
    ]
    strings = np.concatenate(runs)
    assert sorted(argsort_sorted_runs(runs)) == list(range(len(strings)))
    assert (strings[argsort_sorted_runs(runs)] == np.sort(strings)).all()


@pytest.mark.parametrize(
    "length, sizes",
    [
        (50, {}),
        (50, {"shard_bytes": 3000, "chunk_bytes": 30_000, "merge_fan_in": 8}),
        (11, {"shard_bytes": 20_000}),
    ],
    ids=["one shard", "merged shards", "short strings"],
)
def test_matches_reference_on_duplicates_shared_passages_and_edge_cases(
    spark, length, sizes
):
    rng = random.Random(1)
    base = generate_text(rng, 100)
    passage = generate_text(rng, 30)
    long_text = generate_text(rng, 7000)
    repeated_phrase = generate_text(rng, 20)
    texts = (
        [base] * 30
        + [apply_random_edits(rng, base, 3) for _ in range(20)]
        + [long_text, f"x{long_text}", f"{repeated_phrase} {repeated_phrase}"]
    )
    texts += [
        generate_text(rng, 9) + passage[: rng.randint(40, 120)] + generate_text(rng, 9)
        for _ in range(40)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "a" * 49,
        "a" * 50,
        "a" * 4000,
        "ab" * 99,
        "ba" * 30,
        "\x00" * 60,
        "\x00" * 55,
    ]
    texts += ["0123456789" * 3, "9876543210" * 3, "0123456789" * 3 + "9876543210" * 3]
    docs = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    docs += [
        docs[0],
        (None, base),
        (None, repeated_phrase),
        (500, passage[::-1]),
        (500, passage[::-1] + "!"),
    ]
    assert_rows(
        remove_repeated_substrings(
            create_df_with_conflicting_columns(spark, docs), length, **sizes
        ),
        reference_substring_dedup(docs, length),
    )


def test_handles_empty_input_and_null_text(spark):
    assert_rows(remove_repeated_substrings(frame(spark, [], TEXT_SCHEMA)), [])
    assert_rows(
        remove_repeated_substrings(frame(spark, [(1, None)], TEXT_SCHEMA)),
        [(1, 0, [], b"")],
    )
