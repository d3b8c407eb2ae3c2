"""Tests for benchmark decontamination against a brute-force comparison of every document with every item."""

import random
import re
import string

import pyarrow as pa
import pytest

from pagetrail.llm.decontamination import (
    ContainmentIndex,
    LeakSettings,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    apply_random_edits,
    generate_text,
    shingle_set,
    append_conflicting_values,
    create_df_with_conflicting_columns,
)
from tests.support import assert_rows, frame

ITEMS_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = rf"[^\x20\x09-\x0d{re.escape(string.punctuation)}]+".encode()


def reference_leaks(
    text: str | None, items: list[tuple], threshold: float = 0.75
) -> list[tuple]:
    doc_shingles = shingle_set((text or "").lower(), word=WORD_PATTERN)
    item_shingles = [
        (item_id, shingle_set((item or "").lower(), word=WORD_PATTERN))
        for item_id, item in set(items)
    ]
    containments = [
        (len(doc_shingles & shingles) / len(shingles), item_id)
        for item_id, shingles in item_shingles
        if shingles
    ]
    return sorted((leak for leak in containments if leak[0] >= threshold), reverse=True)


@pytest.mark.parametrize("threshold", [0.3, 0.75, 1])
def test_finds_items_of_varying_length_in_long_documents(threshold):
    rng = random.Random(1)
    items = list(
        enumerate(
            generate_text(rng, num_words)
            for num_words in [3, 5, 6, 9, 14, 21, 40, 90, 700] * 3
        )
    )
    texts = [*EDGE_CASE_TEXTS]
    for _, item in items:
        halves = (
            item.split()[: len(item.split()) // 2],
            item.split()[len(item.split()) // 2 :],
        )
        texts += [
            item,
            f'{generate_text(rng, 2000)}: "{item.upper()}"! {generate_text(rng, 30)}',
            apply_random_edits(rng, item, 2),
        ]
        texts.append(" ".join([*halves[1], generate_text(rng, 300), *halves[0]]))
    table = pa.table(dict(zip(["item_id", "text"], zip(*items))))
    actual = ContainmentIndex(table, LeakSettings(threshold)).search(pa.array(texts))
    assert [sorted(leaks, reverse=True) for leaks in actual] == [
        reference_leaks(text, items, threshold) for text in texts
    ]


@pytest.mark.parametrize(
    "index_bytes", [2**20, 8000], ids=["one pass", "several passes"]
)
def test_handles_edge_case_documents_and_items(spark, index_bytes):
    rng = random.Random(2)
    settings = LeakSettings(index_bytes=index_bytes)
    first, second, null_id_text = (generate_text(rng, 20) for _ in range(3))
    items = [
        (1, first),
        (1, first),
        (2, first),
        (3, second),
        (None, null_id_text),
        (4, None),
        (5, ""),
        (6, "?!"),
    ]
    contaminated = [
        (20, f"{generate_text(rng, 50_000)} {first} {second}"),
        (21, second),
        (21, second),
        (None, null_id_text),
    ]
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (22, " ".join(first.split()[:10])),
        (None, generate_text(rng, 9)),
    ]
    docs = create_df_with_conflicting_columns(spark, contaminated + clean)
    benchmark = create_df_with_conflicting_columns(spark, items, ITEMS_SCHEMA)
    expected = [
        (
            doc_id,
            [
                {"containment": containment, "item_id": item_id}
                for containment, item_id in reference_leaks(text, items)
            ],
        )
        for doc_id, text in contaminated + clean
    ]
    assert_rows(find_leaks(docs, benchmark, settings), expected)
    assert_rows(
        drop_contaminated(docs, benchmark, settings), append_conflicting_values(clean)
    )


def test_empty_tables(spark):
    rows = [(1, "a b c d e f")]
    assert_rows(
        find_leaks(frame(spark, rows, TEXT_SCHEMA), frame(spark, [], ITEMS_SCHEMA)),
        [(1, [])],
    )
    assert_rows(
        find_leaks(frame(spark, [], TEXT_SCHEMA), frame(spark, rows, ITEMS_SCHEMA)), []
    )
