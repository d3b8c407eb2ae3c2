"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pagetrail.llm.adaptive_prefix import PrefixIndex, merge_similar_labels
from pagetrail.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_components,
)
from pagetrail.llm.neighbourhoods import build_shingle_sets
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


def reference_components(
    docs: list[tuple], threshold: Fraction, width: int
) -> list[tuple]:
    doc_shingles = [(doc_id, shingle_set(text, width)) for doc_id, text in docs]
    component_ids = {doc_id: doc_id for doc_id, _ in docs}
    for (id_a, a), (id_b, b) in combinations(
        [row for row in doc_shingles if row[0] is not None and row[1]], 2
    ):
        if component_ids[id_a] != component_ids[id_b] and len(a & b) >= threshold * len(
            a | b
        ):
            low, high = sorted([component_ids[id_a], component_ids[id_b]])
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in doc_shingles
    ]


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate exact duplicates, near duplicates of varying similarity, an edit chain and texts sharing a passage."""
    base = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 80)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [base] * 40
        + [apply_random_edits(rng, base, rng.randint(1, 7)) for _ in range(150)]
        + chain
    )
    texts += [
        f"{passage} {generate_text(rng, rng.randint(5, 25))}" for _ in range(60)
    ] + [generate_text(rng, 30) for _ in range(30)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 5), Fraction(1, 2), Fraction(3, 4), Fraction(1)]
)
@pytest.mark.parametrize("width", [1, 5])
def test_single_tile_components_match_reference(threshold, width):
    rng = random.Random(width)
    short_texts = [
        " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 12)))
        for _ in range(80)
    ]
    docs = list(enumerate(generate_near_duplicates(rng)[:120] + short_texts))
    actual = merge_similar_labels(
        build_shingle_sets(pa.array(dict(docs).values()), width),
        np.arange(len(docs)),
        threshold,
    )
    assert actual.tolist() == [
        component for *_, component in reference_components(docs, threshold, width)
    ]


def test_prefix_length_adapts_to_candidate_cost():
    rng = random.Random(1)
    texts = [" ".join(map(str, rng.sample(range(600), 100))) for _ in range(300)] + [
        "alone " + generate_text(rng, 200)
    ]
    index = PrefixIndex(build_shingle_sets(pa.array(texts), 1), Fraction(3, 4))
    candidates, required_overlap = index.candidates(299, np.arange(301))
    assert required_overlap > 3 and len(candidates) < 30
    assert index.candidates(300, np.arange(301))[1] == 1


@pytest.mark.parametrize(
    "tile_shingles", [2**18, 2500], ids=["whole neighbourhoods", "blocks"]
)
def test_components_match_reference_on_edge_cases(spark, request, tile_shingles):
    if tile_shingles < 2**18:
        request.getfixturevalue("salted")
    rng = random.Random(2)
    long_text = generate_text(rng, 20_000)
    words = [str(number) for number in range(100, 112)]
    boundary_texts = [" ".join(words[:count]) for count in (12, 10, 8)]
    docs = list(
        enumerate(
            [
                *generate_near_duplicates(rng),
                *EDGE_CASE_TEXTS * 2,
                *boundary_texts,
                long_text,
                apply_random_edits(rng, long_text, 50),
            ],
            -100,
        )
    )
    docs += [
        docs[0],
        (None, docs[1][1]),
        (900, "first of one id"),
        (900, "second"),
        (901, "SECOND"),
        (902, "alone"),
    ]
    actual = find_near_duplicate_components(
        create_df_with_conflicting_columns(spark, docs), tile_shingles=tile_shingles
    )
    assert_rows(actual, reference_components(docs, Fraction(3, 4), 5))


def test_deduplication_keeps_one_row_per_component(spark):
    rng = random.Random(3)
    text = generate_text(rng, 200)
    expected = [
        (1, text),
        (4, generate_text(rng, 200)),
        (5, None),
        (6, None),
        (7, ""),
        (None, text),
    ]
    duplicates = [
        (1, text),
        (2, text.upper().replace("Ø", "ø")),
        (3, apply_random_edits(rng, text, 2)),
    ]
    assert_rows(
        drop_near_duplicates(
            create_df_with_conflicting_columns(spark, duplicates + expected)
        ),
        append_conflicting_values(expected),
    )


def test_empty_input_returns_no_components(spark):
    assert_rows(find_near_duplicate_components(frame(spark, [], TEXT_SCHEMA)), [])
