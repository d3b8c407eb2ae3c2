"""Tests for language identification on synthetic languages and held-out sample documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pagetrail.llm import language_id
from pagetrail.llm.language_id import (
    KernelSettings,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from pagetrail.llm.queries import document_languages
from pagetrail.llm.stages import MIN_LANGUAGE_SCORE
from pagetrail.llm.tables import load
from tests.llm.corpora import (
    SYLLABLES,
    TEXT_SCHEMA,
    generate_text,
    append_conflicting_values,
    create_df_with_conflicting_columns,
)
from tests.support import as_rows, assert_rows, data_dir, frame

LABELLED_SCHEMA = "text string, lang string"
NON_ALPHABETIC_TEXTS = [
    None,
    "",
    " \n",
    "12 + 3 = 15",
    "😀",
    "\N{COMBINING ACUTE ACCENT}",
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, rng.randint(3, 60), lang), lang)
        for lang in [*SYLLABLES] * 40 + ["north"] * 400
    ]
    rows += (
        [rows[0]] * 300
        + [(text, "none") for text in NON_ALPHABETIC_TEXTS]
        + [(generate_text(rng, 9), None)]
    )
    return fit_language_model(
        create_df_with_conflicting_columns(spark, rows, LABELLED_SCHEMA),
        KernelSettings(sample_size=150, landmarks=30),
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def ngrams(text: str) -> set[str]:
        padded = (
            "  "
            + "".join(char.lower() if char.isalpha() else " " for char in text)
            + "   "
        )
        return {padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - 2)}

    texts = ["Banana!", "an ananas", "Ночь, 2 ночи", "x"]
    ((_, presence, _),) = language_id._iter_ngram_presence_batches(
        pa.array(texts), longest=3
    )
    expected = [
        [
            len(ngrams(a) & ngrams(b)) / (len(ngrams(a)) * len(ngrams(b))) ** 0.5
            for a in texts
        ]
        for b in texts
    ]
    assert np.allclose(presence @ presence.T, expected)


def test_identifies_language_of_unseen_documents_from_full_text(spark, model):
    rng = random.Random(2)
    cases = [(generate_text(rng, 12, lang), lang) for lang in [*SYLLABLES] * 10] + [
        (text, "und") for text in NON_ALPHABETIC_TEXTS
    ]
    cases += [
        (generate_text(rng, 9, "east").upper(), "east"),
        ("0 " * 300_000 + generate_text(rng, 20, "south"), "south"),
    ]
    cases = [(doc_id, *case) for doc_id, case in enumerate(cases)] + [
        (0, *cases[0]),
        (None, *cases[1]),
    ]
    predictions = identify_languages(
        create_df_with_conflicting_columns(spark, [case[:2] for case in cases]), model
    )
    assert model.languages == ("east", "north", "south")
    assert_rows(
        predictions.drop("score"), [(doc_id, lang) for doc_id, _, lang in cases]
    )
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1
        for _, lang, score in as_rows(predictions)
    )


def test_filters_out_non_alphabetic_and_low_confidence_texts(spark, model):
    rng = random.Random(3)
    accepted = [(1, generate_text(rng, 30)), (None, generate_text(rng, 30, "east"))] * 2
    rejected = [
        (2, text)
        for text in [
            *NON_ALPHABETIC_TEXTS,
            " ".join(generate_text(rng, 30, lang) for lang in SYLLABLES),
        ]
    ]
    assert_rows(
        filter_by_language_score(
            create_df_with_conflicting_columns(spark, accepted + rejected), model, 0.7
        ),
        append_conflicting_values(accepted),
    )


def test_untrained_model_predicts_undetermined_and_ignores_score_threshold(
    spark, model
):
    untrained_model = fit_language_model(frame(spark, [], LABELLED_SCHEMA))
    docs = frame(spark, [(1, "word"), (2, "42")], TEXT_SCHEMA)
    assert_rows(
        identify_languages(docs, untrained_model), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert_rows(filter_by_language_score(docs, untrained_model, 0.5), [(1, "word")])
    assert_rows(identify_languages(frame(spark, [], TEXT_SCHEMA), model), [])


def test_accuracy_on_held_out_sample_documents(spark):
    folder = data_dir("sf0.01")
    predictions = (
        document_languages(spark, folder)
        .join(load(spark, folder, "documents"), "doc_id")
        .filter("held_out")
    )
    rows = as_rows(
        predictions.selectExpr("lang = lang_pred", f"score >= {MIN_LANGUAGE_SCORE}")
    )
    assert len(rows) > 200 and (np.mean(rows, axis=0) > 0.98).all()
