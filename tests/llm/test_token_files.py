"""Exact round-trip tests for range-coded token files. File corruption is simulated."""

import pickle
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from pagetrail.llm import range_coder
from pagetrail.llm.token_files import (
    _iter_tokenised_blocks,
    read_token_files,
    write_token_files,
)
from pagetrail.llm.tokenising import TextEncoder, WordEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    tokenizer_file,
    create_df_with_conflicting_columns,
)
from tests.support import assert_rows, frame


@pytest.mark.parametrize("count", [0, 1, 2, 399, 400, 401, 50_000])
def test_range_coder_round_trip(count):
    rng = np.random.default_rng(count)
    mostly_constant_ids = np.where(
        rng.random(count) < 0.001, rng.integers(0, 9999, count), 7
    )
    for ids in (
        rng.integers(0, range_coder.MAX_ID + 1, count),
        rng.zipf(1.3, count) % 49_408,
        mostly_constant_ids,
    ):
        assert np.array_equal(range_coder.decode(range_coder.encode(ids)), ids)


def test_range_coder_uses_each_context_order():
    def bits_per_id(ids) -> float:
        return 8 * len(range_coder.encode(np.array(ids))) / len(ids)

    rng = np.random.default_rng(1)
    pairs = rng.integers(0, 16, (40_000, 2))
    assert bits_per_id(rng.choice(256, 100_000, p=[0.49, *[0.002] * 255])) < 5.6
    assert bits_per_id(np.column_stack([pairs[:, 0], 16 + pairs[:, 0]]).ravel()) < 3.1
    assert (
        bits_per_id(
            np.column_stack([pairs + [0, 16], 32 + pairs.sum(axis=1) % 16]).ravel()
        )
        < 4.4
    )


def test_range_coder_rejects_out_of_range_ids():
    with pytest.raises(ValueError, match="between 0"):
        range_coder.encode(np.array([-1]))


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoders_match_reference_tokenizer(name, by_word):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = TextEncoder.from_file(tokenizer_file(name))
    fragments = [
        *string.punctuation,
        *string.whitespace * 4,
        *"aAéÉßÿÞ×İΣ\xa0\x85\x1c\x00½中😀7",
        "The",
        "don't",
        "'S",
    ]
    fragments += [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "\N{COMBINING ACUTE ACCENT}",
        *["word", "Straße", " "] * 10,
    ]
    for _ in range(3):
        texts = [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(fragments, k=20)) for _ in range(500)),
        ]
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(["unused", *texts])[1:]).to_pylist() == expected
    assert isinstance(encoder, WordEncoder) == by_word


@pytest.mark.parametrize("max_known", [0, 7, 10_000])
def test_token_ids_are_independent_of_word_cache(max_known):
    path = tokenizer_file("word_bpe_49k.json")
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(path)
    encoder = WordEncoder(Tokenizer.from_file(path), max_known)
    similar_words = [
        "a" * length + suffix
        for length in range(1, 30)
        for suffix in ("", "b", "\x00", ".", "..", "é.")
    ]
    similar_words += [
        "J\N{COMBINING CARON}",
        "j\N{COMBINING CARON}",
        "J",
        "J.",
        ".",
        "It's.",
        "<|endoftext|>.",
    ]
    for _ in range(3):
        texts = [
            " ".join(rng.choices(similar_words, k=rng.randrange(9))) for _ in range(300)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected
    assert (
        pickle.loads(pickle.dumps(encoder)).encode(pa.array(texts)).to_pylist()
        == expected
    )
    assert encoder.encode(pa.array([None, ""])).to_pylist() == [[], []]


@pytest.mark.parametrize("batch_rows", [1, 2, 100])
def test_block_boundaries_are_independent_of_batch_size(batch_rows):
    encoder = TextEncoder.from_file(tokenizer_file("word_bpe_49k.json"))
    docs = pa.table(
        {
            "doc_id": range(7),
            "text": ["a " * num_words for num_words in (2, 2, 3, 0, 30, 4, 4)],
        }
    )
    blocks = _iter_tokenised_blocks(
        docs.to_batches(batch_rows), encoder, block_tokens=10
    )
    assert [block["doc_id"].to_pylist() for block in blocks] == [
        [0, 1, 2],
        [3],
        [4],
        [5, 6],
    ]


def test_round_trip_orders_by_doc_id_and_detects_corruption(spark, tmp_path):
    rng = random.Random(2)
    path = tokenizer_file("word_bpe_49k.json")
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(rng, 20) for _ in range(60)),
                generate_text(rng, 20_000),
            ],
            -5,
        )
    )
    docs += [(99, "again"), (99, "again"), (99, "other"), (None, "no id")]
    write_token_files(
        create_df_with_conflicting_columns(spark, docs[::-1]),
        f"{tmp_path}/out",
        path,
        end_id=1,
        block_tokens=300,
    )
    tokenizer = Tokenizer.from_file(path)
    expected = []
    offset = 0
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    assert_rows(read_token_files(spark, f"{tmp_path}/out"), expected)

    corrupt_path = min(tmp_path.glob("out/*.tokens"))
    content = bytearray(corrupt_path.read_bytes())
    content[-20] ^= 1
    corrupt_path.write_bytes(content)
    with pytest.raises(PythonException, match="damaged block"):
        read_token_files(spark, f"{tmp_path}/out").collect()


def test_empty_input_round_trip(spark, tmp_path):
    write_token_files(
        frame(spark, [], TEXT_SCHEMA),
        f"{tmp_path}/out",
        tokenizer_file("word_bpe_49k.json"),
        1,
    )
    assert_rows(read_token_files(spark, f"{tmp_path}/out"), [])
