"""Small synthetic corpora with edge cases, and helpers for the corpus tests."""

import os
import random
import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

TEXT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Éa éa",
    "a\x00b",
    "no\xa0break",
    "😀" * 30,
    "1 2 3 4 5 6",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bucket budget component_id content copies draw found key leaks original part place row salt score size source_key"
    " target threshold tile"
).split()
SYLLABLES = {
    "north": "sk vor ny tha ulf ek gr ø".split(),
    "south": "la mi ño que so ri pa ta".split(),
    "east": "жи ко ва ны сто пре ду ль".split(),
}


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    """Generate random text in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace randomly chosen words with zero to two generated words each."""
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(
            rng, rng.randint(0, 2), "south"
        )
    return " ".join(words)


def shingle_set(
    text: str | None, width: int = 5, word: bytes = rb"[^\x20\x09-\x0d]+"
) -> frozenset:
    """Return the word shingles of a text (pure Python reference implementation)."""
    words = re.findall(word, (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def create_df_with_conflicting_columns(
    spark: SparkSession, rows: list[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    return (
        frame(spark, rows, schema)
        .repartition(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def append_conflicting_values(rows: list[tuple]) -> list[tuple]:
    """Extend each row with the column values added by :func:`create_df_with_conflicting_columns`."""
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


def tokenizer_file(name: str) -> str:
    """Return the path to a public tokenizer file, or skip the test if ``TOKENIZER_DIR`` is not set."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
