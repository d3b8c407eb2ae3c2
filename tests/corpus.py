"""A small corpus with known topics, and reference implementations of vector operations."""

import random

import numpy as np

from tests.odd_tables import TEXTS, WORDS
from tests.support import split_tokens

THEMES = ["art", "music", "science"]
EDGE_CASE_TEXTS = [text for text in TEXTS if text is not None] + [
    " ".join(WORDS),
    "İ ΟΔΟΣ",
]


def themed_text(theme: str, rng: random.Random, num_words: int = 40) -> str:
    """Generate text that mixes theme-specific words with stop words shared by all themes."""
    vocabulary = [
        theme,
        theme.upper(),
        *(f"{theme[0]}{i}" for i in range(12)),
        "the",
        "of",
        "and",
    ]
    return " ".join(rng.choices(vocabulary, k=num_words))


def themed_articles() -> list[tuple[str, str, str | None]]:
    """Generate (id, text, theme) rows, including a very long text, edge cases, a duplicate id and duplicate texts."""
    rng = random.Random(3)
    texts = [(themed_text(theme, rng), theme) for theme in THEMES * 30]
    texts += [(themed_text("art", rng, 20_000) + " finale", "art")] + [
        (text, None) for text in EDGE_CASE_TEXTS
    ]
    texts += [texts[1]] * 40
    return [
        (str(article_id), text, theme)
        for article_id, (text, theme) in enumerate(texts, 100)
    ] + [("102", *texts[4])]


def mean_vector(text: str, vectors: dict[str, np.ndarray]) -> np.ndarray:
    """Average a text's token vectors, using zeros for out-of-vocabulary tokens."""
    zeros = np.zeros_like(next(iter(vectors.values())))
    return np.mean(
        [vectors.get(token, zeros) for token in split_tokens(text)] or [zeros], axis=0
    )


def cosine_similarity(a: np.ndarray, b: np.ndarray) -> float:
    norm_product = np.linalg.norm(a) * np.linalg.norm(b)
    return float(a @ b / norm_product) if norm_product else 0.0


def nearest_topic(text: str, vectors: dict[str, np.ndarray], topics: list[str]) -> str:
    text_vector = mean_vector(text, vectors)
    return max(
        topics,
        key=lambda topic: cosine_similarity(text_vector, mean_vector(topic, vectors)),
    )


def collect_vectors(df) -> dict[str, np.ndarray]:
    """Collect a DataFrame of token vectors into a dictionary keyed by token."""
    table = df.select("token", "vector").toArrow()
    vectors = table["vector"].to_numpy()
    return {
        token: vector.astype(np.float64)
        for token, vector in zip(table["token"].to_pylist(), vectors)
    }
