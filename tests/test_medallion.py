"""Test the medallion pipeline and its gold tables. The malformed input lines are synthetic."""

import json
import math
import random
from collections import Counter, defaultdict
from pathlib import Path
from statistics import mean

import pytest

from pagetrail.operators.crossings import arrival_weighted_transitions, heat_map_cells
from pagetrail.operators.learning.skipgram import (
    SkipGramConfig,
    Training,
    learn_word_vectors,
)
from pagetrail.plans import gold, medallion, silver
from pagetrail.sources import schemas
from tests.corpus import THEMES, themed_articles
from tests.support import SimulatedCrash, as_rows, assert_rows, frame, write_lines

TOPICS = [*THEMES, "absent"]
ARTICLES = [
    article for article in themed_articles() if article[2] and len(article[1]) < 1000
]


def generate_edges() -> list[tuple[str, str, int]]:
    """Generate edges with duplicates, self-links, pages without an article and a hot key at a third of endpoints."""
    rng = random.Random(4)
    pages = [*map(str, range(95, 130)), *["102"] * 17]
    return [
        (rng.choice(pages), rng.choice(pages), rng.choice([10, 11, 40, 2**31 - 1]))
        for _ in range(400)
    ]


def brute_force_topic_transitions() -> Counter:
    topic_edges = [
        (*edge, topic)
        for edge in generate_edges()
        for page, _, topic in ARTICLES
        if page == edge[1]
    ]
    totals = Counter()
    for source, _, clicks, target_topic in topic_edges:
        for source_topic in [
            topic for _, target, _, topic in topic_edges if target == source
        ] or [None]:
            totals[source_topic, target_topic] += clicks
    return totals


def get_parquet_mtimes(folder: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in folder.rglob("*.parquet")}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    folder = tmp_path_factory.mktemp("raw")
    clicks = [
        f"{a}\t {b} \t{n}\tPage_{a}\tPage_{b}\tlink" for a, b, n in generate_edges()
    ]
    write_lines(
        folder / "clickstream/a.tsv",
        ["\t".join(schemas.CLICK_COLUMNS), *clicks, "", "short\tline"],
    )
    articles = [
        json.dumps({"id": page, "text": text, "title": "T"})
        for page, text, _ in ARTICLES
    ]
    write_lines(folder / "articles/a.jsonl", [*articles, "not json"])
    return str(folder)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("layers"))


@pytest.fixture(scope="module")
def totals(spark, source, output):
    return as_rows(medallion.run_medallion(spark, source, output, TOPICS))


def test_control_totals(totals):
    edges = generate_edges()
    top_counts = [
        count
        for side in (0, 1)
        for _, count in Counter(edge[side] for edge in edges).most_common(10)
    ]
    assert totals == [
        ("bronze", "clickstream", len(edges) + 1, 1),
        ("bronze", "articles", len(ARTICLES) + 1, 1),
        ("silver", "clickstream", len(edges), 1),
        ("silver", "articles", len(ARTICLES), 1),
        ("gold", "most_frequent_pages", sum(top_counts), 1),
        ("gold", "long_tail_curve", sum(clicks for *_, clicks in edges), 1),
        ("gold", "article_length_by_topic", len(ARTICLES), 1),
        ("gold", "topic_crossings", brute_force_topic_transitions().total(), 1),
    ]


def test_vectors_are_collected_once_per_model_not_per_step(
    spark, source, totals, tmp_path, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    collected_columns = []
    original_to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df):
        collected_columns.append(df.columns)
        return original_to_arrow(df)

    def train_with_low_broadcast_limit(texts, weight, settings):
        return learn_word_vectors(
            texts,
            weight=weight,
            settings=SkipGramConfig(dimensions=4, broadcast_bytes=500),
        )

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    monkeypatch.setattr(gold, "learn_word_vectors", train_with_low_broadcast_limit)
    monkeypatch.setattr(
        Training, "has_converged", lambda training: len(training.losses) == 2
    )
    assert (
        as_rows(medallion.run_medallion(spark, source, str(tmp_path), TOPICS)) == totals
    )
    vector_collects = [
        columns
        for columns in collected_columns
        if "vector" in columns and "position" not in columns
    ]
    assert vector_collects == [["token", "vector"]] * 2


def test_lengths_by_topic_are_stored_largest_topic_first(spark, totals, output):
    lengths = defaultdict(list)
    for _, text, topic in ARTICLES:
        lengths[topic].append(len(text))
    stats = {
        topic: (topic, len(vals), round(mean(vals), 2), min(vals), max(vals))
        for topic, vals in lengths.items()
    }
    stored = spark.read.parquet(f"{output}/gold/article_length_by_topic")
    assert as_rows(stored) == [stats["music"], stats["art"], stats["science"]]


def test_topic_transitions_match_brute_force(spark, totals, output, tmp_path):
    expected = brute_force_topic_transitions()
    cells_path = f"{output}/gold/topic_crossings"
    expected_cells = [
        (a, b, expected[a, b], math.log1p(expected[a, b]))
        for a in [*THEMES, None]
        for b in THEMES
    ]
    assert_rows(spark.read.parquet(cells_path), expected_cells)
    matrix = gold.topic_matrix(spark, cells_path, str(tmp_path), TOPICS)
    assert_rows(
        matrix, [(a, *(expected[a, b] for b in TOPICS)) for a in [*THEMES, None]]
    )


def test_gold_job_accepts_pretrained_word_vectors(spark, corpus_words_path, tmp_path):
    articles = frame(spark, [("m1",), ("m2 m3",), ("s1",)], "text string")
    stats = gold.article_length_by_topic(
        spark, articles, str(tmp_path), TOPICS, word_vectors=corpus_words_path
    )
    assert as_rows(stats) == [("music", 2, 3.5, 2, 5), ("science", 1, 2.0, 2, 2)]


def test_word_count_does_not_normalise_tokens(spark, tmp_path):
    counts = gold.word_count(
        spark, frame(spark, [("a A  a",), (None,), ("",)], "text string"), str(tmp_path)
    )
    assert_rows(counts, [("a", 2), ("A", 1), ("", 2)])


def test_transition_totals_stay_exact_beyond_bigint_range(spark):
    links = frame(
        spark,
        [("1", "1", 10**11, 10**14 + 1)],
        "prev_id string, curr_id string, edge_count long, n long",
    )
    hub = frame(spark, [("1", "art")], "id string, topic string")
    total = 10**25 + 10**11
    assert_rows(
        heat_map_cells(arrival_weighted_transitions(links, hub), TOPICS),
        [("art", "art", total, math.log(total))],
    )


def test_crash_halts_downstream_layers_and_resume_skips_completed_jobs(
    spark, source, totals, tmp_path, monkeypatch
):
    def crash_after_partial_write(spark, bronze: str, target: str) -> None:
        spark.read.parquet(bronze).select(*schemas.ARTICLE_COLUMNS).limit(
            3
        ).write.parquet(target)
        raise SimulatedCrash

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(silver, "clean_articles", crash_after_partial_write)
        medallion.run_medallion(spark, source, str(tmp_path), TOPICS)
    assert not (tmp_path / "gold").exists()
    completed_mtimes = get_parquet_mtimes(tmp_path / "bronze") | get_parquet_mtimes(
        tmp_path / "silver/clickstream"
    )

    resumed = medallion.run_medallion(spark, source, str(tmp_path), TOPICS, resume=True)
    assert_rows(
        resumed,
        [(*row[:3], attempt) for row, attempt in zip(totals, [1, 1, 1, 2, 2, 2, 2, 2])],
    )
    assert completed_mtimes.items() <= get_parquet_mtimes(tmp_path).items()


def test_fresh_run_invalidates_previously_completed_jobs(spark, tmp_path):
    def run(row_count: int, resume: bool) -> list[tuple]:
        job = medallion.Job(
            "bronze", "numbers", spark.range(row_count).write.mode("overwrite").parquet
        )
        return as_rows(
            medallion.run_layers(spark, [job], str(tmp_path), resume).select(
                "control_total", "attempt"
            )
        )

    assert [run(1, resume=True), run(2, resume=True), run(3, resume=False)] == [
        [(1, 1)],
        [(1, 1)],
        [(3, 3)],
    ]
