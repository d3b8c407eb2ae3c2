"""Tests for word vector queries on edge-case rows. Training is deterministic, so they share one reference model."""

import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from pagetrail.operators.labels import STANDARD_TOPICS
from pagetrail.queries import topics
from pagetrail.queries.crossings import LABEL_CROSSINGS_SQL
from tests.corpus import mean_vector, nearest_topic, collect_vectors
from tests.support import (
    as_rows,
    assert_rows,
    reference_cleaned_rows,
    labels_by_page,
    run_sql,
)

pytestmark = pytest.mark.usefixtures("salted")


@pytest.fixture(scope="module")
def vectors(spark, odd_dir):
    return collect_vectors(topics.word_vectors(spark, odd_dir))


@pytest.fixture(scope="module")
def articles(odd_dir, vectors):
    """Return the expected (id, title, label, topic, text) row for each article."""
    labels = labels_by_page(odd_dir)
    return [
        (
            page_id,
            title,
            labels.get(page_id),
            nearest_topic(text, vectors, STANDARD_TOPICS),
            text,
        )
        for page_id, title, text in reference_cleaned_rows(
            odd_dir, "texts", "id, title, text"
        )
    ]


def test_topic_vectors(spark, odd_dir, vectors):
    expected = [
        (topic, mean_vector(topic, vectors).tolist()) for topic in STANDARD_TOPICS
    ]
    assert_rows(topics.topic_vectors(spark, odd_dir), expected)


def test_article_topics(spark, odd_dir, articles):
    assert_rows(
        topics.article_topics(spark, odd_dir).drop("similarities"),
        [article[:4] for article in articles],
    )


def test_label_agreement(spark, odd_dir, articles):
    pair_counts = Counter((label, topic) for _, _, label, topic, _ in articles if label)
    label_counts = Counter(label for label, _ in pair_counts.elements())
    expected = [
        (label, topic, count, count / label_counts[label])
        for (label, topic), count in pair_counts.items()
    ]
    assert_rows(topics.topic_label_agreement(spark, odd_dir), expected)


def test_article_length_by_topic(spark, odd_dir, articles):
    lengths_by_topic = defaultdict(list)
    for *_, topic, text in articles:
        lengths_by_topic[topic].append(len(text))

    def rounded_mean(values: list[int]) -> float:
        return float(
            (Decimal(sum(values)) / len(values)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )

    expected = [
        (topic, len(lengths), rounded_mean(lengths), min(lengths), max(lengths))
        for topic, lengths in lengths_by_topic.items()
    ]
    assert_rows(topics.article_length_by_topic(spark, odd_dir), expected)


def test_crossings_by_article_count_each_edge_once(spark, odd_dir, articles):
    by_topic_index_desc = sorted(
        articles, key=lambda article: -STANDARD_TOPICS.index(article[3])
    )
    page_topics = {page_id: topic for page_id, _, _, topic, _ in by_topic_index_desc}
    clicks_by_pair = defaultdict(list)
    for source, target, clicks in reference_cleaned_rows(
        odd_dir, "edges", "prev_id, curr_id, clicks"
    ):
        if target in page_topics:
            clicks_by_pair[page_topics.get(source), page_topics[target]].append(
                clicks or 0
            )
    expected = [
        (*topic_pair, len(clicks), sum(clicks))
        for topic_pair, clicks in clicks_by_pair.items()
    ]
    assert_rows(topics.topic_crossings_by_article(spark, odd_dir), expected)


def test_topic_crossings_match_label_totals_and_transition_matrix(spark, odd_dir):
    crossings = as_rows(topics.topic_crossings(spark, odd_dir))
    totals = sum(row[2] for row in crossings), sum(
        row[2] for row in crossings if row[0] is None
    )
    label_totals_sql = f"SELECT sum(total_n), sum(total_n) FILTER (previous_topic IS NULL) FROM ({LABEL_CROSSINGS_SQL})"
    assert [totals] == as_rows(run_sql(label_totals_sql, odd_dir))

    log_totals = {
        (src, dst): math.log1p(total) if total >= 0 else None
        for src, dst, total, _ in crossings
    }
    assert [log_n for *_, log_n in crossings] == pytest.approx(
        list(log_totals.values())
    )
    matrix = [
        (src, *(log_totals.get((src, dst), 0.0) for dst in STANDARD_TOPICS))
        for src in {src for src, _ in log_totals}
    ]
    assert_rows(topics.topic_transition_matrix(spark, odd_dir), matrix)


def test_similar_articles_returns_five_per_id_with_same_label_flag(
    spark, odd_dir, articles
):
    labels = labels_by_page(odd_dir)
    rows = as_rows(topics.similar_articles(spark, odd_dir))
    assert Counter(page_id for page_id, *_ in rows) == {
        page_id: 5 for page_id, *_ in articles
    }
    for page_id, _, other_id, _, same_label in rows:
        assert same_label is (
            labels[page_id] == labels[other_id]
            if {page_id, other_id} <= labels.keys()
            else None
        )


@pytest.mark.parametrize("query", [topics.article_clusters, topics.topic_classifier])
def test_returns_one_non_null_prediction_per_article(spark, odd_dir, articles, query):
    predictions_df = query(spark, odd_dir)
    non_null_df = predictions_df.dropna(subset=predictions_df.columns[3:]).select(
        "id", "title", "label"
    )
    assert_rows(non_null_df, [article[:3] for article in articles])
