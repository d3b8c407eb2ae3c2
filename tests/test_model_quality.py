"""Evaluate models trained on the largest sample corpus against editor labels excluded from training."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from pagetrail.operators.learning import classifier, clusters, neighbours
from pagetrail.operators.learning.skipgram import learn_word_vectors
from pagetrail.operators.learning.topics import TopicModel
from pagetrail.queries import topics
from pagetrail.queries.inputs import load_silver_articles, load_topic_words
from tests.corpus import cosine_similarity, collect_vectors
from tests.support import (
    as_rows,
    reference_cleaned_rows,
    data_dir,
    labels_by_page,
    split_tokens,
)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.1")


@pytest.fixture(scope="module")
def articles(spark, folder):
    return load_silver_articles(spark, folder)


@pytest.fixture(scope="module")
def model(spark, folder, articles):
    return TopicModel(learn_word_vectors(articles), load_topic_words(spark, folder))


@pytest.fixture(scope="module")
def token_lists(folder):
    return [
        (page, split_tokens(text))
        for page, text in reference_cleaned_rows(folder, "texts", "id, text")
    ]


def test_adjacent_tokens_are_more_similar_than_random_pairs(
    model, token_lists, record_property
):
    vectors = collect_vectors(model.words.table)
    rng = random.Random(0)
    all_tokens = [token for _, tokens in token_lists for token in tokens]
    adjacent = rng.sample(
        [pair for _, tokens in token_lists for pair in pairwise(tokens)], 20_000
    )
    unrelated = pairwise(rng.sample(all_tokens, 20_000))
    adjacent_sim, unrelated_sim = (
        np.mean([cosine_similarity(vectors[a], vectors[b]) for a, b in pairs])
        for pairs in (adjacent, unrelated)
    )
    record_property("margin", adjacent_sim - unrelated_sim)
    assert adjacent_sim - unrelated_sim > 0.05


def test_assigned_topics_agree_with_editor_labels(
    folder, articles, model, record_property
):
    labels = labels_by_page(folder)
    assigned = as_rows(model.assign(articles).select("id", "topic"))
    agreement = np.mean(
        [labels[page] == topic for page, topic in assigned if page in labels]
    )
    topic_counts = Counter(topic for _, topic in assigned)
    record_property("agreement", agreement)
    assert agreement > 0.8
    assert len(topic_counts) == 20 and max(topic_counts.values()) < len(assigned) / 2


def test_nearest_words_cooccur_with_topic_word(model, token_lists, record_property):
    postings = defaultdict(set)
    for article_index, (_, tokens) in enumerate(token_lists):
        for token in tokens:
            postings[token].add(article_index)
    rows = as_rows(model.nearest_words())
    share = np.mean(
        [
            2 * len(postings[token] & postings[topic]) > len(postings[token])
            for topic, _, token, _ in rows
        ]
    )
    record_property("share", share)
    assert len(rows) == 200 and share > 0.8


def test_clusters_have_high_label_purity(folder, articles, model, record_property):
    labels = labels_by_page(folder)
    label_counts = defaultdict(Counter)
    for page, cluster in as_rows(
        clusters.cluster_texts(articles.drop("title"), model.words)
    ):
        if page in labels:
            label_counts[cluster][labels[page]] += 1
    purity = sum(max(counts.values()) for counts in label_counts.values()) / sum(
        map(Counter.total, label_counts.values())
    )
    record_property("purity", purity)
    assert len(label_counts) >= 15 and purity > 0.7


def test_similar_articles_have_high_recall_and_share_labels(
    folder, articles, model, token_lists, record_property
):
    vectors = collect_vectors(model.words.table)
    page_vectors = defaultdict(lambda: np.zeros(100))
    for page, tokens in token_lists:
        page_vectors[page] += sum(vectors[token] for token in tokens)
    unit_vectors = {
        page: vector / (np.linalg.norm(vector) or 1)
        for page, vector in page_vectors.items()
    }
    matrix = np.array(list(unit_vectors.values()))
    top5_cutoff = {
        page: np.sort(matrix @ unit_vectors[page])[-6]
        for page in random.Random(0).sample(sorted(page_vectors), 1000)
    }

    labels = labels_by_page(folder)
    rows = as_rows(neighbours.find_similar_pages(articles, model.words))
    assert len(rows) == 5 * len(page_vectors)
    assert all(
        abs(similarity - unit_vectors[page] @ unit_vectors[other]) < 1e-6
        for page, _, other, similarity in rows
    )
    recall = np.mean(
        [
            similarity > top5_cutoff[page] - 1e-6
            for page, _, _, similarity in rows
            if page in top5_cutoff
        ]
    )
    agreement = np.mean(
        [
            labels[page] == labels[other]
            for page, _, other, _ in rows
            if {page, other} <= labels.keys()
        ]
    )
    record_property("recall", recall)
    record_property("same_label", agreement)
    assert recall > 0.9 and agreement > 0.75


def test_classifier_predicts_held_out_labels(spark, folder, record_property):
    accuracy = classifier.held_out_accuracy(topics.topic_classifier(spark, folder))
    record_property("accuracy", accuracy)
    assert accuracy > 0.8
