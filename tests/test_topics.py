"""Tests for topics, nearest neighbours and clusters against reference calculations on the same word vectors."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from pagetrail.operators.learning import classifier, clusters, neighbours, prototypes
from pagetrail.operators.learning.token_vectors import VECTORS_SCHEMA, TokenVectors
from pagetrail.operators.learning.topics import TopicModel
from pagetrail.operators.ranking import top_k
from pagetrail.plans import gold, models
from pagetrail.queries.topics import NEAREST_PROTOTYPE_SQL
from pagetrail.sources import schemas
from pagetrail.sources.tables import load
from tests.corpus import (
    THEMES,
    cosine_similarity,
    mean_vector,
    nearest_topic,
    themed_articles,
    collect_vectors,
)
from tests.support import (
    as_rows,
    assert_matches_sql,
    assert_rows,
    edge_frame,
    frame,
    get_physical_plan,
    split_tokens,
)

TOPICS = ["science", "absent", "Art", "music"]


@pytest.fixture(scope="module")
def model(corpus_words):
    return TopicModel(corpus_words, TOPICS)


@pytest.fixture(scope="module")
def vectors(corpus_words):
    return collect_vectors(corpus_words.table)


def test_assigns_nearest_topic(corpus, model, vectors):
    expected = [
        (*row, nearest_topic(row[1], vectors, TOPICS)) for row in themed_articles()
    ]
    assert all(theme in (None, topic.lower()) for _, _, theme, topic in expected)
    assert_rows(model.assign(corpus), expected)


def test_text_without_known_tokens_defaults_to_first_topic(spark, model):
    texts_df = frame(spark, [("never seen",), ("\t",)], "text string")
    assert_rows(model.assign(texts_df).select("topic"), [("science",)] * 2)


def test_saved_assignments_include_similarities(
    spark, corpus, corpus_words_path, vectors, tmp_path
):
    texts_df = corpus.selectExpr("text", "text AS kept")
    models.assign_topics(
        spark, texts_df, corpus_words_path, f"{tmp_path}/topics", TOPICS
    )
    saved_rows = as_rows(spark.read.parquet(f"{tmp_path}/topics"))
    assert len(saved_rows) == len(themed_articles())
    for text, similarities, topic in saved_rows:
        text_vector = mean_vector(text, vectors)
        assert similarities == pytest.approx(
            [
                cosine_similarity(text_vector, mean_vector(word, vectors))
                for word in TOPICS
            ]
        )
        assert topic == TOPICS[np.argmax(similarities)]


def test_clicked_texts_join_is_materialized_before_training(
    spark, corpus, corpus_words, monkeypatch, tmp_path
):
    plans = []

    def fake_learn_word_vectors(texts_df, **_):
        plans.append(get_physical_plan(texts_df))
        return corpus_words

    monkeypatch.setattr(gold, "learn_word_vectors", fake_learn_word_vectors)
    crossings_df = gold.topic_crossings(
        spark, edge_frame(spark, [(9, 100, 7)]), corpus, f"{tmp_path}/cells", TOPICS
    )
    assert_rows(
        crossings_df.selectExpr("previous_topic", "current_topic", "int(total_n)"),
        [(None, "Art", 7)],
    )
    assert len(plans) == 1 and "Join" not in plans[0]


def test_page_with_multiple_articles_gets_lowest_index_topic(corpus, model):
    assert_rows(
        model.page_topics(corpus.filter("id IN (101, 102)")),
        [("101", "music"), ("102", "science")],
    )


def test_nearest_words(model, vectors):
    expected = []
    for topic in ("science", "Art", "music"):
        candidates = set(vectors) - {"", topic.lower()}
        ranked = sorted(
            (-cosine_similarity(vectors[token], vectors[topic.lower()]), token)
            for token in candidates
        )
        expected += [
            (topic, rank, token, -neg_similarity)
            for rank, (neg_similarity, token) in enumerate(ranked[:4], 1)
        ]
    assert_rows(model.nearest_words(4), expected)


def test_vector_space_includes_words_articles_and_topics(corpus, model, vectors):
    occurrences = Counter(
        token for _, text, _ in themed_articles() for token in split_tokens(text)
    )
    expected = [
        ("word", token, count, vectors[token]) for token, count in occurrences.items()
    ]
    expected += [("topic", topic, 1, mean_vector(topic, vectors)) for topic in TOPICS]
    for page_id, text, _ in themed_articles():
        expected.append(
            ("article", page_id, len(split_tokens(text)), mean_vector(text, vectors))
        )
    assert_rows(
        model.vector_space(corpus),
        [(*row, vector.tolist()) for *row, vector in expected],
    )


def test_label_agreement_counts_only_labelled_articles(spark, corpus, model):
    label_rows = [("100", "a"), ("101", "a"), ("104", "a"), ("105", "b"), ("9", "c")]
    labels_df = frame(spark, label_rows, "id string, topic string")
    expected = [
        ("a", "Art", 1, 1 / 3),
        ("a", "music", 2, 2 / 3),
        ("b", "science", 1, 1.0),
    ]
    assert_rows(model.label_agreement(corpus, labels_df), expected)


def test_multi_pass_nearest_prototype_matches_sql(spark, odd_dir):
    result_df = prototypes.nearest_prototype(
        load(spark, odd_dir, "embeddings"), 64, per_pass=2
    )
    assert_matches_sql(result_df, NEAREST_PROTOTYPE_SQL, odd_dir)


def test_similar_pages_match_brute_force_search(corpus, corpus_words, vectors):
    page_vectors = defaultdict(float)
    for page_id, text, _ in themed_articles():
        page_vectors[page_id] += len(split_tokens(text)) * mean_vector(text, vectors)
    expected = []
    for page_id, query_vector in page_vectors.items():
        ranked = sorted(
            (-cosine_similarity(query_vector, vector), other_id)
            for other_id, vector in page_vectors.items()
            if other_id != page_id
        )
        expected += [
            (page_id, rank, other_id, -neg_similarity)
            for rank, (neg_similarity, other_id) in enumerate(ranked[:5], 1)
        ]
    expected_approx = [
        (*pair, pytest.approx(similarity, abs=1e-7))
        for *pair, similarity in sorted(expected)
    ]
    assert (
        sorted(as_rows(neighbours.find_similar_pages(corpus, corpus_words)))
        == expected_approx
    )


def test_nearest_neighbour_recall_across_cells_and_tiles(spark, salted):
    points = np.random.default_rng(0).standard_normal((2000, 6))
    vectors_df = frame(
        spark,
        [(str(i), point) for i, point in enumerate(points)],
        "id string, vector array<double>",
    )
    actual = as_rows(neighbours.nearest_neighbours(vectors_df, 6, k=5, tile_rows=150))

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    exact_neighbours = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)[:, 1:6]
    assert len({(page_id, other_id) for page_id, _, other_id, _ in actual}) == 5 * len(
        points
    )
    assert (
        np.mean(
            [
                int(other_id) in exact_neighbours[int(page_id)]
                for page_id, _, other_id, _ in actual
            ]
        )
        > 0.9
    )


def test_nearest_neighbours_with_fewer_than_k_pages(spark):
    vectors_df = frame(
        spark, [("1", [1.0, 0.0]), ("2", [0.0, 0.0])], "id string, vector array<double>"
    )
    assert_rows(
        neighbours.nearest_neighbours(vectors_df, 2, k=5),
        [("1", 1, "2", 0.0), ("2", 1, "1", 0.0)],
    )


def test_clusters_separate_themes_and_group_duplicates(corpus, corpus_words):
    actual = as_rows(
        clusters.cluster_texts(
            corpus.selectExpr("text", "text AS kept", "theme"), corpus_words
        )
    )
    assert len(actual) == len(themed_articles()) and all(
        0 <= cluster < 20 for *_, cluster in actual
    )
    assert len(set(actual)) == len({text for text, *_ in actual})
    cluster_theme_pairs = {(cluster, theme) for _, theme, cluster in actual if theme}
    assert len(cluster_theme_pairs) == len(dict(cluster_theme_pairs))


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path, caplog):
    themes = {page_id: theme for page_id, _, theme in themed_articles()[3:90]}

    def classify(held_out_label: str | None) -> list[tuple]:
        rows = [
            (page_id, theme, False)
            for page_id, theme in themes.items()
            if page_id < "150"
        ]
        rows += [
            (page_id, held_out_label or theme, True)
            for page_id, theme in themes.items()
            if page_id >= "150"
        ]
        labels_df = frame(spark, rows, schemas.ARTICLE_LABELS_SCHEMA)
        with caplog.at_level("INFO", "pagetrail"):
            predictions_df = models.classify_topics(
                spark, corpus, labels_df, f"{tmp_path}/predictions"
            )
        return as_rows(
            predictions_df.select("id", "theme", "fold", "predicted", "confidence")
        )

    baseline = classify(None)
    assert "held-out labels: 1.0" in caplog.text
    assert Counter(fold for _, _, fold, *_ in baseline) == {
        "train": 47,
        "test": 40,
        "unlabelled": len(baseline) - 87,
    }
    for _, theme, _, predicted, confidence in baseline:
        assert (
            predicted in THEMES and theme in (None, predicted) and 0 < confidence <= 1
        )
    assert Counter(classify("misleading")) == Counter(baseline)
    assert "held-out labels: 0.0" in caplog.text


def test_multi_pass_prediction_matches_single_pass(corpus):
    trained_model = classifier.train_classifier(
        corpus.selectExpr("coalesce(theme, 'odd') AS label", "text")
    )
    assert_rows(
        trained_model.predict(corpus, per_pass=2),
        as_rows(trained_model.predict(corpus)),
    )


def test_classifier_with_empty_training_set_predicts_null(spark):
    empty_model = classifier.train_classifier(
        frame(spark, [], "label string, text string")
    )
    assert_rows(
        empty_model.predict(frame(spark, [("art",)], "text string")),
        [("art", None, 0.0)],
    )


def test_page_topics_does_not_split_text_in_sql(spark, model):
    articles_df = spark.range(3).selectExpr(
        "string(id) AS id", "repeat('MUSIC\\t', int(id) + 1) AS text"
    )
    assert "split(" not in get_physical_plan(model.page_topics(articles_df))
    assert_rows(
        model.page_topics(articles_df), [(page_id, "music") for page_id in "012"]
    )


def test_label_join_does_not_shuffle_text(spark, model, salted):
    articles_df = frame(
        spark,
        [("1", "music"), ("1", "music"), ("2", "art"), ("3", "art")],
        "id string, text string",
    )
    labels_df = frame(
        spark, [("1", "music"), ("2", "music")], "id string, topic string"
    )
    agreement_df = model.label_agreement(articles_df, labels_df)
    assert "text#" not in get_physical_plan(agreement_df)
    assert_rows(
        agreement_df, [("music", "music", 2, 2 / 3), ("music", "Art", 1, 1 / 3)]
    )


def test_nearest_words_ranks_only_top_candidates_and_ties(spark, monkeypatch):
    input_row_counts = []

    def spy_top_k(df, *args):
        input_row_counts.append(df.count())
        return top_k(df, *args)

    monkeypatch.setattr("pagetrail.operators.learning.topics.top_k", spy_top_k)
    slopes = {
        "art": 0,
        "": 0,
        "c": 1,
        "b": 1,
        "a": 1,
        **{f"far{slope}": slope for slope in range(2, 200)},
    }
    vectors_df = frame(
        spark,
        [(token, 1, [1.0, float(slope)]) for token, slope in slopes.items()],
        VECTORS_SCHEMA,
    )
    nearest_df = TopicModel(
        TokenVectors(vectors_df.coalesce(1), 2), ["absent", "art"]
    ).nearest_words(2)
    assert_rows(nearest_df.drop("similarity"), [("art", 1, "a"), ("art", 2, "b")])
    assert input_row_counts == [3]
