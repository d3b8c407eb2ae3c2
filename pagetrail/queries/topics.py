"""Queries for word vectors, topics, clusters and nearest neighbours learned from article text.

Each query trains its own model. To share a model between jobs, save it with ``plans.models.train_word_vectors``.
"""

from pyspark.sql import DataFrame, SparkSession

from pagetrail.functions.numbers import cast_totals_to_bigint
from pagetrail.operators import crossings
from pagetrail.operators.labels import with_label
from pagetrail.operators.learning import clusters, neighbours, prototypes
from pagetrail.operators.learning.skipgram import learn_word_vectors
from pagetrail.operators.learning.topics import TopicModel
from pagetrail.plans import gold, models
from pagetrail.queries.inputs import (
    load_editor_labels,
    load_silver_articles,
    load_silver_edges,
    load_topic_words,
)
from pagetrail.sources.scratch import materialise, new_scratch_path
from pagetrail.sources.tables import load

EMBEDDING_DIMENSIONS = 64


def _train_topic_model(spark: SparkSession, data_dir: str) -> TopicModel:
    return TopicModel(
        learn_word_vectors(load_silver_articles(spark, data_dir)),
        load_topic_words(spark, data_dir),
    )


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and return skip-gram vectors for all article tokens, with no minimum frequency."""
    vectors = models.train_word_vectors(
        spark, load_silver_articles(spark, data_dir), new_scratch_path(spark, "model")
    )
    return vectors.selectExpr(
        "token", "occurrences", "CAST(vector AS array<double>) AS vector"
    )


def topic_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learned topic word vectors that articles are matched against."""
    return _train_topic_model(spark, data_dir).topic_vectors()


def article_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed words, articles and topic words in a shared vector space."""
    return _train_topic_model(spark, data_dir).vector_space(
        load_silver_articles(spark, data_dir)
    )


def article_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign and save each article's nearest topic. Editor labels are joined for comparison only."""
    articles = load_silver_articles(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    models.train_word_vectors(spark, articles, model_path)
    assignments = models.assign_topics(
        spark,
        articles,
        model_path,
        new_scratch_path(spark, "topics"),
        load_topic_words(spark, data_dir),
    )
    labelled = with_label(assignments, load_editor_labels(spark, data_dir))
    return labelled.select("id", "title", "label", "topic", "similarities")


def topic_nearest_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten tokens nearest to each topic word, to help interpret the topics."""
    return _train_topic_model(spark, data_dir).nearest_words()


def topic_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of editor labels against learned topics."""
    articles = load_silver_articles(spark, data_dir)
    labels = load_editor_labels(spark, data_dir)
    return _train_topic_model(spark, data_dir).label_agreement(articles, labels)


def article_length_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article counts and text lengths per learned topic, largest first."""
    articles = load_silver_articles(spark, data_dir)
    topics = load_topic_words(spark, data_dir)
    return gold.article_length_by_topic(
        spark, articles, new_scratch_path(spark, "gold"), topics
    )


def _build_gold_crossings(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    edges = load_silver_edges(spark, data_dir)
    articles = load_silver_articles(spark, data_dir)
    return gold.topic_crossings(
        spark, edges, articles, path, load_topic_words(spark, data_dir)
    )


def topic_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks between the learned topics of clicked articles, one row per heat map cell."""
    path = new_scratch_path(spark, "gold")
    return _build_gold_crossings(spark, data_dir, path).withColumns(
        cast_totals_to_bigint("total_n", stored_at=path)
    )


def topic_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot clicks between learned topics into a matrix with one log-scaled column per topic."""
    cells = _build_gold_crossings(spark, data_dir, new_scratch_path(spark, "gold"))
    topics = load_topic_words(spark, data_dir)
    return gold.topic_matrix(
        spark, cells, new_scratch_path(spark, "gold"), topics, log_scale=True
    )


def topic_crossings_by_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks between learned topics, assigning one topic per page and counting each edge once."""
    page_topics = _train_topic_model(spark, data_dir).page_topics(
        load_silver_articles(spark, data_dir)
    )
    return crossings.edge_topic_transitions(
        load_silver_edges(spark, data_dir), materialise(page_topics)
    )


def topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the labels outside the holdout set and predict a topic for every article."""
    articles = load_silver_articles(spark, data_dir)
    labels = load_editor_labels(spark, data_dir)
    predictions = models.classify_topics(
        spark, articles, labels, new_scratch_path(spark, "predictions")
    )
    return predictions.select("id", "title", "label", "fold", "predicted", "confidence")


def article_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group article vectors into twenty clusters. Editor labels are joined for comparison only."""
    articles = load_silver_articles(spark, data_dir)
    clustered = clusters.cluster_texts(articles, learn_word_vectors(articles))
    return with_label(clustered, load_editor_labels(spark, data_dir)).select(
        "id", "title", "label", "cluster_no"
    )


def similar_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each article id's five nearest neighbours by content and flag whether their editor labels match."""
    articles = load_silver_articles(spark, data_dir)
    labels = load_editor_labels(spark, data_dir)
    pairs = materialise(
        neighbours.find_similar_pages(articles, learn_word_vectors(articles))
    )
    labelled = with_label(
        with_label(pairs, labels), labels, "similar_id", "other_label"
    )
    return labelled.selectExpr(*pairs.columns, "label = other_label AS same_label")


def nearest_prototype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding the label whose centroid has the highest cosine similarity to it."""
    return prototypes.nearest_prototype(
        load(spark, data_dir, "embeddings"), EMBEDDING_DIMENSIONS
    )


NEAREST_PROTOTYPE_SQL = f"""
    WITH valid AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len(embedding) = {EMBEDDING_DIMENSIONS}
            AND len(list_filter(embedding, lambda x: isfinite(x))) = {EMBEDDING_DIMENSIONS}),
    elements AS (SELECT label, unnest(v) AS x, generate_subscripts(v, 1) AS i FROM valid WHERE label IS NOT NULL),
    prototypes AS (
        SELECT label, list(mean ORDER BY i) AS p FROM (SELECT label, i, avg(x) AS mean FROM elements GROUP BY ALL)
        GROUP BY label),
    nearest AS (
        SELECT vec_id, prototypes.label, coalesce(
            list_dot_product(v, p) / nullif(sqrt(list_dot_product(v, v) * list_dot_product(p, p)), 0), 0
        ) AS similarity
        FROM valid, prototypes
        QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY similarity DESC, prototypes.label) = 1)
    SELECT vec_id, coalesce(nearest.label::VARCHAR, 'unknown') AS nearest_label, similarity
    FROM embeddings LEFT JOIN nearest USING (vec_id)"""
