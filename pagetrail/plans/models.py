"""Training and inference jobs that read the silver articles and write results for downstream jobs."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagetrail.operators.labels import STANDARD_TOPICS
from pagetrail.operators.learning.classifier import (
    held_out_accuracy,
    train_classifier,
    with_folds,
)
from pagetrail.operators.learning.skipgram import SkipGramConfig, learn_word_vectors
from pagetrail.operators.learning.token_vectors import TokenVectors
from pagetrail.operators.learning.topics import TopicModel
from pagetrail.sources.scratch import materialise
from pagetrail.sources.tables import Table, read_input, write_table

log = logging.getLogger(__name__)


def train_word_vectors(
    spark: SparkSession,
    articles: Table,
    target: str,
    settings: SkipGramConfig = SkipGramConfig(),
) -> DataFrame:
    """Train skip-gram word vectors on the article tokens and save them for later scoring."""
    return learn_word_vectors(
        read_input(spark, articles, target), target, settings=settings
    ).table


def assign_topics(
    spark: SparkSession,
    articles: Table,
    word_vectors: str,
    target: str,
    topics: Sequence[str] = STANDARD_TOPICS,
) -> DataFrame:
    """Assign each article its nearest topic using saved word vectors, and write the assignments."""
    model = TopicModel(TokenVectors.load(spark, word_vectors), topics)
    return write_table(
        model.compare(read_input(spark, articles, target)).drop("text"), target
    )


def classify_topics(
    spark: SparkSession, articles: Table, labels: Table, target: str
) -> DataFrame:
    """Fit a classifier on the training fold, predict a topic for every article and log the held-out accuracy."""
    articles_df = read_input(spark, articles, target)
    labels_df = read_input(spark, labels, target)
    classifier = train_classifier(
        with_folds(articles_df, labels_df).filter("fold = 'train'")
    )
    predicted_topics = materialise(classifier.predict(articles_df).drop("text"))
    predictions = write_table(with_folds(predicted_topics, labels_df), target)
    log.info("accuracy on the held-out labels: %s", held_out_accuracy(predictions))
    return predictions
