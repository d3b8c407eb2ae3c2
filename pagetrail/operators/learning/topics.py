"""Unsupervised topic assignment: each text is assigned the topic word with the most similar vector."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, element_at, expr, get, lit

from pagetrail.functions.vectors import argmax_choice, cosine_similarities, to_matrix
from pagetrail.operators.labels import with_label
from pagetrail.operators.learning.token_vectors import TokenVectors
from pagetrail.operators.ranking import top_k
from pagetrail.sources.scratch import materialise


class TopicModel:
    """A topic classifier built from word vectors and a list of topic words. Ties go to the topic listed first."""

    def __init__(self, word_vectors: TokenVectors, topics: Sequence[str]):
        if not topics:
            raise ValueError("the topic list is empty")
        self.words = word_vectors
        self.topics = list(topics)
        self.prototypes = word_vectors.of_words(self.topics)
        self._leanings = word_vectors.along(self.prototypes)

    def assign(self, texts: DataFrame) -> DataFrame:
        """Add the ``topic`` with the highest cosine similarity to the mean token vector of ``text``.

        The norm of that vector scales all its similarities equally, so it is enough to sum the tokens' scalar
        projections onto each topic vector.
        """
        return (
            self._leanings.with_sum(texts)
            .withColumn("topic", argmax_choice("vector", self.topics))
            .drop("vector")
        )

    def compare(self, texts: DataFrame) -> DataFrame:
        """Add the cosine ``similarities`` of ``text`` to all topics, in list order, and the nearest ``topic``."""
        scored_df = self.words.with_sum(texts).select(
            *texts.columns,
            cosine_similarities("vector", self.prototypes).alias("similarities")
        )
        return scored_df.withColumn("topic", argmax_choice("similarities", self.topics))

    def page_topics(self, articles: DataFrame) -> DataFrame:
        """Return one ``topic`` per ``id``, choosing the first in list order among those assigned to its articles."""
        position = array_position(lit(self.topics), col("topic")).cast("int")
        first_topic = element_at(lit(self.topics), F.min(position))
        return (
            self.assign(articles.select("id", "text"))
            .groupBy("id")
            .agg(first_topic.alias("topic"))
        )

    def topic_vectors(self) -> DataFrame:
        """Return the ``vector`` of each ``topic``. Out-of-vocabulary words get a zero vector."""
        rows = zip(self.topics, self.prototypes.tolist())
        return self.words.table.sparkSession.createDataFrame(
            rows, "topic string, vector array<double>"
        )

    def nearest_words(self, k: int = 10) -> DataFrame:
        """Return the ``k`` tokens most similar to each known topic word, excluding itself and the empty token."""
        known_topics = [
            topic if vector.any() else None
            for topic, vector in zip(self.topics, self.prototypes)
        ]
        similarities = cosine_similarities("vector", self.prototypes)
        # Keep k + 2 candidates, since they may include the empty token and the topic word.
        select_candidates = partial(
            _top_tokens_per_batch, is_known=self.prototypes.any(axis=1), count=k + 2
        )
        scored_df = (
            self.words.table.select("token", similarities.alias("similarities"))
            .mapInArrow(
                select_candidates, "token string, position int, similarity double"
            )
            .withColumn(
                "topic", get(lit(known_topics).cast("array<string>"), "position")
            )
            .filter("token != '' AND token != lower(topic)")
        )
        top_tokens = top_k(scored_df, ["topic"], [desc("similarity"), "token"], k)
        return top_tokens.select("topic", "place", "token", "similarity")

    def vector_space(self, articles: DataFrame) -> DataFrame:
        """Union the article, word and topic vectors as rows of ``kind``, ``name``, ``token_count`` and ``vector``."""
        article_vectors = self.words.with_mean(articles.select("id", "text"))
        return (
            article_vectors.selectExpr(
                "'article' AS kind", "id AS name", "token_count", "vector"
            )
            .union(
                self.words.table.selectExpr("'word'", "token", "occurrences", "vector")
            )
            .union(self.topic_vectors().selectExpr("'topic'", "topic", "1L", "vector"))
        )

    def label_agreement(self, articles: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the confusion matrix of editors' labels against assigned topics, for labelled articles only."""
        # Assign topics before the join to avoid shuffling the article text.
        assigned_df = materialise(
            self.assign(articles.select("id", "text")).drop("text")
        )
        labelled_df = with_label(assigned_df, labels).filter("label IS NOT NULL")
        confusion_counts = labelled_df.groupBy("label", "topic").agg(
            expr("count(*) AS article_count")
        )
        label_total = F.sum("article_count").over(Window.partitionBy("label"))
        return confusion_counts.withColumn("share", col("article_count") / label_total)


def _top_tokens_per_batch(
    batches: Iterator[pa.RecordBatch], is_known: np.ndarray, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``count`` most similar tokens per batch and known topic, including ties at the cutoff."""
    for batch in filter(len, batches):
        similarities = to_matrix(batch["similarities"], len(is_known))
        cutoffs = np.sort(similarities, axis=0)[-count:][0]
        rows, positions = np.nonzero((similarities >= cutoffs) & is_known)
        columns = [
            batch["token"].take(rows),
            positions.astype(np.int32),
            similarities[rows, positions],
        ]
        yield pa.record_batch(columns, ["token", "position", "similarity"])
