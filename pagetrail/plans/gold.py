"""Silver to gold: build the tables for the four standard charts, and word counts."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, length

from pagetrail.operators import crossings, long_tail, pages, vocabulary
from pagetrail.operators.articles import length_stats, count_incoming_edges
from pagetrail.operators.joins import join_lookup
from pagetrail.operators.labels import STANDARD_TOPICS
from pagetrail.operators.layout import task_count, repartition_small_input
from pagetrail.operators.learning.skipgram import SkipGramConfig, learn_word_vectors
from pagetrail.operators.learning.token_vectors import TokenVectors
from pagetrail.operators.learning.topics import TopicModel
from pagetrail.sources.scratch import ScratchTable, materialise
from pagetrail.sources.tables import Table, read_input, write_table

log = logging.getLogger(__name__)


def most_frequent_pages(
    spark: SparkSession, clickstream: Table, target: str, k: int = 10
) -> DataFrame:
    """Write the ``k`` most frequent source pages and the ``k`` most frequent target pages."""
    return write_table(
        pages.most_frequent_pages(read_input(spark, clickstream, target), k), target
    )


def long_tail_curve(spark: SparkSession, clickstream: Table, target: str) -> DataFrame:
    """Rank edges by click count, and log how many are excluded for having no valid count."""
    edges = read_input(spark, clickstream, target)
    invalid_count = expr("coalesce(sum(if(n IS NULL, count, 0)), 0)")
    histogram = ScratchTable(long_tail.count_histogram(edges), unusable=invalid_count)
    log.info(
        "%d edges have an unusable n and are not on the curve",
        histogram.metrics["unusable"],
    )
    return write_table(
        long_tail.expand_steps(
            long_tail.curve_steps(histogram.rows), task_count(edges)
        ),
        target,
    )


def article_length_by_topic(
    spark: SparkSession,
    articles: Table,
    target: str,
    topics: Sequence[str] = STANDARD_TOPICS,
    settings: SkipGramConfig = SkipGramConfig(),
    word_vectors: str | None = None,
) -> DataFrame:
    """Train word vectors, assign article topics and write length statistics per topic, by descending article count.

    Passing a path to pretrained ``word_vectors`` skips training, which keeps topics comparable across runs.
    """
    texts = read_input(spark, articles, target).select("text")
    model = TopicModel(_load_or_train_vectors(word_vectors, texts, settings), topics)
    # Compute lengths first so that the rare-word join shuffles them instead of the full texts.
    stats = length_stats(model.assign(texts.withColumn("length", length("text"))))
    # There is only one row per topic, so write a single sorted file.
    return write_table(
        stats.repartition(1).sortWithinPartitions(desc("article_count"), "topic"),
        target,
    )


def topic_crossings(
    spark: SparkSession,
    clickstream: Table,
    articles: Table,
    target: str,
    topics: Sequence[str] = STANDARD_TOPICS,
    settings: SkipGramConfig = SkipGramConfig(),
    word_vectors: str | None = None,
) -> DataFrame:
    """Assign topics to clicked articles and sum clicks per topic transition for a heat map.

    Unless pretrained ``word_vectors`` are given, vectors are trained on the clicked articles. Each text is
    weighted by its incoming edge count to reflect what readers see.
    """
    links = crossings.aggregate_link_totals(read_input(spark, clickstream, target))
    texts = read_input(spark, articles, target).select("id", "text")
    clicked = materialise(
        join_lookup(texts, count_incoming_edges(links, "edge_count"), "id")
    )
    model = TopicModel(
        _load_or_train_vectors(
            word_vectors, clicked, settings, weight="incoming_edges"
        ),
        topics,
    )
    transitions = crossings.arrival_weighted_transitions(
        links, model.assign(clicked.drop("incoming_edges"))
    )
    return write_table(crossings.heat_map_cells(transitions, topics), target)


def topic_matrix(
    spark: SparkSession,
    cells: Table,
    target: str,
    topics: Sequence[str] = STANDARD_TOPICS,
    log_scale: bool = False,
) -> DataFrame:
    """Pivot stored topic transitions into a heat map matrix: one row per source topic, one column per target."""
    return write_table(
        crossings.transition_matrix(
            read_input(spark, cells, target), topics, log_scale
        ),
        target,
    )


def word_count(spark: SparkSession, source: Table, target: str) -> DataFrame:
    """Count the space-separated words in the ``text`` column of any table."""
    texts = repartition_small_input(read_input(spark, source, target).select("text"))
    return write_table(vocabulary.word_counts(texts), target)


def _load_or_train_vectors(
    path: str | None,
    texts: DataFrame,
    settings: SkipGramConfig,
    weight: str | None = None,
) -> TokenVectors:
    if path is not None:
        return TokenVectors.load(texts.sparkSession, path)
    return learn_word_vectors(texts, weight=weight, settings=settings)
