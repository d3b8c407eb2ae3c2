"""Word and token frequencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    desc,
    explode,
    expr,
    lit,
)

from pagetrail.functions.text import tokenize, words
from pagetrail.operators.articles import with_incoming_edges
from pagetrail.operators.labels import with_label
from pagetrail.operators.layout import repartition_small_input
from pagetrail.operators.ranking import top_k


def word_counts(texts: DataFrame, weight: str | None = None) -> DataFrame:
    """Count each space-separated word in ``text``, optionally weighting rows by the ``weight`` column."""
    occurrences = texts.select(
        explode(words("text")).alias("word"), expr(f"{weight or 1} AS weight")
    )
    return occurrences.groupBy("word").agg(F.sum("weight").alias("word_count"))


def tokenise(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with a ``tokens`` array."""
    return texts.withColumn("tokens", tokenize("text")).drop("text")


def corpus_vocabulary(
    articles: DataFrame, edges: DataFrame, topics: Sequence[str]
) -> DataFrame:
    """Compute term, document and incoming-edge-weighted frequencies for every token and topic word."""
    weighted = tokenise(
        repartition_small_input(
            with_incoming_edges(articles, edges).select("text", "incoming_edges")
        )
    )
    # Append each article's distinct tokens to its tokens to count term and document frequency in one pass.
    exploded = weighted.selectExpr(
        "incoming_edges", "size(tokens) AS size", "tokens"
    ).selectExpr(
        "incoming_edges",
        "size",
        "posexplode(tokens || array_distinct(tokens)) AS (position, token)",
    )
    counts = exploded.selectExpr(
        "token",
        "int(position < size) AS seen",
        "1 - seen AS holders",
        "seen * incoming_edges AS incoming_edges",
    )
    topic_words = array(*map(lit, topics)).cast("array<string>")
    topic_tokens = articles.sparkSession.range(0, 1, 1, 1).select(
        explode(topic_words).alias("token")
    )
    return (
        counts.union(topic_tokens.selectExpr("token", "0", "0", "0L"))
        .groupBy("token")
        .agg(
            F.sum("seen").alias("occurrences"),
            F.sum("holders").alias("article_count"),
            F.sum("incoming_edges").alias("edge_weighted"),
        )
        .withColumn("is_topic", array_contains(topic_words, col("token")))
    )


def topic_keywords(articles: DataFrame, labels: DataFrame, k: int = 20) -> DataFrame:
    """Return each topic's top ``k`` tokens, favouring high document frequency in the topic and low elsewhere."""
    labelled = (
        with_label(articles, labels, name="topic")
        .filter("topic IS NOT NULL")
        .select("topic", "text")
    )
    tokens = repartition_small_input(labelled).select(
        "topic", explode(array_distinct(tokenize("text"))).alias("token")
    )
    scored = (
        tokens.filter("token != ''")
        .groupBy("topic", "token")
        .agg(expr("count(*) AS in_topic"))
        .withColumn("in_all", F.sum("in_topic").over(Window.partitionBy("token")))
        .withColumn("score", expr("double(in_topic) * in_topic / in_all"))
    )
    top_tokens = top_k(scored, ["topic"], [desc("score"), "token"], k)
    return top_tokens.select("topic", "place", "token", "in_topic", "in_all", "score")
