"""Article queries: vocabulary, text length statistics and joins with the click edges."""

from pyspark.sql import DataFrame, SparkSession

from pagetrail.operators import articles, sketches, vocabulary
from pagetrail.operators.labels import UNKNOWN_TOPIC, with_label
from pagetrail.operators.layout import repartition_small_input
from pagetrail.queries.inputs import (
    load_editor_labels,
    load_silver_articles,
    load_silver_edges,
    with_clause_sql,
    load_topic_words,
)
from pagetrail.sources.tables import load


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each space-separated word in the raw article texts."""
    return vocabulary.word_counts(
        repartition_small_input(load(spark, data_dir, "articles").select("text"))
    )


WORD_COUNT_SQL = """
    SELECT word, count(*) AS word_count FROM (SELECT unnest(string_split(text, ' ')) AS word FROM articles)
    GROUP BY word"""


def tokenise_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each article into the tokens used for model training."""
    return vocabulary.tokenise(load_silver_articles(spark, data_dir))


TOKENISE_ARTICLES_SQL = (
    f"{with_clause_sql('texts', 'tokenised')} SELECT id, title, tokens FROM tokenised"
)


def corpus_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens in both training corpora: unweighted, and weighted by each article's incoming edge count."""
    return vocabulary.corpus_vocabulary(
        load_silver_articles(spark, data_dir),
        load_silver_edges(spark, data_dir),
        load_topic_words(spark, data_dir),
    )


CORPUS_VOCABULARY_SQL = f"""{with_clause_sql("edges", "texts", "tokenised")},
    numbered AS (
        SELECT row_number() OVER () AS article, tokens, (SELECT count(*) FROM edges WHERE curr_id = id) AS incoming
        FROM tokenised),
    seen AS (SELECT article, incoming, unnest(tokens) AS token FROM numbered)
    SELECT coalesce(token, topic) AS token, count(article) AS occurrences,
        count(DISTINCT article) AS article_count, coalesce(sum(incoming), 0)::BIGINT AS edge_weighted,
        count(topic) > 0 AS is_topic
    FROM seen FULL JOIN topics ON token = topic GROUP BY 1"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct token count, overall and per editor-assigned topic, for model sizing."""
    return sketches.vocabulary_sizes(
        load_silver_articles(spark, data_dir), load_editor_labels(spark, data_dir)
    )


def label_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most distinctive tokens per editor-assigned topic, as candidates for better topic words."""
    return vocabulary.topic_keywords(
        load_silver_articles(spark, data_dir), load_editor_labels(spark, data_dir)
    )


LABEL_KEYWORDS_SQL = f"""{with_clause_sql("texts", "tokenised")},
    held AS (SELECT topic, unnest(list_distinct(tokens)) AS token FROM tokenised JOIN article_labels USING (id)),
    scored AS (
        SELECT topic, token, count(*) AS in_topic, (sum(count(*)) OVER (PARTITION BY token))::BIGINT AS in_all,
            in_topic * in_topic / in_all AS score
        FROM held WHERE token != '' GROUP BY topic, token)
    SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY score DESC, token))::INTEGER AS place,
        token, in_topic, in_all, score
    FROM scored QUALIFY place <= 20"""


def label_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute article counts and text length statistics per editor-assigned topic."""
    lengths = load_silver_articles(spark, data_dir).selectExpr(
        "id", "length(text) AS length"
    )
    labels = load_editor_labels(spark, data_dir)
    return articles.length_stats(
        with_label(lengths, labels, name="topic", default=UNKNOWN_TOPIC)
    )


LABEL_LENGTH_STATS_SQL = f"""{with_clause_sql("texts")}
    SELECT coalesce(topic, 'unknown') AS topic, count(*) AS article_count,
        ((200 * sum(length(text)) + count(*)) // (2 * count(*))) / 100 AS avg_length,
        min(length(text))::INTEGER AS min_length, max(length(text))::INTEGER AS max_length
    FROM texts LEFT JOIN article_labels USING (id) GROUP BY 1"""


def clicks_with_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each click edge to the text of its target article."""
    return articles.join_target_articles(
        load_silver_edges(spark, data_dir), load_silver_articles(spark, data_dir)
    )


CLICKS_WITH_ARTICLE_SQL = f"""{with_clause_sql("edges", "texts")}
    SELECT prev_id, curr_id, n, prev_title, curr_title, type, text FROM edges JOIN texts ON curr_id = id"""


def article_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clicked pages with no article and articles with no clicks, which the topic transitions exclude."""
    return articles.find_coverage_gaps(
        load_silver_edges(spark, data_dir), load_silver_articles(spark, data_dir)
    )


ARTICLE_COVERAGE_GAPS_SQL = f"""{with_clause_sql("edges", "texts")}
    SELECT curr_id AS page_id, 'no_article' AS gap, min(curr_title) AS title, count(*) AS row_count,
        coalesce(sum(clicks), 0)::BIGINT AS total_n
    FROM edges WHERE curr_id NOT IN (SELECT id FROM texts) GROUP BY curr_id
    UNION ALL
    SELECT id, 'no_clicks', min(title), count(*), 0
    FROM texts WHERE id NOT IN (SELECT curr_id FROM edges) GROUP BY id"""


def length_versus_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median clicks per length bucket, to show whether longer articles get more traffic."""
    return articles.length_versus_traffic(
        load_silver_edges(spark, data_dir), load_silver_articles(spark, data_dir)
    )


LENGTH_VERSUS_TRAFFIC_SQL = f"""{with_clause_sql("counted", "texts")}
    SELECT (CASE WHEN text = '' THEN 0 ELSE 2 ** floor(log2(length(text))) END)::INTEGER AS length_band,
        count(*) AS article_count, avg(traffic) AS mean_clicks, median(traffic::DOUBLE) AS median_clicks
    FROM (SELECT text, (SELECT coalesce(sum(clicks), 0) FROM counted WHERE curr_id = id) AS traffic FROM texts)
    GROUP BY 1"""
