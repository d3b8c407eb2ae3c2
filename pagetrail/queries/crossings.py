"""Queries for click transitions between editor-assigned topics."""

from pyspark.sql import DataFrame, SparkSession

from pagetrail.functions.numbers import cast_totals_to_bigint
from pagetrail.operators import crossings
from pagetrail.operators.cleaning import filter_edges_with_clicks
from pagetrail.operators.labels import STANDARD_TOPICS, UNKNOWN_TOPIC, with_label
from pagetrail.queries.inputs import (
    load_editor_labels,
    load_silver_articles,
    load_silver_edges,
    with_clause_sql,
)
from pagetrail.sources.scratch import new_scratch_path
from pagetrail.sources.tables import write_table


def label_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate topic-to-topic clicks, weighting each edge by its source's in-degree, as in the heat map."""
    links = crossings.aggregate_link_totals(load_silver_edges(spark, data_dir))
    article_ids = load_silver_articles(spark, data_dir).select("id")
    labelled = with_label(
        article_ids,
        load_editor_labels(spark, data_dir),
        name="topic",
        default=UNKNOWN_TOPIC,
    )
    path = new_scratch_path(spark, "crossings")
    exact_totals = write_table(
        crossings.arrival_weighted_transitions(links, labelled), path
    )
    return exact_totals.withColumns(
        cast_totals_to_bigint("match_count", "total_n", stored_at=path)
    )


LABEL_CROSSINGS_SQL = f"""{with_clause_sql("edges", "texts")},
    arrivals AS (
        SELECT prev_id, curr_id, coalesce(clicks, 0) AS n, coalesce(topic, 'unknown') AS topic
        FROM edges JOIN texts ON curr_id = id LEFT JOIN article_labels USING (id))
    SELECT y.topic AS previous_topic, x.topic AS current_topic, count(*) AS match_count,
        sum(x.n)::BIGINT AS total_n
    FROM arrivals x LEFT JOIN arrivals y ON x.prev_id = y.curr_id GROUP BY 1, 2"""

_LABELLED_EDGES = """
    counted LEFT JOIN article_labels source ON source.id = prev_id
    LEFT JOIN article_labels target ON target.id = curr_id"""


def label_transition_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic-to-topic transition probabilities, counting each edge's clicks once."""
    return crossings.transition_probabilities(
        load_silver_edges(spark, data_dir), load_editor_labels(spark, data_dir)
    )


LABEL_TRANSITION_SHARES_SQL = f"""{with_clause_sql("counted")},
    cells AS (
        SELECT coalesce(source.topic, 'unknown') AS previous_topic,
            coalesce(target.topic, 'unknown') AS current_topic,
            count(*) AS edge_count, sum(clicks)::BIGINT AS total_clicks
        FROM {_LABELLED_EDGES} GROUP BY 1, 2)
    SELECT *, total_clicks / sum(total_clicks) OVER (PARTITION BY previous_topic) AS share,
        share / (sum(total_clicks) OVER (PARTITION BY current_topic) / sum(total_clicks) OVER ()) AS lift
    FROM cells"""


def label_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot clicks to the 20 standard topics into a wide, zero-filled, log-scaled transition matrix."""
    clicked_edges = filter_edges_with_clicks(load_silver_edges(spark, data_dir))
    totals = crossings.edge_topic_transitions(
        clicked_edges, load_editor_labels(spark, data_dir)
    )
    return crossings.transition_matrix(totals, STANDARD_TOPICS, log_scale=True)


_LOG_CELLS = ", ".join(
    f"ln(1 + coalesce(sum(clicks) FILTER (target.topic = '{topic}'), 0)) AS {topic}"
    for topic in STANDARD_TOPICS
)

LABEL_TRANSITION_MATRIX_SQL = f"""{with_clause_sql("counted")}
    SELECT source.topic AS previous_topic, {_LOG_CELLS}
    FROM {_LABELLED_EDGES} WHERE target.topic IN {STANDARD_TOPICS} GROUP BY 1"""
