"""A naive Bayes topic classifier over the full vocabulary, trained on editors' labels."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    map_from_entries,
    posexplode_outer,
    struct,
    when,
    zip_with,
)

from pagetrail.functions.text import tokenize
from pagetrail.functions.vectors import GRID_STEP, argmax_choice
from pagetrail.operators.joins import join_lookup
from pagetrail.operators.labels import LABELS_PER_PASS, iter_label_batches
from pagetrail.operators.layout import repartition_small_input
from pagetrail.operators.learning.token_vectors import TokenVectors
from pagetrail.sources.scratch import ScratchTable, materialise

# Weight of the corpus-wide distribution in each label's token distribution (Jelinek-Mercer smoothing).
# Unlike additive smoothing, a fixed weight does not favour large classes over small ones.
_BACKGROUND_WEIGHT = 0.7


@dataclass(frozen=True)
class TopicClassifier:
    """Naive Bayes counts per ``label`` and ``token``: document frequency and ``texts`` starting with the token."""

    counts: DataFrame
    all_holders: int

    def predict(self, texts: DataFrame, per_pass: int = LABELS_PER_PASS) -> DataFrame:
        """Add the ``predicted`` label for ``text`` and its posterior probability as ``confidence``.

        Labels are scored in batches of ``per_pass`` using an online softmax: each row tracks its maximum score,
        ``top``, and the sum of exponentiated scores relative to that maximum, ``mass``.
        """
        best = texts.selectExpr(
            "*", "string(NULL) AS predicted", "double('-inf') AS top", "0D AS mass"
        )
        classes = self.counts.groupBy("label").sum("texts", "holders")
        for batch_index, (labels, text_counts, token_counts) in enumerate(
            iter_label_batches(classes, per_pass)
        ):
            log_priors = lit([math.log(count) for count in text_counts])
            scored = (
                self._evidence(labels, token_counts)
                .with_sum(materialise(best) if batch_index else best)
                .withColumn(
                    "scores",
                    zip_with(
                        "vector",
                        log_priors,
                        lambda log_ratio, log_prior: log_ratio + log_prior,
                    ),
                )
                .withColumn("new_top", greatest("top", array_max("scores")))
            )
            predicted = when(
                expr("new_top > top"), argmax_choice("scores", labels)
            ).otherwise(col("predicted"))
            exp_sum = expr(
                "aggregate(scores, mass * exp(top - new_top), (sum, score) -> sum + exp(score - new_top))"
            )
            best = scored.select(*texts.columns, predicted, "new_top", exp_sum).toDF(
                *best.columns
            )
        return best.select(
            *texts.columns,
            "predicted",
            expr("coalesce(try_divide(1, mass), 0) AS confidence"),
        )

    def _evidence(self, labels: list[str], token_counts: list[int]) -> TokenVectors:
        """Compute each token's log-likelihood ratio for each of the given labels."""
        label_entry = when(col("label").isin(labels), struct("label", "holders"))
        token_stats = (
            self.counts.dropna()
            .groupBy("token")
            .agg(
                F.sum("holders").alias("occurrences"),
                map_from_entries(collect_list(label_entry)).alias("holders"),
                lit(labels).alias("labels"),
                lit([count / self.all_holders for count in token_counts]).alias(
                    "shares"
                ),
            )
        )
        ratio = f"{_BACKGROUND_WEIGHT}D + {1 - _BACKGROUND_WEIGHT}D * coalesce(holders[label], 0) / occurrences / share"
        rounded_log_ratio = f"float(rint(ln({ratio}) / {GRID_STEP}D) * {GRID_STEP}D)"
        log_ratios = token_stats.selectExpr(
            "token",
            "occurrences",
            f"zip_with(labels, shares, (label, share) -> {rounded_log_ratio}) AS vector",
        )
        return TokenVectors(materialise(log_ratios), len(labels))


def train_classifier(examples: DataFrame) -> TopicClassifier:
    """Train on ``text`` and ``label``. Tokens are deduplicated per text, so long texts cannot dominate a label."""
    tokens = repartition_small_input(examples.select("label", "text")).select(
        "label",
        posexplode_outer(array_distinct(tokenize("text"))).alias("position", "token"),
    )
    counts = tokens.groupBy("label", "token").agg(
        expr("count(*) AS holders"),
        expr("count_if(coalesce(position, 0) = 0) AS texts"),
    )
    counts_table = ScratchTable(counts, holders=F.sum("holders"))
    return TopicClassifier(counts_table.rows, counts_table.metrics["holders"])


def with_folds(articles: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each article's ``label`` and its ``fold``: ``train``, ``test`` if held out, or ``unlabelled``."""
    folds = labels.selectExpr(
        "id", "topic AS label", "if(held_out, 'test', 'train') AS fold"
    )
    return join_lookup(articles, folds, "id", "left").fillna({"fold": "unlabelled"})


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy on the ``test`` fold, or None if it is empty."""
    return (
        predictions.filter("fold = 'test'")
        .selectExpr("avg(double(predicted <=> label))")
        .first()[0]
    )
