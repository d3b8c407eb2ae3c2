"""Nearest-prototype classification of precomputed embeddings."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, expr, greatest, when

from pagetrail.functions.vectors import argmax_choice, cosine_similarities
from pagetrail.operators.labels import (
    LABELS_PER_PASS,
    UNKNOWN_TOPIC,
    iter_label_batches,
)
from pagetrail.operators.learning.reduction import sum_vectors
from pagetrail.sources.scratch import materialise


def nearest_prototype(
    embeddings: DataFrame, dimensions: int, per_pass: int = LABELS_PER_PASS
) -> DataFrame:
    """Assign each ``vec_id`` the ``label`` whose mean ``embedding`` has the highest cosine similarity to its own.

    Ties go to the smallest label. A vector of the wrong size or with a missing or infinite element is
    labelled ``unknown``. Prototypes are sent to the tasks in batches of ``per_pass``.
    """
    is_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    is_valid = f"coalesce(size(embedding) = {dimensions} AND {is_finite}, false)"
    predictions = embeddings.selectExpr(
        "vec_id",
        "label",
        f"{is_valid} AS valid",
        "embedding",
        "string(NULL) AS nearest",
        "double(NULL) AS similarity",
    ).withColumn(
        "embedding", expr(f"if(valid, embedding, array_repeat(0F, {dimensions}))")
    )
    labelled = predictions.filter("valid AND label IS NOT NULL").withColumnRenamed(
        "embedding", "vector"
    )
    label_sums = sum_vectors(labelled, "label", dimensions)
    for batch_index, (labels, prototypes) in enumerate(
        iter_label_batches(label_sums, per_pass)
    ):
        scored = (materialise(predictions) if batch_index else predictions).withColumn(
            "scores", cosine_similarities("embedding", np.array(prototypes))
        )
        keep_current_label = expr("similarity >= array_max(scores)")
        candidate_label = argmax_choice("scores", labels).cast("string")
        predictions = scored.withColumns(
            {
                "nearest": when(keep_current_label, col("nearest")).otherwise(
                    candidate_label
                ),
                "similarity": greatest("similarity", array_max("scores")),
            }
        ).drop("scores")
    return predictions.selectExpr(
        "vec_id",
        f"coalesce(if(valid, nearest, NULL), '{UNKNOWN_TOPIC}') AS nearest_label",
        "if(valid, similarity, NULL) AS similarity",
    )
