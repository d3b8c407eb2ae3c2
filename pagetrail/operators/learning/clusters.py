"""Unsupervised topic discovery by clustering article vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pagetrail.functions.vectors import unit_vector
from pagetrail.operators.learning.token_vectors import TokenVectors
from pagetrail.sources.scratch import ScratchTable

_MAX_ITERATIONS = 2**31 - 1


def cluster_texts(
    texts: DataFrame,
    word_vectors: TokenVectors,
    cluster_count: int = 20,
    seed: int = 42,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Replace ``text`` with a k-means ``cluster_no``, iterating until no centroid moves more than ``tolerance``.

    Vectors are normalised to unit length first, so texts cluster by direction (topic) rather than magnitude.
    """
    normalised = word_vectors.with_sum(texts).withColumn(
        "vector", unit_vector("vector", word_vectors.dimensions)
    )
    points = ScratchTable(normalised.drop("text"))
    if points.count == 0:
        return points.rows.drop("vector").selectExpr("*", "0 AS cluster_no")
    k_means = KMeans(k=cluster_count, seed=seed, tol=tolerance, maxIter=_MAX_ITERATIONS)
    k_means.setFeaturesCol("vector").setPredictionCol("cluster_no")
    features = points.rows.withColumn("vector", array_to_vector(col("vector")))
    return k_means.fit(features).transform(features).drop("vector")
