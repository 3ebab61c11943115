"""PCA risk factors and k-means peer groups derived from benchmark returns."""

import json
import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    zip_with,
)

from plumbline.functions.numeric import array_sum
from plumbline.functions.vectors import from_matrix, to_matrix
from plumbline.operators.panels import sum_over_vectors
from plumbline.operators.relational import repartition_deterministically
from plumbline.session import reliable_checkpoint, create_empty_df

MIN_EIGENVALUE = 1e-6

_VECTORS_PER_TASK = 20_000
_FIRST_PASSES = 100


def statistical_risk_factors(vectors: DataFrame, n_factors: int = 3) -> DataFrame:
    """Compute each benchmark's loadings on the top principal components.

    `vectors` is `build_unit_vectors` output. The benchmarks-by-benchmarks Gram matrix has the same
    non-zero eigenvalues as the dates-by-dates one. The latter has a fixed size, so it is aggregated
    across tasks, and each loading is then a dot product with one of its eigenvectors.
    """
    vectors = reliable_checkpoint(vectors)
    totals = sum_over_vectors(
        vectors, lambda matrix: np.vstack([matrix.sum(axis=0), matrix.T @ matrix])
    )
    if not totals.size:
        schema = (
            "factor bigint, benchmark_id string, loading double, explained_share double"
        )
        return create_empty_df(vectors.sparkSession, schema)

    totals = totals.reshape(-1, math.isqrt(totals.size))
    vector_sum, gram = totals[0], totals[1:]
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_indices = np.flatnonzero(eigenvalues >= MIN_EIGENVALUE)[::-1][:n_factors]
    eigenvectors = eigenvectors[:, top_indices] * np.where(
        vector_sum @ eigenvectors[:, top_indices] < 0, -1, 1
    )
    explained_shares = (eigenvalues[top_indices] / np.trace(gram)).tolist()

    @arrow_udf("array<double>")
    def compute_loadings(vector: pa.Array) -> pa.Array:
        return from_matrix(to_matrix(vector) @ eigenvectors)

    loadings = vectors.select(
        "benchmark_id", posexplode(compute_loadings("vector")).alias("at", "loading")
    )
    return loadings.select(
        (col("at") + 1).cast("bigint").alias("factor"),
        "benchmark_id",
        "loading",
        get(lit(explained_shares), "at").alias("explained_share"),
    )


def benchmark_peer_groups(
    vectors: DataFrame, n_groups: int = 6, seed: int = 7
) -> DataFrame:
    """Cluster `build_unit_vectors` output into peer groups using k-means.

    Each group is labeled with its smallest benchmark ID. `distance` is the squared Euclidean
    distance to the group's centroid.
    """
    clustered = _with_clusters(reliable_checkpoint(vectors), n_groups, seed)
    centroids = clustered.groupBy("cluster").agg(
        F.min("benchmark_id").alias("peer_group"), _mean_vector().alias("centre")
    )
    return clustered.join(broadcast(centroids), "cluster").select(
        "benchmark_id",
        "peer_group",
        _squared_distance_to(col("centre")).alias("distance"),
    )


def _with_clusters(vectors: DataFrame, n_groups: int, seed: int) -> DataFrame:
    """Add a `cluster` column with `n_groups` values, or one per distinct vector if there are fewer."""
    distinct_vectors = vectors.groupBy("vector").agg(
        F.min("benchmark_id").alias("first_id"), count("*").alias("copies")
    )
    n_distinct = distinct_vectors.count()
    if n_distinct <= n_groups:
        return vectors.withColumn("cluster", col("vector"))

    repartitioned = repartition_deterministically(
        distinct_vectors, ["first_id"], n_distinct / _VECTORS_PER_TASK
    )
    features = array_to_vector("vector").alias("features")
    training_df = reliable_checkpoint(repartitioned.select(features, "copies"))
    kmeans = KMeans(
        k=n_groups, weightCol="copies", predictionCol="cluster", tol=1e-6, seed=seed
    )
    model = kmeans.setMaxIter(_FIRST_PASSES).fit(training_df)
    cluster_sizes = model.summary.clusterSizes
    centroids = [
        centroid.tolist()
        for centroid, size in zip(model.clusterCenters(), cluster_sizes)
        if size
    ]
    if len(centroids) == n_groups and model.summary.numIter < _FIRST_PASSES:
        return model.transform(vectors.select("*", features))
    return with_converged_clusters(vectors, centroids, n_groups)


def with_converged_clusters(
    vectors: DataFrame, centroids: list, n_groups: int
) -> DataFrame:
    """Run k-means from the given centroids until it converges with `n_groups` non-empty clusters.

    An empty cluster is reseeded with the vector farthest from its assigned centroid. Every
    iteration reduces the total distance, which guarantees termination. Requires at least
    `n_groups` distinct vectors.
    """
    while True:
        centroid_array = from_json(lit(json.dumps(centroids)), "array<array<double>>")
        nearest = array_min(
            transform(
                centroid_array,
                lambda centroid, index: struct(_squared_distance_to(centroid), index),
            )
        ).cast("struct<gap: double, cluster: int>")
        clustered = vectors.select("*", inline(array(nearest)))
        cluster_means = clustered.groupBy("cluster").agg(_mean_vector()).collect()
        new_centroids = [mean for _, mean in sorted(cluster_means)]
        if len(new_centroids) < n_groups:
            new_centroids.append(
                clustered.orderBy(desc("gap"), "benchmark_id").first().vector
            )
        elif len(centroids) == n_groups and np.allclose(
            new_centroids, centroids, rtol=0, atol=1e-12
        ):
            return clustered.drop("gap")
        centroids = new_centroids


def _mean_vector() -> Column:
    return vector_to_array(Summarizer.mean(array_to_vector("vector")))


def _squared_distance_to(centroid: Column) -> Column:
    return array_sum(zip_with("vector", centroid, lambda a, b: (a - b) * (a - b)))
