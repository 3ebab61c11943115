"""Connected components of a distributed graph."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, pmod, xxhash64

from plumbline.operators.relational import salted_lookup_join
from plumbline.session import materialize_and_clean_shuffle

EDGES_PER_BLOCK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return `id, component` for edges `a, b`, where `component` is the smallest reachable id.

    The smallest id of each component has no row of its own.

    The algorithm alternates two steps, following Kiveris et al. (2014). Each bounded block of edges
    is contracted to stars centered on its smallest ids, then pointer jumping redirects each node to
    its grandparent. Edges are partitioned by their larger endpoint, so the center of a large star
    does not become a hot key.
    """
    directed_edges = edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("id"), least("a", "b").alias("component")
    )
    while True:
        directed_edges = materialize_and_clean_shuffle(directed_edges.distinct())
        n_blocks = max(math.ceil(directed_edges.count() / edges_per_block), 1)
        blocks = directed_edges.withColumn("block", pmod(xxhash64("id"), lit(n_blocks)))
        stars = materialize_and_clean_shuffle(
            blocks.groupBy("block").applyInArrow(
                _contract_to_stars, "id long, component long"
            )
        )
        if n_blocks == 1 or _are_stars_disjoint(stars):
            return stars
        parents = stars.groupBy(col("id").alias("component")).agg(
            F.min("component").alias("above")
        )
        directed_edges = salted_lookup_join(
            stars, parents, "component", ["id"], "left"
        ).select("id", coalesce("above", "component").alias("component"))


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node of an in-memory graph numbered from 0."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["id"].to_numpy(), edges["component"].to_numpy()])
    ids, node_idx = np.unique(endpoints, return_inverse=True)
    roots = ids[local_connected_components(len(ids), *np.split(node_idx, 2))]
    return pa.table({"id": ids[roots != ids], "component": roots[roots != ids]})


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Return True if no id has multiple parents or is both a parent and a child."""
    centers = stars.select(col("component").alias("id")).distinct()
    id_counts = stars.select("id").unionByName(centers).groupBy("id").count()
    return id_counts.filter(col("count") > 1).isEmpty()
