"""Exact top-k similarity join with pivot-based pruning, following Lu et al. (2012).

Idiosyncratic noise dominates the angle between two return series, which loosens any bound. Bounds
are therefore computed on *sketches*: a vector's loadings on the leading factors plus its residual
norm. A sketch is also a unit vector, and two sketches are never further apart than their vectors.

Angular distance between unit vectors is a metric. Each sketch is assigned to the cell of its
nearest pivot, each cell is partitioned into *shells* by the angle to that pivot, and each shell is
split into blocks that fit in one task.

1. Compare each query vector with one nearby block, its home block. The k-th best match there gives
   a lower bound on similarity (`floor`).
2. Search only the shells where both the triangle inequality and the bounding box of the shell's
   sketches allow a better match.

The bounds only prune the search space, so no neighbor is missed. Pruning is effective to the extent
that the series cluster. For unstructured series the work is quadratic, but the output stays linear.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from plumbline.functions.vectors import from_matrix, pack_rows, to_matrix, unpack_rows
from plumbline.operators.relational import (
    lookup_join,
    repartition_for_compute,
    get_top_k_per_key,
    union_all,
)
from plumbline.session import reliable_checkpoint

BLOCK_SIZE = 1024
MAX_PIVOTS = 512
PIVOT_SAMPLE = 8192
SKETCH_FACTORS = 16

_CENTRING_STEPS = 8
_RINGS_PER_CELL = 64
_VISITORS_PER_TILE = 2048
# Quantize similarities to this step before ranking so floating-point error can't break ties.
_SIMILARITY_RESOLUTION = 1e-10
# Angular tolerance for rounding error in a cosine, which arccos amplifies for angles near 0.
_ANGLE_MARGIN = 1e-4
_MATCHES_DDL = (
    "benchmark_id string, neighbor_id string, similarity double, level bigint"
)


class _SketchSpace(NamedTuple):
    """Orthonormal `factors` of the vectors and `pivots` in sketch space, both stored as rows."""

    factors: np.ndarray
    pivots: np.ndarray


class _ShellIndex(NamedTuple):
    """Per-shell metadata: pivot cell, block range, and min/max of the members' extents.

    A member's extents are its angle to the pivot followed by its sketch coordinates.
    """

    cell: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first_block: np.ndarray
    n_blocks: np.ndarray

    def least_angles(self, sketch: np.ndarray, pivot_angles: np.ndarray) -> np.ndarray:
        """Return, for each shell, a lower bound on the angle from `sketch` to any member."""
        angle = pivot_angles[self.cell]
        # Members are closer to their own pivot than to the query's nearest pivot.
        cell_bound = (angle - pivot_angles.min()) / 2
        ring_bound = np.maximum(angle - self.high[:, 0], self.low[:, 0] - angle)
        max_cosine = self.high[:, 1:] @ sketch.clip(min=0) + self.low[
            :, 1:
        ] @ sketch.clip(max=0)
        return np.maximum.reduce(
            [cell_bound, ring_bound, _cosines_to_angles(max_cosine)]
        )


class NearestNeighbors:
    """Find the `k` nearest neighbors by dot product for each row of `build_unit_vectors`.

    Similarities are compared to ten decimals, and ties go to the smaller id. Factors and pivots are
    fitted on a sample of at most `PIVOT_SAMPLE` vectors, which affects only performance.
    """

    def __init__(self, vectors: DataFrame, k: int = 5, block_size: int = BLOCK_SIZE):
        vectors = reliable_checkpoint(vectors.select("benchmark_id", "vector"))
        self._k, self._n_vectors = k, vectors.count()
        self._space = _fit_sketch_space(vectors, self._n_vectors)
        assigned = reliable_checkpoint(_assign_cells(vectors, self._space))

        # Among duplicate vectors, only the k + 1 smallest ids can be selected as neighbors.
        candidates = reliable_checkpoint(
            get_top_k_per_key(assigned, ["vector"], [asc("benchmark_id")], k + 1)
        )
        self._shells, self._members = _assign_blocks(
            candidates, self._space, block_size
        )

        home_routes = self._routed(assigned, lit(None), lit(None))
        home_matches = reliable_checkpoint(self._compared(home_routes))
        floors = home_matches.groupBy("benchmark_id").agg(
            when(count("*") == k, F.min("similarity")).alias("floor")
        )
        floor = coalesce("floor", lit(-1.0))
        home = col("blocks")[0]
        other_routes = self._routed(
            home_routes.join(floors, "benchmark_id", "left"), floor, home
        )
        self._visits, self._matches = home_routes.union(
            other_routes
        ), home_matches.union(self._compared(other_routes))

    def neighbors(self) -> DataFrame:
        """Return up to `k` rows of `benchmark_id, rank, neighbor_id, similarity` per benchmark."""
        order = [desc("level"), asc("neighbor_id")]
        top_k = get_top_k_per_key(self._matches, ["benchmark_id"], order, self._k)
        return top_k.select("benchmark_id", "rank", "neighbor_id", "similarity")

    def pruned_share(self) -> float:
        """Return the fraction of all ordered pairs whose similarity is never computed."""
        probes = self._visits.select(explode("blocks").alias("block"))
        comparisons = lookup_join(
            probes, self._members.groupBy("block").count(), "block"
        )
        return 1 - (comparisons.agg(F.sum("count")).first()[0] or 0) / max(
            self._n_vectors**2, 1
        )

    def _routed(self, queries: DataFrame, floor: Column, home: Column) -> DataFrame:
        """Assign `blocks` to search: a home block if `home` is null, else other unpruned blocks."""
        (factors, pivots), shells = self._space, self._shells

        def select_blocks(
            min_angles: np.ndarray, floor: float, home: int | None, draw: int
        ) -> np.ndarray:
            if home is None:
                nearest = min_angles.argmin(keepdims=True)
                return shells.first_block[nearest] + draw % shells.n_blocks[nearest]
            is_candidate = np.repeat(
                min_angles <= _cosines_to_angles(floor) + _ANGLE_MARGIN, shells.n_blocks
            )
            is_candidate[home] = False
            return np.flatnonzero(is_candidate)

        @arrow_udf("array<bigint>")
        def route(vectors: pa.Array, states: pa.Array) -> pa.Array:
            sketches = _compute_sketches(
                unpack_rows(vectors, factors.shape[1]), factors
            )
            bounds = map(
                shells.least_angles, sketches, _cosines_to_angles(sketches @ pivots.T)
            )
            routes = [
                select_blocks(min_angles, **kwargs)
                for min_angles, kwargs in zip(bounds, states.to_pylist())
            ]
            return pa.array(routes, pa.list_(pa.int64()))

        state = struct(
            floor.cast("double").alias("floor"),
            home.cast("bigint").alias("home"),
            xxhash64("benchmark_id").alias("draw"),
        )
        blocks = route("vector", state).alias("blocks")
        return reliable_checkpoint(queries.select("benchmark_id", "vector", blocks))

    def _compared(self, routes: DataFrame) -> DataFrame:
        """Return each query's top `k` matches per block, salting hot blocks into tiles."""
        k, n_dims = self._k, self._space.factors.shape[1]
        probes = routes.select(
            "benchmark_id", "vector", explode("blocks").alias("block")
        )
        n_tiles = ceil(count("*") / _VISITORS_PER_TILE).alias("n_tiles")
        tile_counts = reliable_checkpoint(probes.groupBy("block").agg(n_tiles))
        query_tile = pmod(xxhash64("benchmark_id", "block"), "n_tiles")
        all_tiles = explode(sequence(lit(0), col("n_tiles") - 1))

        def assign_tiles(df: DataFrame, tile: Column, is_member: bool) -> DataFrame:
            tile_columns = {"tile": tile, "is_member": lit(is_member)}
            return lookup_join(df, tile_counts, "block").withColumns(tile_columns)

        combined = union_all(
            [
                assign_tiles(probes, query_tile, False),
                assign_tiles(self._members, all_tiles, True),
            ]
        )
        tiles = repartition_for_compute(combined, "block", "tile").groupBy(
            "block", "tile"
        )
        return tiles.applyInArrow(
            lambda table: _find_top_k_matches(table, k, n_dims), _MATCHES_DDL
        )


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _compute_sketches(vectors: np.ndarray, factors: np.ndarray) -> np.ndarray:
    loadings = vectors @ factors.T
    return np.column_stack(
        [loadings, np.linalg.norm(vectors - loadings @ factors, axis=1)]
    )


def _fit_sketch_space(vectors: DataFrame, n_vectors: int) -> _SketchSpace:
    """Fit factors by SVD of a sample, and pivots by spherical k-means on the sample's sketches."""
    if not n_vectors:
        return _SketchSpace(np.eye(1), np.eye(1, 2))
    sample = vectors.orderBy(xxhash64("benchmark_id")).limit(PIVOT_SAMPLE)
    matrix = to_matrix(sample.toArrow()["vector"])
    factors = np.linalg.svd(matrix, full_matrices=False)[2][:SKETCH_FACTORS]
    sketches = _compute_sketches(matrix, factors)
    pivots = sketches[: min(math.ceil(math.sqrt(n_vectors)), MAX_PIVOTS)].copy()
    for _ in range(_CENTRING_STEPS):
        sums = pivots * _SIMILARITY_RESOLUTION
        np.add.at(sums, (sketches @ pivots.T).argmax(axis=1), sketches)
        pivots = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return _SketchSpace(factors, pivots)


def _assign_cells(vectors: DataFrame, space: _SketchSpace) -> DataFrame:
    """Serialize each vector to bytes, and add its `cell` and its `extents` within that cell."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = to_matrix(batch["vector"])
            sketches = _compute_sketches(matrix, space.factors)
            angles = _cosines_to_angles(sketches @ space.pivots.T)
            extents = from_matrix(np.column_stack([angles.min(1), sketches]))
            columns = (
                batch["benchmark_id"],
                pack_rows(matrix),
                angles.argmin(1),
                extents,
            )
            yield pa.record_batch(
                list(columns), ["benchmark_id", "vector", "cell", "extents"]
            )

    schema = "benchmark_id string, vector binary, cell bigint, extents array<double>"
    return vectors.mapInArrow(assign_batches, schema)


def _assign_blocks(
    members: DataFrame, space: _SketchSpace, block_size: int
) -> tuple[_ShellIndex, DataFrame]:
    """Merge each cell's rings into shells of up to `block_size`, and assign each member a `block`.

    Only ring sizes and bounds are collected to the driver, at most `_RINGS_PER_CELL` per pivot. A
    ring larger than `block_size` becomes its own shell spanning several blocks.
    """
    extents = [col("extents")[i] for i in range(1 + space.pivots.shape[1])]
    members = members.withColumn(
        "ring", F.floor(extents[0] * (_RINGS_PER_CELL / math.pi))
    )
    bounds = (array(*map(agg_func, extents)) for agg_func in (F.min, F.max))
    rings = members.groupBy("cell", "ring").agg(count("*"), *bounds)
    shells, assignments = [], []
    for cell, ring, size, low, high in sorted(rings.collect()):
        if (
            not shells
            or shells[-1]["cell"] != cell
            or shells[-1]["size"] + size > block_size
        ):
            shells.append({"cell": cell, "low": low, "high": high, "size": 0})
        current = shells[-1]
        current.update(
            low=np.minimum(current["low"], low), high=np.maximum(current["high"], high)
        )
        current["size"] += size
        assignments.append((cell, ring, len(shells) - 1))

    cells, sizes = (
        np.array([entry[name] for entry in shells], int) for name in ("cell", "size")
    )
    lows, highs = (
        np.reshape([entry[name] for entry in shells], (-1, len(extents)))
        for name in ("low", "high")
    )
    n_blocks = -(-sizes // block_size)
    first_block = n_blocks.cumsum() - n_blocks
    cell, ring, shell = np.array(assignments, int).reshape(-1, 3).T.copy()
    block_lookup = pa.table(
        {"cell": cell, "ring": ring, "first": first_block[shell], "n": n_blocks[shell]}
    )

    block_lookup = broadcast(members.sparkSession.createDataFrame(block_lookup))
    joined = members.join(block_lookup, ["cell", "ring"])
    block = (col("first") + pmod(xxhash64("benchmark_id"), "n")).alias("block")
    assigned = reliable_checkpoint(joined.select("benchmark_id", "vector", block))
    return _ShellIndex(cells, lows, highs, first_block, n_blocks), assigned


def _find_top_k_matches(tile: pa.Table, k: int, n_dims: int) -> pa.Table:
    members = tile.filter(tile["is_member"]).sort_by("benchmark_id")
    queries = tile.filter(pc.invert(tile["is_member"]))
    if not len(queries):
        return pa.table({})
    similarity = (
        unpack_rows(queries["vector"], n_dims)
        @ unpack_rows(members["vector"], n_dims).T
    )
    quantized = np.rint(similarity / _SIMILARITY_RESOLUTION).astype(np.int64)
    sort_key = np.arange(len(members)) - quantized * len(members)

    self_index = pc.index_in(
        queries["benchmark_id"], members["benchmark_id"].combine_chunks()
    )
    is_self_match = self_index.fill_null(-1).to_numpy()[:, None] == np.arange(
        len(members)
    )
    sort_key[is_self_match] = np.iinfo(np.int64).max
    kth = min(k, len(members)) - 1
    i, j = np.nonzero(
        (sort_key <= np.partition(sort_key, kth, axis=1)[:, [kth]]) & ~is_self_match
    )
    return pa.table(
        {
            "benchmark_id": queries["benchmark_id"].take(i),
            "neighbor_id": members["benchmark_id"].take(j),
            "similarity": similarity[i, j],
            "level": quantized[i, j],
        }
    )
