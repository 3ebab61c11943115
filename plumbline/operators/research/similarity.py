"""Benchmark return similarity: correlation matrix and near-duplicate detection."""

import math
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    count,
    covar_samp,
    inline,
    lit,
    min_by,
    posexplode,
    stddev_samp,
    try_divide,
)

from plumbline.functions.vectors import dot, from_matrix, to_matrix
from plumbline.operators.panels import (
    SERIES_PER_BLOCK,
    compare_series_pairwise,
    build_covered_series,
)
from plumbline.operators.relational import (
    lookup_join,
    disable_broadcast,
    salted_lookup_join,
)
from plumbline.operators.returns import universe_members
from plumbline.session import reliable_checkpoint, get_shuffle_parallelism
from plumbline.settings import Lookback

# Approximate fraction of sign bits that match between unrelated benchmarks, which still share a
# market factor.
_BACKGROUND_BIT_MATCH_RATE = 0.7
_MAX_HASH_BITS = 32
_SKETCH_BITS = 512


def compute_correlations(
    daily: DataFrame,
    as_of: date,
    lookback: Lookback = Lookback(),
    block_size: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Compute the correlation matrix of all series with sufficient coverage.

    Each pair is correlated over its overlapping dates. The output size is quadratic in the number
    of series. For a large universe, pass specific pairs to `compute_pair_correlations`, or use
    `find_near_duplicate_benchmarks` to find the highly correlated ones.
    """
    series = build_covered_series(daily, as_of, lookback)
    n_series = series.count()
    # Reduce the block size if needed so that every task gets at least one tile.
    block_size = min(
        block_size,
        1 + n_series // math.isqrt(2 * get_shuffle_parallelism(daily.sparkSession)),
    )
    metrics_schema = "n_obs bigint, correlation double"
    return compare_series_pairwise(
        series, [], lit(n_series), _pearson, metrics_schema, block_size
    )


def compute_pair_correlations(
    daily: DataFrame, pairs: DataFrame, as_of: date, lookback: Lookback = Lookback()
) -> DataFrame:
    """Compute correlations for the given `benchmark_a, benchmark_b` pairs only."""
    return compute_series_correlations(
        build_covered_series(daily, as_of, lookback), pairs
    )


def compute_series_correlations(series: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute correlations for the given pairs from `build_window_series` output.

    A series may appear in any number of pairs.
    """
    pair_key = ["benchmark_a", "benchmark_b"]
    paired = _join_pair_values(pairs.select(*pair_key).distinct(), series, "returns")
    correlation = try_divide(covar_samp("a", "b"), stddev_samp("a") * stddev_samp("b"))
    overlap = paired.select(*pair_key, inline(arrays_zip("a", "b"))).dropna()
    return overlap.groupBy(*pair_key).agg(
        count("*").alias("n_obs"), correlation.alias("correlation")
    )


def get_lead_benchmarks(universe: DataFrame) -> DataFrame:
    """Return the first benchmark listed in each asset class, as `asset_class, lead_id`."""
    entries = universe.filter(col("benchmark_id").isNotNull())
    return entries.groupBy("asset_class").agg(
        min_by("benchmark_id", "entry_id").alias("lead_id")
    )


def compute_lead_correlations(
    series: DataFrame, universe: DataFrame, lookback: Lookback
) -> DataFrame:
    """Correlate each universe member with the lead benchmark of its asset class.

    `series` is `build_window_series` output. The lead is the first member of the class with at
    least `lookback.min_obs` observations. `n_shared` and `correlation` are null for members with
    fewer observations than that.
    """
    covered = series.filter(col("n_obs") >= lookback.min_obs)
    leads = get_lead_benchmarks(universe.join(covered, "benchmark_id", "left_semi"))
    members = reliable_checkpoint(
        lookup_join(universe_members(universe), leads, "asset_class", "left")
    )
    join_key = ["benchmark_id", "lead_id"]
    correlations = compute_series_correlations(
        covered, members.select(*join_key).toDF("benchmark_a", "benchmark_b")
    )
    joined = members.join(
        correlations.toDF(*join_key, "n_shared", "correlation"), join_key, "left"
    )
    return joined.select("asset_class", *join_key, "n_shared", "correlation")


def _join_pair_values(pairs: DataFrame, series: DataFrame, column: str) -> DataFrame:
    """Join a large column from `series` onto both sides of each pair, as `a` and `b`."""
    paired = pairs = reliable_checkpoint(pairs)
    for side, other_side in ("ab", "ba"):
        join_key = f"benchmark_{side}"
        lookup = disable_broadcast(
            series.selectExpr(f"benchmark_id AS {join_key}", f"{column} AS {side}")
        )
        paired = salted_lookup_join(
            paired, lookup, join_key, [f"benchmark_{other_side}"], sized_by=pairs
        )
    return paired


def _pearson(
    left: pa.Table, right: pa.Table
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    def center_and_mask(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        # Center on the median, so a series that is constant on most dates is exactly 0 on those dates.
        returns = to_matrix(block["returns"])
        centered = returns - np.nanmedian(returns, axis=1, keepdims=True)
        return np.nan_to_num(centered), np.isfinite(returns).astype(float)

    (x, mask_x), (y, mask_y) = center_and_mask(left), center_and_mask(right)
    n = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    n_sum_sq_x = n * (x**2 @ mask_y.T)
    n_sum_sq_y = n * (mask_x @ (y**2).T)
    scaled_var_x = n_sum_sq_x - sum_x**2
    scaled_var_y = n_sum_sq_y - sum_y**2
    has_variance = (scaled_var_x > 1e-13 * n_sum_sq_x) & (
        scaled_var_y > 1e-13 * n_sum_sq_y
    )
    denominator = np.sqrt(np.where(has_variance, scaled_var_x * scaled_var_y, np.nan))
    correlation = np.clip((n * (x @ y.T) - sum_x * sum_y) / denominator, -1, 1)
    return np.ones(n.shape, dtype=bool), {
        "n_obs": n.astype(np.int64),
        "correlation": correlation,
    }


def find_near_duplicate_benchmarks(
    vectors: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    bucket_size: int = 64,
    block_size: int = SERIES_PER_BLOCK,
    seed: int = 7,
) -> DataFrame:
    """Find pairs in `build_unit_vectors` output with a cosine similarity of at least `threshold`.

    Uses random-hyperplane LSH (Charikar, 2002), so only vectors that share a hash are compared.
    The hash length grows with the number of vectors to keep buckets near `bucket_size`. The number
    of bands is chosen so that a pair exactly at the threshold is missed with probability
    `miss_rate`.

    Only IDs and compact bit sketches are shuffled to the buckets, and oversized buckets are tiled
    rather than truncated. Candidate pairs with similar sketches are then joined back to their
    vectors to compute the exact similarity.
    """
    vectors = reliable_checkpoint(vectors.select("benchmark_id", "vector"))
    lsh_params = _choose_lsh_params(
        vectors.count() / bucket_size, threshold, miss_rate / 2
    )
    candidates = find_lsh_candidate_pairs(
        vectors, *lsh_params, threshold, miss_rate / 2, block_size, seed
    )
    scored = _join_pair_values(candidates, vectors, "vector").withColumn(
        "similarity", dot("a", "b")
    )
    return scored.filter(col("similarity") >= threshold).select(
        *candidates.columns, "similarity"
    )


def find_lsh_candidate_pairs(
    vectors: DataFrame,
    n_bits: int,
    n_bands: int,
    threshold: float,
    miss_rate: float,
    block_size: int = SERIES_PER_BLOCK,
    seed: int = 7,
) -> DataFrame:
    """Find pairs that share a hash in any band and whose sketches have a small Hamming distance."""
    # By Hoeffding's inequality, a pair at the threshold exceeds the distance limit with probability
    # at most `miss_rate`.
    margin = math.sqrt(math.log(1 / miss_rate) / (2 * _SKETCH_BITS))
    max_hamming_distance = _SKETCH_BITS * (math.acos(threshold) / math.pi + margin)

    @arrow_udf("hashes array<bigint>, sketch array<bigint>")
    def compute_signatures(vector: pa.Array) -> pa.Array:
        matrix = to_matrix(vector)
        rng = np.random.default_rng(seed)
        hyperplanes = rng.standard_normal((n_bands, matrix.shape[1], n_bits))
        band_hashes = [
            (matrix @ band > 0) @ (1 << np.arange(n_bits)) for band in hyperplanes
        ]
        sketch_bits = matrix @ rng.standard_normal((matrix.shape[1], _SKETCH_BITS)) > 0
        columns = np.column_stack(band_hashes), np.packbits(sketch_bits, axis=1).view(
            np.int64
        )
        return pa.StructArray.from_arrays(
            list(map(from_matrix, columns)), ["hashes", "sketch"]
        )

    def compare_sketches(*blocks: pa.Table) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        sketch_bytes = (to_matrix(block["sketch"]).view(np.uint8) for block in blocks)
        left, right = (
            np.unpackbits(packed, axis=1) * np.float32(2) - 1 for packed in sketch_bytes
        )
        hamming_distance = ((_SKETCH_BITS - left @ right.T) // 2).astype(np.int32)
        return hamming_distance <= max_hamming_distance, {"differing": hamming_distance}

    signatures = reliable_checkpoint(
        vectors.select("benchmark_id", compute_signatures("vector").alias("signs"))
    )
    bucket_key = ["band", "hash"]
    exploded_hashes = posexplode("signs.hashes").alias(*bucket_key)
    entries = signatures.select("benchmark_id", "signs.sketch", exploded_hashes)
    collisions = lookup_join(
        entries,
        entries.groupBy(*bucket_key).count().filter(col("count") > 1),
        bucket_key,
    )
    candidates = compare_series_pairwise(
        collisions,
        bucket_key,
        col("count"),
        compare_sketches,
        "differing int",
        block_size,
    )
    return candidates.drop("differing").distinct()


def _choose_lsh_params(
    n_buckets: float, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return the number of bits per hash and the number of bands."""
    target_bits = math.log(max(n_buckets, 1)) / -math.log(_BACKGROUND_BIT_MATCH_RATE)
    n_bits = min(max(math.ceil(target_bits), 1), _MAX_HASH_BITS)
    band_miss_rate = 1 - (1 - math.acos(threshold) / math.pi) ** n_bits
    return n_bits, math.ceil(
        math.log(miss_rate) / math.log(max(band_miss_rate, miss_rate))
    )
