"""Return series stored as one vector per row, and distributed linear algebra on those rows.

Vector length equals the lookback window, so row size stays fixed as the row count grows.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    array_repeat,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zip_with,
)

from plumbline.functions.dates import date_array
from plumbline.functions.numeric import array_sum, null_to_zero
from plumbline.functions.vectors import dot, to_matrix
from plumbline.operators.relational import repartition_for_compute
from plumbline.session import reliable_checkpoint
from plumbline.settings import Lookback

SERIES_PER_BLOCK = 512


def build_window_series(
    daily_returns: DataFrame, key: str, as_of: date, n_dates: int
) -> DataFrame:
    """Return `key, n_obs, returns` over the last `n_dates` dates, with nulls for missing dates.

    Reads only the weeks expected to contain that many trading dates, with the filter pushed down
    to the scan. Falls back to the full history if those weeks contain too few dates.
    """
    trade_date = col("trade_date")
    observed = col("observed")
    newest_first = sort_array(collect_list(struct(trade_date, "return")), asc=False)
    history = daily_returns.where(trade_date <= as_of)
    for df in (
        history.where(trade_date >= as_of - timedelta(weeks=n_dates / 4.75 + 2)),
        history,
    ):
        series = reliable_checkpoint(
            repartition_for_compute(df, key)
            .groupBy(key)
            .agg(F.slice(newest_first, 1, n_dates).alias("observed"))
        )
        dates = series.select(
            explode(observed["trade_date"]).alias("trade_date")
        ).distinct()
        calendar = [
            row.trade_date for row in dates.orderBy(trade_date.desc()).take(n_dates)
        ]
        if len(calendar) == n_dates:
            break

    in_window = F.filter(
        observed, lambda obs: obs["trade_date"] >= min(calendar, default=as_of)
    )
    missing = arrays_zip(
        array_except(date_array(calendar), observed["trade_date"]).alias("trade_date"),
        array().cast("array<double>").alias("return"),
    )
    return series.withColumn("observed", in_window).select(
        key,
        size(observed).alias("n_obs"),
        sort_array(concat(observed, missing))["return"].alias("returns"),
    )


def build_covered_series(
    daily_returns: DataFrame, as_of: date, lookback: Lookback
) -> DataFrame:
    """Return the window series of benchmarks with at least `lookback.min_obs` observations."""
    series = build_window_series(daily_returns, "benchmark_id", as_of, lookback.days)
    return series.where(col("n_obs") >= lookback.min_obs)


def build_unit_vectors(
    daily_returns: DataFrame, as_of: date, lookback: Lookback = Lookback()
) -> DataFrame:
    """Return `benchmark_id, length, vector` for non-constant series with enough observations.

    Each series is mean-centred, zero-filled on missing dates and divided by its L2 norm, `length`.
    """
    has_variance = array_min("returns") < array_max("returns")
    series = build_covered_series(daily_returns, as_of, lookback).where(has_variance)
    mean = array_sum("returns") / col("n_obs")
    return (
        series.withColumn(
            "centred",
            _transform_with_scalar("returns", mean, lambda r, m: null_to_zero(r - m)),
        )
        .withColumn("length", sqrt(dot("centred", "centred")))
        .withColumn(
            "vector", _transform_with_scalar("centred", col("length"), try_divide)
        )
        .select("benchmark_id", "length", "vector")
    )


def _transform_with_scalar(
    array_col: str, scalar: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with a scalar, which a lambda would re-evaluate for every element."""
    return zip_with(array_col, array_repeat(scalar, size(array_col)), combine)


def sum_over_vectors(
    vectors: DataFrame, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum a fixed-size, additive statistic over all batches of the `vector` column."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            statistic(to_matrix(batch["vector"])) for batch in batches if len(batch)
        )
        if np.ndim(partial_sum):
            yield pa.record_batch(
                {"cell": np.arange(partial_sum.size), "value": partial_sum.ravel()}
            )

    partial_sums = vectors.select("vector").mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    cell_totals = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    return cell_totals.sort_by("cell")["value"].to_numpy()


def compare_series_pairwise(
    series: DataFrame,
    group_cols: Sequence[str],
    group_size: Column,
    compare: Callable[[pa.Table, pa.Table], tuple[np.ndarray, dict[str, np.ndarray]]],
    metrics_schema: str,
    block_size: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Compare each group's series using matrix products, returning `benchmark_a, benchmark_b, ...`.

    Each group is hashed into blocks of about `block_size`, and each pair of blocks forms one tile,
    so task memory is independent of group size. `compare(left, right)` returns a mask of the pairs
    to emit and a matrix for each column in the DDL `metrics_schema`, with NaN for null. Pairs
    outside the mask are never materialized as rows.
    """

    def compare_tile(key: tuple, table: pa.Table) -> pa.Table:
        left, right = (
            table.filter(pc.equal(table["block"], block)) for block in key[-2:]
        )
        if not (len(left) and len(right)):
            return pa.table({})
        mask, matrices = compare(left, right)
        i, j = np.nonzero(np.triu(mask, 1) if key[-2] == key[-1] else mask)
        ids = {
            "one": left["benchmark_id"].take(i),
            "other": right["benchmark_id"].take(j),
        }
        values = {
            name: pa.array(matrix[i, j], from_pandas=True)
            for name, matrix in matrices.items()
        }
        return pa.table(ids | values)

    n_blocks = ceil(group_size / block_size)
    replicated = (
        series.withColumn("block", pmod(xxhash64("benchmark_id"), n_blocks))
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )
    tile_key = [*group_cols, "low", "high"]
    tiles = repartition_for_compute(replicated, *tile_key).groupBy(*tile_key)
    pairs = tiles.applyInArrow(
        compare_tile, f"one string, other string, {metrics_schema}"
    )
    return pairs.select(
        least("one", "other").alias("benchmark_a"),
        greatest("one", "other").alias("benchmark_b"),
        *pairs.columns[2:],
    )
