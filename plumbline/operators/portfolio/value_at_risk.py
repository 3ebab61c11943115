"""Value at risk by historical simulation: apply a window of past returns to current positions."""

import math
from collections.abc import Iterator
from datetime import date
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from plumbline.functions.numeric import TRADING_DAYS, total
from plumbline.functions.vectors import pack_rows, to_matrix, unpack_rows
from plumbline.operators.panels import build_window_series
from plumbline.operators.portfolio.valuation import with_position_value
from plumbline.operators.prices import compute_ticker_returns
from plumbline.session import get_shuffle_parallelism

TAIL_FRACTION = Fraction(1, 20)

# A task uses 12 bytes per position, 120 per portfolio, and 168 per symbol for the current step:
# about 600 MB for a full tile. If all symbols fit in one block, the second shuffle is skipped.
SYMBOLS_PER_BLOCK = 1_000_000
POSITIONS_PER_TILE = 16_000_000
PORTFOLIOS_PER_TILE = 2_000_000

_MAX_BLOCKS = 1 << 15
_MIN_TILES = 8
_DATES_PER_STEP = 21
_POSITIONS_PER_CHUNK = 4096
# A tile's payloads are read in step order: symbols, positions, then returns from step 0 onward.
_SYMBOLS, _STAKES = -2, -1
_PAYLOAD_DDL = "block bigint, shard bigint, step bigint, content binary"
_MEASURES = ("var_95", "expected_shortfall", "pnl_volatility")
_RESULT_DDL = ", ".join(
    ["portfolio_id bigint", *(f"{name} double" for name in _MEASURES)]
)


def compute_portfolio_value_at_risk(
    holdings: DataFrame,
    prices: DataFrame,
    as_of: date,
    n_dates: int = TRADING_DAYS,
    symbols_per_block: int = SYMBOLS_PER_BLOCK,
    positions_per_tile: int = POSITIONS_PER_TILE,
) -> DataFrame:
    """Compute each portfolio's one-day 95% VaR, expected shortfall and annualized volatility.

    Missing returns are treated as 0. Joining positions to daily returns would multiply the largest
    table by the window length, so this instead uses a tiled multiplication of the sparse
    portfolios-by-symbols matrix and the dense symbols-by-dates matrix.

    Each block's returns are replicated to all of its tiles, so tiles must be few and large. They
    fit in memory because a task processes dates in steps and keeps only running statistics per
    portfolio.
    """
    daily_returns = compute_ticker_returns(prices, as_of).withColumnRenamed(
        "ticker", "symbol"
    )
    series = build_window_series(daily_returns, "symbol", as_of, n_dates)
    n_symbols, window = series.agg(count("*"), F.max(size("returns"))).first()
    if not n_symbols or window < 2:
        null_measures = dict.fromkeys(_MEASURES, lit(None).cast("double"))
        return holdings.select("portfolio_id").distinct().withColumns(null_measures)

    n_blocks = min(math.ceil(n_symbols / symbols_per_block), _MAX_BLOCKS)
    positions, tiled_series = partition_into_tiles(
        holdings, _serialize_series(series), n_blocks, positions_per_tile
    )
    payloads = positions.mapInArrow(_pack_positions, _PAYLOAD_DDL).union(
        tiled_series.mapInArrow(partial(_pack_returns, window=window), _PAYLOAD_DDL)
    )
    # Assign partition IDs explicitly: hash partitioning so few tiles would skew the tasks.
    spark = holdings.sparkSession
    partition_id = (
        col("block") * _get_min_shards(spark, n_blocks) + col("shard")
    ).cast("int")
    tiles = payloads.repartitionById(get_shuffle_parallelism(spark), partition_id)
    tiles = tiles.sortWithinPartitions("block", "shard", "step")
    if n_blocks == 1:
        return tiles.mapInArrow(
            partial(_compute_risk_from_tiles, window=window), _RESULT_DDL
        )

    partial_pnl = tiles.mapInArrow(
        _compute_partial_pnl, "portfolio_id bigint, step bigint, pnl binary"
    )
    sorted_pnl = partial_pnl.repartition("portfolio_id").sortWithinPartitions(
        "portfolio_id"
    )
    return sorted_pnl.mapInArrow(
        partial(_compute_risk_from_partial_pnl, window=window), _RESULT_DDL
    )


def _serialize_series(series: DataFrame) -> DataFrame:
    """Serialize each series for replication across tiles, filling missing returns with 0."""

    @arrow_udf("binary")
    def pack(returns: pa.Array) -> pa.Array:
        return pack_rows(np.nan_to_num(to_matrix(returns)))

    return series.select("symbol", pack("returns").alias("returns"))


def partition_into_tiles(
    holdings: DataFrame, series: DataFrame, n_blocks: int, positions_per_tile: int
) -> tuple[DataFrame, DataFrame]:
    """Return the positions and the series, each with a symbol `block` and a portfolio `shard`.

    A block gets as many shards as its positions require, and at least its share of the cluster's
    cores, so a widely held symbol doesn't cause skew. Lots are aggregated first, so even an omnibus
    portfolio contributes only one row per symbol.
    """
    block = pmod(xxhash64("symbol"), lit(n_blocks)).alias("block")
    n_shards = greatest(
        ceil(count("*") / positions_per_tile),
        ceil(approx_count_distinct("portfolio_id") / PORTFOLIOS_PER_TILE),
        lit(_get_min_shards(holdings.sparkSession, n_blocks)),
    )
    # One row per block, so `_MAX_BLOCKS` bounds the broadcast size.
    shard_counts = broadcast(holdings.groupBy(block).agg(n_shards.alias("n_shards")))

    def assign_tiles(df: DataFrame, shard: Column) -> DataFrame:
        tiled = (
            df.select("*", block).join(shard_counts, "block").withColumn("shard", shard)
        )
        return tiled.drop("n_shards")

    grouped_lots = with_position_value(holdings).groupBy("portfolio_id", "symbol")
    positions = grouped_lots.agg(total("value").alias("value"))
    portfolio_shard = pmod(xxhash64("portfolio_id"), "n_shards")
    all_shards = explode(sequence(lit(0), col("n_shards") - 1))
    return assign_tiles(positions, portfolio_shard), assign_tiles(series, all_shards)


def _get_min_shards(spark: SparkSession, n_blocks: int) -> int:
    """Return the shards per block needed for one tile per core.

    `_MIN_TILES` is a lower bound on the tile count in case the executors haven't started yet.
    """
    return math.ceil(max(spark.sparkContext.defaultParallelism, _MIN_TILES) / n_blocks)


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split the batches so that each output batch contains rows from a single tile."""
    for batch in batches:
        tiles = batch.select(["block", "shard"]).to_pandas().groupby(["block", "shard"])
        yield from map(batch.take, tiles.indices.values())


def _pack_payload(
    tile: pa.RecordBatch, step: int, content: pa.RecordBatch
) -> pa.RecordBatch:
    """Serialize a batch for a tile into a single row, which Spark sorts with far less memory."""
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, content.schema) as writer:
        writer.write_batch(content)
    keys = {"block": tile["block"][:1], "shard": tile["shard"][:1], "step": [step]}
    return pa.record_batch({**keys, "content": [stream.getvalue().to_pybytes()]})


def _pack_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for positions in _split_batches_by_tile(batches):
        yield _pack_payload(
            positions, _STAKES, positions.select(["portfolio_id", "symbol", "value"])
        )


def _pack_returns(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield a symbols payload, then one returns payload per step. The last step is zero-padded."""
    for series in _split_batches_by_tile(batches):
        symbols = series.select(["symbol"])
        returns = unpack_rows(series["returns"], window)
        yield _pack_payload(series, _SYMBOLS, symbols)
        padded = np.pad(returns, [(0, 0), (0, -window % _DATES_PER_STEP)])
        for step, step_returns in enumerate(
            np.hsplit(padded, padded.shape[1] // _DATES_PER_STEP)
        ):
            yield _pack_payload(
                series, step, symbols.append_column("returns", pack_rows(step_returns))
            )


def _simulate_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, Iterator]]:
    """Yield the portfolio IDs and an `_iter_pnl` iterator for each tile that has positions."""
    payloads = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for _, tile_payloads in groupby(payloads, itemgetter("block", "shard")):
        steps = (
            (
                step,
                (
                    pa.ipc.open_stream(payload["content"]).read_next_batch()
                    for payload in step_payloads
                ),
            )
            for step, step_payloads in groupby(tile_payloads, itemgetter("step"))
        )
        symbols = pd.Index([], dtype=object)
        for step, step_batches in steps:
            if step == _SYMBOLS:
                symbols = _build_symbol_index(pa.Table.from_batches(step_batches))
            elif step == _STAKES:
                ids, *csr_arrays = _build_sparse_positions(step_batches, symbols)
                yield ids, _iter_pnl(steps, symbols, *csr_arrays)


def _build_symbol_index(table: pa.Table | pa.RecordBatch) -> pd.Index:
    symbol_bytes = table["symbol"].cast(pa.binary())
    return pd.Index(symbol_bytes.to_numpy(zero_copy_only=False), dtype=object)


def _build_sparse_positions(
    batches: Iterator[pa.RecordBatch], symbols: pd.Index
) -> tuple[np.ndarray, ...]:
    """Return the portfolio IDs and their positions in CSR form: offsets, symbol indices, values."""

    def encode_positions(positions: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        symbol_idx = symbols.get_indexer(_build_symbol_index(positions)).astype(
            np.int32
        )
        values = np.where(symbol_idx >= 0, positions["value"], 0.0)
        return positions["portfolio_id"].to_numpy().copy(), symbol_idx.clip(0), values

    portfolio_ids, symbol_idx, values = map(
        np.concatenate, zip(*map(encode_positions, batches))
    )
    unique_ids, counts = np.unique(portfolio_ids, return_counts=True)
    order = np.argsort(portfolio_ids)
    return unique_ids, np.append(0, counts.cumsum()), symbol_idx[order], values[order]


def _iter_pnl(
    steps: Iterator,
    symbols: pd.Index,
    offsets: np.ndarray,
    symbol_idx: np.ndarray,
    values: np.ndarray,
) -> Iterator[tuple[int, slice, np.ndarray]]:
    """Yield `(step, portfolio slice, daily P&L)` for each step and chunk of a tile's portfolios."""
    returns = np.zeros((len(symbols), _DATES_PER_STEP))
    chunk_bounds = np.unique(
        np.searchsorted(
            offsets, [*range(0, len(symbol_idx), _POSITIONS_PER_CHUNK), len(symbol_idx)]
        )
    )
    for step, step_batches in steps:
        for series in step_batches:
            row_idx = symbols.get_indexer(_build_symbol_index(series))
            returns[row_idx] = unpack_rows(series["returns"], _DATES_PER_STEP)
        for start, end in pairwise(chunk_bounds):
            position_slice = slice(offsets[start], offsets[end])
            position_pnl = returns.take(symbol_idx[position_slice], axis=0)
            position_pnl *= values[position_slice, None]
            yield step, slice(start, end), np.add.reduceat(
                position_pnl, offsets[start:end] - position_slice.start
            )


def _compute_risk_from_tiles(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Compute risk measures for tiles that contain complete portfolios.

    Tail P&L, mean and sum of squared deviations are updated incrementally at each step.
    """
    for ids, pnl_chunks in _simulate_tiles(batches):
        tail_pnl = np.full((len(ids), _get_tail_size(window)), np.nan)
        mean, sum_sq_dev = np.zeros((2, len(ids)))
        for step, chunk, padded_pnl in pnl_chunks:
            n_seen = step * _DATES_PER_STEP
            pnl = padded_pnl[:, : window - n_seen]
            n_new = pnl.shape[1]
            delta = pnl.mean(axis=1) - mean[chunk]
            weight = n_new / (n_seen + n_new)
            sum_sq_dev[chunk] += pnl.var(axis=1) * n_new + delta**2 * n_seen * weight
            mean[chunk] += delta * weight
            tail_pnl[chunk] = _select_tail_pnl(
                np.hstack([tail_pnl[chunk], pnl]), window
            )
        yield _build_risk_batch(ids, tail_pnl, sum_sq_dev / (window - 1))


def _compute_partial_pnl(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each portfolio's partial P&L per step and symbol block."""
    for ids, pnl_chunks in _simulate_tiles(batches):
        # A block may have positions but no returns. Its portfolios still need an output row.
        for step, chunk, pnl in _default_to_zero_pnl(pnl_chunks, len(ids)):
            steps = np.full(len(pnl), step)
            yield pa.record_batch(
                {"portfolio_id": ids[chunk], "step": steps, "pnl": pack_rows(pnl)}
            )


def _default_to_zero_pnl(pnl_chunks: Iterator, n_portfolios: int) -> Iterator:
    yield next(pnl_chunks, None) or (
        0,
        slice(None),
        np.zeros((n_portfolios, _DATES_PER_STEP)),
    )
    yield from pnl_chunks


def _compute_risk_from_partial_pnl(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Sum each portfolio's partial P&L and compute its risk measures.

    The last portfolio in a batch may continue in the next batch, so its sums are carried over.
    """
    shape = math.ceil(window / _DATES_PER_STEP), _DATES_PER_STEP

    def compute_measures(ids: np.ndarray, pnl_by_step: np.ndarray) -> pa.RecordBatch:
        pnl = pnl_by_step.reshape(len(ids), math.prod(shape))[:, :window]
        return _build_risk_batch(
            ids, _select_tail_pnl(pnl, window), pnl.var(axis=1, ddof=1)
        )

    ids, sums = np.empty(0, dtype=np.int64), np.empty((0, *shape))
    for batch in batches:
        carryover = sums[-1:]
        ids, row_idx = np.unique(
            np.append(ids[-1:], batch["portfolio_id"]), return_inverse=True
        )
        sums = np.vstack([carryover, np.zeros((len(ids) - len(carryover), *shape))])
        indices = row_idx[len(carryover) :], batch["step"].to_numpy()
        np.add.at(sums, indices, unpack_rows(batch["pnl"], _DATES_PER_STEP))
        yield compute_measures(ids[:-1], sums[:-1])
    yield compute_measures(ids[-1:], sums[-1:])


def _get_tail_size(window: int) -> int:
    return math.ceil(window * TAIL_FRACTION)


def _select_tail_pnl(pnl: np.ndarray, window: int) -> np.ndarray:
    """Return the k lowest values per row, where k is the tail size, with the largest of them last."""
    k = _get_tail_size(window)
    return np.partition(pnl, k - 1, axis=1)[:, :k]


def _build_risk_batch(
    ids: np.ndarray, tail_pnl: np.ndarray, variance: np.ndarray
) -> pa.RecordBatch:
    measures = (
        0.0 - tail_pnl[:, -1],
        0.0 - tail_pnl.mean(axis=1),
        np.sqrt(variance * TRADING_DAYS),
    )
    return pa.record_batch({"portfolio_id": ids, **dict(zip(_MEASURES, measures))})
