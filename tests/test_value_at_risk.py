"""Tests for value at risk: the shuffle cost of tiling, and windows that end partway through a date chunk."""

import math

import numpy as np
import pytest

from plumbline.operators.portfolio.value_at_risk import compute_portfolio_value_at_risk
from tests.builders import AS_OF, dates_ending_on
from tests.comparison import assert_rows_equal, collect_rows
from tests.plans import override_spark_conf, measure_shuffle_writes


@pytest.mark.parametrize(
    "tiling", [{}, {"symbols_per_block": 1, "positions_per_tile": 3}]
)
def test_metrics_accumulated_over_date_chunks_match_full_window(table, tiling):
    rng = np.random.default_rng(7)
    price_paths = rng.uniform(90, 110, (3, 51))
    position_values = rng.uniform(-50, 100, (20, 3))
    dates = dates_ending_on(AS_OF, 51)
    price_rows = [
        (f"S{symbol_idx}", dates[date_idx], close)
        for (symbol_idx, date_idx), close in np.ndenumerate(price_paths)
    ]
    priced_holdings = [
        (portfolio_id, f"S{symbol_idx}", value, 1)
        for (portfolio_id, symbol_idx), value in np.ndenumerate(position_values)
    ]
    unpriced_holdings = [
        (portfolio_id, f"U{portfolio_id}", 5, 1) for portfolio_id in range(20, 30)
    ] + [(30, None, 5, 1)]
    result_df = compute_portfolio_value_at_risk(
        table(
            "holdings",
            "portfolio_id symbol quantity price",
            *priced_holdings,
            *unpriced_holdings,
        ),
        table("prices_snapshots", "ticker trade_date adjusted_close", *price_rows),
        AS_OF,
        **tiling,
    )
    sorted_pnl = np.sort(
        position_values @ (price_paths[:, 1:] / price_paths[:, :-1] - 1)
    )
    expected = [
        (
            portfolio_id,
            -daily_pnl[2],
            -daily_pnl[:3].mean(),
            daily_pnl.std(ddof=1) * math.sqrt(252),
        )
        for portfolio_id, daily_pnl in enumerate(sorted_pnl)
    ]
    assert_rows_equal(
        collect_rows(result_df),
        expected + [(portfolio_id, 0, 0, 0) for portfolio_id, *_ in unpriced_holdings],
    )


def test_returns_are_replicated_per_core_not_per_shuffle_partition(spark, tmp_path):
    prices_df = spark.range(500 * 253).selectExpr(
        "string(id % 500) ticker",
        f"DATE '{AS_OF}' - int(id DIV 500) trade_date",
        "2 + sin(id) adjusted_close",
        "1d fx_rate_to_usd",
        "'B' vendor_batch_id",
    )
    columns = (
        "id DIV 5 portfolio_id",
        "string(id % 500) symbol",
        "1d quantity",
        "1d price",
    )
    holdings_df = spark.range(5_000).selectExpr(*columns)
    bytes_per_replica = 500 * 252 * 8
    n_tiles = max(spark.sparkContext.defaultParallelism, 8)

    def run_query() -> None:
        assert (
            len(
                collect_rows(
                    compute_portfolio_value_at_risk(holdings_df, prices_df, AS_OF)
                )
            )
            == 1_000
        )

    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": str(8 * n_tiles)}):
        _, shuffle_bytes = measure_shuffle_writes(spark, run_query, tmp_path)
    assert shuffle_bytes < 3 * n_tiles * bytes_per_replica
