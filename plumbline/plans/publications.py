"""Jobs that each publish one analysis as date-partitioned tables and return them by name."""

from datetime import date

from pyspark.sql import DataFrame

from plumbline.operators.benchmarks.active_return import active_return_attribution
from plumbline.operators.benchmarks.break_causes import break_causes, repair_returns
from plumbline.operators.benchmarks.breaks import detect_return_feed_breaks
from plumbline.operators.benchmarks.targets import compute_target_weight_drift
from plumbline.operators.panels import build_unit_vectors
from plumbline.operators.portfolio.average_cost import (
    build_average_cost_ledger,
    gains_by_method,
)
from plumbline.operators.portfolio.crossing import block_orders, crossed_orders
from plumbline.operators.portfolio.lots import infer_trades, open_lots, realized_gains
from plumbline.operators.portfolio.orders import build_whole_share_orders
from plumbline.operators.research.neighbors import NearestNeighbors
from plumbline.operators.research.proxies import proxy_fits, estimate_proxy_returns
from plumbline.operators.research.significance import compute_timing_signal_significance
from plumbline.operators.research.step_down import timing_signal_step_down
from plumbline.operators.returns import (
    current_returns,
    current_usd_returns,
    member_returns,
    drop_extreme_returns,
)
from plumbline.session import create_config_df, materialize
from plumbline.settings import TimingSettings
from plumbline.sinks.dated import publish_tables
from plumbline.sources.broker_imports import (
    get_accepted_positions,
    parse_broker_imports,
)
from plumbline.sources.warehouse import Warehouse

Tables = dict[str, DataFrame]


def publish_tax_lots(warehouse: Warehouse, as_of: date, output_dir: str) -> Tables:
    """Infer trades from the broker imports and write their tax-lot and average-cost gains."""
    holdings, imports = warehouse.tables("holdings", "broker_imports")
    imported = materialize(get_accepted_positions(parse_broker_imports(imports)))
    published = publish_tables(
        output_dir, as_of, trades=infer_trades(holdings, imported)
    )
    trades = published["trades"]
    published |= publish_tables(
        output_dir,
        as_of,
        realized_gains=realized_gains(trades),
        open_lots=open_lots(trades),
        average_costs=build_average_cost_ledger(trades),
    )
    comparison = gains_by_method(
        published["realized_gains"], published["average_costs"]
    )
    return published | publish_tables(output_dir, as_of, gains_by_method=comparison)


def publish_orders(warehouse: Warehouse, as_of: date, output_dir: str) -> Tables:
    """Write each portfolio's whole-share rebalancing orders, plus the block and crossed orders."""
    orders = build_whole_share_orders(*warehouse.tables("holdings", "portfolios"))
    published = publish_tables(output_dir, as_of, orders=orders.filter("shares > 0"))
    blocks = block_orders(published["orders"])
    crossed = crossed_orders(published["orders"])
    return published | publish_tables(
        output_dir, as_of, block_orders=blocks, crossed_orders=crossed
    )


def publish_feed_breaks(warehouse: Warehouse, as_of: date, output_dir: str) -> Tables:
    """Write the scale breaks in each benchmark's returns, their causes, and the daily repairs."""
    local_feed, usd_feed = warehouse.tables("benchmark_returns", "benchmark_returns_fx")
    daily_returns = materialize(current_returns(local_feed, as_of))
    published = publish_tables(
        output_dir, as_of, feed_segments=detect_return_feed_breaks(daily_returns)
    )
    inputs = (
        published["feed_segments"],
        daily_returns,
        materialize(current_usd_returns(usd_feed, as_of)),
    )
    causes = break_causes(*inputs)
    repairs = repair_returns(*inputs).dropna(subset="repair")
    return published | publish_tables(
        output_dir, as_of, break_causes=causes, feed_repairs=repairs
    )


def publish_nearest_benchmarks(
    warehouse: Warehouse, as_of: date, output_dir: str
) -> Tables:
    """Write each benchmark's nearest neighbors, proxy fits, and proxy returns for missing days."""
    daily_returns = drop_extreme_returns(
        current_returns(warehouse.table("benchmark_returns"), as_of)
    )
    search = NearestNeighbors(build_unit_vectors(daily_returns, as_of))
    search_stats = create_config_df(
        warehouse.spark, [{"pruned_share": search.pruned_share()}]
    )
    published = publish_tables(
        output_dir, as_of, neighbors=search.neighbors(), neighbor_search=search_stats
    )
    peers = published["neighbors"]
    fits = proxy_fits(daily_returns, peers, as_of)
    proxies = estimate_proxy_returns(daily_returns, peers, as_of)
    return published | publish_tables(
        output_dir, as_of, proxy_fits=fits, proxy_returns=proxies
    )


def publish_signal_significance(
    warehouse: Warehouse,
    as_of: date,
    output_dir: str,
    settings: TimingSettings = TimingSettings(),
) -> Tables:
    """Write the statistical significance of each universe member's timing signal returns."""
    daily_returns = member_returns(
        *warehouse.tables("benchmark_returns", "benchmark_universe"), as_of
    )
    return publish_tables(
        output_dir,
        as_of,
        signal_significance=compute_timing_signal_significance(daily_returns, settings),
        signal_step_down=timing_signal_step_down(daily_returns, settings),
    )


def publish_active_management(
    warehouse: Warehouse, as_of: date, output_dir: str
) -> Tables:
    """Write each benchmark's target weight drift and active return attribution.

    Active returns are measured against the broadest benchmark.
    """
    table_names = (
        "benchmark_constituents",
        "benchmark_target_weights",
        "prices_snapshots",
    )
    constituents, targets, prices = warehouse.tables(*table_names)
    return publish_tables(
        output_dir,
        as_of,
        target_drift=compute_target_weight_drift(constituents, targets),
        active_returns=active_return_attribution(constituents, prices, as_of),
    )
