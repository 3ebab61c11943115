"""Compute each universe member's volatility and correlation with its class's lead benchmark."""

from datetime import date

from pyspark.sql import DataFrame

from plumbline.operators.panels import build_window_series
from plumbline.operators.research.risk import compute_series_volatility
from plumbline.operators.research.similarity import compute_lead_correlations
from plumbline.operators.returns import member_returns
from plumbline.settings import RiskSettings
from plumbline.sinks.dated import publish_tables
from plumbline.sources.warehouse import Warehouse


def run_risk_metrics(
    warehouse: Warehouse,
    as_of: date,
    output_dir: str,
    settings: RiskSettings = RiskSettings(),
) -> dict[str, DataFrame]:
    """Write the date-partitioned `volatility` and `correlations` tables, one row per member.

    These tables are for the risk desk and are not included in any dashboard feed.
    """
    returns, universe = warehouse.tables("benchmark_returns", "benchmark_universe")
    daily_returns = member_returns(returns, universe, as_of)
    vol_lookback = settings.volatility_lookback
    corr_lookback = settings.correlation_lookback
    series_by_lookback = {
        days: build_window_series(daily_returns, "benchmark_id", as_of, days)
        for days in {vol_lookback.days, corr_lookback.days}
    }
    return publish_tables(
        output_dir,
        as_of,
        volatility=compute_series_volatility(
            series_by_lookback[vol_lookback.days], universe, vol_lookback
        ),
        correlations=compute_lead_correlations(
            series_by_lookback[corr_lookback.days], universe, corr_lookback
        ),
    )
