"""Report queries for the risk, factor timing and asset allocation models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators import returns
from plumbline.operators.panels import build_unit_vectors
from plumbline.operators.relational import lookup_join
from plumbline.operators.research import (
    allocation,
    forecast,
    neighbors,
    proxies,
    risk,
    risk_parity,
    significance,
    similarity,
    step_down,
    structure,
    timing,
)
from plumbline.plans.allocation_proposals import run_saa_proposals
from plumbline.plans.risk_metrics import run_risk_metrics
from plumbline.queries import DEFAULT_AS_OF
from plumbline.session import create_scratch_dir, materialize
from plumbline.sources.warehouse import Warehouse


def _read_returns_and_universe(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return Warehouse(spark, data_dir).tables("benchmark_returns", "benchmark_universe")


def _load_member_returns(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return returns.member_returns(*_read_returns_and_universe(spark, data_dir), as_of)


def _load_class_returns(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return returns.class_returns(*_read_returns_and_universe(spark, data_dir), as_of)


def _load_returns_without_extremes(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    feed = Warehouse(spark, data_dir).table("benchmark_returns")
    return returns.drop_extreme_returns(returns.current_returns(feed, as_of))


def _load_unit_vectors(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return build_unit_vectors(
        _load_returns_without_extremes(spark, data_dir, as_of), as_of
    )


def volatility(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each universe member's annualized volatility over the last 252 trading days."""
    feed, universe = _read_returns_and_universe(spark, data_dir)
    return risk.compute_volatility(
        returns.member_returns(feed, universe, as_of), universe, as_of
    )


def risk_metrics_run(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the risk metrics pipeline.

    Return each member's volatility and its correlation with its asset class's lead benchmark.
    """
    outputs = run_risk_metrics(
        Warehouse(spark, data_dir), as_of, create_scratch_dir(spark, "risk")
    )
    join_keys = ["as_of", "asset_class", "benchmark_id"]
    return outputs["volatility"].join(outputs["correlations"], join_keys)


def cross_asset_heatmap(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each member's latest return and volatility with those of its asset class."""
    feed, universe = _read_returns_and_universe(spark, data_dir)
    return risk.build_cross_asset_heatmap(
        returns.member_returns(feed, universe, as_of), universe
    )


def return_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the median and tail quantiles of daily returns by asset class and year."""
    feed, universe = _read_returns_and_universe(spark, data_dir)
    return risk.compute_return_quantiles(returns.current_returns(feed, as_of), universe)


def risk_factor_zscores(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the z-score of each daily return against the member's trailing year."""
    return risk.compute_risk_factor_zscores(
        _load_member_returns(spark, data_dir, as_of)
    )


def price_beta_proxies(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate each ticker's market beta from its price history."""
    return risk.compute_price_beta_proxies(
        Warehouse(spark, data_dir).table("prices_snapshots"), as_of
    )


def rolling_class_correlations(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute rolling correlations between asset classes."""
    return risk.compute_rolling_class_correlations(
        _load_class_returns(spark, data_dir, as_of)
    )


def correlations(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the correlation matrix of universe members with sufficient data coverage."""
    return similarity.compute_correlations(
        _load_member_returns(spark, data_dir, as_of), as_of
    )


def pair_correlations(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Correlate each member with the first benchmark listed for its asset class.

    Members with insufficient data coverage are excluded.
    """
    feed, universe = _read_returns_and_universe(spark, data_dir)
    pairs = lookup_join(
        universe, similarity.get_lead_benchmarks(universe), "asset_class"
    )
    pairs = pairs.selectExpr("benchmark_id AS benchmark_a", "lead_id AS benchmark_b")
    return similarity.compute_pair_correlations(
        returns.member_returns(feed, universe, as_of), pairs, as_of
    )


def near_duplicate_benchmarks(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find benchmark pairs with nearly identical returns, such as trackers and duplicate feeds."""
    return similarity.find_near_duplicate_benchmarks(
        _load_unit_vectors(spark, data_dir, as_of)
    )


def nearest_benchmarks(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find each benchmark's five nearest neighbors by return similarity, for use as proxies."""
    return neighbors.NearestNeighbors(
        _load_unit_vectors(spark, data_dir, as_of)
    ).neighbors()


def proxy_fits(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Regress each benchmark's returns on each of its nearest neighbors over the last year."""
    peers = materialize(nearest_benchmarks(spark, data_dir, as_of))
    return proxies.proxy_fits(
        _load_returns_without_extremes(spark, data_dir, as_of), peers, as_of
    )


def proxy_returns(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Impute the last year's missing, late and extreme returns from nearest neighbors."""
    peers = materialize(nearest_benchmarks(spark, data_dir, as_of))
    return proxies.estimate_proxy_returns(
        _load_returns_without_extremes(spark, data_dir, as_of), peers, as_of
    )


def statistical_risk_factors(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each benchmark's loadings on the top three statistical risk factors."""
    return structure.statistical_risk_factors(
        _load_unit_vectors(spark, data_dir, as_of)
    )


def benchmark_peer_groups(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Cluster benchmarks into six peer groups by return similarity, ignoring their labels."""
    return structure.benchmark_peer_groups(_load_unit_vectors(spark, data_dir, as_of))


def risk_parity_weights(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute weights that equalize members' risk contributions within each asset class."""
    universe = Warehouse(spark, data_dir).table("benchmark_universe")
    return risk_parity.compute_risk_parity_weights(
        _load_unit_vectors(spark, data_dir, as_of), universe
    )


def factor_timing_grid(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the momentum signal for each asset class and horizon."""
    return timing.factor_timing_grid(
        _load_class_returns(spark, data_dir, as_of), [as_of]
    ).drop("as_of")


def factor_timing_backtest(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Backtest the momentum signal for each universe member."""
    return timing.factor_timing_backtest(_load_member_returns(spark, data_dir, as_of))


def timing_signal_significance(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Test each timing signal's payoff for significance, correcting for multiple testing."""
    return significance.compute_timing_signal_significance(
        _load_member_returns(spark, data_dir, as_of)
    )


def timing_signal_step_down(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run a step-down max-statistic test, with monthly sign flips shared across all signals."""
    return step_down.timing_signal_step_down(
        _load_member_returns(spark, data_dir, as_of)
    )


def factor_timing_forecast(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast each member's return at each horizon using boosted trees."""
    return forecast.forecast_factor_timing(_load_member_returns(spark, data_dir, as_of))


def factor_timing_walk_forward(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Generate out-of-sample forecasts for the as-of year, retraining the model each quarter."""
    return forecast.run_factor_timing_walk_forward(
        _load_member_returns(spark, data_dir, as_of), as_of.year
    )


def saa_tilts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute mean-variance tilts across asset classes for each risk profile."""
    return allocation.compute_saa_tilts(
        _load_class_returns(spark, data_dir, as_of), [as_of]
    ).drop("as_of")


def saa_long_only_weights(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the fully invested, long-only allocation for each risk profile."""
    daily_returns = _load_class_returns(spark, data_dir, as_of)
    return allocation.compute_saa_long_only_weights(daily_returns, [as_of]).drop(
        "as_of"
    )


def saa_backtest(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Backtest each month's proposed allocation tilts."""
    return allocation.backtest_saa(_load_class_returns(spark, data_dir, as_of))


def saa_proposal_run(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Tilt each base allocation within its limits and return the published weights."""
    return run_saa_proposals(
        Warehouse(spark, data_dir), as_of, create_scratch_dir(spark, "proposals")
    )
