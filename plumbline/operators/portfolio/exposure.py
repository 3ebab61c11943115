"""Look-through sector exposure per portfolio, and exposure by symbol across all portfolios."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    trim,
    upper,
    when,
)

from plumbline.functions.numeric import total
from plumbline.functions.text import normalize_symbol
from plumbline.operators.benchmarks.fundamentals import get_latest_fundamentals
from plumbline.operators.benchmarks.membership import filter_latest_lists
from plumbline.operators.portfolio.valuation import with_position_value
from plumbline.operators.relational import lookup_join, salted_lookup_join
from plumbline.session import reliable_checkpoint, materialize

UNKNOWN_SECTOR = "UNKNOWN"
UNRESOLVED_SECTOR = "UNRESOLVED"


def compute_look_through_exposure(
    holdings: DataFrame,
    constituents: DataFrame,
    fundamentals: DataFrame,
    max_depth: int = 10,
) -> DataFrame:
    """Return each portfolio's value by underlying sector, expanding funds up to `max_depth` levels.

    Value still held in a fund at that depth, e.g. because of a cycle, is labelled 'UNRESOLVED'.
    Nested funds are resolved first, so the holdings are joined only once.
    """
    valued_holdings = with_position_value(holdings).filter(col("value").isNotNull())
    sector_weights = materialize(
        _compute_sector_weights(constituents, fundamentals, max_depth)
    )
    return (
        salted_lookup_join(
            valued_holdings,
            sector_weights,
            "symbol",
            ["holding_id"],
            "left",
            sized_by=holdings,
        )
        .fillna({"sector": UNKNOWN_SECTOR, "share": 1.0})
        .groupBy("portfolio_id", "sector")
        .agg(F.sum(col("value") * col("share")).alias("exposure"))
    )


def _compute_sector_weights(
    constituents: DataFrame, fundamentals: DataFrame, max_depth: int
) -> DataFrame:
    """Return `symbol, sector, share` for every fund and every ticker with fundamentals."""
    if max_depth < 1:
        raise ValueError("max_depth must be at least 1")
    members = reliable_checkpoint(
        filter_latest_lists(constituents, per_benchmark=True)
        .filter("weight > 0")
        .select(
            col("benchmark_id").alias("fund"), col("ticker").alias("symbol"), "weight"
        )
        .distinct()
    )
    funds = members.groupBy("fund").agg(F.sum("weight").alias("fund_weight"))
    fund_symbols = funds.select(col("fund").alias("symbol"), lit(True).alias("is_fund"))
    tickers = get_latest_fundamentals(fundamentals, "sector").select(
        col("ticker").alias("symbol"), upper(trim("sector")).alias("sector")
    )
    symbols = reliable_checkpoint(fund_symbols.join(tickers, "symbol", "full"))

    # Aggregate non-fund constituents by sector; only nested funds keep their symbol.
    is_fund = col("is_fund").isNotNull()
    fund_components = materialize(
        lookup_join(lookup_join(members, funds, "fund"), symbols, "symbol", "left")
        .groupBy(
            "fund",
            when(is_fund, col("symbol")).alias("inner"),
            when(is_fund, UNRESOLVED_SECTOR).otherwise(col("sector")).alias("sector"),
        )
        .agg(F.sum(col("weight") / col("fund_weight")).alias("share"))
    )
    non_funds = symbols.filter(~is_fund).select(
        "symbol", "sector", lit(1.0).alias("share")
    )
    return (
        _expand_nested_funds(fund_components, max_depth)
        .withColumnRenamed("fund", "symbol")
        .unionByName(non_funds)
    )


def _expand_nested_funds(fund_components: DataFrame, max_depth: int) -> DataFrame:
    """Return `fund, sector, share`, iteratively replacing nested funds with their sector weights.

    The state is one row per fund and sector, so paths through the funds are never enumerated.
    """
    direct = fund_components.filter(col("inner").isNull()).drop("inner")
    nested = fund_components.filter(col("inner").isNotNull()).select(
        "fund", "inner", col("share").alias("stake")
    )
    sector_weights = _sum_sector_shares(fund_components)
    for _ in range(max_depth - 1):
        indirect = lookup_join(
            nested, sector_weights.withColumnRenamed("fund", "inner"), "inner"
        ).select("fund", "sector", (col("stake") * col("share")).alias("share"))
        sector_weights = _sum_sector_shares(direct.unionByName(indirect))
    return sector_weights


def _sum_sector_shares(shares: DataFrame) -> DataFrame:
    return shares.groupBy("fund", "sector").agg(F.sum("share").alias("share"))


def estimate_symbol_reach(
    holdings: DataFrame, portfolios: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Return position count, value and approximate portfolio and user counts per normalized symbol.

    The distinct counts use HyperLogLog sketches, which merge across tasks. Their standard error is
    about `1.04 / sqrt(2 ** sketch_bits)`: 0.8% by default, and far less for rare symbols.
    """

    def approx_distinct(column: str):
        return hll_sketch_estimate(hll_sketch_agg(column, sketch_bits))

    owners = portfolios.select("portfolio_id", "user_id")
    return (
        salted_lookup_join(
            with_position_value(holdings),
            owners,
            "portfolio_id",
            ["holding_id"],
            "left",
        )
        .withColumn("symbol", normalize_symbol("symbol"))
        .filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            count("*").alias("n_positions"),
            total("value").alias("total_value"),
            approx_distinct("portfolio_id").alias("n_portfolios"),
            approx_distinct("user_id").alias("n_users"),
        )
    )
