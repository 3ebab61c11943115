"""Benchmark return attribution: fact tables and return contributions by member group."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    dayofmonth,
    explode,
    greatest,
    last_day,
    least,
    lit,
    months_between,
    sequence,
    size,
    struct,
    transform,
    when,
)

from plumbline.functions.dates import (
    date_array,
    in_date_range,
    month_start,
    months_before,
)
from plumbline.functions.numeric import array_sum
from plumbline.operators.benchmarks.composition import DIMENSIONS, explode_dimensions
from plumbline.operators.benchmarks.fundamentals import (
    as_of_join,
    build_fundamental_spans,
    get_latest_fundamentals,
)
from plumbline.operators.benchmarks.membership import (
    LIST_KEY,
    build_member_spans,
    with_benchmark_names,
)
from plumbline.operators.prices import compute_ticker_returns
from plumbline.operators.relational import lookup_join, salted_join, union_all
from plumbline.operators.returns import DAY_KEY, current_usd_returns

# Exclusive price-to-book upper bounds for the 'value' and 'core' styles; the rest is 'growth'.
VALUE_UPPER_BOUND = 1.0
CORE_UPPER_BOUND = 3.0

# Zero-based indices into an array with one element per day of the month.
DAYS_OF_MONTH = range(31)

_FACT_RATIOS = ("pe_ratio", "revenue_growth")


def build_attribution_fact(
    usd_returns: DataFrame,
    constituents: DataFrame,
    fundamentals: DataFrame,
    master: DataFrame,
    as_of: date,
    months: int = 6,
    half_open: bool = False,
) -> DataFrame:
    """Join each stored benchmark day from `months` back to the member rows declared valid on it.

    A rebalance day matches both the old and the new constituent list, unless `half_open` is set.
    Each ticker's latest fundamentals are used even if they postdate the trade date, so backtests
    should use `build_point_in_time_attribution_fact` to avoid look-ahead bias.
    """
    start_date = months_before(as_of, months)
    next_rebalance = col("next_rebalance_date")
    daily_returns = usd_returns.filter(col("trade_date") >= start_date).select(
        *DAY_KEY, "total_return_usd"
    )
    unexpired_members = constituents.filter(
        next_rebalance.isNull() | (next_rebalance >= start_date)
    ).select(
        *LIST_KEY,
        "ticker",
        "weight",
        date_add(next_rebalance, 0 if half_open else 1).alias("valid_until"),
    )
    latest_fundamentals = get_latest_fundamentals(
        fundamentals, *_FACT_RATIOS, *DIMENSIONS
    )
    members = lookup_join(unexpired_members, latest_fundamentals, "ticker", "left")
    named_returns = with_benchmark_names(daily_returns, master, "trade_date")
    return _join_members_to_days(
        members, named_returns, (unexpired_members, daily_returns)
    ).select(
        "trade_date",
        "benchmark_id",
        "benchmark_name",
        "ticker",
        "weight",
        "total_return_usd",
        *_FACT_RATIOS,
        *DIMENSIONS,
    )


def build_point_in_time_attribution_fact(
    usd_returns: DataFrame,
    constituents: DataFrame,
    fundamentals: DataFrame,
    as_of: date,
    months: int = 6,
) -> DataFrame:
    """Build one row per benchmark, day and active member, using only data known on that day."""
    start_date = months_before(as_of, months)
    recent_returns = usd_returns.filter(col("trade_date") >= start_date)
    known_constituents = constituents.filter(col("as_of_date") <= as_of)
    spans = build_member_spans(
        known_constituents, "weight", *DIMENSIONS, since=start_date
    )
    declared_spans = known_constituents.withColumnRenamed(
        "next_rebalance_date", "valid_until"
    )
    members = _split_spans_by_fiscal_period(
        spans, fundamentals.filter(col("period_end_date") <= as_of), start_date
    )
    return _join_members_to_days(
        members,
        current_usd_returns(recent_returns, as_of),
        (declared_spans, recent_returns),
    ).select(
        "trade_date",
        "benchmark_id",
        "ticker",
        "weight",
        *DIMENSIONS,
        col("return").alias("total_return_usd"),
        "period_end_date",
        *_FACT_RATIOS,
    )


def _split_spans_by_fiscal_period(
    spans: DataFrame, fundamentals: DataFrame, since: Column
) -> DataFrame:
    """Split member spans at each date on which their ticker's latest fiscal period changes."""
    reported_periods = build_fundamental_spans(fundamentals, *_FACT_RATIOS)
    before_first_report = reported_periods.groupBy("ticker").agg(
        F.min("period_end_date").alias("superseded_on")
    )
    periods = union_all([reported_periods, before_first_report], fill_missing=True)
    valid_from = greatest("as_of_date", "period_end_date", since)
    valid_until = least("valid_until", "superseded_on")
    return (
        lookup_join(spans, periods, "ticker", "left")
        .filter(valid_until.isNull() | (valid_from < valid_until))
        .withColumns({"as_of_date": valid_from, "valid_until": valid_until})
        .drop("superseded_on")
    )


def _join_members_to_days(
    members: DataFrame, days: DataFrame, sizing_dfs: tuple[DataFrame, DataFrame]
) -> DataFrame:
    """Range-join each member row to its benchmark's days in `[as_of_date, valid_until)`.

    The join is binned by month, so a member row is compared only with days in the months it
    overlaps. The join fans out the rows, so it must be the last step that shuffles.
    """
    month = month_start("trade_date").alias("month")
    calendar = date_array(
        row.month for row in sizing_dfs[1].select(month).distinct().collect()
    )

    def overlaps_month(first_day: Column) -> Column:
        is_expired = coalesce(col("valid_until") <= first_day, lit(False))
        return (month_start("as_of_date") <= first_day) & ~is_expired

    def add_month_key(
        spans_df: DataFrame, days_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        months = explode(F.filter(calendar, overlaps_month))
        return spans_df.withColumn("month", months), days_df.select("*", month)

    joined = salted_join(
        *add_month_key(members, days),
        ["benchmark_id", "month"],
        add_month_key(*sizing_dfs),
    )
    return joined.filter(in_date_range("trade_date", "as_of_date", "valid_until"))


def compute_return_contribution(
    constituents: DataFrame, prices: DataFrame, as_of: date
) -> DataFrame:
    """Sum member weight times daily USD return per month, by sector and by country."""
    members = build_member_spans(
        constituents, "weight", *DIMENSIONS, since=_first_price_date(prices)
    )
    return (
        _aggregate_member_months(members, prices, as_of)
        .select("*", explode_dimensions())
        .groupBy("benchmark_id", "month", "dimension", "bucket")
        .agg(*_contribution_aggs())
    )


def compute_factor_proxy_contribution(
    constituents: DataFrame, prices: DataFrame, fundamentals: DataFrame, as_of: date
) -> DataFrame:
    """Compute monthly contributions by style, based on price-to-book on each member's list date."""
    members = build_member_spans(
        constituents, "weight", since=_first_price_date(prices)
    )
    members_with_pb = as_of_join(
        members, build_fundamental_spans(fundamentals, "pb_ratio"), "as_of_date"
    )
    return (
        _aggregate_member_months(members_with_pb, prices, as_of)
        .groupBy("benchmark_id", "month", _style_band().alias("band"))
        .agg(*_contribution_aggs())
    )


def compute_all_contributions(
    constituents: DataFrame, prices: DataFrame, fundamentals: DataFrame, as_of: date
) -> DataFrame:
    """Compute monthly contributions by sector, country and style ('factor_proxy') in one pass."""
    members = build_member_spans(
        constituents, "weight", *DIMENSIONS, since=_first_price_date(prices)
    )
    members_with_pb = as_of_join(
        members, build_fundamental_spans(fundamentals, "pb_ratio"), "as_of_date"
    )
    return (
        _aggregate_member_months(
            members_with_pb.withColumn("factor_proxy", _style_band()), prices, as_of
        )
        .select("*", explode_dimensions([*DIMENSIONS, "factor_proxy"]))
        .groupBy("benchmark_id", "month", "dimension", "bucket")
        .agg(*_contribution_aggs())
    )


def build_member_monthly_returns(
    constituents: DataFrame, prices: DataFrame, as_of: date, *columns: str
) -> DataFrame:
    """Build an array of daily USD `returns` for each weighted member and `month`.

    The array is indexed by `DAYS_OF_MONTH`. An element is null if the member has no return or is
    not active on that day.
    """
    day_idx = dayofmonth("trade_date") - 1
    month = col("month")
    returns_by_day = [
        F.max(when(col("place") == i, col("return"))) for i in DAYS_OF_MONTH
    ]
    ticker_months = (
        compute_ticker_returns(prices, as_of)
        .withColumn("place", day_idx)
        .groupBy("ticker", month_start("trade_date").alias("month"))
        .agg(array(*returns_by_day).alias("returns"))
    )
    first_active = col("first_in_force")
    last_active = col("last_in_force")
    is_full_month = (first_active <= month) & (last_day(month) <= last_active)
    partial_returns = transform(
        "returns",
        lambda x, i: when(date_add(month, i).between(first_active, last_active), x),
    )
    member_returns = when(is_full_month, col("returns")).otherwise(partial_returns)
    members = build_member_spans(
        constituents, "weight", *columns, since=_first_price_date(prices)
    )
    return lookup_join(
        _explode_member_months(members, prices, as_of),
        ticker_months,
        ["ticker", "month"],
    ).select(
        "benchmark_id",
        month,
        "ticker",
        "weight",
        *columns,
        member_returns.alias("returns"),
    )


def _style_band() -> Column:
    pb_ratio = col("pb_ratio")
    return (
        when(pb_ratio >= CORE_UPPER_BOUND, "growth")
        .when(pb_ratio >= VALUE_UPPER_BOUND, "core")
        .when(pb_ratio > 0, "value")
        .otherwise("unknown")
    )


def _first_price_date(prices: DataFrame) -> Column:
    return prices.agg(F.min("trade_date")).scalar()


def _aggregate_member_months(
    members: DataFrame, prices: DataFrame, as_of: date
) -> DataFrame:
    """Compute `n_days` and `return_sum` over each weighted member's active days, per month.

    Returns are pre-aggregated by ticker and month. That makes the join about 20 times smaller than
    one at daily grain, and only spans that cover part of a month need to scan individual days.
    """
    trade_date = col("trade_date")
    ticker_months = (
        compute_ticker_returns(prices, as_of)
        .groupBy("ticker", month_start(trade_date).alias("month"))
        .agg(
            F.min(trade_date).alias("first_day"),
            F.max(trade_date).alias("last_day"),
            F.sum("return").alias("month_sum"),
            collect_list(struct(trade_date, "return")).alias("days"),
        )
    )
    first_active = col("first_in_force")
    last_active = col("last_in_force")
    is_full_month = (first_active <= col("first_day")) & (
        col("last_day") <= last_active
    )
    partial_returns = F.filter(
        "days", lambda day: day["trade_date"].between(first_active, last_active)
    )["return"]
    return (
        lookup_join(
            _explode_member_months(members, prices, as_of),
            ticker_months,
            ["ticker", "month"],
        )
        .withColumn(
            "n_days", when(is_full_month, size("days")).otherwise(size(partial_returns))
        )
        .withColumn(
            "return_sum",
            when(is_full_month, col("month_sum")).otherwise(array_sum(partial_returns)),
        )
        .filter(col("n_days") > 0)
    )


def _explode_member_months(
    members: DataFrame, prices: DataFrame, as_of: date
) -> DataFrame:
    """Explode weighted members to one row per `month` from `first_in_force` to `last_in_force`."""
    first_active = col("first_in_force")
    last_active = col("last_in_force")
    return (
        members.filter(col("weight").isNotNull())
        .withColumn("first_in_force", greatest("as_of_date", _first_price_date(prices)))
        .withColumn("last_in_force", least(date_sub("valid_until", 1), lit(as_of)))
        .filter(first_active <= last_active)
        .withColumn(
            "offset",
            explode(
                sequence(lit(0), _calendar_months_between(first_active, last_active))
            ),
        )
        .withColumn("month", add_months(month_start(first_active), col("offset")))
    )


def _calendar_months_between(start: Column, end: Column) -> Column:
    return months_between(month_start(end), month_start(start)).cast("int")


def _contribution_aggs() -> list[Column]:
    return [
        F.sum("n_days").alias("n_member_days"),
        F.sum(col("weight") * col("return_sum")).alias("contribution"),
    ]
