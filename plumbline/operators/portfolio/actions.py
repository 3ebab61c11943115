"""Suggested actions: rebalancing trades, concentration warnings and policy notes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    inline,
    lit,
    row_number,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    zip_with,
)

from plumbline.functions.numeric import nan_to_null, null_to_zero
from plumbline.functions.text import fill, format_money, format_percent
from plumbline.operators.portfolio.policies import (
    action_setting,
    asset_class_field,
    concat_arrays,
    build_portfolio_book,
)
from plumbline.operators.portfolio.valuation import (
    TOP_POSITIONS,
    position_size_order,
    value_holdings,
)

# Message templates shown to investors.
REBALANCE_MESSAGE = "{direction} approximately {amount} in {asset_class} to move toward {target} target."
CONCENTRATION_MESSAGE = (
    "Reduce {symbol} which is {weight} of the portfolio (above {limit} limit)."
)


def drifted_targets() -> Column:
    """Return the targets whose absolute drift is at least the policy's rebalance threshold.

    Evaluated on a `build_portfolio_book` row. A target with no holdings has a current weight of 0,
    and asset classes without a target are ignored.
    """

    def current_weight(target: Column) -> Column:
        class_value = asset_class_field("classes", target["asset_class"], "value")
        return null_to_zero(try_divide(class_value, "classified_value"))

    targets_with_drift = zip_with(
        "policy_targets",
        transform("policy_targets", current_weight),
        lambda target, weight: struct(
            target["asset_class"].alias("asset_class"),
            weight.alias("current_weight"),
            target["target_weight"].alias("target_weight"),
            (weight - nan_to_null(target["target_weight"])).alias("drift"),
        ),
    )
    threshold = action_setting("rebalance_threshold", 0.0)
    return F.filter(
        targets_with_drift, lambda target: F.abs(target["drift"]) >= threshold
    )


def rebalance_trades() -> Column:
    """Return `drifted_targets` with each trade's `direction`, `amount` and `message` added."""

    def build_trade(target: Column) -> Column:
        direction = when(target["drift"] > 0, "Trim").otherwise("Add")
        amount = F.abs(target["drift"]) * col("total_value")
        message = fill(
            REBALANCE_MESSAGE,
            direction=direction,
            amount=format_money(amount),
            asset_class=target["asset_class"],
            target=format_percent(target["target_weight"], 0),
        )
        trade = target.withField("direction", direction)
        return trade.withField("amount", amount).withField("message", message)

    return transform(drifted_targets(), build_trade)


def concentration_warnings() -> Column:
    """Return a warning for each of a portfolio book row's `top_positions` above the weight limit."""
    breaches = F.filter(
        "top_positions", lambda position: position["weight"] > position_limit()
    )
    return transform(breaches, _concentration_warning)


def position_limit() -> Column:
    """Return the maximum weight allowed for a single position on a portfolio book row."""
    return action_setting("max_single_position", 1.0)


def _concentration_warning(position: Column) -> Column:
    message = fill(
        CONCENTRATION_MESSAGE,
        symbol=position["symbol"],
        weight=format_percent(position["weight"]),
        limit=format_percent(position_limit(), 0),
    )
    return struct(
        *(position[name].alias(name) for name in ("rank", "symbol", "weight")),
        position_limit().alias("max_weight"),
        message.alias("message"),
    )


def planned_actions(with_payload: bool = False) -> Column:
    """Return an array of `action_type, message, seq` for a portfolio book row with top positions.

    Trades come first, then warnings, then notes. The optional `payload` holds the details as JSON.
    """

    def to_actions(action_type: str, suggestions: Column) -> Column:
        def build_action(suggestion: Column) -> Column:
            fields = [
                lit(action_type).alias("action_type"),
                suggestion["message"].alias("message"),
            ]
            if with_payload:
                fields.append(
                    to_json(suggestion.dropFields("message")).alias("payload")
                )
            return struct(*fields)

        return transform(suggestions, build_action)

    notes = transform(
        array_compact("action_templates.notes"),
        lambda note: struct(note.alias("text"), note.alias("message")),
    )
    actions = concat_arrays(
        to_actions("rebalance", rebalance_trades()),
        to_actions("concentration", concentration_warnings()),
        to_actions("note", notes),
    )
    return transform(
        actions, lambda action, i: action.withField("seq", i.cast("bigint") + 1)
    )


def build_rebalance_actions(holdings: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Return the trades that rebalance each portfolio's asset classes to their target weights."""
    return build_portfolio_book(holdings, portfolios).select(
        "portfolio_id", inline(rebalance_trades())
    )


def build_concentration_actions(
    holdings: DataFrame, portfolios: DataFrame, k: int | None = TOP_POSITIONS
) -> DataFrame:
    """Return limit breaches among each portfolio's `k` largest positions, or all if `k` is None."""
    if k is not None:
        book = build_portfolio_book(holdings, portfolios, top=k)
        return book.select("portfolio_id", inline(concentration_warnings()))
    # Rank only the breaches; the weight limit keeps each portfolio's window partition small.
    breaches = (
        value_holdings(holdings)
        .join(portfolios, "portfolio_id", "left")
        .filter(col("weight") > position_limit())
    )
    rank = row_number().over(
        Window.partitionBy("portfolio_id").orderBy(*position_size_order())
    )
    return (
        breaches.withColumn("rank", rank.cast("bigint"))
        .withColumn(
            "warning", _concentration_warning(struct("rank", "symbol", "weight"))
        )
        .select("portfolio_id", "warning.*")
    )


def build_action_plan(holdings: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Return each portfolio's suggestions, numbered in display order."""
    return (
        build_portfolio_book(holdings, portfolios, top=TOP_POSITIONS)
        .select("portfolio_id", inline(planned_actions()))
        .select("portfolio_id", "seq", "action_type", "message")
    )
