"""Action queue state derived from the change log, response metrics and new suggestions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    to_json,
    unix_micros,
    when,
)

from plumbline.functions.dates import MICROS_PER_HOUR, utc_date, utc_midnight
from plumbline.functions.parsing import parse_json_object
from plumbline.functions.text import deterministic_uuid
from plumbline.operators.portfolio.actions import rebalance_trades
from plumbline.operators.portfolio.policies import build_portfolio_book
from plumbline.operators.relational import lookup_join

OPEN_STATUSES = ("suggested", "deferred", "accepted", "queued")
RESPONSE_STATUSES = ("accepted", "deferred")
STATE_FIELDS = ("user_id", "action_type", "status", "payload")

ACTION_SCHEMA = (
    "action_id string, user_id bigint, action_type string, status string, payload string, "
    "created_at timestamp, updated_at timestamp, n_events bigint"
)

_IDS_PER_ROW = 1 << 16


def _event_order(condition: Column | None = None) -> Column:
    """Return the event sort key. `max_by` and `min_by` skip events that fail `condition`."""
    sort_key = struct("created_at", "event_id")
    return sort_key if condition is None else when(condition, sort_key)


def compute_action_states(events: DataFrame) -> DataFrame:
    """Return one row per action with the latest non-null value of each field."""
    return _aggregate_states(_tag_values_with_event_order(events))


def compute_partial_states(events: DataFrame) -> DataFrame:
    """Aggregate a batch of events into partial action states for `merge_partial_states`.

    Event ids are retained to deduplicate events across batches. Each action gets one row per
    event id range, which bounds the row size.
    """
    id_range = floor(col("event_id") / _IDS_PER_ROW).alias("id_range")
    event_ids = collect_set("event_id").alias("event_ids")
    return (
        _tag_values_with_event_order(events)
        .groupBy("action_id", id_range)
        .agg(*_ends(), event_ids)
        .drop("id_range")
    )


def merge_partial_states(partial_states: DataFrame) -> DataFrame:
    """Merge possibly overlapping partial states into the `compute_action_states` result."""
    return _aggregate_states(
        partial_states.withColumn("event_id", explode("event_ids"))
    )


def _tag_values_with_event_order(events: DataFrame) -> DataFrame:
    """Wrap each non-null state field in a struct that sorts by event order."""
    tagged_fields = {
        name: when(isnotnull(name), _event_order().withField("value", col(name)))
        for name in STATE_FIELDS
    }
    return events.withColumns({**tagged_fields, "updated_at": col("created_at")})


def _ends() -> list[Column]:
    latest = [F.max(name).alias(name) for name in (*STATE_FIELDS, "updated_at")]
    return [*latest, F.min("created_at").alias("created_at")]


def _aggregate_states(tagged_events: DataFrame) -> DataFrame:
    n_events = count_distinct("event_id").alias("n_events")
    values = (col(name)["value"].alias(name) for name in STATE_FIELDS)
    states = tagged_events.groupBy("action_id").agg(*_ends(), n_events)
    return states.select("action_id", *values, "created_at", "updated_at", "n_events")


def summarize_action_responses(events: DataFrame, within_hours: int = 168) -> DataFrame:
    """Return counts of timely acceptances and deferrals, and mean response time, by day and type."""
    return compute_response_rates(compute_suggestion_outcomes(events, within_hours))


def compute_suggestion_outcomes(
    events: DataFrame, within_hours: int = 168
) -> DataFrame:
    """Return each suggestion's day and type, and its first timely response's `status` and `hours`."""
    suggestion = struct(col("created_at").alias("suggested_at"), "action_type")
    suggestions = (
        events.filter(col("status") == "suggested")
        .groupBy("action_id")
        .agg(min_by(suggestion, _event_order()).alias("first"))
        .select("action_id", "first.*")
    )
    hours = (unix_micros("created_at") - unix_micros("suggested_at")) / MICROS_PER_HOUR
    response_events = events.filter(col("status").isin(*RESPONSE_STATUSES)).drop(
        "action_type"
    )
    responses = (
        lookup_join(response_events, suggestions, "action_id")
        .withColumn("hours", hours)
        .filter(col("hours").between(0, within_hours))
        .groupBy("action_id")
        .agg(min_by(struct("status", "hours"), _event_order()).alias("response"))
    )
    return suggestions.join(responses, "action_id", "left").select(
        "action_id",
        utc_date("suggested_at").alias("suggested_on"),
        coalesce("action_type", lit("unknown")).alias("action_type"),
        "response.*",
    )


def compute_response_rates(outcomes: DataFrame) -> DataFrame:
    """Aggregate `compute_suggestion_outcomes` rows into response metrics by day and action type."""
    return outcomes.groupBy("suggested_on", "action_type").agg(
        count("*").alias("n_suggested"),
        *(
            count_if(col("status") == status).alias(f"n_{status}")
            for status in RESPONSE_STATUSES
        ),
        avg("hours").alias("mean_response_hours"),
    )


def match_suggestions(
    holdings: DataFrame, portfolios: DataFrame, queue: DataFrame
) -> DataFrame:
    """Match each current rebalancing trade to the user's open action for that trade, if any."""
    join_keys = ["user_id", "asset_class", "direction"]
    open_trades = (
        queue.filter(
            (col("action_type") == "rebalance") & col("status").isin(*OPEN_STATUSES)
        )
        .select(
            "user_id",
            "action_id",
            inline(
                array(
                    parse_json_object("payload", "asset_class string, direction string")
                )
            ),
        )
        .groupBy(*join_keys)
        .agg(F.min("action_id").alias("open_action_id"))
    )
    trades = build_portfolio_book(holdings, portfolios).select(
        "portfolio_id", "user_id", inline(rebalance_trades())
    )
    outcome = when(col("open_action_id").isNull(), "inserted").otherwise("already_open")
    return lookup_join(trades, open_trades, join_keys, "left").select(
        "portfolio_id",
        "asset_class",
        "user_id",
        "direction",
        "amount",
        "open_action_id",
        outcome.alias("outcome"),
    )


def build_suggested_actions(matches: DataFrame, as_of: date) -> DataFrame:
    """Build queue rows for the `match_suggestions` results that have no open action."""
    trade_key = ["portfolio_id", "asset_class", "direction"]
    return matches.filter(col("open_action_id").isNull()).select(
        deterministic_uuid(lit(as_of), *trade_key).alias("action_id"),
        "user_id",
        lit("rebalance").alias("action_type"),
        lit("suggested").alias("status"),
        to_json(struct(*trade_key, "amount")).alias("payload"),
        utc_midnight(lit(as_of)).alias("created_at"),
        utc_midnight(lit(as_of)).alias("updated_at"),
        lit(0).cast("bigint").alias("n_events"),
    )
