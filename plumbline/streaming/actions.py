"""Streaming tables built from the action change log. Neither job rereads earlier source events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, inline, isnotnull, struct

from plumbline.functions.dates import month_start, utc_date
from plumbline.operators.portfolio.action_log import (
    RESPONSE_STATUSES,
    merge_partial_states,
    compute_partial_states,
    compute_response_rates,
    compute_suggestion_outcomes,
)
from plumbline.session import reliable_checkpoint, create_empty_df
from plumbline.sources.schemas import TABLES
from plumbline.sources.warehouse import Warehouse
from plumbline.streaming.base import TableStream


class ActionQueueStream(TableStream):
    """Maintains the current state of every action.

    Each micro-batch appends partial states computed from its own events. These are merged on read.
    """

    name = "action_states"
    source = "action_events"

    def __init__(self, warehouse: Warehouse, output_dir: str):
        super().__init__(warehouse, output_dir)
        empty_events = create_empty_df(
            warehouse.spark, TABLES[self.source].schema.toDDL()
        )
        schema = compute_partial_states(empty_events).schema.toNullable().toDDL()
        self._actions = self._journal("actions", schema)

    def apply(self, batch: DataFrame) -> None:
        self._actions.append(compute_partial_states(batch))

    def result(self) -> DataFrame:
        return merge_partial_states(self._actions.rows())


class ActionResponsesStream(TableStream):
    """Counts the suggestions that users accepted or deferred within a week, by day and action type.

    A late-arriving suggestion can change which response counts, so Spark's state store keeps each
    action's distinct suggestions and responses and emits the full set whenever one is added.
    """

    name = "action_responses"
    source = "action_events"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse, output_dir: str):
        super().__init__(warehouse, output_dir)
        key_ddl = "suggested_on date, action_type string"
        outcome_ddl = (
            f"{key_ddl}, action_id string, status string, hours double, month date"
        )
        self._outcomes = self._journal("outcomes", outcome_ddl, ["month"])
        counts_ddl = "n_suggested bigint, n_accepted bigint, n_deferred bigint"
        self._responses = self._table(
            "responses", f"{key_ddl}, {counts_ddl}, mean_response_hours double"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        event = struct("event_id", "action_type", "status", "created_at")
        relevant_events = stream.filter(
            col("status").isin("suggested", *RESPONSE_STATUSES)
        )
        return relevant_events.groupBy("action_id").agg(
            collect_set(event).alias("events")
        )

    def apply(self, batch: DataFrame) -> None:
        events = reliable_checkpoint(batch.select("action_id", inline("events")))
        # A late-arriving suggestion with an earlier timestamp can move an action to another day.
        # The left join leaves a tombstone (null `action_type`) on each of the action's other days.
        suggested_on = utc_date("created_at").alias("suggested_on")
        suggestions = (
            events.filter(col("status") == "suggested")
            .select(suggested_on, "action_id")
            .distinct()
        )
        outcomes = suggestions.join(
            compute_suggestion_outcomes(events), suggestions.columns, "left"
        )
        self._outcomes.append(outcomes.withColumn("month", month_start("suggested_on")))

        affected_days = [
            day for (day,) in suggestions.select("suggested_on").distinct().collect()
        ]
        is_affected = col("suggested_on").isin(affected_days)
        latest_outcomes = self._outcomes.latest(["month", *suggestions.columns])
        latest_outcomes = latest_outcomes.filter(
            col("month").isin({day.replace(day=1) for day in affected_days})
        )
        active_outcomes = latest_outcomes.filter(is_affected & isnotnull("action_type"))
        self._responses.replace_where(
            is_affected, compute_response_rates(active_outcomes)
        )

    def result(self) -> DataFrame:
        return self._responses.read()
