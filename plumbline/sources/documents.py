"""Build tables from hand-written configuration: household documents and the research universe.

A household document describes one portfolio, using mappings where the tables use arrays::

    {"user_profile": {"risk_tolerance": "moderate", "investment_horizon_years": 10},
     "portfolio": {"holdings": [{"symbol": "ABC", "quantity": 5, "price": 20, ...}]},
     "policy_targets": {"equities": 0.6, "bonds": 0.4},
     "expected_returns": {"equities": 0.06},
     "stress_tests": {"selloff": {"description": "...", "shocks": {"default": -0.1}}},
     "action_templates": {"rebalance_threshold": 0.02, "notes": ["..."]}}
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    map_entries,
    posexplode,
    struct,
    transform,
)

from plumbline.session import create_config_df
from plumbline.sources.schemas import TABLES, conform_to_schema

# A holding's ID is its portfolio ID times this value, plus its index in the document.
HOLDING_IDS_PER_DOCUMENT = 1 << 28

_HOLDINGS_SCHEMA = """
    portfolio struct<holdings array<struct<
        symbol string, quantity double, price double, asset_class string, theme string,
        beta double, duration double, unit_cost double>>>
"""
_POLICY_SCHEMA = """
    user_profile struct<risk_tolerance string, investment_horizon_years int, objective string>,
    goal_amount double,
    policy_targets map<string, double>,
    expected_returns map<string, double>,
    stress_tests map<string, struct<description string, shocks map<string, double>>>,
    action_templates struct<rebalance_threshold double, max_single_position double,
        monthly_contribution double, notes array<string>>
"""


def document_holdings(documents_df: DataFrame) -> DataFrame:
    """Build the `holdings` table from rows of `portfolio_id` and a JSON `document`."""
    holdings = _parse_json_strict(_HOLDINGS_SCHEMA)["portfolio"]["holdings"]
    holding_id = col("portfolio_id").cast("bigint") * HOLDING_IDS_PER_DOCUMENT + col(
        "at"
    )
    exploded_df = documents_df.select(
        "portfolio_id", posexplode(holdings).alias("at", "holding")
    )
    return conform_to_schema(
        exploded_df.select("*", "holding.*", holding_id.alias("holding_id")), "holdings"
    )


def document_portfolios(documents_df: DataFrame) -> DataFrame:
    """Build the `portfolios` table from rows of `portfolio_id, user_id` and a JSON `document`."""

    def to_scenario_struct(entry: Column) -> Column:
        return struct(
            entry["key"].alias("scenario"),
            entry["value"]["description"].alias("description"),
            _map_to_class_entries(entry["value"]["shocks"], "shock").alias("shocks"),
        )

    parsed_df = documents_df.select(
        "portfolio_id", "user_id", inline(array(_parse_json_strict(_POLICY_SCHEMA)))
    )
    array_cols = {
        "policy_targets": _map_to_class_entries("policy_targets", "target_weight"),
        "expected_returns": _map_to_class_entries("expected_returns", "annual_return"),
        "stress_tests": transform(map_entries("stress_tests"), to_scenario_struct),
    }
    return conform_to_schema(parsed_df.withColumns(array_cols), "portfolios")


def build_household_tables(
    spark: SparkSession, households: Sequence[Mapping]
) -> dict[str, DataFrame]:
    """Build `holdings` and `portfolios` from a few parsed documents, assigning IDs from 1."""
    rows = [
        {
            "portfolio_id": household_id,
            "user_id": household_id,
            "document": json.dumps(household, default=str),
        }
        for household_id, household in enumerate(households, start=1)
    ]
    documents_df = create_config_df(spark, rows)
    return {
        "holdings": document_holdings(documents_df),
        "portfolios": document_portfolios(documents_df),
    }


def _parse_json_strict(schema: str) -> Column:
    """Parse `document` in FAILFAST mode, so hand-editing errors fail instead of becoming null."""
    return from_json("document", schema, {"mode": "FAILFAST"})


def _map_to_class_entries(map_col: Column | str, value_field: str) -> Column:
    return transform(
        map_entries(map_col),
        lambda entry: struct(
            entry["key"].alias("asset_class"), entry["value"].alias(value_field)
        ),
    )


def build_universe_table(
    spark: SparkSession, asset_classes: Mapping[str, Mapping]
) -> DataFrame:
    """The `benchmark_universe` table from a mapping of asset classes.

    Each class has a `universe` list of ids, and optionally `frequency` and `max_lag_days`.
    """
    entries = [
        (asset_class, member_id, config.get("frequency"), config.get("max_lag_days"))
        for asset_class, config in asset_classes.items()
        for member_id in config.get("universe") or [None]
    ]
    rows = [(entry_id, *entry) for entry_id, entry in enumerate(entries, start=1)]
    return spark.createDataFrame(rows, TABLES["benchmark_universe"].schema)
