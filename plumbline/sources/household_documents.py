"""Bulk parsing of raw household documents into typed tables, tolerating malformed input.

The document layout matches `plumbline.sources.documents`. Here, a value that is absent, null or of
the wrong JSON type is parsed as null. `from_json` alone would coerce a quoted number to a number,
so values are extracted from variants, which preserve the JSON type. Variants sort object keys,
however, so key order is recovered from the raw JSON text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    from_json,
    isnull,
    lit,
    map_entries,
    posexplode,
    schema_of_variant,
    shiftleft,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from plumbline.functions.parsing import parse_json_object
from plumbline.operators.relational import repartition_for_compute
from plumbline.sources.schemas import conform_to_schema

OK = "ok"
NO_HOLDINGS = "no_holdings"
UNREADABLE = "unreadable"

# A holding ID is the portfolio ID shifted left by this many bits, plus the holding's list index.
_HOLDING_INDEX_BITS = 28
_RAW_MAPPINGS_SCHEMA = (
    "policy_targets string, expected_returns string, stress_tests string"
)


def parse_household_documents(documents: DataFrame) -> DataFrame:
    """Parse each document into a `status`, a `holdings` array and typed settings columns.

    The status is 'unreadable' unless the document is exactly one valid JSON object, and
    'no_holdings' unless `portfolio.holdings` is an array containing at least one object. Only
    rejected rows retain the raw `document`.
    """
    # The raw mapping strings are null unless the whole document is a single JSON value.
    raw_mappings = parse_json_object("document", _RAW_MAPPINGS_SCHEMA)
    sections = when(col("texts").isNotNull(), _fields(try_parse_json("document")))
    raw_holdings = _variant_to_array(_fields(col("sections")["portfolio"])["holdings"])
    holdings = transform(
        array_compact(transform(raw_holdings, _fields)), _parse_holding
    )
    status = (
        when(isnull("sections"), UNREADABLE)
        .when(array_size("holdings") > 0, OK)
        .otherwise(NO_HOLDINGS)
    )
    return (
        repartition_for_compute(documents, "portfolio_id")
        .withColumn("texts", raw_mappings)
        .withColumn("sections", sections)
        .withColumns(
            {"holdings": holdings, **_parse_settings(col("sections"), col("texts"))}
        )
        .withColumn("status", status)
        .withColumn("document", when(col("status") != OK, col("document")))
        .drop("texts", "sections")
    )


def get_parsed_holdings(parsed: DataFrame) -> DataFrame:
    """Return the `holdings` table for valid documents. IDs increase in document order."""
    exploded = parsed.select(
        "portfolio_id", posexplode("holdings").alias("at", "holding")
    )
    holding_id = (shiftleft("portfolio_id", _HOLDING_INDEX_BITS) + col("at")).alias(
        "holding_id"
    )
    null_cost = lit(None).alias("unit_cost")
    return conform_to_schema(
        exploded.select(holding_id, "portfolio_id", "holding.*", null_cost), "holdings"
    )


def get_parsed_portfolios(parsed: DataFrame) -> DataFrame:
    """Return the `portfolios` table for valid documents. Mappings are arrays in document order."""
    valid = parsed.filter(col("status") == OK)
    return conform_to_schema(valid.withColumn("goal_amount", lit(None)), "portfolios")


def get_rejected_documents(parsed: DataFrame) -> DataFrame:
    """Return the rejected documents with their raw text and rejection `reason`."""
    rejected = parsed.filter(col("status") != OK)
    return rejected.select(
        "portfolio_id", "user_id", "document", col("status").alias("reason")
    )


def _parse_holding(fields: Column) -> Column:
    string_cols = (
        _variant_to_string(fields[name]).alias(name)
        for name in ("symbol", "asset_class", "theme")
    )
    numeric_fields = ("quantity", "price", "beta", "duration")
    return struct(
        *string_cols,
        *(_variant_to_double(fields[name]).alias(name) for name in numeric_fields),
    )


def _parse_settings(sections: Column, raw_mappings: Column) -> dict[str, Column]:
    profile = _fields(sections["user_profile"])
    templates = _fields(sections["action_templates"])
    horizon_years = _variant_to_double(profile["investment_horizon_years"])
    numeric_fields = (
        "rebalance_threshold",
        "max_single_position",
        "monthly_contribution",
    )

    def parse_class_entries(
        mapping: Column, raw_json: Column, value_field: str
    ) -> Column:
        def parse_entry(name: Column, value: Column, _: Column) -> Column:
            return struct(
                name.alias("asset_class"), _variant_to_double(value).alias(value_field)
            )

        return _parse_ordered_entries(mapping, raw_json, parse_entry)

    def parse_scenario(name: Column, value: Column, raw_json: Column) -> Column:
        fields = _fields(value)
        shocks_json = from_json(raw_json, "shocks string")["shocks"]
        return struct(
            name.alias("scenario"),
            _variant_to_string(fields["description"]).alias("description"),
            parse_class_entries(fields["shocks"], shocks_json, "shock").alias("shocks"),
        )

    def get_section(name: str) -> tuple[Column, Column]:
        return sections[name], raw_mappings[name]

    def try_parse_scenario(name: Column, value: Column, raw_json: Column) -> Column:
        return when(_fields(value).isNotNull(), parse_scenario(name, value, raw_json))

    return {
        "user_profile": struct(
            _variant_to_string(profile["risk_tolerance"]).alias("risk_tolerance"),
            when(horizon_years % 1 == 0, horizon_years.try_cast("int")).alias(
                "investment_horizon_years"
            ),
            _variant_to_string(profile["objective"]).alias("objective"),
        ),
        "policy_targets": parse_class_entries(
            *get_section("policy_targets"), "target_weight"
        ),
        "expected_returns": parse_class_entries(
            *get_section("expected_returns"), "annual_return"
        ),
        "stress_tests": array_compact(
            _parse_ordered_entries(*get_section("stress_tests"), try_parse_scenario)
        ),
        "action_templates": struct(
            *(
                _variant_to_double(templates[name]).alias(name)
                for name in numeric_fields
            ),
            transform(_variant_to_array(templates["notes"]), _variant_to_string).alias(
                "notes"
            ),
        ),
    }


def _parse_ordered_entries(
    mapping: Column, raw_json: Column, parse_entry: Callable[..., Column]
) -> Column:
    """Apply `parse_entry(key, value, raw_value)` in document order; return null for a non-object."""
    fields = _fields(mapping)
    raw_entries = map_entries(from_json(raw_json, "map<string, string>"))
    entries = transform(
        raw_entries, lambda kv: parse_entry(kv["key"], fields[kv["key"]], kv["value"])
    )
    return when(fields.isNotNull(), entries)


def _fields(value: Column) -> Column:
    return try_variant_get(value, "$", "map<string, variant>")


def _variant_to_array(value: Column) -> Column:
    return try_variant_get(value, "$", "array<variant>")


def _variant_to_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def _variant_to_double(value: Column) -> Column:
    number = value.try_cast("double")
    is_number = ~schema_of_variant(value).isin("STRING", "BOOLEAN")
    return when(is_number & (F.abs(number) < float("inf")), number)
