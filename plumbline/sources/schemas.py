"""Input table declarations and schema enforcement."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()


class MissingColumnError(ValueError):
    """Raised when a stored table is missing a column from its declared schema."""

    def __init__(self, table: str, columns: list[str]):
        super().__init__(f"{table} lacks the declared columns: {', '.join(columns)}")


@dataclass(frozen=True)
class TableSpec:
    """A table declaration. `key` is the logical primary key; storage does not enforce it."""

    name: str
    description: str
    key: tuple[str, ...]
    schema: StructType

    @property
    def grain(self) -> str:
        return "one row per " + " per ".join(self.key)


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _struct_array_type(**fields: DataType) -> ArrayType:
    return ArrayType(_struct_type(**fields))


MARKET_TABLES = (
    TableSpec(
        "benchmark_master",
        "Names and tags of all known indices and funds.",
        ("benchmark_id",),
        _struct_type(
            benchmark_id=STRING,
            benchmark_name=STRING,
            currency=STRING,
            region=STRING,
            provider=STRING,
            inception_date=DATE,
        ),
    ),
    TableSpec(
        "benchmark_returns",
        "Daily returns in local currency. A later vendor batch revises an earlier one.",
        ("benchmark_id", "trade_date"),
        _struct_type(
            trade_date=DATE,
            benchmark_id=STRING,
            total_return_local=DOUBLE,
            fx_rate_to_usd=DOUBLE,
            vendor_batch_id=STRING,
        ),
    ),
    TableSpec(
        "benchmark_returns_fx",
        "Daily returns in USD. A later load revises an earlier one.",
        ("benchmark_id", "trade_date"),
        _struct_type(
            trade_date=DATE,
            benchmark_id=STRING,
            total_return_usd=DOUBLE,
            fx_rate_to_usd=DOUBLE,
            load_timestamp=TIMESTAMP,
        ),
    ),
    TableSpec(
        "benchmark_constituents",
        "The members of each benchmark at each rebalance, with weights and tags.",
        ("benchmark_id", "ticker", "as_of_date"),
        _struct_type(
            as_of_date=DATE,
            next_rebalance_date=DATE,
            benchmark_id=STRING,
            ticker=STRING,
            weight=DOUBLE,
            sector=STRING,
            country=STRING,
            currency=STRING,
        ),
    ),
    TableSpec(
        "constituent_fundamentals",
        "Valuation and quality ratios of each ticker by fiscal period.",
        ("ticker", "period_end_date"),
        _struct_type(
            ticker=STRING,
            period_end_date=DATE,
            pe_ratio=DOUBLE,
            pb_ratio=DOUBLE,
            dividend_yield=DOUBLE,
            revenue_growth=DOUBLE,
            sector=STRING,
            country=STRING,
            source=STRING,
        ),
    ),
    TableSpec(
        "prices_snapshots",
        "Daily prices of tickers and funds in local currency.",
        ("ticker", "trade_date"),
        _struct_type(
            trade_date=DATE,
            ticker=STRING,
            close_price=DOUBLE,
            volume=DOUBLE,
            adjusted_close=DOUBLE,
            fx_rate_to_usd=DOUBLE,
            vendor_batch_id=STRING,
        ),
    ),
)

RESEARCH_TABLES = (
    TableSpec(
        "benchmark_universe",
        "The configured members of each asset class. A null id marks an empty class.",
        ("entry_id",),
        _struct_type(
            entry_id=BIGINT,
            asset_class=STRING,
            benchmark_id=STRING,
            frequency=STRING,
            max_lag_days=INT,
        ),
    ),
    TableSpec(
        "return_files",
        "Raw vendor CSV files that are waiting to be loaded.",
        ("file_id",),
        _struct_type(
            file_id=BIGINT, file_name=STRING, received_at=TIMESTAMP, csv_text=STRING
        ),
    ),
    TableSpec(
        "benchmark_target_weights",
        "Approved member weights. A list holds until the benchmark's next replaces it whole.",
        ("benchmark_id", "effective_date", "ticker"),
        _struct_type(
            effective_date=DATE,
            benchmark_id=STRING,
            ticker=STRING,
            target_weight=DOUBLE,
        ),
    ),
    TableSpec(
        "saa_base_weights",
        "Strategic base allocations by version, with the range allowed for each class.",
        ("base_saa_id", "effective_date", "asset_class"),
        _struct_type(
            base_saa_id=STRING,
            effective_date=DATE,
            asset_class=STRING,
            base_weight=DOUBLE,
            min_weight=DOUBLE,
            max_weight=DOUBLE,
        ),
    ),
)

HOUSEHOLD_TABLES = (
    TableSpec(
        "portfolios",
        "The owner, goal and policy of each portfolio. Lists keep their document order.",
        ("portfolio_id",),
        _struct_type(
            portfolio_id=BIGINT,
            user_id=BIGINT,
            user_profile=_struct_type(
                risk_tolerance=STRING, investment_horizon_years=INT, objective=STRING
            ),
            goal_amount=DOUBLE,
            policy_targets=_struct_array_type(asset_class=STRING, target_weight=DOUBLE),
            expected_returns=_struct_array_type(
                asset_class=STRING, annual_return=DOUBLE
            ),
            stress_tests=_struct_array_type(
                scenario=STRING,
                description=STRING,
                shocks=_struct_array_type(asset_class=STRING, shock=DOUBLE),
            ),
            action_templates=_struct_type(
                rebalance_threshold=DOUBLE,
                max_single_position=DOUBLE,
                monthly_contribution=DOUBLE,
                notes=ArrayType(STRING),
            ),
        ),
    ),
    TableSpec(
        "holdings",
        "Current positions, one per lot, priced in USD.",
        ("holding_id",),
        _struct_type(
            holding_id=BIGINT,
            portfolio_id=BIGINT,
            symbol=STRING,
            quantity=DOUBLE,
            price=DOUBLE,
            asset_class=STRING,
            theme=STRING,
            beta=DOUBLE,
            duration=DOUBLE,
            unit_cost=DOUBLE,
        ),
    ),
    TableSpec(
        "broker_imports",
        "Raw CSV or JSON broker exports, each listing a whole portfolio.",
        ("import_id",),
        _struct_type(
            import_id=BIGINT,
            portfolio_id=BIGINT,
            broker=STRING,
            received_at=TIMESTAMP,
            payload_format=STRING,
            payload=STRING,
        ),
    ),
    TableSpec(
        "action_events",
        "The change log of suggested actions.",
        ("event_id",),
        _struct_type(
            event_id=BIGINT,
            action_id=STRING,
            user_id=BIGINT,
            action_type=STRING,
            payload=STRING,
            status=STRING,
            created_at=TIMESTAMP,
        ),
    ),
    TableSpec(
        "household_documents",
        "Raw JSON documents of new households, each with its positions and its policy.",
        ("portfolio_id",),
        _struct_type(portfolio_id=BIGINT, user_id=BIGINT, document=STRING),
    ),
)

TABLES = {
    spec.name: spec for spec in MARKET_TABLES + RESEARCH_TABLES + HOUSEHOLD_TABLES
}


def require_columns(
    table: str, expected_cols: list[str], actual_cols: list[str]
) -> None:
    """Raise `MissingColumnError` if an expected column is absent, ignoring the actual names' case."""
    present = {name.lower() for name in actual_cols}
    missing = [name for name in expected_cols if name not in present]
    if missing:
        raise MissingColumnError(table, missing)


def conform_to_schema(df: DataFrame, table: str, keep_nan: bool = False) -> DataFrame:
    """Select and cast columns to match the table's declared schema exactly.

    The feeds use NaN for missing values, but Spark sorts NaN above every number and propagates it
    through sums. Unless `keep_nan` is set, it is replaced with null, which the operators rely on.
    NaNs inside arrays are kept, because rebuilding an array costs more than checking the few
    elements that are used.
    """

    def build_field_exprs(
        prefix: str, source: StructType, target: StructType, replace_nan: bool
    ) -> list[str]:
        require_columns(table, target.names, source.names)
        source_by_name = {field.name.lower(): field for field in source}
        field_pairs = [(source_by_name[field.name], field) for field in target]
        return [
            f"{build_cast_expr(f'{prefix}`{src.name}`', src.dataType, dst.dataType, replace_nan)} AS {dst.name}"
            for src, dst in field_pairs
        ]

    def build_cast_expr(
        expr: str, source: DataType, target: DataType, replace_nan: bool
    ) -> str:
        replace_nan = (
            replace_nan
            and target.typeName() != "array"
            and "double" in target.simpleString()
        )
        if source.simpleString() == target.simpleString() and not replace_nan:
            return expr
        if isinstance(source, StructType) and isinstance(target, StructType):
            return f"struct({', '.join(build_field_exprs(f'{expr}.', source, target, replace_nan))})"
        if isinstance(source, ArrayType) and isinstance(target, ArrayType):
            element_expr = build_cast_expr(
                "item", source.elementType, target.elementType, replace_nan
            )
            return f"transform({expr}, item -> {element_expr})"
        cast_expr = f"CAST({expr} AS {target.simpleString()})"
        return (
            f"nanvl({cast_expr}, NULL)"
            if replace_nan and target == DOUBLE
            else cast_expr
        )

    return df.selectExpr(
        *build_field_exprs("", df.schema, TABLES[table].schema, not keep_nan)
    )
