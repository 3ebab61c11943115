"""Streaming tables built from the return feeds. Each batch rewrites only the affected months."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, struct, when, year

from plumbline.functions.dates import utc_date
from plumbline.functions.numeric import is_extreme_return
from plumbline.operators.benchmarks.performance import compute_monthly_returns
from plumbline.operators.relational import get_latest_per_key
from plumbline.operators.research.coverage import compute_daily_coverage
from plumbline.operators.returns import DAY_KEY
from plumbline.session import reliable_checkpoint
from plumbline.sinks.merged import month_partition, in_month_partitions
from plumbline.sources.warehouse import Warehouse
from plumbline.streaming.base import TableStream

_DAY_KEY_SCHEMA = "benchmark_id string, trade_date date"
_USD_RETURNS_SCHEMA = f"{_DAY_KEY_SCHEMA}, total_return_usd double, fx_rate_to_usd double, load_timestamp timestamp"
_LOAD_TYPE = "struct<load_timestamp timestamp, total_return_usd double>"

_get_latest_loads = partial(
    get_latest_per_key, keys=DAY_KEY, version=["load_timestamp"]
)


class UsdReturnsStream(TableStream):
    """Upsert the latest load for each benchmark and day, regardless of arrival order."""

    name = "usd_returns"
    source = "benchmark_returns_fx"

    def __init__(self, warehouse: Warehouse, output_dir: str):
        super().__init__(warehouse, output_dir)
        self._days = self._table(
            "days", _USD_RETURNS_SCHEMA, DAY_KEY, month_partition("trade_date")
        )

    def apply(self, batch: DataFrame) -> None:
        self._days.upsert(batch, _get_latest_loads)

    def result(self) -> DataFrame:
        return self._days.read()


class MonthlyReturnsStream(TableStream):
    """Maintain monthly and month-to-date returns.

    Affected months are recomputed from daily returns, because a -100% return can't be divided out.
    """

    name = "monthly_returns"
    source = "benchmark_returns_fx"

    def __init__(self, warehouse: Warehouse, output_dir: str):
        super().__init__(warehouse, output_dir)
        schema = "benchmark_id string, month date, n_days bigint, monthly_return double"
        self._days = self._table(
            "days", _USD_RETURNS_SCHEMA, DAY_KEY, month_partition("trade_date")
        )
        self._months = self._table("months", schema, partition=year("month"))

    def apply(self, batch: DataFrame) -> None:
        affected_months = self._days.upsert(batch, _get_latest_loads)
        affected_years = {
            str(date.fromisoformat(month).year) for month in affected_months
        }
        monthly_df = compute_monthly_returns(self._days.read(affected_months))
        self._months.replace_where(
            in_month_partitions("month", affected_months), monthly_df, affected_years
        )

    def result(self) -> DataFrame:
        return self._months.read()


class ExtremeReturnAlertsStream(TableStream):
    """Maintain one alert per benchmark and day that ever had an extreme return.

    An alert is marked as resolved once the vendor corrects the value.
    """

    name = "extreme_return_alerts"
    source = "benchmark_returns_fx"

    def __init__(self, warehouse: Warehouse, output_dir: str):
        super().__init__(warehouse, output_dir)
        state_schema = f"{_DAY_KEY_SCHEMA}, newest {_LOAD_TYPE}, alert {_LOAD_TYPE}"
        # Store non-extreme days too: a correction may arrive before the value it corrects.
        self._days = self._table(
            "days", state_schema, DAY_KEY, month_partition("trade_date")
        )
        alert_fields = "alert_return double, alerted_at timestamp, current_return double, resolved boolean"
        self._alerts = self._table("alerts", f"{_DAY_KEY_SCHEMA}, {alert_fields}")

    def prepare(self, stream: DataFrame) -> DataFrame:
        load = struct("load_timestamp", "total_return_usd")
        alert = when(is_extreme_return("total_return_usd"), load)
        return stream.select(*DAY_KEY, load.alias("newest"), alert.alias("alert"))

    def apply(self, batch: DataFrame) -> None:
        agg_exprs = [F.max("newest").alias("newest"), F.min("alert").alias("alert")]
        affected_months = self._days.upsert(
            batch, lambda df: df.groupBy(*DAY_KEY).agg(*agg_exprs)
        )
        current_return = col("newest.total_return_usd")
        alerted_days_df = self._days.read(affected_months).filter(
            col("alert").isNotNull()
        )
        alerts_df = alerted_days_df.select(
            *DAY_KEY,
            col("alert.total_return_usd").alias("alert_return"),
            col("alert.load_timestamp").alias("alerted_at"),
            current_return.alias("current_return"),
            (current_return.isNull() | ~is_extreme_return(current_return)).alias(
                "resolved"
            ),
        )
        self._alerts.replace_where(
            in_month_partitions("trade_date", affected_months), alerts_df
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


class UniverseCoverageStream(TableStream):
    """Track the fraction of benchmarks that have reported, per trading day and asset class."""

    name = "universe_coverage"
    source = "benchmark_returns"

    def __init__(self, warehouse: Warehouse, output_dir: str):
        super().__init__(warehouse, output_dir)
        schema = (
            "trade_date date, asset_class string, expected bigint, actual bigint, "
            "coverage double, alert boolean"
        )
        self._reported = self._table(
            "reported", _DAY_KEY_SCHEMA, DAY_KEY, month_partition("trade_date")
        )
        self._coverage = self._table("coverage", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*DAY_KEY)

    def apply(self, batch: DataFrame) -> None:
        affected_months = self._reported.add_distinct(batch)
        universe_df = self._warehouse.table("benchmark_universe")
        coverage_df = compute_daily_coverage(
            universe_df, self._reported.read(affected_months)
        )
        self._coverage.replace_where(
            in_month_partitions("trade_date", affected_months), coverage_df
        )

    def result(self) -> DataFrame:
        return self._coverage.read()


class FeedFreshnessStream(TableStream):
    """Track each benchmark's latest date, row count, maximum delivery delay and staleness.

    Counts aren't idempotent on replay, so this job keeps them in Spark's state store, one small
    row per benchmark. It uses complete output mode because a new date changes every benchmark's lag.
    """

    name = "feed_freshness"
    source = "benchmark_returns_fx"
    output_mode = "complete"

    def __init__(self, warehouse: Warehouse, output_dir: str):
        super().__init__(warehouse, output_dir)
        schema = (
            "benchmark_id string, latest_date date, rows_loaded bigint, last_load timestamp, "
            "max_delay_days bigint, lag_days bigint, stale boolean"
        )
        self._freshness = self._table("freshness", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy("benchmark_id").agg(
            F.max("trade_date").alias("latest_date"),
            count("*").alias("rows_loaded"),
            F.max("load_timestamp").alias("last_load"),
            F.max(datediff(utc_date("load_timestamp"), "trade_date")).alias(
                "max_delay_days"
            ),
        )

    def apply(self, batch: DataFrame) -> None:
        feed_stats_df = reliable_checkpoint(batch)
        universe_df = self._warehouse.table("benchmark_universe")
        lag_limits_df = universe_df.groupBy("benchmark_id").agg(
            F.min("max_lag_days").alias("max_lag_days")
        )
        global_latest_date = feed_stats_df.agg(F.max("latest_date")).scalar()
        self._freshness.replace(
            feed_stats_df.withColumn(
                "lag_days", datediff(global_latest_date, "latest_date")
            )
            .join(lag_limits_df, "benchmark_id", "left")
            .withColumn("stale", col("lag_days") > col("max_lag_days"))
        )

    def result(self) -> DataFrame:
        return self._freshness.read()
