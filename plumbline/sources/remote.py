"""Reads from a remote SQL warehouse over JDBC."""

import os
import string
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import reduce
from itertools import takewhile
from operator import or_

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit

from plumbline.operators.returns import scan_benchmark_returns, standardize_returns

# Pushdown limits: the longest IN list all common databases accept, and the IN lists per query.
MAX_PUSHED_IDS = 1000
MAX_PUSHED_LISTS = 10

_ENV_PREFIX = "PLUMBLINE_JDBC_"
_BOUNDARY_CHARS = string.digits + string.ascii_uppercase + string.ascii_lowercase


@dataclass(frozen=True)
class RemoteWarehouse:
    """Connection settings for a remote database, including its daily returns table.

    `options` holds Spark's JDBC options and the database's connection properties: `url`, `user`,
    `password`, `role` and so on.
    """

    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    returns_table: str = "BENCHMARK_RETURNS"
    date_column: str = "AS_OF_DATE"
    max_connections: int = 8
    fetch_size: int = 10_000

    def with_environment(
        self, environ: Mapping[str, str] = os.environ
    ) -> "RemoteWarehouse":
        """Return a copy with options overridden by `PLUMBLINE_JDBC_<OPTION>` environment variables."""
        options = dict(self.options)
        original_names = {name.lower(): name for name in self.options}
        for env_var, value in environ.items():
            if env_var.startswith(_ENV_PREFIX):
                name = env_var.removeprefix(_ENV_PREFIX).lower()
                options[original_names.get(name, name)] = value
        return replace(self, options=options)

    def table(
        self,
        spark: SparkSession,
        name: str,
        split_by: str | None = None,
        through: date | None = None,
    ) -> DataFrame:
        """Read a remote table in parallel, range-partitioned on a date, numeric or string column.

        `through` does not filter rows. It only caps the upper bound, so that partitions stay
        balanced when the caller filters out later rows.
        """
        reader = self._reader(spark, name)
        if split_by is None:
            return reader.load()
        bounds_query = f"(SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM {name}) extremes"
        min_value, max_value = self._reader(spark, bounds_query).load().first()
        if min_value is None:
            return reader.load()
        if isinstance(min_value, str):
            url = next(
                value
                for option, value in self.options.items()
                if option.lower() == "url"
            )
            predicates = _build_string_range_predicates(
                split_by, min_value, max_value, self.max_connections
            )
            return reader.jdbc(url, name, predicates=predicates)
        return reader.options(
            partitionColumn=split_by,
            lowerBound=str(min_value),
            upperBound=str(max(min_value, min(max_value, through or max_value))),
            numPartitions=self.max_connections,
        ).load()

    def _reader(self, spark: SparkSession, table: str) -> DataFrameReader:
        options = {"fetchsize": self.fetch_size, **self.options, "dbtable": table}
        return spark.read.format("jdbc").options(**options)


def _build_string_range_predicates(
    column: str, min_value: str, max_value: str, max_partitions: int
) -> list[str]:
    """Build up to `max_partitions` predicates; each row matches exactly one under any collation.

    Boundaries split on the first character after the common prefix of the minimum and maximum.
    They contain only letters and digits, so no value needs SQL escaping.
    """
    prefix = "".join(
        takewhile(
            _BOUNDARY_CHARS.__contains__, os.path.commonprefix([min_value, max_value])
        )
    )
    candidates = [
        prefix + char
        for char in _BOUNDARY_CHARS
        if min_value < prefix + char <= max_value
    ]
    bounds = sorted(
        {
            candidates[len(candidates) * i // max_partitions]
            for i in range(1, max_partitions)
            if candidates
        }
    )
    if not bounds:
        return ["1 = 1"]
    lower_predicates = [f"{column} >= '{bound}'" for bound in bounds]
    first, *rest = (
        " AND ".join([*lower_predicates[:i], f"{column} < '{bound}'"])
        for i, bound in enumerate(bounds)
    )
    return [f"{first} OR {column} IS NULL", *rest, " AND ".join(lower_predicates)]


def fetch_returns(
    remote: RemoteWarehouse, universe: DataFrame, as_of: date
) -> DataFrame:
    """Fetch remote returns through `as_of` in the `benchmark_returns` schema, for research runs.

    Only benchmarks in the universe are included. The date filter is pushed down to the database,
    as is the ID filter if it fits in `MAX_PUSHED_LISTS` IN lists. A larger universe is filtered in
    Spark with a semi join.
    """
    source = remote.table(
        universe.sparkSession, remote.returns_table, remote.date_column, as_of
    )
    returns = standardize_returns(source, columns={"as_of_date": remote.date_column})
    universe_ids = universe.select("benchmark_id").dropna()
    max_ids = MAX_PUSHED_LISTS * MAX_PUSHED_IDS
    ids = [row.benchmark_id for row in universe_ids.distinct().take(max_ids + 1)]
    if len(ids) <= max_ids:
        id_chunks = (
            ids[start : start + MAX_PUSHED_IDS]
            for start in range(0, len(ids), MAX_PUSHED_IDS)
        )
        returns = returns.filter(
            reduce(or_, map(col("benchmark_id").isin, id_chunks), lit(False))
        )
    else:
        returns = returns.join(universe_ids, "benchmark_id", "left_semi")
    return returns.filter(col("as_of_date") <= as_of).select(
        col("as_of_date").alias("trade_date"),
        "benchmark_id",
        col("return").alias("total_return_local"),
        lit(None).cast("double").alias("fx_rate_to_usd"),
        lit(None).cast("string").alias("vendor_batch_id"),
    )


def fetch_universe_returns(
    remote: RemoteWarehouse, universe: DataFrame, as_of: date
) -> DataFrame:
    """Fetch each asset class's remote return history through `as_of`, in the standard schema."""
    return scan_benchmark_returns(
        fetch_returns(remote, universe, as_of), universe, as_of
    )
