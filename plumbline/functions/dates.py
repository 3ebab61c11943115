"""Date expressions that do not depend on the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def date_array(dates: Iterable[date]) -> Column:
    """Build a literal date array with a single JVM call, regardless of its length."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"CAST(array({literals}) AS array<date>)")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def months_before(as_of: date, months: Column | int) -> Column:
    return add_months(lit(as_of), -months)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_micros(timestamp) / MICROS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    return timestamp_micros(unix_date(day).cast("bigint") * MICROS_PER_DAY)


def in_date_range(day: str, start: str, end: str) -> Column:
    """Check whether `start <= day < end`, treating a null end as unbounded."""
    return (col(day) >= col(start)) & (col(end).isNull() | (col(day) < col(end)))
