"""Helpers for building small input tables in tests."""

from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from plumbline.sources.schemas import TABLES

AS_OF = date(2025, 12, 31)
NAN = float("nan")


def day(text: str) -> date:
    return date.fromisoformat(text)


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def dates_ending_on(end_date: date, count: int) -> list[date]:
    return [end_date - timedelta(days=offset) for offset in reversed(range(count))]


def build_arrow_table(name: str, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(TABLES[name].schema))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table as `<name>.parquet`, and return the folder."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(build_arrow_table(name, records), folder / f"{name}.parquet")
    return str(folder)


def append_table_file(folder: Path, name: str, records: list[dict]) -> None:
    """Append a Parquet part file to the table's directory."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Spark ignores hidden files, so a running stream never reads a partially written file.
    pq.write_table(build_arrow_table(name, records), table_dir / ".incoming")
    (table_dir / ".incoming").rename(table_dir / f"part-{part_number:03d}.parquet")
