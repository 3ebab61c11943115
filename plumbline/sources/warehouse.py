"""Reads the declared tables by logical name, regardless of storage backend."""

import copy
import os
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, json_object_keys, lower
from pyspark.sql.types import DataType, StructField, StructType

from plumbline.session import run_concurrently
from plumbline.sinks.files import (
    StorageDirectory,
    FileMetadata,
    get_file_metadata,
    hash_file_metadata,
)
from plumbline.sinks.merged import read_merged_table
from plumbline.sinks.positions import PositionsTable
from plumbline.sources.formats import READ_OPTIONS, TEXT_FORMATS
from plumbline.sources.remote import RemoteWarehouse
from plumbline.sources.schemas import (
    BIGINT,
    DATE,
    MARKET_TABLES,
    STRING,
    TABLES,
    conform_to_schema,
    require_columns,
)

_FREE_TEXT_TABLES = (
    "benchmark_master",
    "return_files",
    "broker_imports",
    "action_events",
    "household_documents",
)


class TableLocation(NamedTuple):
    """A table's storage location. `kind` is a file format, 'merged', 'positions', 'catalog' or 'jdbc'."""

    kind: str
    address: str


class Warehouse:
    """Resolves logical table names to typed DataFrames. Every job reads its input through this class.

    `tables` maps a logical name to '<kind>:<address>', such as 'csv:s3a://feeds/master' or
    'catalog:RETURNS_V2'; 'merged:<directory>' and 'positions:<directory>' are tables maintained by
    the load jobs. An unmapped name resolves to `<root>/<name>.parquet` if `root` is set, and
    otherwise to the catalog table `<database>.<schema>.<name>`.

    The environment variables `PLUMBLINE_TABLE_<NAME>`, `PLUMBLINE_DATABASE` and `PLUMBLINE_SCHEMA`
    override the arguments. `frames` supplies DataFrames directly, such as those built from
    configuration.

    `read_options` maps a logical name to Spark reader options. A CSV table with embedded line
    breaks needs `multiLine`, which makes files non-splittable (one task reads each whole file), so
    it is enabled by default only for tables that contain free text.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        tables: Mapping[str, str] | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        read_options: Mapping[str, Mapping] | None = None,
        database: str | None = None,
        schema: str | None = None,
        remote: RemoteWarehouse = RemoteWarehouse(),
        environ: Mapping[str, str] = os.environ,
    ):
        self.spark = spark
        self._root = root
        self._tables = tables or {}
        self._frames = frames or {}
        self._read_options = read_options or {}
        self._relocated: dict[str, TableLocation] = {}
        self._remote = remote.with_environment(environ)
        self._environ = environ
        namespace = (
            environ.get("PLUMBLINE_DATABASE", database),
            environ.get("PLUMBLINE_SCHEMA", schema),
        )
        self._namespace = [part.upper() for part in namespace if part]

    def with_locations(self, **locations: TableLocation) -> "Warehouse":
        """Return a copy that resolves these logical names to the given locations, e.g. job outputs."""
        updated = copy.copy(self)
        updated._relocated = self._relocated | locations
        updated._frames = {
            name: self._frames[name] for name in self._frames.keys() - locations
        }
        return updated

    def with_frames(self, **frames: DataFrame) -> "Warehouse":
        """Return a copy that resolves these logical names to the given DataFrames."""
        updated = copy.copy(self)
        updated._frames = {**self._frames, **frames}
        return updated

    def locate(self, name: str) -> TableLocation:
        if name in self._relocated:
            return self._relocated[name]
        setting = self._environ.get(
            f"PLUMBLINE_TABLE_{name.upper()}", self._tables.get(name, name)
        )
        kind, colon, address = setting.partition(":")
        if not colon and self._root:
            return TableLocation("parquet", f"{self._root}/{setting}.parquet")
        if not colon:
            kind, address = "catalog", setting
        if kind in READ_OPTIONS or kind in ("merged", "positions"):
            return TableLocation(kind, address)
        if kind not in ("catalog", "jdbc"):
            raise ValueError(
                f"{name} is mapped to an unknown kind of storage: {setting!r}"
            )
        return TableLocation(
            kind, address if "." in address else ".".join([*self._namespace, address])
        )

    def table(self, name: str, keep_nan: bool = False) -> DataFrame:
        """Read a table with its declared schema. Raises `MissingColumnError` if a column is missing."""
        location = self.locate(name)
        if name in self._frames:
            df = self._frames[name]
        elif location.kind == "catalog":
            df = self.spark.table(location.address)
        elif location.kind == "jdbc":
            df = self._remote.table(
                self.spark, location.address, _get_partition_column(name)
            )
        elif location.kind == "merged":
            df = read_merged_table(self.spark, location.address)
        elif location.kind == "positions":
            df = PositionsTable(self.spark, location.address).read(reused=True)
        else:
            schema = self._file_schema(name, location)
            reader = self.spark.read.schema(schema).options(
                **self._options(name, location)
            )
            df = reader.load(location.address, location.kind, enforceSchema=False)
        return conform_to_schema(df, name, keep_nan)

    def tables(self, *names: str, keep_nan: bool = False) -> list[DataFrame]:
        """Read several tables concurrently, since file listing is I/O-bound."""
        return run_concurrently(
            self.spark, [partial(self.table, name, keep_nan) for name in names]
        )

    def market_tables(self, keep_nan: bool = False) -> dict[str, DataFrame]:
        names = [spec.name for spec in MARKET_TABLES]
        return dict(zip(names, self.tables(*names, keep_nan=keep_nan)))

    def files(self, name: str) -> list[FileMetadata] | None:
        """Return a table's file metadata from the file listing, or None if it is not file-based."""
        return self.listed_table(name)[1] if self._is_files(name) else None

    def listed_table(self, name: str) -> tuple[DataFrame, list[FileMetadata] | None]:
        """Return the table and a snapshot of exactly the `files` it reads, even if more arrive."""
        df = self.table(name)
        return df, (
            get_file_metadata(self.spark, df.inputFiles())
            if self._is_files(name)
            else None
        )

    def version(self, name: str) -> str | None:
        """Return a hash that changes whenever the table's `files` do, or None if it is not file-based."""
        files = self.files(name)
        return None if files is None else hash_file_metadata(files)

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read the table as a stream: existing files first, then new files as they arrive."""
        location = self.locate(name)
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if location.kind == "catalog":
            return conform_to_schema(reader.table(location.address), name)
        if location.kind not in READ_OPTIONS:
            raise ValueError(
                f"{name} is a {location.kind} table, which cannot be read as a stream"
            )
        reader = reader.schema(self._file_schema(name, location))
        reader = reader.options(**self._options(name, location), enforceSchema=False)
        return conform_to_schema(
            reader.load(self._stream_path(location.address), location.kind), name
        )

    def _is_files(self, name: str) -> bool:
        return name not in self._frames and self.locate(name).kind in READ_OPTIONS

    def _options(self, name: str, location: TableLocation) -> dict:
        csv_options = (
            {"multiLine": name in _FREE_TEXT_TABLES} if location.kind == "csv" else {}
        )
        return {
            **READ_OPTIONS[location.kind],
            **csv_options,
            **self._read_options.get(name, {}),
        }

    def _stream_path(self, path: str) -> str:
        """Return a glob for a single file, which a streaming source accepts in no other form.

        Directory paths are returned unchanged, because a glob would break partition discovery.
        """
        parent, slash, name = path.rpartition("/")
        is_file = StorageDirectory(self.spark, parent or ".").is_file(name)
        return f"{parent}{slash}{{{name}}}" if is_file else path

    def _file_schema(self, name: str, location: TableLocation) -> StructType:
        """Validate the files' columns and return a read schema with their casing and order.

        Without this check, Spark would silently fill a missing column with nulls. If a file format
        stores a different type than the declared one, the stored type is read and
        `conform_to_schema` casts it.
        """
        declared_types = {field.name: field.dataType for field in TABLES[name].schema}
        if location.kind == "json":
            file_types = dict.fromkeys(
                self._json_keys(location.address, list(declared_types)), STRING
            )
        else:
            file_types = self._stored_types(name, location) or declared_types
        require_columns(name, list(declared_types), list(file_types))
        if location.kind in TEXT_FORMATS:
            file_types = {
                column: declared_types.get(column.lower(), STRING)
                for column in file_types
            }
        return StructType([StructField(*column) for column in file_types.items()])

    def _stored_types(self, name: str, location: TableLocation) -> dict[str, DataType]:
        """Infer column types from a file footer or header. Returns `{}` for an empty directory."""
        reader = self.spark.read.options(**self._options(name, location))
        try:
            inferred_schema = reader.load(location.address, location.kind).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return {}
        return {field.name: field.dataType for field in inferred_schema}

    def _json_keys(self, path: str, expected_keys: list[str]) -> list[str]:
        """Return the expected keys found in any record, in their original casing.

        The full scan is skipped when the first record has every key, which is often the case.
        """
        keys = F.filter(
            json_object_keys("value"), lambda key: lower(key).isin(expected_keys)
        )
        records = self.spark.read.text(path).select(keys.alias("keys")).dropna()
        first_record = records.first()
        if first_record is None:
            return expected_keys
        if len(first_record["keys"]) == len(expected_keys):
            return first_record["keys"]
        return [key for (key,) in records.select(explode("keys")).distinct().collect()]


def _get_partition_column(name: str) -> str | None:
    """Pick the key column to partition a JDBC read on. Strings skew the most, so they come last."""
    spec = TABLES[name]
    preferred_keys = [
        key for key in spec.key if spec.schema[key].dataType in (DATE, BIGINT)
    ]
    return next(iter(preferred_keys or spec.key), None)
