"""Run vectorized code over a DataFrame in chunks of a few megabytes, regardless of batch size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, left, lit, make_valid_utf8, sha2, unhex
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from plumbline.llm.arrays import lengths_to_offsets, runs

# A task's working memory can reach about 50 times the size of a chunk's text.
CHUNK_BYTES = 2 << 20


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 bytes in a text column with the Unicode replacement character."""
    return make_valid_utf8(col(column).cast("string"))


def text_digest() -> Column:
    """Return a 16-byte content hash of `text`, treating null as the empty string."""
    return unhex(left(sha2(coalesce(sanitize_utf8(), lit("")), 256), lit(32)))


def split_batches(
    batches: Iterable[pa.RecordBatch], piece_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries by the byte size of their first column (text or vector)."""
    for batch in batches:
        if pa.types.is_list(batch.column(0).type):
            sizes = 8 * batch.column(0).value_lengths().fill_null(0).to_numpy()
        else:
            sizes = pc.binary_length(batch.column(0)).fill_null(0).to_numpy()
        for start, length in zip(*runs(lengths_to_offsets(sizes)[:-1] // piece_bytes)):
            yield batch.slice(start, length)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Like `mapInArrow`, but `func` yields the columns of each batch as arrays or lists."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return _map_batches(df, func, schema)


def append_batch_columns(
    docs: DataFrame,
    func: Callable[..., Sequence],
    added_schema: str,
    reads: Sequence[Column] | None = None,
    drop: Sequence[str] = (),
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Append the columns in `added_schema` without a shuffle, replacing any with the same name.

    `func` receives one Arrow array per column in `reads` (by default, the text) and returns one
    array or list per added column. Columns in `drop` are excluded from the output.
    """
    reads = reads or [sanitize_utf8()]
    added_fields = StructType.fromDDL(added_schema).fields
    passthrough_fields = docs.drop(
        *drop, *(field.name for field in added_fields)
    ).schema.fields
    n_inputs = len(reads)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in split_batches(batches, piece_bytes):
            yield [*chunk.columns[n_inputs:], *func(*chunk.columns[:n_inputs])]

    # Alias columns by position to avoid collisions with the caller's column names.
    input_cols = [*reads, *(quoted_col(field.name) for field in passthrough_fields)]
    df = docs.select(*(column.alias(f"c{i}") for i, column in enumerate(input_cols)))
    return _map_batches(
        df, append_columns, StructType(passthrough_fields + added_fields).toNullable()
    )


def drop_flagged_rows(
    docs: DataFrame, add_flag: Callable[[DataFrame], DataFrame], flag_col: str
) -> DataFrame:
    """Return the input rows, unchanged, for whose `text` `add_flag` sets `flag_col` to false."""
    names = [
        "text" if name.lower() == "text" else f"c{i}"
        for i, name in enumerate(docs.columns)
    ]
    return (
        add_flag(docs.toDF(*names))
        .where(~col(flag_col))
        .select(*names)
        .toDF(*docs.columns)
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _map_batches(df: DataFrame, func: Callable, schema: StructType) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def to_arrow(values, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.Array):
            return values.cast(data_type)
        return pa.array(values, data_type)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                list(map(to_arrow, columns, arrow_schema.types)), arrow_schema
            )
            # Arrow's allocator would otherwise retain its peak memory, which NumPy cannot reuse.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)
