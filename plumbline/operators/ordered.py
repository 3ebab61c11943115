"""Distributed prefix sums within groups of any size.

A plain window would sort a whole group in one task. Instead, rows are range-partitioned into blocks
and summed within each block, so only one subtotal per group and block is exchanged between tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from plumbline.functions.numeric import null_to_zero
from plumbline.session import reliable_checkpoint, get_shuffle_parallelism

BLOCK_COLUMN = "block"


def assign_range_blocks(df: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition by `order_cols`, which must be unique, and add the partition ID as `block`.

    There is one block per task, of roughly equal size. Range bounds are sampled, so the result is
    checkpointed to ensure that every downstream step sees the same blocks.
    """
    partitioned = df.repartitionByRange(
        get_shuffle_parallelism(df.sparkSession), *order_cols
    )
    return reliable_checkpoint(
        partitioned.withColumn(BLOCK_COLUMN, spark_partition_id())
    )


def lookup_block_value(values: Sequence[float]) -> Column:
    """Return the element of `values` at each row's block index. There must be one value per block."""
    return expr(f"array({', '.join(f'{value!r}D' for value in values)})")[
        col(BLOCK_COLUMN)
    ]


def with_exclusive_prefix_sums(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    **values: Column,
) -> DataFrame:
    """Add a column for each entry in `values`, holding its sum over preceding rows with the same key.

    Any `totals` are summed over all rows of the key, in the same pass. `block` must be non-decreasing
    along `order_cols`, which must be unique within a key. Keys must not be null.
    """

    def build_prefix_sums(
        partition_by: Sequence[str], order_by: Sequence[str], columns: dict
    ) -> dict[str, Column]:
        preceding_window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: null_to_zero(F.sum(value).over(preceding_window))
            for name, value in columns.items()
        }

    block_key, totals = [*key_cols, BLOCK_COLUMN], dict(totals or {})
    block_sums = (F.sum(value).alias(name) for name, value in (values | totals).items())
    group_totals = {
        name: F.sum(name).over(Window.partitionBy(*key_cols)) for name in totals
    }
    block_offsets = build_prefix_sums(
        key_cols, [BLOCK_COLUMN], {name: name for name in values}
    )
    block_summary = (
        df.groupBy(*block_key)
        .agg(*block_sums)
        .withColumns(block_offsets | group_totals)
    )
    local_prefix_sums = build_prefix_sums(block_key, order_cols, values)
    prefix_sums = {name: col(name) + local_prefix_sums[name] for name in values}
    return df.join(block_summary, block_key).withColumns(prefix_sums)
