"""Linear recurrences over ordered rows, such as a running average cost, in groups of any size.

Each row applies the affine map `scale * value + offset` to the previous value. Affine maps compose,
so each task runs a prefix scan over its partition and only one map per partition is collected. A
window function would have to divide by the cumulative product of `scale`, which underflows to 0
over a long history.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    max_by,
    spark_partition_id,
    struct,
)

from plumbline.functions.vectors import from_matrix, to_matrix
from plumbline.session import reliable_checkpoint, get_shuffle_parallelism


def with_linear_recurrences(
    frame: DataFrame, order: Sequence[str], **recurrences: tuple[Column, Column]
) -> DataFrame:
    """Add a column per named `(scale, offset)` recurrence, holding its value before each row.

    Values start at 0 and accumulate over all rows in `order`, which must be unique. To reset at a
    group boundary, set `scale` to 0 in the group's first row. Coefficients must be finite and
    non-null.
    """
    n_partitions = get_shuffle_parallelism(frame.sparkSession)
    scale, offset = (
        array(*coeffs).cast("array<double>") for coeffs in zip(*recurrences.values())
    )
    ordered = frame.repartitionByRange(n_partitions, *order).sortWithinPartitions(
        *order
    )
    with_coeffs = ordered.withColumns(
        {"_block": spark_partition_id(), "_keep": scale, "_add": offset}
    )
    # Range boundaries are sampled, so checkpoint to give both consumers the same partitioning.
    scanned = reliable_checkpoint(
        with_coeffs.mapInArrow(_exclusive_affine_scan, with_coeffs.schema.toNullable())
    )

    inclusive_maps = [
        array(scale[i] * col("_keep")[i], scale[i] * col("_add")[i] + offset[i])
        for i in range(len(recurrences))
    ]
    partition_maps = scanned.groupBy("_block").agg(
        max_by(array(*inclusive_maps), struct(*order))
    )
    start_values = np.zeros((n_partitions, len(recurrences)))
    carry = np.zeros(len(recurrences))
    for partition_id, maps in sorted(partition_maps.collect()):
        partition_scale, partition_offset = np.transpose(maps)
        start_values[partition_id], carry = (
            carry,
            partition_scale * carry + partition_offset,
        )

    start_table = pa.table(
        {"_block": np.arange(n_partitions), "_start": from_matrix(start_values)}
    )
    output_cols = {
        name: col("_keep")[i] * col("_start")[i] + col("_add")[i]
        for i, name in enumerate(recurrences)
    }
    joined = scanned.join(
        broadcast(frame.sparkSession.createDataFrame(start_table)), "_block"
    )
    return joined.withColumns(output_cols).drop("_block", "_keep", "_add", "_start")


def _exclusive_affine_scan(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each row's affine map with the composition of all preceding maps in the partition.

    The last two columns hold the map's scale and offset. Each pass doubles the number of rows that
    every map covers (Hillis and Steele, 1986).
    """
    carry = 1, 0
    for batch in filter(len, batches):
        coeffs_with_carry = zip(map(to_matrix, batch.columns[-2:]), carry)
        scale, offset = (
            np.insert(coeffs, 0, initial, axis=0)
            for coeffs, initial in coeffs_with_carry
        )
        for stride in 2 ** np.arange(len(batch).bit_length()):
            offset[stride:] += scale[stride:] * offset[:-stride]
            scale[stride:] *= scale[:-stride]
        carry = scale[-1], offset[-1]
        columns = [
            *batch.columns[:-2],
            from_matrix(scale[:-1]),
            from_matrix(offset[:-1]),
        ]
        yield pa.record_batch(columns, batch.schema.names)
