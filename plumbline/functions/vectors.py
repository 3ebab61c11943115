"""Vector helpers for array columns: Spark expressions and Arrow/NumPy conversions for tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import zip_with

from plumbline.functions.numeric import array_sum


def dot(left: Column | str, right: Column | str) -> Column:
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length arrays as the rows of a matrix. Null elements become NaN."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row as raw doubles. Spark copies binary values much faster than arrays."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def unpack_rows(rows: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Deserialize the output of `pack_rows`. Zero-copy if the rows are in a single chunk."""
    packed = rows.cast(pa.binary(width * 8))
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.chunk(0) if packed.num_chunks == 1 else packed.combine_chunks()
    values = np.frombuffer(
        packed.buffers()[1], count=(packed.offset + len(packed)) * width
    )
    return values.reshape(-1, width)[packed.offset :]
