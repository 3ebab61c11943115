"""PCA whitening of embeddings using incremental eigendecomposition.

1. Each partition accumulates its vectors into a `Spectrum` with centred rank-one updates.
2. A tree reduction merges the per-partition spectra, also with rank-one updates.
3. All vectors are projected onto the leading eigenvectors, and a Rayleigh-Ritz step on those
   projections removes the rounding error accumulated by the updates.

Only one spectrum and one small matrix are collected to the driver, regardless of the number of
vectors. A whitener stores its spectrum, so a later job can load it and add only the new vectors.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, floor, max_by, struct

from plumbline.llm.arrays import lengths_to_offsets
from plumbline.llm.batches import append_batch_columns, quoted_col, map_batches
from plumbline.llm.spectrum import Spectrum
from plumbline.session import materialize_and_clean_shuffle
from plumbline.sinks.files import StorageDirectory

BLOCK_ROWS = 4096

_MODEL_FILE = "whitener.json"
_FAN_IN = 16
# Extra eigenvectors used in refinement, in case their eigenvalues are close to the last one kept.
_OVERSAMPLING_AXES = 8
# Variances below this fraction of the largest are indistinguishable from rounding error.
_NEGLIGIBLE_VARIANCE = 1e-13
_SPECTRUM_SCHEMA = "part long, n long, mean binary, values binary, axes binary"


@dataclass(frozen=True)
class Whitener:
    """A fitted whitening model. `components` holds unit column vectors, by descending variance."""

    column: str
    spectrum: Spectrum
    components: np.ndarray
    variances: np.ndarray

    @property
    def n(self) -> int:
        return self.spectrum.n

    @property
    def mean(self) -> np.ndarray:
        return self.spectrum.mean

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances * self.n / self.spectrum.values.sum()

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the model at full precision. The directory must not already contain a whitener."""
        model_json = json.dumps(vars(self), default=np.ndarray.tolist)
        StorageDirectory(spark, directory).write_text(
            _MODEL_FILE, model_json, replace=False
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Whitener":
        state = json.loads(StorageDirectory(spark, directory).read_text(_MODEL_FILE))
        (n, mean, values, axes), variances = state["spectrum"], np.array(
            state["variances"]
        )
        axes = np.reshape(axes, (len(mean), len(mean)))
        components = np.reshape(state["components"], (len(mean), len(variances)))
        spectrum = Spectrum(n, np.array(mean), np.array(values), axes)
        return cls(state["column"], spectrum, components, variances)

    def updated(
        self, new_df: DataFrame, full_df: DataFrame, n_components: int
    ) -> "Whitener":
        """Return a whitener for `full_df`, which must be the already fitted rows plus `new_df`.

        Only the new rows go through rank-one updates; `full_df` is scanned once for refinement.
        Vectors whose dimension differs from the fitted one are ignored.
        """
        if not self.n:
            return fit_whitener(full_df, n_components, self.column)
        new_spectrum = _compute_spectrum(
            new_df.select(_as_double_array(self.column)), len(self.mean), BLOCK_ROWS
        )
        return _refine_spectrum(
            self.spectrum.merged(new_spectrum), full_df, self.column, n_components
        )

    def transform(self, df: DataFrame, keep_vector: bool = True) -> DataFrame:
        """Add a `whitened` column: the centred vector's component scores, scaled to unit variance.

        It is null for vectors that `fit_whitener` would ignore. Rows are processed independently,
        so null ids, duplicate rows and empty inputs need no special handling. Other columns pass
        through, except that an existing `whitened` column is replaced.
        """
        mean = self.mean
        projection = self._scaled_components()

        def whiten_batch(vectors: pa.ListArray) -> list:
            matrix, is_valid = _filter_valid_vectors(vectors, len(mean))
            offsets = pa.array(
                lengths_to_offsets(is_valid * projection.shape[1]), pa.int32()
            )
            values = ((matrix - mean) @ projection).ravel()
            return [pa.ListArray.from_arrays(offsets, values, mask=pa.array(~is_valid))]

        drop_cols = [] if keep_vector else [self.column]
        return append_batch_columns(
            df,
            whiten_batch,
            "whitened array<double>",
            [_as_double_array(self.column)],
            drop_cols,
        )

    def identity_error(self, df: DataFrame) -> float:
        """Return the maximum absolute deviation of `df`'s whitened covariance from the identity."""
        vectors = df.select(_as_double_array(self.column))
        covariance = _projected_covariance(
            vectors, self.mean, self._scaled_components()
        )
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def _scaled_components(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)


def fit_whitener(
    df: DataFrame,
    n_components: int,
    column: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> Whitener:
    """Fit the top `n_components` of the population covariance of all vectors in `column`.

    A vector is ignored if it is null, contains a null or non-finite entry, or doesn't have the most
    common dimension (ties go to the larger). Duplicates are all counted. Zero-variance directions
    can't be whitened and are dropped, so an empty input or a single vector yields no components.
    Components with equal variance form an arbitrary orthonormal basis of their eigenspace. Signs
    are normalized so that each component's largest-magnitude entry is positive.

    Tasks process `block_rows` vectors at a time, which affects only rounding error. `df` is scanned
    three times, so materialize a derived DataFrame first.
    """
    if n_components < 1 or block_rows < 1:
        raise ValueError("n_components and block_rows must be positive")
    vectors = df.select(_as_double_array(column))
    dim_counts = (
        vectors.groupBy(array_size("vector").alias("width")).count().filter("width > 0")
    )
    dim = dim_counts.agg(max_by("width", struct("count", "width"))).first()[0] or 0
    return _refine_spectrum(
        _compute_spectrum(vectors, dim, block_rows), df, column, n_components
    )


def _compute_spectrum(vectors: DataFrame, dim: int, block_rows: int) -> Spectrum:
    return _merge_spectra(
        materialize_and_clean_shuffle(
            _compute_partition_spectra(vectors, dim, block_rows)
        ),
        dim,
    )


def _refine_spectrum(
    spectrum: Spectrum, df: DataFrame, column: str, n_components: int
) -> Whitener:
    """Build a whitener by applying a Rayleigh-Ritz step to the spectrum's leading eigenvectors."""
    vectors = df.select(_as_double_array(column))
    dim = len(spectrum.mean)
    leading_axes = spectrum.axes[:, ::-1][:, : n_components + _OVERSAMPLING_AXES]
    variances, rotation = np.linalg.eigh(
        _projected_covariance(vectors, spectrum.mean, leading_axes)
    )
    # Far from the origin, even identical vectors may differ by a few ULPs after centring.
    rounding_variance = dim * np.spacing(np.abs(spectrum.mean).max(initial=0)) ** 2
    min_variance = max(
        _NEGLIGIBLE_VARIANCE * variances.max(initial=0), rounding_variance
    )
    top_indices = np.flatnonzero(variances > min_variance)[::-1][:n_components]
    components = leading_axes @ rotation[:, top_indices]
    for component in components.T:
        component *= np.sign(component[np.abs(component).argmax()])
    return Whitener(column, spectrum, components, variances[top_indices])


def _as_double_array(column: str) -> Column:
    return quoted_col(column).cast("array<double>").alias("vector")


def _filter_valid_vectors(
    vectors: pa.ListArray, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the finite vectors of length `dim` as a matrix, and a boolean mask of their rows."""
    is_valid = (vectors.value_lengths().fill_null(0).to_numpy() == dim) & (dim > 0)
    values = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    matrix = values.reshape(is_valid.sum(), dim)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = is_finite
    return matrix[is_finite], is_valid


def _compute_partition_spectra(
    vectors: DataFrame, dim: int, block_rows: int
) -> DataFrame:
    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        spectrum = Spectrum.empty(dim)
        for batch in batches:
            matrix, _ = _filter_valid_vectors(batch["vector"], dim)
            for start in range(0, len(matrix), block_rows):
                spectrum = spectrum.with_rows(matrix[start : start + block_rows])
        if spectrum.n:
            yield _serialize_spectrum(TaskContext.get().partitionId(), spectrum)

    return map_batches(vectors, aggregate_partition, _SPECTRUM_SCHEMA)


def _merge_spectra(spectra: DataFrame, dim: int) -> Spectrum:
    """Tree-reduce the spectra to one, merging up to `_FAN_IN` adjacent partitions per task."""

    def merge_group(key: tuple, group: pa.Table) -> pa.Table:
        merged = reduce(Spectrum.merged, _deserialize_spectra(group.sort_by("part")))
        return pa.table(
            _serialize_spectrum(key[0].as_py(), merged), ["part", *Spectrum._fields]
        )

    max_part_id = spectra.agg(F.max("part")).first()[0]
    while max_part_id:
        grouped = spectra.groupBy(floor(col("part") / _FAN_IN))
        spectra = grouped.applyInArrow(merge_group, _SPECTRUM_SCHEMA)
        max_part_id = max_part_id // _FAN_IN
    return next(_deserialize_spectra(spectra.toArrow()), Spectrum.empty(dim))


def _serialize_spectrum(part_id: int, spectrum: Spectrum) -> list[list]:
    return [
        [part_id],
        [spectrum.n],
        *([array.astype("<f8").tobytes()] for array in spectrum[1:]),
    ]


def _deserialize_spectra(spectra: pa.Table) -> Iterator[Spectrum]:
    for n, *blobs in zip(*spectra.select(Spectrum._fields).columns):
        mean, values, axes = (np.frombuffer(blob.as_py(), "<f8") for blob in blobs)
        yield Spectrum(n.as_py(), mean, values, axes.reshape(len(mean), -1))


def _projected_covariance(
    vectors: DataFrame, centre: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute the covariance of `(vector - centre) @ basis` by summing per-partition moments."""
    size = basis.shape[1] + 1

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        sums = np.zeros((size, size))
        for batch in batches:
            matrix, _ = _filter_valid_vectors(batch["vector"], len(centre))
            augmented = np.column_stack(
                [np.ones(len(matrix)), (matrix - centre) @ basis]
            )
            sums += augmented.T @ augmented
        yield np.arange(sums.size), sums.ravel()

    cell_sums = (
        map_batches(vectors, compute_moments, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    sums = np.zeros((size, size))
    sums.put(*(column.to_numpy() for column in cell_sums.toArrow().columns))
    means = sums / max(sums[0, 0], 1)
    return means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
