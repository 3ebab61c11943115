"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

The matrix itself is never materialised. Each update applies deflation and then solves the secular
equation (Bunch, Nielsen and Sorensen, 1978). Eigenvectors are recomputed following Gu and Eisenstat
(1994), which keeps them orthogonal even when the eigenvalues are tightly clustered.
"""

from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_ROOT_STEPS = 200


class Spectrum(NamedTuple):
    """The `mean` of `n` vectors and the eigendecomposition of their centred scatter matrix.

    `values` holds the eigenvalues in ascending order, and `axes` the eigenvectors as columns.
    """

    n: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, n_dims: int) -> "Spectrum":
        return cls(0, np.zeros(n_dims), np.zeros(n_dims), np.eye(n_dims))

    def with_rows(self, rows: np.ndarray) -> "Spectrum":
        """Return the spectrum with `rows` added, using one rank-one update per mean-centred row.

        If there are more rows than dimensions, a QR decomposition first reduces them to one row
        per dimension, which preserves their scatter matrix.
        """
        mean = rows.mean(axis=0)
        centred = rows - mean
        is_tall = len(rows) > len(mean)
        return self._joined(
            len(rows), mean, np.linalg.qr(centred, "r") if is_tall else centred
        )

    def merged(self, other: "Spectrum") -> "Spectrum":
        """Return the combined spectrum, using one rank-one update per eigenpair of `other`."""
        return self._joined(other.n, other.mean, (other.axes * np.sqrt(other.values)).T)

    def _joined(self, n: int, mean: np.ndarray, directions: np.ndarray) -> "Spectrum":
        """Apply one update per direction, plus a final one to recentre on the combined mean."""
        weight = n / max(self.n + n, 1)
        mean_delta = mean - self.mean
        eigvals, eigvecs = self.values, self.axes
        for direction in [*directions, mean_delta * np.sqrt(self.n * weight)]:
            eigvals, eigvecs = rank_one_update(eigvals, eigvecs, direction)
        return Spectrum(self.n + n, self.mean + mean_delta * weight, eigvals, eigvecs)


def rank_one_update(
    eigvals: np.ndarray, eigvecs: np.ndarray, direction: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs after adding the outer product of `direction` with itself.

    Deflation skips the eigenpairs that don't change: those whose eigenvector is orthogonal to
    `direction` and, after a Givens rotation, all but one in each group of equal eigenvalues.
    """
    z = direction @ eigvecs
    squared_norm = z @ z
    scale = max(eigvals[-1], squared_norm)
    tolerance = 8 * _EPSILON * scale
    is_active = np.abs(z) * np.sqrt(squared_norm) > tolerance
    if not is_active.any():
        return eigvals, eigvecs

    eigvals = eigvals.copy()
    eigvecs = eigvecs.copy()
    active_indices = np.flatnonzero(is_active)
    for i in np.flatnonzero(np.diff(eigvals[active_indices]) <= tolerance):
        low, high = pair = active_indices[i : i + 2]
        pair_norm = np.hypot(*z[pair])
        sine, cosine = z[pair] / pair_norm
        eigvecs[:, pair] = eigvecs[:, pair] @ [[cosine, sine], [-sine, cosine]]
        z[high], is_active[low] = pair_norm, False

    poles = eigvals[is_active] / scale
    z = z[is_active] / np.sqrt(scale)
    root_distances = _root_distances(poles, z**2)
    # Reconstruct the update vector for which the computed roots are exact (Gu and Eisenstat).
    pole_diffs = poles[:, None] - poles + np.eye(len(poles))
    z_hat = np.copysign(np.sqrt(np.prod(root_distances / pole_diffs, axis=0)), z)
    rotation = z_hat / root_distances
    eigvecs[:, is_active] = eigvecs[:, is_active] @ (
        rotation.T / np.linalg.norm(rotation, axis=1)
    )
    eigvals[is_active] += scale * root_distances.diagonal()
    order = np.argsort(eigvals, kind="stable")
    return eigvals[order], eigvecs[:, order]


def _root_distances(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return `root[i] - poles[j]` for the roots of `1 + sum(weights / (poles - root))`.

    One root lies above each pole. It is computed relative to the nearer adjacent pole to avoid
    catastrophic cancellation. Each iteration solves a rational approximation that uses only the two
    adjacent poles (Li, 1994), falling back to bisection.
    """
    gaps = np.diff(poles, append=poles[-1])
    gaps[-1] = 4 * weights.sum()
    midpoint_residual = 1 + (
        weights / (poles - poles[:, None] - gaps[:, None] / 2)
    ).sum(axis=1)
    in_upper_half = midpoint_residual < 0
    shifted_poles = poles - poles[np.arange(len(poles)) + in_upper_half, None]
    left = -gaps * in_upper_half
    right = gaps * ~in_upper_half
    low, high, root = left, right, (left + right) / 2
    weights_left = np.tri(len(poles)) * weights
    weights_right = weights - weights_left

    for _ in range(_MAX_ROOT_STEPS):
        inverse = 1 / (shifted_poles - root[:, None])
        residual = 1 + inverse @ weights
        unconverged = np.abs(residual) > (8 + len(poles)) * _EPSILON * (
            1 + np.abs(inverse) @ weights
        )
        if not unconverged.any():
            return root[:, None] - shifted_poles
        low = np.where(residual < 0, root, low)
        high = np.where(residual < 0, high, root)

        squares = inverse**2
        slope_left = np.vecdot(squares, weights_left)
        slope_right = np.vecdot(squares, weights_right)
        coef_left = slope_left * (left - root) ** 2
        coef_right = slope_right * (right - root) ** 2
        a = residual - slope_left * (left - root) - slope_right * (right - root)
        b = a * (left + right) + coef_left + coef_right
        c = coef_left * right + coef_right * left
        sqrt_disc = np.sqrt(np.abs(b**2 - 4 * a * c))
        with np.errstate(divide="ignore", invalid="ignore"):
            guess = np.where(b > 0, 2 * c / (b + sqrt_disc), (b - sqrt_disc) / (2 * a))
        guess = np.where((low < guess) & (guess < high), guess, (low + high) / 2)
        root = np.where(unconverged, guess, root)
    raise ArithmeticError("the secular equation did not settle")
