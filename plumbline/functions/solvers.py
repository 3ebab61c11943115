"""Small dense solvers. Problem size depends on the asset classes or window, not on data volume."""

from collections.abc import Callable

import numpy as np

from plumbline.functions.numeric import TRADING_DAYS

_SINGULARITY_THRESHOLD = 1e-11
_MAX_NEWTON_STEPS = 200


def annualized_covariance(daily: np.ndarray) -> np.ndarray | None:
    """Return the annualized covariance of a dates-by-classes matrix, or None if it is singular.

    Singularity is tested on the correlation matrix, so a low-volatility asset class is not
    mistaken for a constant one.
    """
    n_dates, n_classes = daily.shape
    if n_dates <= n_classes:
        return None
    covariance = np.atleast_2d(np.cov(daily, rowvar=False))
    stddev = np.sqrt(np.diag(covariance))
    if np.any(stddev <= _SINGULARITY_THRESHOLD * np.abs(daily).max(axis=0)):
        return None
    if (
        np.linalg.eigvalsh(covariance / np.outer(stddev, stddev))[0]
        < _SINGULARITY_THRESHOLD
    ):
        return None
    return covariance * TRADING_DAYS


def mean_variance_weights(
    mean: np.ndarray, penalty: np.ndarray, budget: float
) -> np.ndarray:
    """Return the weights that maximize `mean @ w - w @ penalty @ w / 2` and sum to `budget`."""
    unconstrained, min_var = np.linalg.solve(
        penalty, np.column_stack([mean, np.ones_like(mean)])
    ).T
    return unconstrained + min_var / min_var.sum() * (budget - unconstrained.sum())


def long_only_weights(mean: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Solve for non-negative mean-variance weights that sum to 1, using the active-set method."""
    weights = np.full(len(mean), 1 / len(mean))
    free = np.ones(len(mean), dtype=bool)
    for _ in range(100 * len(mean)):
        candidate = np.zeros_like(weights)
        candidate[free] = mean_variance_weights(
            mean[free], penalty[np.ix_(free, free)], 1.0
        )
        negative_idx = np.flatnonzero(candidate < 0)
        if negative_idx.size:
            step_sizes = weights[negative_idx] / (
                weights[negative_idx] - candidate[negative_idx]
            )
            weights = np.maximum(weights + step_sizes.min() * (candidate - weights), 0)
            free[negative_idx[step_sizes.argmin()]] = False
            continue
        weights = candidate
        gradient = mean - penalty @ weights
        if gradient.max() <= gradient[free].max() + 1e-13 * np.abs(mean).max():
            return weights
        free[gradient.argmax()] = True
    raise ArithmeticError("the long-only allocation did not settle")


def bounded_tilts(
    mean: np.ndarray, penalty: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Solve for mean-variance tilts that sum to 0, each within bounds that include 0.

    The active-set method starts from zero tilts. Each iteration steps towards the optimum for the
    free classes and fixes the first one to hit a bound. If none does, it releases the fixed class
    with the largest KKT violation.
    """
    tilts, free = np.zeros(len(mean)), lower < upper
    if not free.any():
        return tilts
    for _ in range(100 * len(mean)):
        step = np.zeros(len(mean))
        if free.sum() > 1:
            gradient = (mean - penalty @ tilts)[free]
            step[free] = mean_variance_weights(
                gradient, penalty[np.ix_(free, free)], 0.0
            )
        bound = np.where(step > 0, upper, lower)
        step_sizes = np.divide(
            bound - tilts, step, out=np.full(len(mean), np.inf), where=step != 0
        )
        tilts = np.clip(tilts + min(step_sizes.min(), 1) * step, lower, upper)
        if step_sizes.min() < 1:
            tilts[step_sizes.argmin()], free[step_sizes.argmin()] = (
                bound[step_sizes.argmin()],
                False,
            )
            continue
        gradient = mean - penalty @ tilts
        excess = gradient - gradient[free].mean()
        violation = ~free * np.maximum(
            excess * (tilts < upper), -excess * (tilts > lower)
        )
        if violation.max() <= 1e-13 * np.abs(mean).max():
            return tilts
        free[violation.argmax()] = True
    raise ArithmeticError("the bounded tilts did not settle")


def risk_parity_terms(
    vectors: np.ndarray, direction: np.ndarray, floor: float
) -> np.ndarray:
    """Compute one block's partial sums for `solve_risk_parity_direction`, additive across blocks.

    Below `floor` the logarithm is extended quadratically (Owen, Empirical Likelihood, 2001), so
    the search can start from, and pass through, directions where a member has negative exposure.
    """
    exposure = vectors @ direction
    clipped = np.maximum(exposure, floor)
    deficit = (clipped - exposure) / floor
    scaled = vectors / clipped[:, None]
    barrier = np.log(clipped) - deficit - deficit**2 / 2
    totals = [barrier.sum(), np.count_nonzero(deficit)]
    return np.concatenate([totals, (1 + deficit) @ scaled, (scaled.T @ scaled).ravel()])


def solve_risk_parity_direction(
    summed_terms: Callable[[np.ndarray, float], np.ndarray],
    n_members: int,
    n_dates: int,
) -> np.ndarray | None:
    """Return the series `y` of the risk parity portfolio of unit vectors `x`; None if infeasible.

    `y` minimizes `y @ y / 2 - sum(log(x @ y))`, the dual of the convex risk parity problem
    (Spinu, 2013), and a member's weight is then `1 / (x @ y)`. Newton's method on the dual has one
    unknown per date, regardless of the number of members. `summed_terms(y, floor)` must return
    `risk_parity_terms` summed over all members. Raises `ArithmeticError` if it fails to converge.
    """

    def compute_newton_step(
        y: np.ndarray, floor: float
    ) -> tuple[float, bool, np.ndarray, float]:
        (barrier, n_clipped), grad, hessian = np.split(
            summed_terms(y, floor), [2, 2 + n_dates]
        )
        eigenvalues, eigenvectors = np.linalg.eigh(hessian.reshape(n_dates, n_dates))
        step = eigenvectors @ (
            (grad - y) @ eigenvectors / (1 + np.maximum(eigenvalues, 0))
        )
        return y @ y / 2 - barrier, n_clipped == 0, step, (grad - y) @ step

    direction = np.zeros(n_dates)
    scale = np.sqrt(n_members)
    for floor in (scale / 4, *(np.array([0.5, 1e-2, 1e-4, 1e-6]) / scale)):
        objective, feasible, step, decrement = compute_newton_step(direction, floor)
        for _ in range(_MAX_NEWTON_STEPS):
            if decrement < 1e-14:
                break
            trial = compute_newton_step(direction + step, floor)
            if decrement < 1e-3 or trial[0] <= objective - decrement / 10:
                direction = direction + step
                objective, feasible, step, decrement = trial
            else:
                step, decrement = step / 2, decrement / 2
        converged = decrement < 1e-10 * (1 + abs(objective))
        if feasible and converged:
            return direction + step
    if not converged:
        raise ArithmeticError(
            f"risk parity did not settle in {_MAX_NEWTON_STEPS} Newton steps"
        )
    return None
