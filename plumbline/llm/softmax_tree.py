"""A hierarchical softmax over hashed features, for an outcome set small enough for one task.

The outcomes are the leaves of an 8-ary Huffman tree whose internal nodes are called classes, and

    P(outcome | features) = the product of P(child | class, features) along the path from the root.

Each feature maps to one weight table row per class, with one weight per child. When all weights
are zero, outcome probabilities are proportional to their prior masses.
"""

from collections.abc import Iterator

import numpy as np

FAN_OUT = 8

# Sized so that the arrays for one batch fit in the CPU cache.
_TOKENS_PER_STEP = 8192
_FLOATS_PER_LINE = 16
_ONES = np.ones(FAN_OUT, np.float32)


class SoftmaxTree:
    """A Huffman tree built from the outcomes' prior masses.

    Each feature hashes to one of `n_slots` starting rows in the weight table. Methods take that
    table as `factors`: the exponentiated weights, with dimensions `shape`, so a softmax needs only
    multiplication. `features` holds 32-bit hashes, one row per feature and one column per token.
    """

    def __init__(self, masses: np.ndarray, n_slots: int):
        n_outcomes = len(masses)
        n_classes = max(-(-(n_outcomes - 1) // (FAN_OUT - 1)), 1)
        # Pad the lowest-mass class with zero-mass leaves.
        n_leaves = n_classes * (FAN_OUT - 1) + 1
        pending = np.arange(n_leaves)
        masses = np.pad(masses, (0, n_leaves - n_outcomes))
        cells, priors = (
            np.empty(n_classes * FAN_OUT, dtype) for dtype in (np.int64, np.float32)
        )
        offset = 0
        while len(pending) > 1:
            order = np.argsort(masses, kind="stable")
            pending, masses = pending[order], masses[order]
            # Nodes whose mass is at most that of the next class can all be merged in one pass.
            n = (
                masses.searchsorted(masses[:FAN_OUT].sum(), "right")
                // FAN_OUT
                * FAN_OUT
            )
            cells[pending[:n]], priors[offset : offset + n] = (
                offset + np.arange(n),
                masses[:n],
            )
            classes = np.arange(offset, offset + n, FAN_OUT) // FAN_OUT
            pending = np.append(pending[n:], n_leaves + classes)
            masses = np.append(masses[n:], masses[:n].reshape(-1, FAN_OUT).sum(axis=1))
            offset += n
        # A node's cell is its flat index into the priors. The last class is the root.
        self._outcome_cells = cells[:n_outcomes]
        self._class_cells = cells[n_leaves:]
        self._priors = priors.reshape(-1, FAN_OUT)
        self._n_slots = n_slots
        self.shape = (n_slots + n_classes, FAN_OUT)

        parents = self._class_cells // FAN_OUT
        depths = np.ones(n_classes, np.int8)
        while not np.array_equal(new_depths := depths[parents] + 1, depths[:-1]):
            depths[:-1] = new_depths
        self._depths = depths[self._outcome_cells // FAN_OUT]

    def no_sums(self) -> np.ndarray:
        """Allocate a zeroed accumulator for `count`, with each row aligned to a cache line."""
        size = self.shape[0] * 2 * FAN_OUT
        buffer = np.zeros(size + _FLOATS_PER_LINE, np.float32)
        start = -buffer.ctypes.data // buffer.itemsize % _FLOATS_PER_LINE
        return buffer[start : start + size].reshape(-1, 2, FAN_OUT)

    def log_probabilities(
        self, factors: np.ndarray, features: np.ndarray, outcomes: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each token's outcome."""
        log_probs = np.empty(len(outcomes))
        row_offsets = np.arange(_TOKENS_PER_STEP) * FAN_OUT
        for batch in self._steps(outcomes):
            probs = np.ones(len(batch))
            for _, scores, targets in self._choices(factors, features, outcomes, batch):
                probs *= scores.take(row_offsets[: len(targets)] + targets) / _row_sums(
                    scores
                )
            log_probs[batch] = np.log10(probs)
        return log_probs

    def count(
        self,
        factors: np.ndarray,
        features: np.ndarray,
        outcomes: np.ndarray,
        sums: np.ndarray,
    ) -> None:
        """Accumulate each child's observed and expected counts into the rows of `sums`."""
        # Scatter-add cost scales with the element count, so pack two floats into a complex number.
        observed = sums.reshape(-1)
        expected = sums[:, 1].view(np.complex64).T
        for batch in self._steps(outcomes):
            for rows, scores, targets in self._choices(
                factors, features, outcomes, batch
            ):
                pairs = np.ascontiguousarray(scores.view(np.complex64).T)
                probs = pairs.view(np.float32)
                probs *= np.repeat(1 / _row_sums(scores), 2)
                for feature_rows in rows:
                    np.add.at(
                        observed, feature_rows * (2 * FAN_OUT) + targets, np.float32(1)
                    )
                    for column, values in zip(expected, pairs):
                        np.add.at(column, feature_rows, values)

    def _steps(self, outcomes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of token indices whose outcomes have the same depth in the tree."""
        depths = self._depths.take(outcomes)
        for level in np.split(
            np.argsort(depths, kind="stable"), np.bincount(depths).cumsum()
        ):
            for start in range(0, len(level), _TOKENS_PER_STEP):
                yield level[start : start + _TOKENS_PER_STEP]

    def _choices(
        self,
        factors: np.ndarray,
        features: np.ndarray,
        outcomes: np.ndarray,
        batch: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield (table rows, unnormalised scores, target children) per level, from leaf to root."""
        slots = features.take(batch, axis=1).astype(np.int64) * self._n_slots >> 32
        cells = self._outcome_cells.take(outcomes.take(batch))
        while True:
            classes = cells // FAN_OUT
            rows = slots + classes
            scores = self._priors.take(classes, axis=0)
            for feature_rows in rows:
                scores *= factors.take(feature_rows, axis=0)
            yield rows, scores, cells & (FAN_OUT - 1)
            if classes[0] == len(self._class_cells):
                return
            cells = self._class_cells.take(classes)


def apply_newton_step(
    weights: np.ndarray, precision: np.ndarray, sums: np.ndarray, n_features: int
) -> None:
    """Apply a diagonal Newton step in place, and update the precision that damps later steps."""
    # Clipping to this bound keeps every product of factors within the float32 range.
    max_weight = 40 / n_features
    for start in range(0, len(weights), _TOKENS_PER_STEP):
        rows = slice(start, start + _TOKENS_PER_STEP)
        observed, expected = np.ascontiguousarray(sums[rows].swapaxes(0, 1))
        curvature = (observed + expected) / 2
        # A token's features are all updated together, so scale the step down by their count.
        step = (observed - expected) / (precision[rows] + n_features * curvature)
        weights[rows] = (weights[rows] + step).clip(-max_weight, max_weight)
        precision[rows] += curvature


def _row_sums(scores: np.ndarray) -> np.ndarray:
    """Sum each row. Much faster than `sum` on short rows and, unlike matmul, single-threaded."""
    return np.einsum("ij,j->i", scores, _ONES)
