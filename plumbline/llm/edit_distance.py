"""Vectorized segment signatures and bounded edit distance for batches of lines."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from plumbline.llm.arrays import splitmix64, parent_indices
from plumbline.llm.words import code_points

_HASH_BASE = 0x9E3779B97F4A7C15
_HISTOGRAM_BINS = 32
_COLUMNS_PER_STRIP = 32


class LineMatcher:
    """Matches lines within `max_edits` code point insertions, deletions or substitutions.

    Every line must be longer than `2 * max_edits`.
    """

    def __init__(self, lines: pa.Array, max_edits: int):
        self._codes, offsets = code_points(lines)
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        self._max_edits = max_edits
        self._histograms = None

    def signatures(self, length_diffs: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of keys per line, and a mask of the columns that are its own segments.

        Each line is split into `max_edits + 1` segments, so any matching line contains at least one
        of them unchanged. The keys hash the substrings that could equal a segment of a line that is
        shorter by any of `length_diffs`. Few substrings qualify, because edits must be reserved for
        the segments on either side (Li, Deng, Wang and Feng, 2011). Each key also encodes the other
        line's length and the segment index.
        """
        n_segments = self._max_edits + 1
        probes = [
            (length_diff, segment, shift)
            for length_diff in length_diffs
            for segment in range(n_segments)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= self._max_edits - segment
        ]
        length_diff, segment, shift = np.array(probes).T
        length = self._lengths[:, None] - length_diff
        origin = self._starts[:, None] + shift
        start = origin + length * segment // n_segments
        end = origin + length * (segment + 1) // n_segments

        prefix_hashes = _modular_powers(_HASH_BASE, len(self._codes) + 1)
        prefix_hashes[1:] *= self._codes
        np.cumsum(prefix_hashes, out=prefix_hashes)
        inverse_powers = _modular_powers(
            pow(_HASH_BASE, -1, 1 << 64), len(self._codes) + 1
        )
        keys = splitmix64(
            (prefix_hashes[end] - prefix_hashes[start]) * inverse_powers[start]
            + splitmix64(length * n_segments + segment)
        )
        return keys.view(np.int64), (length_diff == 0) & (shift == 0)

    def are_close(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether each pair of lines, given by index, is within `max_edits` edits."""
        if self._histograms is None:
            bins = (
                parent_indices(self._lengths) * _HISTOGRAM_BINS
                + self._codes % _HISTOGRAM_BINS
            )
            counts = np.bincount(bins, minlength=len(self._lengths) * _HISTOGRAM_BINS)
            self._histograms = counts.astype(np.int32).reshape(-1, _HISTOGRAM_BINS)
        # Prefilter: one edit changes the character counts and the length by at most 2 in total.
        histogram_diff = np.abs(self._histograms[a] - self._histograms[b]).sum(axis=1)
        is_close = (
            histogram_diff + np.abs(self._lengths[a] - self._lengths[b])
            <= 2 * self._max_edits
        )
        is_close[is_close] = (
            self._banded_distances(a[is_close], b[is_close]) <= self._max_edits
        )
        return is_close

    def _banded_distances(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compute edit distances, exact up to `max_edits`, with Hyyrö's (2003) diagonal bit vectors.

        Each pair uses word-sized bit vectors to hold the vertical deltas of one column of the
        distance matrix, within a band around the diagonal. All pairs advance in lockstep, and a
        pair is dropped once it is finished or exceeds `max_edits`.
        """
        radius = self._max_edits
        word_dtype = np.min_scalar_type(1 << (2 * radius + 1))
        length_diffs = self._lengths[a] - self._lengths[b]
        distances = np.abs(length_diffs)
        active = np.arange(len(a))
        vert_neg = np.full(len(a), (1 << radius) - 1, word_dtype)
        vert_pos, offset = ~vert_neg, 0
        while len(active):
            columns = offset + np.arange(_COLUMNS_PER_STRIP)[:, None]
            rows = offset + np.arange(-radius, _COLUMNS_PER_STRIP + radius)[:, None]
            column_codes = self._codes.take(
                self._starts[b[active]] + columns, mode="clip"
            )
            row_codes = self._codes.take(self._starts[a[active]] + rows, mode="clip")
            masks = np.zeros(column_codes.shape, word_dtype)
            for bit in range(2 * radius + 1):
                masks |= (
                    row_codes[bit : bit + _COLUMNS_PER_STRIP] == column_codes
                ).astype(word_dtype) << bit

            # Convert each row of `masks` in place from character matches to zero-cost diagonal steps.
            for diag_zero in masks:
                diag_zero |= (((diag_zero & vert_pos) + vert_pos) ^ vert_pos) | vert_neg
                horiz_pos = vert_neg | ~(diag_zero | vert_pos)
                diag_shifted = diag_zero >> 1
                vert_pos = (diag_zero & vert_pos) | ~(diag_shifted | horiz_pos)
                vert_neg = diag_shifted & horiz_pos

            final_diag_costs = (
                ~masks >> (radius + length_diffs[active]).astype(word_dtype)
            ) & 1
            in_bounds = columns < self._lengths[b[active]]
            distances[active] += (final_diag_costs * in_bounds).sum(
                axis=0, dtype=np.int64
            )
            offset += _COLUMNS_PER_STRIP
            still_active = (distances[active] <= radius) & (
                self._lengths[b[active]] > offset
            )
            active = active[still_active]
            vert_pos = vert_pos[still_active]
            vert_neg = vert_neg[still_active]
        return distances


def _modular_powers(base: int, count: int) -> np.ndarray:
    """Return `base` raised to the powers 1 through `count`, modulo 2^64."""
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
