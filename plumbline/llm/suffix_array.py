"""A suffix array over the words in one corpus shard."""

from collections.abc import Iterator

import numpy as np

from plumbline.llm.arrays import runs


class SuffixArray:
    """The sorted suffixes of a sequence of non-negative symbols. The last symbol must be unique.

    Built by prefix doubling. Each pass re-sorts only the suffixes that are still tied (Larsson and
    Sadakane, 2007), so only repeated passages need more than a few passes.
    """

    def __init__(self, symbols: np.ndarray):
        self._symbols, size = symbols, len(symbols)
        self.order = np.arange(size)
        tied = np.arange(size)
        rank, prefix_length = symbols.astype(np.int64), 1
        base = max(size, int(rank.max()) + 1)
        while len(tied):
            suffixes = self.order[tied]
            keys = rank[suffixes] * base + rank.take(
                suffixes + prefix_length, mode="clip"
            )
            key_order = np.argsort(keys)
            starts, lengths = runs(keys[key_order])
            self.order[tied] = suffixes = suffixes[key_order]
            rank[suffixes] = np.repeat(tied[starts], lengths)
            tied = tied[np.repeat(lengths > 1, lengths)]
            prefix_length = 2 * prefix_length

    def search(self, pattern: np.ndarray, min_length: int = 1) -> Iterator[tuple]:
        """Binary-search all suffixes of `pattern` at once, extending matches one symbol per step.

        Each step yields `(length, starts, low, high)`: the match length, the pattern offsets that
        have a match of that length, and the matching range of `order` for each offset. The sentinel
        -1 matches nothing, and the pattern must end with it.

        Beyond `min_length`, a suffix is pruned once it occurs only within the occurrences of an
        earlier suffix, which then covers all its longer matches too. This keeps long verbatim
        matches linear in time.
        """
        starts, length = np.flatnonzero(pattern >= 0), 0
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        narrowed_at = np.zeros_like(starts)
        while True:
            targets = pattern[starts + length]
            prev_counts = high - low
            low = self._first_reaching(targets, length, low, high)
            high = self._first_reaching(targets + 1, length, low, high)
            is_active = low < high
            counts = high - low
            length = length + 1
            if length > min_length:
                is_covered = narrowed_at[1:] + np.diff(starts) <= length
                is_active[1:] &= ~(is_covered & (prev_counts[1:] == counts[:-1]))
            if not is_active.any():
                return
            narrowed_at = np.where(counts < prev_counts, length, narrowed_at)[is_active]
            starts = starts[is_active]
            low = low[is_active]
            high = high[is_active]
            yield length, starts, low, high

    def _first_reaching(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return each range's lower bound: the first suffix whose symbol at `depth` is >= target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_below = self._symbols[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low
