"""Exact Jaccard self-join over the sets in one tile, using a path-compressed trie."""

from fractions import Fraction
from itertools import pairwise

import numpy as np

from plumbline.llm.arrays import parent_indices

_ALL_BITS = (1 << 64) - 1


class SetTrie:
    """Trie of integer sets, each stored as a path of its elements in ascending order.

    Each set is a bitmap row with one bit per element that occurs in at least two sets. Rows are
    sorted, so a node is a contiguous range of rows that share a prefix up to the node's branch
    point, where only some of them contain the next element.
    """

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        _, element_ids, frequencies = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        is_shared = frequencies > 1
        self._n_places = int(is_shared.sum())
        shared_mask = is_shared[element_ids]
        bit_positions = (np.cumsum(is_shared) - 1)[element_ids[shared_mask]]
        bits = np.zeros((len(sizes), self._n_places // 64 + 1), np.uint64)
        word_idx = parent_indices(sizes)[shared_mask] * bits.shape[1] + (
            bit_positions >> 6
        )
        np.add.at(
            bits.reshape(-1),
            word_idx,
            np.uint64(1 << 63) >> (bit_positions & 63).astype(np.uint64),
        )

        paths = [int.from_bytes(row.tobytes(), "big") for row in bits.astype(">u8")]
        self._order = np.array(sorted(range(len(paths)), key=paths.__getitem__))
        self._bits, self._sizes = bits[self._order], sizes[self._order]
        self._path_lengths = _popcount(self._bits)
        suffix_lengths = [
            (paths[left] ^ paths[right]).bit_length()
            for left, right in pairwise(self._order)
        ]
        self._forks = np.minimum(
            64 * bits.shape[1] - np.array(suffix_lengths, int), self._n_places
        )

    def similar_pairs(
        self, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return both set indices and the similarity of each unique pair that meets the threshold.

        All sets traverse the trie together as probes. The overlap a probe accumulates on an edge
        applies to every set below it. A probe is pruned from a subtree as soon as its remaining
        elements, or those of the subtree's longest path, are too few to reach the threshold.
        """
        numerator, denominator = threshold.as_integer_ratio()
        all_rows = np.arange(len(self._sizes))
        stack = [
            (
                0,
                len(all_rows),
                0,
                0,
                all_rows,
                np.zeros_like(all_rows),
                self._path_lengths,
            )
        ]
        matches = [(all_rows[:0], all_rows[:0], np.zeros(0))]
        while stack:
            row_start, row_end, bit_start, depth, probes, overlap, remaining = (
                stack.pop()
            )
            is_leaf = row_end - row_start == 1
            split = (
                row_end
                if is_leaf
                else row_start + 1 + int(self._forks[row_start : row_end - 1].argmin())
            )
            bit_end = self._n_places if is_leaf else int(self._forks[split - 1])

            edge_bits = self._between(row_start, bit_start, bit_end)
            probe_bits = self._between(probes, bit_start, bit_end)
            depth += _popcount(edge_bits)
            overlap = overlap + _popcount(probe_bits & edge_bits)
            remaining = remaining - _popcount(probe_bits)

            max_overlap = overlap + np.minimum(
                remaining, self._path_lengths[row_start:row_end].max() - depth
            )
            min_union = (
                self._sizes[probes] + self._sizes[row_start:row_end].min() - max_overlap
            )
            is_candidate = (max_overlap * denominator >= min_union * numerator) & (
                probes < row_end - 1
            )
            if not is_candidate.any():
                continue
            probes = probes[is_candidate]
            overlap = overlap[is_candidate]
            remaining = remaining[is_candidate]
            if is_leaf:
                matches.append(
                    (
                        np.full_like(probes, row_start),
                        probes,
                        overlap / min_union[is_candidate],
                    )
                )
            else:
                stack.append(
                    (row_start, split, bit_end, depth, probes, overlap, remaining)
                )
                stack.append(
                    (split, row_end, bit_end, depth, probes, overlap, remaining)
                )
        leaves, probes, similarities = map(np.concatenate, zip(*matches))
        return self._order[leaves], self._order[probes], similarities

    def _between(self, rows: np.ndarray | int, start: int, end: int) -> np.ndarray:
        """Return the rows' bitmaps masked to the bit range [`start`, `end`)."""
        bits = self._bits[rows, start >> 6 : (end >> 6) + 1].copy()
        bits[..., 0] &= np.uint64(_ALL_BITS >> (start & 63))
        bits[..., -1] &= ~np.uint64(_ALL_BITS >> (end & 63))
        return bits


def _popcount(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=-1, dtype=np.int64)
