"""A Huffman-shaped wavelet matrix (Claude, Navarro and Ordóñez, 2015) over one shard's tokens.

Bit plane n holds bit n of every token whose code is long enough to have one. Between planes, the
tokens are stably sorted by that bit, zeros first. Codes are assigned so that tokens whose code has
ended sort last and can be omitted from the next plane. The total size of the planes is close to the
entropy of the tokens, and they can be queried without decompression.
"""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np

from plumbline.llm.arrays import lengths_to_offsets


class BitPlane:
    """A packed bit vector with rank and select. The rank index is computed on load, not stored."""

    def __init__(self, packed: bytes, size: int):
        self.packed, self.size = packed, size
        self._words = np.frombuffer(packed + bytes(8 - len(packed) % 8), "<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    @property
    def n_zeros(self) -> int:
        return self.size - int(self._ones_before[-1])

    def unpacked(self) -> np.ndarray:
        byte_view = self._words.view(np.uint8)
        return np.unpackbits(byte_view, count=self.size, bitorder="little").view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        prefix_counts = self._ones_before
        prefix_counts = (
            prefix_counts if bit else 64 * np.arange(len(prefix_counts)) - prefix_counts
        )
        word_indices = prefix_counts.searchsorted(ranks, "right") - 1
        words = self._words[word_indices] if bit else ~self._words[word_indices]
        positions = 64 * word_indices
        ranks = ranks - prefix_counts[word_indices]
        for shift in (32, 16, 8, 4, 2, 1):
            n_lower = np.bitwise_count(words & np.uint64((1 << shift) - 1))
            is_upper = ranks >= n_lower
            words = np.where(is_upper, words >> shift, words)
            positions = positions + shift * is_upper
            ranks = ranks - n_lower * is_upper
        return positions


class WaveletMatrix:
    """A non-empty token sequence stored as bit planes.

    `symbols` lists the distinct tokens in leaf order, shortest codes first. `counts` and
    `code_lengths` are parallel arrays.
    """

    def __init__(
        self,
        planes: Sequence[bytes],
        symbols: np.ndarray,
        counts: np.ndarray,
        code_lengths: np.ndarray,
    ):
        self.symbols = symbols
        self.counts = counts
        self.code_lengths = code_lengths
        self._sizes = [
            int(counts[code_lengths > level].sum()) for level in range(len(planes) + 1)
        ]
        self.planes = [BitPlane(*plane) for plane in zip(planes, self._sizes)]

    @classmethod
    def build(cls, tokens: np.ndarray) -> "WaveletMatrix":
        all_counts = np.bincount(tokens)
        symbols = np.flatnonzero(all_counts)
        lengths = _huffman_code_lengths(all_counts[symbols])
        length_order = np.argsort(lengths, kind="stable")
        symbols = symbols[length_order]
        lengths = lengths[length_order]
        counts = all_counts[symbols]
        depth = int(lengths[-1])

        codebook = np.zeros(len(all_counts), np.min_scalar_type((1 << depth) - 1))
        prefixes = np.zeros(1, codebook.dtype)
        for level in range(depth):
            prefixes = np.concatenate([prefixes, prefixes | 1 << level])
            leaves = symbols[lengths == level + 1]
            prefixes, codebook[leaves] = np.split(
                prefixes, [len(prefixes) - len(leaves)]
            )

        codes, planes = codebook.take(tokens), []
        for level in range(depth):
            bits = (codes & 1 << level).astype(bool)
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
            codes = codes[: counts[lengths > level + 1].sum()]
        return cls(planes, symbols, counts, lengths)

    def __len__(self) -> int:
        return self._sizes[0]

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's sort, from last plane to first."""
        tokens = np.zeros(0, np.min_scalar_type(self.symbols.max()))
        for level, plane in reversed(list(enumerate(self.planes))):
            symbols, counts = self._finished(level)
            sorted_tokens = np.concatenate(
                [tokens, np.repeat(symbols.astype(tokens.dtype), counts)]
            )
            bits = plane.unpacked()
            tokens = np.empty_like(sorted_tokens)
            tokens[np.flatnonzero(~bits)] = sorted_tokens[: plane.n_zeros]
            tokens[np.flatnonzero(bits)] = sorted_tokens[plane.n_zeros :]
        return tokens

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        tokens = np.empty(len(positions), np.int64)
        pending = np.arange(len(positions))
        for level, plane in enumerate(self.planes):
            positions = _next_level_positions(plane, plane.at(positions), positions)
            symbols, counts = self._finished(level)
            is_leaf = positions >= self._sizes[level + 1]
            ends = self._sizes[level + 1] + np.cumsum(counts)
            tokens[pending[is_leaf]] = symbols[
                ends.searchsorted(positions[is_leaf], "right")
            ]
            positions = positions[~is_leaf]
            pending = pending[~is_leaf]
        return tokens

    def count(self, token: int, start: int, end: int) -> int:
        """Count the occurrences of `token` in the position range `[start, end)`."""
        if token not in self.symbols or end <= start:
            return 0
        positions = np.clip([start, end], 0, len(self))
        for plane, bit, _ in reversed(list(self._climb(token, 1))):
            positions = _next_level_positions(plane, bit, positions)
        return int(positions[1] - positions[0])

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of `token` in ascending order."""
        positions = np.zeros(0, np.int64)
        for count in self.counts[self.symbols == token]:
            *_, (_, _, positions) = self._climb(token, count)
        return positions

    def _finished(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        is_leaf = self.code_lengths == level + 1
        return self.symbols[is_leaf], self.counts[is_leaf]

    def _climb(
        self, token: int, limit: int
    ) -> Iterator[tuple[BitPlane, bool, np.ndarray]]:
        """Yield (plane, bit, positions) for a token's first `limit` occurrences, leaf to root."""
        last_level = int(self.code_lengths[self.symbols == token][0]) - 1
        symbols, counts = self._finished(last_level)
        start = (
            self._sizes[last_level + 1]
            + lengths_to_offsets(counts)[:-1][symbols == token]
        )
        positions = start + np.arange(limit)
        for plane in self.planes[last_level::-1]:
            bit = bool(positions[0] >= plane.n_zeros)
            positions = plane.select(bit, positions - bit * plane.n_zeros)
            yield plane, bit, positions


def _next_level_positions(
    plane: BitPlane, bits: np.ndarray | bool, positions: np.ndarray
) -> np.ndarray:
    ones_before = plane.rank(positions)
    return np.where(bits, plane.n_zeros + ones_before, positions - ones_before)


def _huffman_code_lengths(counts: np.ndarray) -> np.ndarray:
    """Return each symbol's Huffman code length. A single-symbol alphabet gets a one-bit code."""
    heap = sorted(zip(counts.tolist(), range(len(counts))))
    parent = [0] * (2 * len(counts) - 1)
    for new_node in range(len(counts), len(parent)):
        (left_count, left), (right_count, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        parent[left] = parent[right] = new_node
        heapq.heappush(heap, (left_count + right_count, new_node))
    depth = [0] * len(parent)
    for node in reversed(range(len(parent) - 1)):
        depth[node] = depth[parent[node]] + 1
    return np.maximum(depth[: len(counts)], 1)
