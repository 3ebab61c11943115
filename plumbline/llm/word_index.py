"""An open-addressing hash table of words that is reused across batches.

Arrow rebuilds its hash table on every lookup, so each batch would rehash the whole vocabulary.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumbline.llm.arrays import DynamicArray, to_bytes_and_offsets
from plumbline.llm.words import hash_strings

NOT_FOUND = -1

_WORDS_PER_STEP = 1 << 16


class WordIndex:
    """Maps distinct words to 0-based ids in insertion order. Words are compared byte for byte."""

    def __init__(self, words: pa.Array | None = None):
        self._bytes = DynamicArray(np.zeros(0, np.uint8))
        self._offsets = DynamicArray(np.zeros(1, np.int64))
        self._cells = np.full(1, NOT_FOUND, np.int32)
        if words is not None:
            self.add(words)

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return (
            self._bytes.values.nbytes + self._offsets.values.nbytes + self._cells.nbytes
        )

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's id, or `NOT_FOUND` if it is not in the index."""
        vocabulary = self._words()
        word_ids = np.full(len(words), NOT_FOUND)
        pending = np.arange(len(words))
        slots = hash_strings(words).view(np.int64)
        while len(pending):
            candidate_ids = self._cells.take(slots & (len(self._cells) - 1))
            occupied = np.flatnonzero(candidate_ids != NOT_FOUND)
            pending = pending[occupied]
            slots = slots[occupied]
            candidate_ids = candidate_ids[occupied]
            is_match = np.asarray(
                pc.equal(vocabulary.take(candidate_ids), words.take(pending))
            )
            word_ids[pending] = np.where(is_match, candidate_ids, NOT_FOUND)
            collisions = np.flatnonzero(~is_match)
            pending = pending[collisions]
            slots = slots[collisions] + 1
        return word_ids

    def add(self, words: pa.Array) -> np.ndarray:
        """Insert words and return their ids. They must be distinct and not already in the index."""
        n_indexed, (data, offsets) = len(self), to_bytes_and_offsets(words)
        self._offsets.extend(len(self._bytes) + offsets[1:])
        self._bytes.extend(np.frombuffer(data, np.uint8))
        # Keep the load factor at or below 0.5, so that probes quickly reach an empty slot.
        if 2 * len(self) > len(self._cells):
            self._cells, n_indexed = (
                np.full(2 << len(self).bit_length(), NOT_FOUND, np.int32),
                0,
            )
        for start_id in range(n_indexed, len(self), _WORDS_PER_STEP):
            self._place(self._words().slice(start_id, _WORDS_PER_STEP), start_id)
        return np.arange(len(self) - len(words), len(self))

    def _place(self, words: pa.Array, start_id: int) -> None:
        """Assign slots by linear probing. On a collision, one word gets the slot; others retry."""
        pending_ids = start_id + np.arange(len(words))
        slots = hash_strings(words).view(np.int64)
        while len(pending_ids):
            slots &= len(self._cells) - 1
            free = np.flatnonzero(self._cells[slots] == NOT_FOUND)
            self._cells[slots[free]] = pending_ids[free]
            collisions = np.flatnonzero(self._cells[slots] != pending_ids)
            pending_ids = pending_ids[collisions]
            slots = slots[collisions] + 1

    def _words(self) -> pa.Array:
        buffers = (pa.py_buffer(array.values) for array in (self._offsets, self._bytes))
        return pa.LargeStringArray.from_buffers(len(self), *buffers)
