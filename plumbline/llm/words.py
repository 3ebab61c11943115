"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumbline.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    to_bytes_and_offsets,
)

# Sets of separator bytes. Non-ASCII bytes (above 127) are always part of a word.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_ALPHABETIC = bytes(code for code in range(128) if not chr(code).isalpha())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The flattened words of a batch of texts, and the word count of each text."""

    values: pa.Array
    counts: np.ndarray

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
) -> Words:
    """Split texts on runs of separators. `lower` lowercases A-Z only. Nulls yield no words."""
    translation_table = bytes.maketrans(separators, b" " * len(separators))
    data, offsets = to_bytes_and_offsets(texts)
    data = data.translate(translation_table.lower() if lower else translation_table)
    normalized = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(data)
    )
    trimmed = pc.ascii_trim_whitespace(normalized)
    # Arrow would split an empty string into one empty word.
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return Words(
        word_lists.flatten().cast(pa.string()),
        word_lists.value_lengths().fill_null(0).to_numpy(),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a platform-independent 64-bit hash of each string, computed in 8-byte chunks."""
    data, offsets = to_bytes_and_offsets(strings)
    chunk_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = splitmix64(chunk_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_rows = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_rows] - 1) // 8
    chunk_rows = np.repeat(long_rows, n_tail_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_chunks = (
        chunk_view[starts[chunk_rows] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[chunk_rows] - chunk_offsets, 8)]
    )
    np.add.at(hashes, chunk_rows, splitmix64(tail_chunks + splitmix64(chunk_offsets)))
    return splitmix64(hashes + lengths.view(np.uint64))


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points of valid UTF-8 strings, and each string's offset."""
    encoded = to_bytes_and_offsets(strings)[0].decode().encode("utf-32-le")
    lengths = pc.utf8_length(strings).fill_null(0).to_numpy()
    return np.frombuffer(encoded, "<u4"), lengths_to_offsets(lengths)
