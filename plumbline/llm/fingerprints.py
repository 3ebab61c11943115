"""Homomorphic fingerprints of the multiset of a text's paragraphs.

Each paragraph is hashed with SHAKE128 to a wide vector of signed 16-bit lanes, and a fingerprint is
the sum of those vectors modulo 2^32 (Bellare and Micciancio, 1997). Fingerprints are therefore
order-independent and can be updated incrementally as paragraphs are added or removed. The sums do
not overflow for realistic documents, so the cosine similarity of two fingerprints also estimates
their paragraph overlap.

A paragraph is a non-blank line with surrounding whitespace trimmed. Null, empty and blank texts
have no paragraphs and an all-zero fingerprint. Repeated paragraphs count once per occurrence. All
functions read full texts, process rows independently and pass other columns through, so null ids,
duplicate rows and empty inputs need no special handling. An existing column with the same name as
an output column is replaced.
"""

import hashlib
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plumbline.llm.arrays import to_bytes_and_offsets, runs, to_binary_array
from plumbline.llm.batches import append_batch_columns, sanitize_utf8

LANES = 1024

_PARAGRAPHS_PER_STEP = 1024


def with_fingerprints(docs: DataFrame, lanes: int = LANES) -> DataFrame:
    """Add the `fingerprint` of `text`, serialized as one little-endian 32-bit integer per lane."""
    return append_batch_columns(
        docs,
        lambda texts: [_serialize_fingerprints(_compute_fingerprints(texts, lanes))],
        "fingerprint binary",
    )


def update_fingerprints(changes: DataFrame, lanes: int = LANES) -> DataFrame:
    """Incrementally update `fingerprint` using only the `inserted` and `deleted` texts.

    A null fingerprint is treated as that of an empty text. Changes can be applied in any order:
    deleting a missing paragraph is canceled out by inserting it later.
    """

    def update_batch(inserted: pa.Array, deleted: pa.Array, stored: pa.Array) -> list:
        data, _ = to_bytes_and_offsets(stored.fill_null(bytes(4 * lanes)))
        previous = np.frombuffer(data, "<i4").reshape(len(stored), lanes)
        return [
            _serialize_fingerprints(
                previous
                + _compute_fingerprints(inserted, lanes)
                - _compute_fingerprints(deleted, lanes)
            )
        ]

    input_columns = [
        sanitize_utf8("inserted"),
        sanitize_utf8("deleted"),
        col("fingerprint"),
    ]
    return append_batch_columns(
        changes, update_batch, "fingerprint binary", input_columns
    )


def compare_texts(
    docs: DataFrame, other_columns: Mapping[str, str], lanes: int = LANES
) -> DataFrame:
    """Replace `text` and other text columns with their fingerprints and similarity scores.

    `other_columns` maps an output name to a text column. In addition to `fingerprint`, each entry
    adds `<name>_fingerprint` and `near_<name>`, the cosine similarity of the two fingerprints with
    negative values clipped to 0. It estimates the cosine similarity of the texts' paragraph counts
    to within about 1 / sqrt(lanes), and is 1 if the fingerprints are equal.
    """

    def compare_batch(texts: pa.Array, *other_texts: pa.Array) -> list:
        base_vectors = _compute_fingerprints(texts, lanes)
        columns = [_serialize_fingerprints(base_vectors)]
        for text_array in other_texts:
            other_vectors = _compute_fingerprints(text_array, lanes)
            columns += _serialize_fingerprints(other_vectors), _cosine_similarity(
                base_vectors, other_vectors
            )
        return columns

    text_columns = ["text", *other_columns.values()]
    extra_schema = "".join(
        f", {name}_fingerprint binary, near_{name} double" for name in other_columns
    )
    return append_batch_columns(
        docs,
        compare_batch,
        f"fingerprint binary{extra_schema}",
        list(map(sanitize_utf8, text_columns)),
        text_columns,
    )


def _compute_fingerprints(texts: pa.Array, lanes: int) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(lines.flatten())
    is_paragraph = pc.not_equal(trimmed, "")
    paragraphs = trimmed.filter(is_paragraph).cast(pa.binary()).to_pylist()
    text_idx = pc.list_parent_indices(lines).filter(is_paragraph).to_numpy()

    sums = np.zeros((len(texts), lanes), "<i4")
    for offset in range(0, len(paragraphs), _PARAGRAPHS_PER_STEP):
        chunk = slice(offset, offset + _PARAGRAPHS_PER_STEP)
        digests = b"".join(
            hashlib.shake_128(paragraph).digest(2 * lanes)
            for paragraph in paragraphs[chunk]
        )
        vectors = np.frombuffer(digests, "<i2").reshape(-1, lanes)
        for start, count in zip(*runs(text_idx[chunk])):
            sums[text_idx[offset + start]] += vectors[start : start + count].sum(
                axis=0, dtype=np.int32
            )
    return sums


def _serialize_fingerprints(vectors: np.ndarray) -> pa.Array:
    return to_binary_array(vectors, np.full(*vectors.shape))


def _cosine_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    def rowwise_dot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", x, y, dtype=np.float64)

    cosines = rowwise_dot(a, b) / np.sqrt(
        np.maximum(rowwise_dot(a, a) * rowwise_dot(b, b), 1)
    )
    return np.where((a == b).all(axis=1), 1.0, np.clip(cosines, 0, 1))
