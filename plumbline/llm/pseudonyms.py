"""Keyed, format-preserving pseudonymization of personal identifiers (PII)."""

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plumbline.llm.batches import append_batch_columns, sanitize_utf8
from plumbline.llm.feistel import FeistelCipher
from plumbline.llm.identifiers import FORMATS, PREFILTER_PATTERN, find_identifiers

_SPANS_TYPE = "array<struct<format: string, start: long, length: long>>"


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in `text` with pseudonyms and record the spans in `pii_spans`, in code points.

    Card numbers, IBANs, phone and social security numbers, IPv4 addresses, dates and the names
    in email addresses are permuted among the valid values of their format. A pseudonym has the
    same length and punctuation, and passes the same validation. For a given key, the mapping is
    one-to-one and consistent across documents and layouts. Matches that fail validation, such as
    30 February, are left unchanged. Anyone with the key can reverse the mapping.

    Null or empty text is unchanged and has no spans. Each row's result depends only on its full
    text, so null ids, duplicate rows and empty input need no special handling. Other columns are
    preserved, except that an existing `pii_spans` column is overwritten.
    """
    cipher = FeistelCipher(key)

    def pseudonymize_batch(texts: pa.Array) -> tuple:
        is_candidate = pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(
            False
        )
        spans, rewritten = [[]] * len(texts), []
        for row_idx in pc.indices_nonzero(is_candidate).to_pylist():
            text = texts[row_idx].as_py()
            spans[row_idx] = list(find_identifiers(text))
            rewritten.append(_apply_cipher_to_spans(text, spans[row_idx], cipher))
        return (
            pc.replace_with_mask(texts, is_candidate, pa.array(rewritten, texts.type)),
            spans,
        )

    return append_batch_columns(
        docs, pseudonymize_batch, f"text string, pii_spans {_SPANS_TYPE}"
    )


def depseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Restore the original text from the output of `pseudonymize`, using the same key."""
    cipher = FeistelCipher(key)

    def restore_batch(texts: pa.Array, spans: pa.Array) -> list:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        restored = [
            (
                _apply_cipher_to_spans(
                    text, (span.values() for span in row_spans), cipher, backward=True
                )
                if row_spans
                else text
            )
            for text, row_spans in rows
        ]
        return [restored]

    return append_batch_columns(
        docs,
        restore_batch,
        "text string",
        [sanitize_utf8(), col("pii_spans")],
        ["pii_spans"],
    )


def _apply_cipher_to_spans(
    text: str, spans: Iterable, cipher: FeistelCipher, backward: bool = False
) -> str:
    parts, prev_end = [], 0
    for format_name, start, length in spans:
        kind, _, parse = FORMATS[format_name]
        value = parse(text[start : start + length])
        rank = cipher.permute(value.rank, value.size, kind, backward)
        parts += text[prev_end:start], value.spell(rank)
        prev_end = start + length
    return "".join(parts) + text[prev_end:]
