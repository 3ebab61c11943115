"""Exact token counts for texts of any length, computed by aligning overlapping chunks.

A long text is split into overlapping chunks, which are encoded with offsets in parallel tasks.
Tokens near a chunk's edges may be wrong, so adjacent chunks are merged at a shared *stable*
boundary: a position where tokenization provably doesn't depend on the text on the other side.

- For a SentencePiece model, this is between two characters that are never adjacent in any piece.
- For a `tokenizers` or `tiktoken` file, it is between two pre-tokens, since each is encoded
  independently. The left chunk's boundary is also a boundary of the full text, and from there on
  the right chunk splits the same way as the full text.

If an overlap has no such boundary, the rest of the text is re-chunked with a larger overlap.
"""

from base64 import b64decode
from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    coalesce,
    col,
    isnull,
    lead,
    lit,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    substr,
    try_element_at,
    when,
)
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from plumbline.llm.batches import (
    append_batch_columns,
    map_batches,
    split_batches,
    unique_column_name,
    sanitize_utf8,
)
from plumbline.operators.relational import repartition_for_compute, union_all
from plumbline.session import materialize_and_clean_shuffle

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

_OVERLAP_GROWTH_FACTOR = 8
# Maximum lookahead of any normalisation rule, in code points.
_TOKENIZER_CONTEXT_CHARS = 32
_BATCH_BYTES = 256 << 10
# tiktoken rank files don't include a pre-tokenization regex, so use the usual byte-level BPE one.
_TIKTOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_ENCODED_SCHEMA = (
    "row long, start long, whole long, head map<long, long>, tail map<long, long>"
)


class _SentencePieceTokenizer:
    def __init__(self, definition: bytes):
        self._model = model = SentencePieceProcessor(model_proto=definition)
        special_token_checks = model.is_byte, model.is_control, model.is_unknown
        self._spellings = [
            (
                ""
                if any(check(token) for check in special_token_checks)
                else model.id_to_piece(token)
            )
            for token in range(model.vocab_size())
        ]
        self._joinable = {
            a + b for piece in self._spellings for a, b in pairwise(piece)
        }

    def counts(self, texts: list[str]) -> list[int]:
        return list(map(len, self._model.encode(texts, num_threads=1)))

    def boundaries(
        self, text: str, is_candidate: Callable[[int], bool]
    ) -> tuple[int, dict[int, int]]:
        """Return the token count and a map from stable boundary offset to preceding token count.

        Only offsets that satisfy `is_candidate` are included.
        """
        encoded = self._model.encode_as_offset_mapping(text)
        max_end = len(text) - _TOKENIZER_CONTEXT_CHARS
        ids, pieces = encoded["ids"], self._spellings
        return len(ids), {
            end: n_before
            for n_before, (start, end) in enumerate(encoded["offsets"][:-1], 1)
            if is_candidate(end)
            and start < end <= max_end
            and pieces[ids[n_before - 1]][-1:] + pieces[ids[n_before]][:1]
            not in self._joinable
        }


class _HuggingFaceTokenizer:
    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._reach = _TOKENIZER_CONTEXT_CHARS + max(
            (len(token.content) for token in added_tokens), default=0
        )

    def counts(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    def boundaries(
        self, text: str, is_candidate: Callable[[int], bool]
    ) -> tuple[int, dict[int, int]]:
        """Return the token count and a map from stable boundary offset to preceding token count.

        The last pre-token may be truncated, so even its start is not treated as stable.
        """
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        word_ids = encoded.word_ids
        max_end = len(text) - self._reach
        return len(word_ids), {
            end: n_before
            for n_before, ((start, end), (next_start, _)) in enumerate(
                pairwise(encoded.offsets), 1
            )
            if is_candidate(end)
            and start < end <= min(next_start, max_end)
            and word_ids[n_before - 1] != word_ids[n_before] != word_ids[-1]
        }


class _TiktokenTokenizer:
    def __init__(self, definition: bytes):
        entries = map(bytes.split, definition.splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in entries}
        self._model = Encoding(
            "", pat_str=_TIKTOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def counts(self, texts: list[str]) -> list[int]:
        return [len(self._model.encode_ordinary(text)) for text in texts]

    def boundaries(
        self, text: str, is_candidate: Callable[[int], bool]
    ) -> tuple[int, dict[int, int]]:
        """Return the token count and a map from stable boundary offset to preceding token count.

        Tokens can end mid-character, so they are aligned with pre-tokens by byte offset.
        """
        tokens = self._model.decode_tokens_bytes(self._model.encode_ordinary(text))
        n_before = {
            byte_end: n for n, byte_end in enumerate(accumulate(map(len, tokens)), 1)
        }
        words = regex.findall(_TIKTOKEN_PATTERN, text)[:-2]
        max_end = len(text) - _TOKENIZER_CONTEXT_CHARS
        ends = zip(
            accumulate(map(len, words)),
            accumulate(len(word.encode()) for word in words),
        )
        return len(tokens), {
            end: n_before[byte_end]
            for end, byte_end in ends
            if is_candidate(end) and end <= max_end and byte_end in n_before
        }


_TOKENIZERS = {
    ".model": _SentencePieceTokenizer,
    ".json": _HuggingFaceTokenizer,
    ".tiktoken": _TiktokenTokenizer,
}


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    keep_text: bool = True,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add `n_tokens`, the exact token count of `text`, without adding special tokens.

    `tokenizer_path` is a SentencePiece `.model`, a `tokenizers` `.json`, or a `.tiktoken` rank file
    (pre-tokenized with `_TIKTOKEN_PATTERN`). It is read on the driver and broadcast to the
    executors. Texts that fit in one chunk are counted without a shuffle; only longer ones are
    shuffled. A span with no stable boundary ends up in a single chunk, regardless of its length.

    Null and empty texts have zero tokens. Counts depend only on each row's text, so null or
    duplicate ids, duplicate rows and empty tables need no special handling. An existing `n_tokens`
    column is replaced, and other columns pass through.
    """
    path = Path(tokenizer_path)
    if path.suffix not in _TOKENIZERS or not 0 < overlap_chars <= chunk_chars:
        raise ValueError(
            f"give one of {list(_TOKENIZERS)}, and an overlap from 1 to a whole chunk"
        )
    tokenizer_cls = _TOKENIZERS[path.suffix]
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_bytes()}
    )

    def get_tokenizer():
        # Workers cache broadcast values across tasks, so each worker loads the model only once.
        if "loaded" not in broadcast.value:
            broadcast.value["loaded"] = tokenizer_cls(broadcast.value["definition"])
        return broadcast.value["loaded"]

    def count_batch(texts: pa.Array) -> list:
        return [get_tokenizer().counts(texts.fill_null("").to_pylist())]

    is_long = coalesce(octet_length("text") > chunk_chars + overlap_chars, lit(False))
    docs, row_id_col, drop_cols = (
        docs.drop("n_tokens"),
        unique_column_name(docs, "row"),
        [] if keep_text else ["text"],
    )
    short_docs = append_batch_columns(
        docs.filter(~is_long),
        count_batch,
        "n_tokens long",
        None,
        drop_cols,
        _BATCH_BYTES,
    )
    long_docs = materialize_and_clean_shuffle(
        docs.filter(is_long).withColumn(row_id_col, monotonically_increasing_id())
    )
    texts = long_docs.select(sanitize_utf8(), row_id_col).toDF("text", "row")
    counts = _count_tokens_chunked(
        texts, get_tokenizer, chunk_chars, overlap_chars
    ).toDF(row_id_col, "n_tokens")
    return short_docs.union(
        long_docs.drop(*drop_cols).join(counts, row_id_col).drop(row_id_col)
    )


def _count_tokens_chunked(
    texts: DataFrame, tokenizer: Callable, stride: int, overlap: int
) -> DataFrame:
    """Return the total token count for each `row`.

    Each iteration counts a text up to the first overlap that fails to align, and the remainder is
    retried with a larger overlap.
    """
    partial_counts = []
    while True:
        partial_counts.append(
            materialize_and_clean_shuffle(
                _merge_aligned_chunks(
                    _encoded_chunks(texts, tokenizer, stride, overlap)
                )
            )
        )
        failed = partial_counts[-1].filter(col("failed_at").isNotNull())
        if failed.isEmpty():
            return union_all(partial_counts).groupBy("row").agg(F.sum("n_tokens"))
        remainder = substr("text", col("failed_at").cast("int") + 1)
        texts = materialize_and_clean_shuffle(
            texts.join(failed, "row").select(remainder.alias("text"), "row")
        )
        overlap *= _OVERLAP_GROWTH_FACTOR
        stride = max(stride, 2 * overlap)


def _encoded_chunks(
    texts: DataFrame, tokenizer: Callable, stride: int, overlap: int
) -> DataFrame:
    """Split texts into overlapping chunks and encode them, returning one row per chunk.

    `head` and `tail` map each stable boundary in the leading and trailing overlap to the number of
    tokens before it. Offsets are relative to the start of the overlap. `whole` is the chunk's total
    token count, and is set only for the last chunk of a text.
    """

    def split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches):
            for text, row_id in zip(*(column.to_pylist() for column in batch.columns)):
                starts = range(0, max(len(text) - overlap, 1), stride)
                chunks = [text[start : start + stride + overlap] for start in starts]
                yield chunks, [row_id] * len(starts), starts, [
                    start == starts[-1] for start in starts
                ]

    def is_in_overlap(offset: int) -> bool:
        return not overlap <= offset < stride

    def encode_chunk(text: str, is_last: bool) -> tuple:
        n_tokens, boundaries = tokenizer().boundaries(text, is_in_overlap)
        head = [(offset, n) for offset, n in boundaries.items() if offset < overlap]
        tail = [
            (offset - stride, n) for offset, n in boundaries.items() if offset >= stride
        ]
        return n_tokens if is_last else None, head, tail

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches):
            encoded = map(
                encode_chunk, batch["text"].to_pylist(), batch["is_last"].to_pylist()
            )
            yield batch["row"], batch["start"], *zip(*encoded)

    chunks = map_batches(
        texts, split_into_chunks, "text string, row long, start long, is_last boolean"
    )
    return map_batches(
        repartition_for_compute(chunks, "row", "start"), encode_batches, _ENCODED_SCHEMA
    )


def _merge_aligned_chunks(chunks: DataFrame) -> DataFrame:
    """Return, per text, the start of the first chunk that fails to align and the count up to it.

    Each merge contributes the left chunk's token count before the shared boundary, minus the right
    chunk's. A text's total is the sum of these contributions plus the token count of its remainder
    encoded on its own.
    """
    next_head = lead("head").over(Window.partitionBy("row").orderBy("start"))
    boundary = array_max(array_intersect(map_keys("tail"), map_keys("following")))
    token_delta = coalesce(
        "whole",
        try_element_at("tail", boundary) - try_element_at("following", boundary),
    )
    failed_at = F.min(when(isnull("gain"), col("start"))).over(
        Window.partitionBy("row")
    )
    aligned_delta = when(col("start") >= col("failed_at"), 0).otherwise(col("gain"))
    return (
        chunks.withColumn("following", next_head)
        .withColumn("gain", token_delta)
        .withColumn("failed_at", failed_at)
        .groupBy("row", "failed_at")
        .agg(F.sum(aligned_delta).alias("n_tokens"))
    )
