"""Encode batches of texts as token ids using a pretrained tokenizer."""

from collections.abc import Callable
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from plumbline.llm.arrays import (
    DynamicArray,
    lengths_to_offsets,
    concat_ranges,
    to_bytes_and_offsets,
)
from plumbline.llm.word_index import NOT_FOUND, WordIndex
from plumbline.llm.words import split_words

# Size limit for the cached words and their index; enough for about two million words.
MAX_REMEMBERED_BYTES = 64 << 20

_MARKER = "\x7f"
_WORDS_PER_TEXT = 32
_WORDS_PER_CALL = 1024
_TEXTS_PER_CALL = 64
_SPACING_PROBE = " It's a\ttest,\r\n of  WHITE space. "


class TextEncoder:
    """Encodes each text as a whole. Works with any tokenizer."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token count. Nulls count as empty."""
        texts, ids = texts.fill_null("").to_pylist(), []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])


class CachedWordEncoder(TextEncoder):
    """Encodes each distinct word once and caches the result, which is many times faster.

    The ids match those of `TextEncoder` if the tokenizer splits on whitespace, discards it, and
    splits between a letter and a following comma or period.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        marker_ids, _ = super().encode(pa.array([_MARKER]))
        self._marker_id = marker_ids[0] if len(marker_ids) == 1 else -1
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        samples = [ascii_letters, "It"]
        ids_match = np.array_equal(
            self._encode_plain(samples)[0], self._encode_words(samples)[0]
        )
        self._passes_plain_words = ids_match and not any(
            token.content.isalpha() for token in added_tokens
        )
        self._forget()
        probe = pa.array([_SPACING_PROBE])
        if not np.array_equal(self.encode(probe)[0], super().encode(probe)[0]):
            raise ValueError(
                "this tokenizer keeps white space, so it can't encode word by word"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(_separate_punctuation(texts), lower=False)
        distinct_words, word_indices = words.numbered()
        entries = self._entries(distinct_words)
        starts = self._offsets.values[entries]
        ends = self._offsets.values[entries + 1]
        lengths = (ends - starts).take(word_indices)
        ids = self._ids.values.take(concat_ranges(starts.take(word_indices), lengths))
        return ids, np.diff(
            lengths_to_offsets(lengths)[lengths_to_offsets(words.counts)]
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and adding any cache misses."""
        if self._words.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        entries = self._words.find(words)
        misses = np.flatnonzero(entries == NOT_FOUND)
        is_plain = (
            np.asarray(pc.ascii_is_alpha(words.take(misses))) & self._passes_plain_words
        )
        for indices, encode_fn in (misses[is_plain], self._encode_plain), (
            misses[~is_plain],
            self._encode_words,
        ):
            entries[indices] = self._remember(words.take(indices), encode_fn)
        return entries

    def _remember(
        self, words: pa.Array, encode_fn: Callable[[list[str]], tuple]
    ) -> np.ndarray:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL).to_numpy(zero_copy_only=False)
            ids, lengths = encode_fn(batch.tolist())
            self._offsets.extend(len(self._ids) + np.cumsum(lengths))
            self._ids.extend(ids)
        return self._words.add(words)

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, list[int]]:
        """Encode ASCII alphabetic words by calling the tokenizer's model directly.

        This is valid only if normalisation and pre-tokenization do nothing but lowercase them.
        """
        tokens = list(map(self._tokenizer.model.tokenize, map(str.lower, words)))
        ids = np.array(
            [token.id for word_tokens in tokens for token in word_tokens], np.uint32
        )
        return ids, list(map(len, tokens))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as a few marker-delimited texts to avoid per-word setup overhead."""
        starts = range(0, len(words), _WORDS_PER_TEXT)
        separator = f" {_MARKER} "
        texts = [
            separator.join(words[start : start + _WORDS_PER_TEXT]) + separator
            for start in starts
        ]
        ids, _ = super().encode(pa.array(texts))
        marker_positions = np.flatnonzero(ids == self._marker_id)
        if len(marker_positions) != len(words):
            return super().encode(pa.array(words))
        return (
            np.delete(ids, marker_positions),
            np.diff(marker_positions, prepend=-1) - 1,
        )

    def _forget(self) -> None:
        self._words = WordIndex()
        self._ids = DynamicArray(np.zeros(0, np.uint32))
        self._offsets = DynamicArray(np.zeros(1, np.int64))


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and a following comma or period to cut cache misses."""
    data, offsets = to_bytes_and_offsets(texts)
    codes = np.frombuffer(data, np.uint8)
    punct_positions = (
        np.flatnonzero((codes[1:] == ord(",")) | (codes[1:] == ord("."))) + 1
    )
    prev_lower = codes[punct_positions - 1] | ord(" ")
    punct_positions = punct_positions[
        (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    ]
    buffers = offsets + punct_positions.searchsorted(offsets), np.insert(
        codes, punct_positions, ord(" ")
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))
