"""Bloom filter prefiltering to avoid shuffling wide rows in a join when few of them can match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from plumbline.llm.batches import unique_column_name
from plumbline.session import materialize_and_clean_shuffle

# Caps the broadcast size. Beyond a few million keys, the false positive rate increases.
_MAX_WORDS = 1 << 20
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


class KeyBloomFilter:
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007) over a single-column DataFrame.

    The filter is a table of 64-bit words, built with an aggregation and applied with a broadcast
    join. Keys must have the same type on both sides.
    """

    def __init__(self, keys: DataFrame):
        self._n_words = min(keys.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
        word_index, mask = self._place(keys[0])
        self._words = materialize_and_clean_shuffle(
            keys.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
        )

    def possible(self, df: DataFrame, key: Column) -> DataFrame:
        """Return all rows whose key is in the filter, plus a few false positives."""
        return self._joined(df, key, "left_semi")

    def impossible(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key is definitely absent: the exact complement of `possible`."""
        return self._joined(df, key, "left_anti")

    def _joined(self, df: DataFrame, key: Column, how: str) -> DataFrame:
        filter_cols = [unique_column_name(df, name) for name in self._words.columns]
        (word_index, mask), (filter_index, filter_bits) = self._place(key), map(
            col, filter_cols
        )
        might_contain = (filter_index == word_index) & (
            filter_bits.bitwiseAND(mask) == mask
        )
        return df.join(broadcast(self._words.toDF(*filter_cols)), might_contain, how)

    def _place(self, key: Column) -> tuple[Column, Column]:
        key_hash = xxhash64(key)
        mask = lit(0).cast("long")
        for i in range(_BITS_PER_KEY):
            bit_index = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(
                call_function("shiftleft", lit(1).cast("long"), bit_index)
            )
        return shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % self._n_words, mask
