"""Detect evaluation items in a training corpus using suffix arrays built over the corpus.

Each task indexes its documents one shard at a time and searches the shard for every suffix of
every item, so the corpus is never shuffled. Text is split into words on non-alphanumeric ASCII
characters, and A-Z is lowercased. Words are compared exactly, not by hash.

Items have an `item_id` and a `text`. They are sent to tasks in blocks of about `block_bytes`. Each
block requires one pass over the corpus, and only its matches are materialized. Item ids are cast
to strings, with null treated as the empty string.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from plumbline.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from plumbline.llm.batches import (
    append_batch_columns,
    map_batches,
    split_batches,
    text_digest,
    unique_column_name,
    sanitize_utf8,
    drop_flagged_rows,
)
from plumbline.llm.key_filter import KeyBloomFilter
from plumbline.llm.suffix_array import SuffixArray
from plumbline.llm.words import NOT_ALPHANUMERIC, split_words
from plumbline.operators.relational import lookup_join, union_all
from plumbline.session import materialize_and_clean_shuffle

SHARD_BYTES = 4 << 20
ITEM_BLOCK_BYTES = 8 << 20

# Columns that carry matches from earlier item blocks into the pass for the last block.
_MATCH_COLUMN_TYPES = {
    "matches": "array<struct<start: long, length: long>>",
    "item_ids": "array<string>",
}


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Annotate every document with its verbatim matches against the evaluation items.

    A match is at least `window` consecutive words of an item, or all of a shorter item. The added
    columns are `n_words`; `matches`, the start and length in words of each maximal match;
    `longest_match`; `n_hit`, the number of words covered by a match; the sorted `item_ids`; and
    `contaminated`, true if `n_hit` is positive and at least `min_share` of `n_words`.

    A null or empty document has no words and is clean, and a null or empty item matches nothing.
    With no items, every document is clean. A row's result depends only on its full text, so null
    and duplicate document ids have no effect. Items that share an id are reported once. Other
    columns pass through, except that any with the same name as an added column is replaced.
    """
    n_blocks, blocks = _iter_item_blocks(items, block_bytes)
    empty_arrays = {
        name: array().cast(dtype) for name, dtype in _MATCH_COLUMN_TYPES.items()
    }
    prepared = docs.withColumns(empty_arrays)
    join_key = unique_column_name(docs, "key")
    if n_blocks > 1:
        texts = prepared.select(
            text_digest().alias(join_key), "text", *_MATCH_COLUMN_TYPES
        )
        block_results = (
            _search_item_block(texts, block, window)
            for block in islice(blocks, n_blocks - 1)
        )
        hits = (
            df.filter("n_hit > 0").select(join_key, *_MATCH_COLUMN_TYPES)
            for df in block_results
        )
        hits = [
            materialize_and_clean_shuffle(df.dropDuplicates([join_key])) for df in hits
        ]
        merge_exprs = (
            flatten(collect_list(name)).alias(name) for name in _MATCH_COLUMN_TYPES
        )
        prior_matches = materialize_and_clean_shuffle(
            union_all(hits).groupBy(join_key).agg(*merge_exprs)
        )

        bloom_filter = KeyBloomFilter(prior_matches.select(join_key))
        keyed = prepared.withColumn(join_key, text_digest())
        joined = lookup_join(
            bloom_filter.possible(keyed, col(join_key)).drop(*_MATCH_COLUMN_TYPES),
            prior_matches,
            join_key,
            "left",
        )
        joined = joined.withColumns(
            {name: coalesce(name, empty_arrays[name]) for name in _MATCH_COLUMN_TYPES}
        )
        prepared = (
            bloom_filter.impossible(keyed, col(join_key))
            .unionByName(joined)
            .drop(join_key)
        )
    searched = _search_item_block(prepared, next(blocks), window)

    numerator, denominator = (
        Fraction(min_share).limit_denominator(1_000_000).as_integer_ratio()
    )
    n_hit = col("n_hit")
    summary_columns = {
        "longest_match": coalesce(array_max("matches.length"), lit(0)),
        "item_ids": sort_array(array_distinct("item_ids")),
        "contaminated": (n_hit > 0)
        & (n_hit * denominator >= col("n_words") * numerator),
    }
    return searched.withColumns(summary_columns)


def _search_item_block(docs: DataFrame, block: "_Items", window: int) -> DataFrame:
    """Search for one block of items and merge the results into each document's existing matches."""
    match_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _MATCH_COLUMN_TYPES.items()
    )
    return append_batch_columns(
        docs,
        partial(_find_shard_matches, items=block, window=window),
        f"n_words long, n_hit long, {match_schema}",
        reads=[sanitize_utf8(), *map(col, _MATCH_COLUMN_TYPES)],
        piece_bytes=SHARD_BYTES,
    )


def decontaminate(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, leaving the rest unchanged."""
    flag_fn = partial(find_contamination, items=items, **options)
    return drop_flagged_rows(docs, flag_fn, "contaminated")


def find_longest_matches(
    docs: DataFrame, items: DataFrame, block_bytes: int = ITEM_BLOCK_BYTES
) -> DataFrame:
    """For each suffix of each item, find its longest prefix in any document and where it occurs.

    Returns `item_id, item_start, length, doc_id, doc_start`, with offsets and lengths in words.
    Ties are broken by lowest `doc_id` (nulls first), then by earliest position. A suffix whose
    first word appears in no document has no row.
    """

    def search_partition(
        batches: Iterator[pa.RecordBatch], block: _Items
    ) -> Iterator[tuple]:
        for chunk in split_batches(batches, SHARD_BYTES):
            chunk = chunk.sort_by("doc_id", null_placement="at_start")
            shard = _Texts(chunk["text"])
            index = SuffixArray(shard.symbols())
            match_len, match_pos = np.zeros((2, len(block.owner)), np.int64)
            for n_words, starts, low, high in index.search(block.spelled_as(shard)):
                range_idx, positions, counts = _deduplicate_ranges(index, low, high)
                match_len[starts] = n_words
                match_pos[starts] = np.minimum.reduceat(
                    positions, lengths_to_offsets(counts)[:-1]
                )[range_idx]
            # The match of a suffix pruned from the search ends where an earlier suffix's match does.
            matched = np.flatnonzero(match_len)
            ends = np.maximum.accumulate(matched + match_len[matched])
            source = np.maximum.accumulate(
                matched * (matched + match_len[matched] == ends)
            )
            match_len[matched], match_pos[matched] = (
                ends - matched,
                match_pos[source] + matched - source,
            )
            (item_idx, item_start), (doc_idx, doc_start) = block.locate(
                matched
            ), shard.locate(match_pos[matched])
            doc_id = chunk["doc_id"].take(doc_idx)
            yield block.ids.take(item_idx), item_start, match_len[
                matched
            ], doc_id, doc_start

    texts = docs.select(sanitize_utf8().alias("text"), col("doc_id").cast("long"))
    schema = "item_id string, item_start long, length long, doc_id long, doc_start long"
    best_match = F.min(struct(-col("length"), "length", "doc_id", "doc_start")).alias(
        "best"
    )

    def select_best_matches(matches: DataFrame) -> DataFrame:
        columns = (
            "item_id",
            "item_start",
            "best.length",
            "best.doc_id",
            "best.doc_start",
        )
        return materialize_and_clean_shuffle(
            matches.groupBy("item_id", "item_start").agg(best_match).select(*columns)
        )

    block_results = [
        select_best_matches(
            map_batches(texts, partial(search_partition, block=block), schema)
        )
        for block in _iter_item_blocks(items, block_bytes)[1]
    ]
    return select_best_matches(union_all(block_results))


class _Texts:
    """Texts encoded as one sequence of word ids, with a separator position after each text."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, NOT_ALPHANUMERIC)
        self.vocabulary, self._numbers = words.numbered()
        self.n_words = words.counts
        self._starts = lengths_to_offsets(words.counts + 1)
        self.owner = parent_indices(words.counts + 1)

    def symbols(self) -> np.ndarray:
        """Return the word id sequence with a unique sentinel after each text."""
        sentinels = len(self.vocabulary) + np.arange(len(self.n_words))
        return np.insert(self._numbers, np.cumsum(self.n_words), sentinels)

    def spelled_as(self, other: "_Texts") -> np.ndarray:
        """Encode the sequence with `other`'s vocabulary, using -1 for separators and unknown words."""
        own_word_ids = pc.index_in(other.vocabulary, value_set=self.vocabulary)
        id_mapping = np.full(len(self.vocabulary), -1)
        id_mapping[own_word_ids.drop_null().to_numpy()] = pc.indices_nonzero(
            own_word_ids.is_valid()
        )
        return np.insert(id_mapping[self._numbers], np.cumsum(self.n_words), -1)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert sequence positions to text indices and word offsets within those texts."""
        return self.owner[positions], positions - self._starts[self.owner[positions]]

    def place(self, text_idx: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Convert text indices and word offsets to sequence positions (the inverse of `locate`)."""
        return self._starts[text_idx] + word_offsets


class _Items(_Texts):
    def __init__(self, items: pa.Table):
        super().__init__(items["text"].combine_chunks())
        self.ids = items["item_id"].combine_chunks()


def _iter_item_blocks(
    items: DataFrame, block_bytes: int
) -> tuple[int, Iterator[_Items]]:
    """Return the number of item blocks and an iterator that collects them one at a time."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = (
        items.select(item_id.alias("item_id"), sanitize_utf8().alias("text"))
        .dropna()
        .distinct()
    )
    n_bytes = items.agg(F.sum(octet_length("text") + octet_length("item_id"))).first()[
        0
    ]
    n_blocks = math.ceil((n_bytes or 1) / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    return n_blocks, (
        _Items(items.filter(block_id == i).toArrow()) for i in range(n_blocks)
    )


def _deduplicate_ranges(index: SuffixArray, low: np.ndarray, high: np.ndarray) -> tuple:
    """Deduplicate the suffix array ranges of one search step.

    Returns each input's index into the distinct ranges, the concatenated shard positions of those
    ranges, and their sizes.
    """
    _, first_idx, range_idx = np.unique(low, return_index=True, return_inverse=True)
    counts = (high - low)[first_idx]
    return range_idx, index.order[concat_ranges(low[first_idx], counts)], counts


def _find_shard_matches(
    texts: pa.Array,
    known: pa.ListArray,
    known_ids: pa.ListArray,
    items: _Items,
    window: int,
) -> tuple:
    """Return `n_words, n_hit, matches, item_ids` per text, merging in `known` and `known_ids`."""
    shard = _Texts(texts)
    n_items = max(len(items.ids), 1)
    index = SuffixArray(shard.symbols())
    min_lengths = np.minimum(items.n_words, window)[items.owner]
    max_lengths = np.zeros(len(shard.owner), np.int64)
    doc_item_pairs = [np.zeros(0, np.int64)]
    for length, starts, low, high in index.search(items.spelled_as(shard), window):
        is_match = min_lengths[starts] <= length
        is_window = min_lengths[starts] == length
        max_lengths[_deduplicate_ranges(index, low[is_match], high[is_match])[1]] = (
            length
        )
        if is_window.any():
            # Deduplicate both sides per window first, or repetitive texts would blow up the join.
            range_idx, positions, counts = _deduplicate_ranges(
                index, low[is_window], high[is_window]
            )
            window_idx, doc_idx = _distinct_pairs(
                parent_indices(counts), shard.owner[positions], len(texts)
            )
            range_idx, item_idx = _distinct_pairs(
                range_idx, items.owner[starts[is_window]], n_items
            )
            n_docs = np.bincount(window_idx)
            doc_idx = doc_idx[
                concat_ranges(lengths_to_offsets(n_docs)[range_idx], n_docs[range_idx])
            ]
            doc_item_pairs.append(
                np.unique(doc_idx * n_items + np.repeat(item_idx, n_docs[range_idx]))
            )

    hit_doc_idx, item_idx = np.divmod(
        np.unique(np.concatenate(doc_item_pairs)), n_items
    )
    hit_doc_idx = np.concatenate(
        [pc.list_parent_indices(known_ids).to_numpy(), hit_doc_idx]
    )
    item_ids = pa.concat_arrays(
        [known_ids.flatten().cast(items.ids.type), items.ids.take(item_idx)]
    )
    item_ids = to_list_array(
        item_ids.take(np.argsort(hit_doc_idx)),
        np.bincount(hit_doc_idx, minlength=len(texts)),
    )

    starts, lengths = (field.to_numpy() for field in known.flatten().flatten())
    np.maximum.at(
        max_lengths,
        shard.place(pc.list_parent_indices(known).to_numpy(), starts),
        lengths,
    )
    return shard.n_words, *_find_maximal_matches(shard, max_lengths), item_ids


def _distinct_pairs(first: np.ndarray, second: np.ndarray, n_second: int) -> tuple:
    return np.divmod(np.unique(first * n_second + second), n_second)


def _find_maximal_matches(
    shard: _Texts, max_lengths: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return each text's number of matched words and its matches not contained in a longer one.

    `max_lengths` holds the length of the longest match starting at each position in the shard.
    """
    positions = np.flatnonzero(max_lengths)
    n_texts = len(shard.n_words)
    end_deltas = np.diff(
        np.maximum.accumulate(positions + max_lengths[positions]), prepend=0
    )
    positions = positions[end_deltas > 0]
    end_deltas = end_deltas[end_deltas > 0]
    (text_idx, starts), lengths = shard.locate(positions), max_lengths[positions]
    n_hit = np.bincount(text_idx, np.minimum(lengths, end_deltas), n_texts).astype(
        np.int64
    )
    matches = pa.StructArray.from_arrays([starts, lengths], ["start", "length"])
    return n_hit, to_list_array(matches, np.bincount(text_idx, minlength=n_texts))
