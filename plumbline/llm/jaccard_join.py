"""Exact Jaccard similarity self-join of documents on word n-grams, using prefix trees.

1. Shingles are globally ordered, longest first. Two similar sets share several of their leading
   shingles, so only those prefixes are indexed and counted across the corpus.
2. Because several are shared, each document can also drop its most frequent prefix shingles. This
   stops boilerplate from generating candidates, and leaves most documents in no candidate group.
3. Identical sets are deduplicated. Only the remaining texts are shuffled, and the sets within each
   tile are joined using a `SetTrie`.

Shingles are compared by their length and a 57-bit hash. This is the only approximation.
"""

import hashlib
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from plumbline.llm import arrays
from plumbline.llm.batches import (
    append_batch_columns,
    unique_column_name,
    sanitize_utf8,
)
from plumbline.llm.candidates import Tiling, map_tiles, find_shared_keys
from plumbline.llm.components import connected_components, local_connected_components
from plumbline.llm.key_filter import KeyBloomFilter
from plumbline.llm.set_trie import SetTrie
from plumbline.llm.words import hash_strings, split_words
from plumbline.operators.relational import lookup_join, with_group_totals
from plumbline.session import create_empty_df, materialize_and_clean_shuffle

BLOCK_SHINGLES = 400_000

# Each set counts as at least this many shingles, which bounds the number of sets in a block.
_MIN_LOAD = 400
_BYTES_PER_WORD = 5


class JaccardJoin:
    """Find documents whose `n_words`-word shingle sets have Jaccard similarity >= `threshold`.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than `n_words` words
    is a single shingle. Null or blank texts have no shingles and never match; rows with a null
    `doc_id` never match either. Rows that share a `doc_id` form one node of the similarity graph,
    with the edges of all their texts. Texts are never truncated, and other columns are ignored.

    `docs` is read several times and in a fixed order, so materialize a computed DataFrame first.
    """

    def __init__(
        self,
        docs: DataFrame,
        n_words: int = 5,
        threshold: float = 0.8,
        block_shingles: int = BLOCK_SHINGLES,
    ):
        if n_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "n_words must be positive, and threshold above 0 and at most 1"
            )
        self._docs = docs
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        texts = docs.select(
            sanitize_utf8().alias("text"), col("doc_id").cast("long").alias("id")
        )
        self._sets = materialize_and_clean_shuffle(
            _summarize_shingle_sets(texts, n_words).drop("shingles")
        )
        self._named = self._sets.dropna()

        candidates = _find_candidates(texts, self._named, n_words, self._threshold)
        with_representative = with_group_totals(
            candidates, "digest", "id", first=(F.min, "id")
        )
        self._copies = materialize_and_clean_shuffle(with_representative.drop("digest"))
        representatives = self._copies.filter(col("id") == col("first"))
        candidate_texts = KeyBloomFilter(representatives.select("id")).possible(
            texts, col("id")
        )
        self._shingles = materialize_and_clean_shuffle(
            _summarize_shingle_sets(
                candidate_texts.dropna().distinct(), n_words, with_shingles=True
            )
        )
        members = (
            representatives.select(
                "id", "n_shingles", explode("anchors").alias("anchor")
            )
            .groupBy("anchor", "id")
            .agg(greatest(F.max("n_shingles"), lit(_MIN_LOAD)).alias("load"))
        )
        self._tiling = Tiling(members.withColumn("rank", col("id")), block_shingles)

    def components(self) -> DataFrame:
        """Return `doc_id, n_shingles, component_id` for each input row.

        `component_id` is the smallest id in the document's connected component.
        """
        return lookup_join(self._sets, self._roots(), "id", "left").select(
            col("id").alias("doc_id"),
            "n_shingles",
            coalesce("component", "id").alias("component_id"),
        )

    def deduplicated(self) -> DataFrame:
        """Return the input row with the smallest id in each component, plus all null-id rows.

        Rows are unchanged. If several share that id, the one with the lowest text hash is kept.
        """
        duplicate_id_col = unique_column_name(self._docs, "later_id")
        row_number_col = unique_column_name(self._docs, "place")
        doc_id = col("doc_id").cast("long")
        docs_with_id = self._docs.filter(isnotnull("doc_id"))
        duplicate_ids = self._roots().select(col("id").alias(duplicate_id_col))
        repeated_ids = self._sets.groupBy("id").count().filter("count > 1").select("id")
        bloom_filter = KeyBloomFilter(
            materialize_and_clean_shuffle(duplicate_ids.union(repeated_ids))
        )
        retained = bloom_filter.possible(docs_with_id, doc_id).join(
            duplicate_ids, doc_id == col(duplicate_id_col), "left_anti"
        )
        id_window = Window.partitionBy(doc_id).orderBy(xxhash64("text"))
        first_per_id = retained.withColumn(
            row_number_col, row_number().over(id_window)
        ).filter(col(row_number_col) == 1)
        unaffected = bloom_filter.impossible(docs_with_id, doc_id).union(
            self._docs.filter(doc_id.isNull())
        )
        return first_per_id.drop(row_number_col).union(unaffected)

    def copies(self) -> DataFrame:
        """Return `doc_id, representative_id` for documents with the same set as a smaller id."""
        duplicates = self._copies.filter(col("id") != col("first"))
        return (
            duplicates.select("id", "first")
            .distinct()
            .toDF("doc_id", "representative_id")
        )

    def links(self) -> DataFrame:
        """Return `doc_a, doc_b, similarity` for all matching representatives of distinct sets.

        Each pair is ordered so that `doc_a < doc_b`.
        """
        schema = "doc_a long, doc_b long, similarity double"
        pairs = self._joined(self._all_tiles(), _find_similar_pairs, schema)
        return pairs.filter(col("doc_a") != col("doc_b")).distinct()

    def link_counts(self) -> DataFrame:
        """Return `doc_id, n_links` per input row: the number of other documents its text matches.

        Exact duplicates are counted by group size, without generating pairs. Rows that share an id
        count as one document only if their shingle sets are also equal.
        """
        group_sizes = self._named.groupBy("digest").agg(count_distinct("id").alias("n"))
        pairs = self._joined(
            self._all_tiles(), _find_similar_digest_pairs, "own binary, digest binary"
        )
        edges = pairs.filter(col("own") != col("digest")).distinct()
        neighbor_sizes = lookup_join(edges, group_sizes, "digest").select("own", "n")
        partial_counts = group_sizes.withColumn("n", col("n") - 1).union(neighbor_sizes)
        counts = partial_counts.groupBy("digest").agg(F.sum("n").alias("n"))
        doc_counts = lookup_join(self._named, counts, "digest").select("id", "n")
        zero_counts = self._sets.filter(isnull("digest") | isnull("id")).select(
            "id", lit(0)
        )
        return doc_counts.union(zero_counts).toDF("doc_id", "n_links")

    def _joined(self, tiles: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Apply `func` to the tiles, prefiltering so that only their shingle sets are shuffled."""
        tiles = materialize_and_clean_shuffle(tiles)
        shingle_sets = KeyBloomFilter(tiles.select("id")).possible(
            self._shingles, col("id")
        )
        return map_tiles(
            tiles, shingle_sets, partial(func, threshold=self._threshold), schema
        )

    def _all_tiles(self) -> DataFrame:
        empty_labels = create_empty_df(self._docs.sparkSession, "id long, label long")
        return self._tiling.first_round().unionByName(
            self._tiling.second_round(empty_labels)
        )

    def _roots(self) -> DataFrame:
        """Compute the connected components of the similarity graph.

        Each tile emits only a spanning forest, regardless of how many pairs match.
        """

        def merge_components(known_edges: DataFrame, tiles: DataFrame) -> DataFrame:
            new_edges = self._joined(tiles, _find_spanning_edges, "a long, b long")
            return connected_components(
                new_edges.unionByName(known_edges.toDF("a", "b"))
            )

        roots = merge_components(
            self._copies.select("id", "first"), self._tiling.first_round()
        )
        if not self._tiling.needs_second_round():
            return roots
        labels = roots.union(roots.select("component", "component").distinct())
        return merge_components(
            roots, self._tiling.second_round(labels.toDF("id", "label"))
        )


def _summarize_shingle_sets(
    texts: DataFrame, n_words: int, with_shingles: bool = False
) -> DataFrame:
    """Return `id, n_shingles, digest, shingles` for each row.

    `digest` is null for an empty set, and `shingles` is null unless `with_shingles` is true.
    """

    def summarize_batch(texts: pa.Array) -> tuple:
        shingles, sizes = _build_shingle_sets(texts, n_words)
        shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
        digests = [
            hashlib.sha256(shingle_set).digest()[:16] if len(shingle_set) else None
            for shingle_set in shingle_sets
        ]
        shingle_lists = (
            arrays.to_list_array(shingles, sizes)
            if with_shingles
            else pa.nulls(len(sizes))
        )
        return sizes, digests, shingle_lists

    added_schema = "n_shingles long, digest binary, shingles array<long>"
    return append_batch_columns(
        texts, summarize_batch, added_schema, [col("text")], drop=["text"]
    )


def _find_candidates(
    texts: DataFrame, shingle_sets: DataFrame, n_words: int, threshold: Fraction
) -> DataFrame:
    """Return the distinct sets that may have a match, with their candidate groups' `anchors`."""
    numerator, denominator = threshold.as_integer_ratio()

    def extract_prefixes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, bool]:
        shingles, sizes = _build_shingle_sets(texts, n_words)
        min_overlap = -(-sizes * numerator // denominator)
        # The prefix is guaranteed to contain this many of the shingles shared with any match.
        min_prefix_overlap = np.minimum(1 + (sizes - min_overlap) // 2, min_overlap)
        prefix_lengths = sizes - min_overlap + min_prefix_overlap
        return (
            shingles[
                arrays.concat_ranges(
                    arrays.lengths_to_offsets(sizes)[:-1], prefix_lengths
                )
            ],
            prefix_lengths,
            True,
        )

    estimated_postings = (
        1.5
        * float(1 - threshold)
        * (shingle_sets.agg(F.sum("n_shingles")).first()[0] or 0)
    )
    shared_keys = find_shared_keys(
        texts.filter(col("id").isNotNull()), extract_prefixes, estimated_postings
    )
    rarest_first = sort_array(collect_set(struct("n_holders", "key", "anchor")))
    anchors = shared_keys.groupBy("id").agg(rarest_first["anchor"].alias("anchors"))

    # Compute the same bounds for the smallest possible match. Only one of the shingles that are
    # guaranteed to be shared needs to be kept.
    min_match_size = (
        f"((n_shingles * {numerator} + {denominator - 1}) div {denominator})"
    )
    min_overlap = (
        f"(({min_match_size} * {numerator} + {denominator - 1}) div {denominator})"
    )
    min_prefix_overlap = expr(
        f"least(1 + ({min_match_size} - {min_overlap}) div 2, {min_overlap})"
    )
    n_anchors = (size("anchors") - min_prefix_overlap + 1).cast("int")
    candidates = shingle_sets.distinct().join(anchors, "id").filter(n_anchors > 0)
    return materialize_and_clean_shuffle(
        candidates.withColumn(
            "anchors", array_distinct(F.slice("anchors", 1, n_anchors))
        )
    )


def _build_shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as ascending integer keys, and the count per text.

    Longer shingles get lower keys, because they are the least likely to be shared by chance.
    """
    words = split_words(texts)
    # Pad each text with empty words so that a short text still forms one full shingle.
    offsets = arrays.lengths_to_offsets(words.counts + n_words - 1)
    word_hashes, word_lengths = np.zeros((2, offsets[-1] + n_words), np.uint64)
    word_positions = arrays.concat_ranges(offsets[:-1], words.counts)
    word_hashes[word_positions] = hash_strings(words.values)
    word_lengths[word_positions] = np.diff(arrays.to_bytes_and_offsets(words.values)[1])

    shingle_hashes, shingle_lengths = np.zeros((2, offsets[-1]), np.uint64)
    for i, multiplier in enumerate(arrays.hash_multipliers(n_words)):
        shingle_hashes += word_hashes[i : i + offsets[-1]] * multiplier
        shingle_lengths += word_lengths[i : i + offsets[-1]]
    keys = ((63 - np.minimum(shingle_lengths, 63)) << 57 | shingle_hashes >> 7).view(
        np.int64
    )

    counts = np.maximum(words.counts - n_words + 1, np.minimum(words.counts, 1))
    sorted_keys = [
        np.sort(keys[start : start + count]) for start, count in zip(offsets, counts)
    ]
    shingles = np.concatenate(sorted_keys)
    text_indices = arrays.parent_indices(counts)
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return shingles[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def _build_tries(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, SetTrie]]:
    for start, length in zip(*arrays.runs(tiles["tile"].to_numpy())):
        tile = tiles.slice(start, length)
        yield tile["id"].to_numpy(), SetTrie(*arrays.from_list_array(tile["shingles"]))


def _find_similar_pairs(tiles: pa.RecordBatch, threshold: Fraction) -> Iterator[tuple]:
    for ids, trie in _build_tries(tiles):
        a, b, similarity = trie.similar_pairs(threshold)
        yield np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b]), similarity


def _find_similar_digest_pairs(
    tiles: pa.RecordBatch, threshold: Fraction
) -> Iterator[tuple]:
    """Yield the set digests of every matching pair, in both directions."""
    for start, (_, trie) in zip(
        arrays.runs(tiles["tile"].to_numpy())[0], _build_tries(tiles)
    ):
        a, b = (
            tiles["digest"].take(start + indices)
            for indices in trie.similar_pairs(threshold)[:2]
        )
        yield pa.concat_arrays([a, b]), pa.concat_arrays([b, a])


def _find_spanning_edges(tiles: pa.RecordBatch, threshold: Fraction) -> Iterator[tuple]:
    roots = [
        ids[local_connected_components(len(ids), *trie.similar_pairs(threshold)[:2])]
        for ids, trie in _build_tries(tiles)
    ]
    yield tiles["id"], np.concatenate(roots)
