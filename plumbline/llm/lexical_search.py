"""Ranked lexical search: exact BM25 top-k using MaxScore with term-pair bounds.

The index is partitioned by document. Each task builds `Shard`s from its own partition, so postings
are never shuffled and very common terms do not become hot keys. Queries are sent to the shards in
size-bounded blocks. A task carries each query's score threshold from one shard to the next, and
emits at most k hits per query.

Pruning is only effective once the threshold is high, and a single task sees too few documents to
raise it much. A pilot pass therefore searches a fraction of the shards first. A query's k-th pilot
score is a lower bound on its global k-th score, and is the initial threshold for all other tasks.
"""

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    crc32,
    desc,
    greatest,
    lit,
    md5,
    octet_length,
    pmod,
    xxhash64,
)

from plumbline.llm.arrays import to_bytes_and_offsets, to_list_array
from plumbline.llm.batches import map_batches, split_batches, sanitize_utf8
from plumbline.llm.postings import Bm25, Queries, Shard, ShardSearch
from plumbline.llm.words import NOT_ALPHANUMERIC
from plumbline.operators.relational import get_top_k_per_key, union_all
from plumbline.session import materialize_and_clean_shuffle
from plumbline.sinks.files import StorageDirectory

SHARD_BYTES = 8 << 20
QUERY_BLOCK_BYTES = 2 << 20
PILOT_FRACTION = 0.125

_MANIFEST = "manifest.json"
# Minimum size charged per query, to account for the hits that each task holds for it.
_MIN_QUERY_BYTES = 64
# Storage dtype of each shard array.
_ARRAY_TYPES = {
    "list_lengths": "<u2",
    "max_impacts": "<u4",
    "doc_lengths": "<u4",
    "docs": "<u2",
    "counts": "<u4",
    "pairs": "<i8",
    "pair_lengths": "<u2",
    "pair_impacts": "<i8",
}
_MAX_SHARD_DOCS = (1 << 16) - 1
_SHARD_SCHEMA = ", ".join(
    [
        "doc_ids array<long>",
        "terms string",
        *(f"{name} binary" for name in _ARRAY_TYPES),
    ]
)
_IS_TERM_BYTE = bytes(code not in NOT_ALPHANUMERIC for code in range(256))


class SearchIndex:
    """A BM25 index stored in a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.scoring = Bm25(
            **json.loads(StorageDirectory(spark, folder).read_text(_MANIFEST))
        )
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")

    def search(
        self,
        items: DataFrame,
        k: int = 10,
        block_bytes: int = QUERY_BLOCK_BYTES,
        pilot_share: float = PILOT_FRACTION,
    ) -> DataFrame:
        """Return `item_id, rank, doc_id, score` for each item's top `k` documents scoring above 0.

        Repeated terms in an item's `text` count once. Ties are broken by ascending `doc_id`, nulls
        last. Items with null or empty text produce no rows. Duplicate items are deduplicated, a
        null `item_id` is treated like any other id, and different texts with the same id are ranked
        independently. Other columns are ignored. The result is empty if either the index or `items`
        is empty.

        Every shard is searched once. `pilot_share` is the fraction searched in the pilot pass, and
        affects performance only.
        """
        if k < 1:
            raise ValueError("k must be positive")
        blocks = _iter_query_blocks(items, block_bytes)
        return union_all(
            [
                materialize_and_clean_shuffle(self._ranked(block, k, pilot_share))
                for block in blocks
            ]
        )

    def _ranked(self, items: pa.Table, k: int, pilot_share: float) -> DataFrame:
        spark = self._shards.sparkSession
        n_queries = len(items)
        queries = Queries.of(items["text"].combine_chunks())
        weights = self.scoring.weights(self._n_holders(queries))
        rank_order = [desc("score"), asc_nulls_last("doc_id")]

        # Spark pushes this filter down to the file listing, so each pass opens only its own files.
        is_pilot = crc32(md5("_metadata.file_name")) < pilot_share * 2**32
        min_scores = np.ones(n_queries, np.int64)
        pilot_hits = self._hits(is_pilot, queries, weights, min_scores.tolist(), k)
        pilot_hits = materialize_and_clean_shuffle(
            get_top_k_per_key(pilot_hits, ["query"], rank_order, k)
        )
        kth_scores = (
            pilot_hits.filter(col("rank") == k).select("query", "score").toArrow()
        )
        min_scores.put(*(column.to_numpy() for column in kth_scores.columns))
        remaining_hits = self._hits(~is_pilot, queries, weights, min_scores.tolist(), k)

        top_hits = get_top_k_per_key(
            remaining_hits.union(pilot_hits.drop("rank")), ["query"], rank_order, k
        )
        item_lookup = pa.table(
            {"query": np.arange(n_queries), "item_id": items["item_id"]}
        )
        return top_hits.join(
            broadcast(spark.createDataFrame(item_lookup)), "query"
        ).select("item_id", col("rank").cast("int"), "doc_id", "score")

    def _hits(
        self,
        shard_filter: Column,
        queries: Queries,
        weights: np.ndarray,
        min_scores: list[int],
        k: int,
    ) -> DataFrame:
        """Return `query, doc_id, score` for each task's top `k` hits per query.

        Only shards matching `shard_filter` are searched, and hits below `min_scores` are dropped.
        """
        scoring, n_queries = self.scoring, len(min_scores)

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            # Per query: rows of (negated score, id is null, id), sorted best first.
            top_hits = [np.zeros((0, 3), np.int64)] * n_queries
            for doc_ids, shard in _read_shards(batches):
                searcher = ShardSearch(shard, scoring, queries, weights)
                ids = np.column_stack([doc_ids.is_null(), doc_ids.fill_null(0)])
                for query, current_hits in enumerate(top_hits):
                    threshold = (
                        -int(current_hits[-1, 0])
                        if len(current_hits) == k
                        else min_scores[query]
                    )
                    docs, scores = searcher.reaching(query, threshold, k)
                    if len(docs):
                        hits = np.vstack(
                            [current_hits, np.column_stack([-scores, ids[docs]])]
                        )
                        top_hits[query] = hits[np.lexsort(hits.T[::-1])[:k]]
            if n_queries:
                negated_scores, is_null, ids = np.vstack(top_hits).T
                query_indices = np.repeat(
                    np.arange(n_queries), list(map(len, top_hits))
                )
                yield query_indices, pa.array(ids, mask=is_null > 0), -negated_scores

        shards = self._shards.filter(shard_filter)
        return map_batches(
            shards, search_partition, "query long, doc_id long, score long"
        )

    def _n_holders(self, queries: Queries) -> np.ndarray:
        """Return each query term's corpus-wide document frequency, without reading postings."""

        def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            doc_freqs = np.zeros(len(queries.terms), np.int64)
            for batch in batches:
                for terms, lengths in zip(*batch.columns):
                    term_indices = queries.places_in(_read_terms(terms))
                    doc_freqs += np.append(_read_array("list_lengths", lengths), 0)[
                        term_indices
                    ]
            yield np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]

        lexicons = self._shards.select("terms", "list_lengths")
        partial_counts = map_batches(lexicons, count_doc_freqs, "term long, n long")
        doc_freqs = np.zeros(len(queries.terms), np.int64)
        doc_freqs.put(
            *(
                column.to_numpy()
                for column in partial_counts.groupBy("term").sum("n").toArrow().columns
            )
        )
        return doc_freqs


def write_search_index(
    docs: DataFrame,
    folder: str,
    query_log: DataFrame | None = None,
    k1: float = 0.8,
    b: float = 0.9,
    shard_bytes: int = SHARD_BYTES,
    log_bytes: int = QUERY_BLOCK_BYTES,
) -> SearchIndex:
    """Write a BM25 index of all terms in `text` to a new directory.

    Text is split on non-alphanumeric ASCII characters, A-Z is lowercased, and terms are matched
    exactly. `k1` is rounded to one decimal place and `b` to two.

    `query_log` holds the `item_id, text` of representative queries. A sample of about `log_bytes`
    determines which term pairs get posting lists. This affects search performance only, never the
    results.

    Texts are never truncated. Null or empty texts have no terms and never match. Every row is
    indexed as a document, including duplicates and rows with a null `doc_id`. Other columns are
    ignored, and empty input produces an index that returns no hits.
    """
    texts = docs.select(sanitize_utf8().alias("text"), col("doc_id").cast("long"))
    corpus_stats = map_batches(
        texts.select("text"), _count_docs_and_terms, "n_docs long, n_terms long"
    )
    n_docs, n_terms = corpus_stats.groupBy().sum().first()
    scoring = Bm25(n_docs or 0, n_terms or 1, round(10 * k1), round(100 * b))
    sample_texts = (
        []
        if query_log is None
        else next(_iter_query_blocks(query_log, log_bytes))["text"]
    )
    sample_queries = Queries.of(pa.array(sample_texts, pa.string()))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in split_batches(batches, shard_bytes):
            for start in range(0, len(chunk), _MAX_SHARD_DOCS):
                shard_docs = chunk.slice(start, _MAX_SHARD_DOCS)
                shard = Shard.of(shard_docs["text"], scoring, sample_queries)
                if len(shard.terms):
                    yield _serialize_shard(shard_docs["doc_id"], shard)

    options = {
        "maxRecordsPerFile": 1,
        "compression": "zstd",
        "parquet.enable.dictionary": False,
    }
    map_batches(texts, build_shards, _SHARD_SCHEMA).write.options(**options).parquet(
        f"{folder}/shards"
    )
    manifest = json.dumps(scoring._asdict())
    StorageDirectory(docs.sparkSession, folder).write_text(
        _MANIFEST, manifest, replace=False
    )
    return SearchIndex(docs.sparkSession, folder)


def _count_docs_and_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Count texts with at least one term, and total terms, using only term start offsets."""
    for chunk in split_batches(batches):
        data, offsets = to_bytes_and_offsets(
            pc.binary_join_element_wise(" ", chunk["text"], "")
        )
        in_term = np.frombuffer(data.translate(_IS_TERM_BYTE), bool)
        term_starts = np.flatnonzero(in_term[1:] > in_term[:-1])
        yield [np.count_nonzero(np.diff(term_starts.searchsorted(offsets)))], [
            len(term_starts)
        ]


def _iter_query_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    items = materialize_and_clean_shuffle(
        items.select("item_id", sanitize_utf8().alias("text")).distinct()
    )
    n_bytes = items.agg(F.sum(greatest(octet_length("text"), lit(_MIN_QUERY_BYTES))))
    n_blocks = math.ceil((n_bytes.first()[0] or 1) / block_bytes)
    block_col = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    for block_id in range(n_blocks):
        yield items.filter(block_col == block_id).toArrow()


def _serialize_shard(doc_ids: pa.Array, shard: Shard) -> list:
    ids, terms = (
        to_list_array(values, [len(values)]) for values in (doc_ids, shard.terms)
    )
    packed = (
        [getattr(shard, name).astype(dtype).tobytes()]
        for name, dtype in _ARRAY_TYPES.items()
    )
    return [ids, pc.binary_join(terms, " "), *packed]


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Shard]]:
    for batch in batches:
        for row in batch.to_struct_array():
            shard_arrays = {name: _read_array(name, row[name]) for name in _ARRAY_TYPES}
            yield row["doc_ids"].values, Shard(
                _read_terms(row["terms"]), **shard_arrays
            )


def _read_terms(joined_terms: pa.Scalar) -> pa.Array:
    return pc.split_pattern(joined_terms, " ").values


def _read_array(name: str, serialized: pa.Scalar) -> np.ndarray:
    return np.frombuffer(serialized.as_py(), _ARRAY_TYPES[name])
