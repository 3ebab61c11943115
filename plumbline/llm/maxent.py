"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001).

Each word is predicted from n-gram and skip-gram features hashed into tables (Mikolov et al., 2011).
The class tree is split into two parts so that the model can scale with the corpus:

- The *head* predicts either a common word or a shard. It has a bounded size and is broadcast to
  every task. Tasks return sparse gradients for the rows they touched.
- Each *shard* predicts among the remaining words that hash to it. Its vocabulary and weights are
  one table row and are never collected to the driver: tokens are shuffled to it as packed hashes.

With all weights at zero, this reduces to an add-one unigram model with one unknown word per shard,
so any improvement over the unigram score comes from the context.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended per text.
Words are identified by a 64-bit hash.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from plumbline.llm import arrays
from plumbline.llm.batches import quoted_col, map_batches, split_batches, sanitize_utf8
from plumbline.llm.softmax_tree import FAN_OUT, SoftmaxTree, apply_newton_step
from plumbline.llm.words import hash_strings, split_words
from plumbline.operators.relational import repartition_for_compute, union_all
from plumbline.session import get_shuffle_parallelism, materialize_and_clean_shuffle

# Each feature lists the distances back to its context words: a bigram, a trigram and a skip bigram.
FEATURES = ((1,), (1, 2), (2,))
MAX_COMMON_WORDS = 4096
TOKENS_PER_SHARD = 1 << 20

# Past these limits, each shard gets more tokens, and eventually more hash collisions per weight.
_MAX_SHARDS = 1 << 18
_MAX_SHARD_ROWS = 1 << 20
_MIN_SHARD_ROWS = 1 << 15
_TOKENS_PER_ROW = FAN_OUT // 2
_TOKENS_PER_HEAD_TASK = 1 << 23
_ROWS_PER_BLOCK = 2048
_CHUNK_BYTES = 1 << 20
_CHUNK_BYTES_PER_SHARD = 64
_END_TOKEN_HASH = 1
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
_TEXT_SUMS_DTYPE = np.dtype(
    [("text", "<u4"), ("n_known", "<u4"), ("log_counts", "<f8"), ("score", "<f4")]
)
_GRADIENT_DTYPE = np.dtype([("row", "<u4"), ("sums", "<f4", (2, FAN_OUT))])


class _ModelLayout(NamedTuple):
    """Metadata shared by all tasks: features, the head's words and counts, and shard sizes."""

    features: Sequence[Sequence[int]]
    words: pd.Index
    counts: np.ndarray
    shard_masses: np.ndarray
    n_head_rows: int

    @property
    def token_type(self) -> np.dtype:
        """Token dtype: the word hash, plus a truncated hash of each context word a feature uses."""
        distances = sorted(set(chain(*self.features)))
        return np.dtype(
            [("word", "<i8"), *((str(distance), "<u4") for distance in distances)]
        )

    @property
    def piece_bytes(self) -> int:
        """Chunk size in bytes, large enough to contain several tokens per shard."""
        return max(_CHUNK_BYTES, _CHUNK_BYTES_PER_SHARD * len(self.shard_masses))

    def head(self) -> SoftmaxTree:
        return SoftmaxTree(
            np.append(self.counts + 1, self.shard_masses), self.n_head_rows
        )

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all tokens with their context, and the token count of each text."""
        words, counts = _hash_words(texts)
        tokens = np.empty(len(words), self.token_type)
        starts = arrays.lengths_to_offsets(counts)[:-1]
        tokens["word"], short_hashes = words, (words >> 32).astype(np.uint32)
        for distance in self.token_type.names[1:]:
            tokens[distance] = np.roll(short_hashes, int(distance))
            tokens[distance][
                arrays.concat_ranges(starts, np.minimum(counts, int(distance)))
            ] = 1
        return tokens, counts

    def hashed_features(self, tokens: np.ndarray) -> np.ndarray:
        hashed = np.empty((len(self.features), len(tokens)), np.uint32)
        multipliers = iter(arrays.hash_multipliers(sum(map(len, self.features))))
        for row, distances in zip(hashed, self.features):
            context_words = (
                tokens[str(distance)] + np.uint64(1) for distance in distances
            )
            row[:] = sum(words * next(multipliers) for words in context_words) >> 32
        return hashed

    def outcomes(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's leaf index in the head. Common words come first, then shards."""
        shards = tokens["word"] % len(self.shard_masses)
        word_indices = _numbers(tokens["word"], self.words)
        return word_indices + shards * (word_indices == len(self.words))

    def by_shard(
        self, outcomes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-empty shards, their token counts, and token indices sorted by shard."""
        rare_indices = np.flatnonzero(outcomes >= len(self.words))
        shards = outcomes[rare_indices] - len(self.words)
        order = np.argsort(
            shards.astype(np.min_scalar_type(len(self.shard_masses))), kind="stable"
        )
        starts, lengths = arrays.runs(shards[order])
        return shards[order[starts]], lengths, rare_indices[order]


class _VocabularyShard:
    """A shard's words and counts, followed by the unknown word with a count of 0."""

    def __init__(self, row: pa.RecordBatch):
        self._words = pd.Index(row["words"][0].values.to_numpy())
        self.counts = np.append(row["counts"][0].values.to_numpy(), 0)
        n_rows = np.clip(
            self.counts.sum() // _TOKENS_PER_ROW, _MIN_SHARD_ROWS, _MAX_SHARD_ROWS
        )
        self.tree = SoftmaxTree(self.counts + 1, int(n_rows))

    def outcomes(self, tokens: np.ndarray) -> np.ndarray:
        return _numbers(tokens["word"], self._words)


@dataclass(frozen=True)
class MaxentModel:
    """A model trained on `n_tokens` tokens, with a vocabulary size of `n_words`.

    `shards` is a materialized DataFrame of `shard, words, counts, weights`.
    """

    n_tokens: int
    n_words: int
    layout: _ModelLayout
    head_factors: Broadcast
    shards: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row, replacing `text` with `n_tokens, n_known, base_score, score`.

        `score` is the log10 probability of the full text, without truncation, and `base_score` is
        the same under the add-one unigram model. `n_known` counts the tokens seen in training. A
        null or empty text consists of the end token only. Scores depend only on the text, so null
        ids, duplicate rows and empty input need no special handling. Other columns pass through,
        except that existing columns with the same names as the four added columns are overwritten.

        Input rows are joined back to their per-shard sums by chunk id. A retried task must produce
        the same chunks, so materialize a shuffled DataFrame before scoring it.
        """
        scores_schema = StructType.fromDDL(_SCORES_SCHEMA)
        passthrough_schema = docs.drop("text", *scores_schema.names).schema
        input_cols = [sanitize_utf8(), *map(quoted_col, passthrough_schema.names)]
        rows = docs.select(*input_cols).toDF(*(f"c{i}" for i in range(len(input_cols))))
        shuffle_schema = (
            "shard long, piece long, tokens binary, texts binary, rows binary"
        )
        shard_inputs = union_all(
            [self.shards, map_batches(rows, self._head_scorer(), shuffle_schema)], True
        )
        by_shard = _partition_by_shard(shard_inputs, "piece")
        sums = map_batches(
            by_shard, self._shard_scorer(), "piece long, sums binary, rows binary"
        )
        by_chunk = repartition_for_compute(sums, "piece").sortWithinPartitions(
            "piece", isnull("rows")
        )
        schema = StructType(
            passthrough_schema.fields + scores_schema.fields
        ).toNullable()
        return map_batches(by_chunk, self._gatherer(), schema)

    def _head_scorer(self):
        layout, factors = self.layout, self.head_factors

        def score_head(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            head = layout.head()
            first_chunk_id = TaskContext.get().partitionId() << 32
            for chunk_id, chunk in enumerate(
                split_batches(batches, layout.piece_bytes), first_chunk_id
            ):
                tokens, n_tokens = layout.tokens(chunk[0])
                outcomes, text_indices = layout.outcomes(tokens), arrays.parent_indices(
                    n_tokens
                ).astype("<u4")
                features = layout.hashed_features(tokens)
                log_probs = head.log_probabilities(factors.value, features, outcomes)
                counts = np.append(layout.counts, 0).take(outcomes, mode="clip")
                sums = _sum_by_text(
                    text_indices,
                    arrays.lengths_to_offsets(n_tokens)[:-1],
                    counts,
                    log_probs,
                )
                head_stats = n_tokens, *(
                    sums[name].copy() for name in _TEXT_SUMS_DTYPE.names[1:]
                )
                rows = _serialize_columns([*chunk.columns[1:], *head_stats])
                yield [~chunk_id], [chunk_id], [None], [None], [rows]

                shards, lengths, rare_indices = layout.by_shard(outcomes)
                packed = (
                    arrays.to_binary_array(values.take(rare_indices), lengths)
                    for values in (tokens, text_indices)
                )
                yield shards, np.full(len(shards), chunk_id), *packed, pa.nulls(
                    len(shards)
                )

        return score_head

    def _shard_scorer(self):
        layout = self.layout

        def score_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for shard_id, first_row, chunks in _iter_groups(batches, "shard"):
                if shard_id < 0:
                    yield first_row["piece"], [None], first_row["rows"]
                    continue
                shard = _VocabularyShard(first_row)
                weights = _unpack_binaries(first_row["weights"], "<f2")[0].reshape(
                    shard.tree.shape
                )
                factors = np.exp(weights.astype(np.float32))
                for chunk in chunks:
                    tokens, offsets = _unpack_binaries(
                        chunk["tokens"], layout.token_type
                    )
                    text_indices = _unpack_binaries(chunk["texts"], "<u4")[0]
                    outcomes = shard.outcomes(tokens)
                    features = layout.hashed_features(tokens)
                    log_probs = shard.tree.log_probabilities(
                        factors, features, outcomes
                    )
                    starts, _ = arrays.runs(
                        arrays.parent_indices(np.diff(offsets)) << 32 | text_indices
                    )
                    sums = _sum_by_text(
                        text_indices, starts, shard.counts.take(outcomes), log_probs
                    )
                    packed = arrays.to_binary_array(
                        sums, np.diff(starts.searchsorted(offsets))
                    )
                    yield chunk["piece"], packed, pa.nulls(len(chunk))

        return score_shards

    def _gatherer(self):
        log_normalizer = math.log10(self.n_tokens + self.n_words + 1)

        def merge_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for _, first_row, partials in _iter_groups(batches, "piece"):
                *passthrough_cols, n_tokens, n_known, log_counts, score = (
                    _deserialize_columns(first_row["rows"][0])
                )
                totals = np.array([n_known, log_counts, score], np.float64)
                for partial in partials:
                    sums, _ = _unpack_binaries(partial["sums"], _TEXT_SUMS_DTYPE)
                    for total, name in zip(totals, _TEXT_SUMS_DTYPE.names[1:]):
                        total += np.bincount(sums["text"], sums[name], len(total))
                base_score = totals[1] - n_tokens.to_numpy() * log_normalizer
                yield *passthrough_cols, n_tokens, totals[0].astype(
                    np.int64
                ), base_score, totals[2]

        return merge_scores


def fit_maxent_model(
    docs: DataFrame,
    features: Sequence[Sequence[int]] = FEATURES,
    table_bits: int = 19,
    n_batches: int = 4,
    penalty: float = 12.0,
    max_common_words: int = MAX_COMMON_WORDS,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> MaxentModel:
    """Build the vocabulary and train a model on every `text`, without truncation.

    The head holds the `max_common_words` most frequent words and 2^`table_bits` rows of 8 weights.
    The remaining words are split into shards of about `tokens_per_shard` tokens, with two weights
    per token. If the input is empty, all tokens are unknown and score 0.

    Texts are hashed into `n_batches` batches. For each batch in turn, the likelihood gradient is
    summed and the weights are updated with a diagonal Newton step damped by `penalty`, so they do
    not depend on the input partitioning. `docs` is scanned once per batch, plus two more times.
    """
    batch_col = pmod(xxhash64("text"), lit(n_batches)).alias("batch")
    texts = docs.select(sanitize_utf8().alias("text"), batch_col)
    counts = map_batches(texts.select("text"), _count_words, "word long, n long")
    counts = materialize_and_clean_shuffle(
        counts.groupBy("word").agg(F.sum("n").alias("n"))
    )
    n_tokens, n_words = counts.agg(coalesce(F.sum("n"), lit(0)), count("*")).first()
    common_words = counts.orderBy(desc("n"), "word").limit(max_common_words)
    head_words, head_counts = (
        column.to_numpy() for column in common_words.toArrow().columns
    )

    n_shards = min(
        max(math.ceil((n_tokens - head_counts.sum()) / tokens_per_shard), 1),
        _MAX_SHARDS,
    )
    vocabularies = _build_vocabularies(
        counts.join(broadcast(common_words), "word", "left_anti"), n_shards
    )
    shard_masses = (
        vocabularies.select("shard", "mass")
        .toArrow()
        .sort_by("shard")["mass"]
        .to_numpy()
    )
    layout = _ModelLayout(
        features, pd.Index(head_words), head_counts, shard_masses, 1 << table_bits
    )

    head_factors = _train_head(texts, layout, n_batches, n_tokens, penalty)
    shards = materialize_and_clean_shuffle(
        _train_shards(texts, vocabularies.drop("mass"), layout, penalty)
    )
    return MaxentModel(n_tokens, n_words, layout, head_factors, shards)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    hashes = hash_strings(words.values).view(np.int64)
    return (
        np.insert(hashes, np.cumsum(words.counts), _END_TOKEN_HASH),
        words.counts.astype(np.int64) + 1,
    )


def _numbers(words: np.ndarray, vocabulary: pd.Index) -> np.ndarray:
    """Return each word's vocabulary index, or `len(vocabulary)` for out-of-vocabulary words."""
    indices = vocabulary.get_indexer(words)
    return np.where(indices < 0, len(vocabulary), indices)


def _partition_by_shard(df: DataFrame, secondary_sort_col: str) -> DataFrame:
    """Partition shards round-robin, as they are of similar size. Each model row sorts first."""
    n_partitions = get_shuffle_parallelism(df.sparkSession)
    partitioned = df.repartitionById(
        n_partitions, pmod("shard", lit(n_partitions)).cast("int")
    )
    return partitioned.sortWithinPartitions("shard", secondary_sort_col)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for large_chunk in split_batches(batches, 16 * _CHUNK_BYTES):
        words = np.concatenate(
            [
                _hash_words(chunk[0])[0]
                for chunk in split_batches([large_chunk], _CHUNK_BYTES)
            ]
        )
        words.sort()
        starts, lengths = arrays.runs(words)
        yield words[starts], lengths


def _build_vocabularies(counts: DataFrame, n_shards: int) -> DataFrame:
    """Return `shard, words, counts, mass` for every shard, including empty ones."""
    sharded_counts = counts.withColumn("shard", pmod("word", lit(n_shards)))
    unknown_words = counts.sparkSession.range(n_shards).selectExpr(
        "id AS shard", "0L AS n"
    )
    known_words = sort_array(collect_list(when(col("n") > 0, struct("word", "n"))))
    aggregations = {
        "words": known_words["word"],
        "counts": known_words["n"],
        "mass": F.sum(col("n") + 1),
    }
    by_shard = repartition_for_compute(
        union_all([sharded_counts, unknown_words], fill_missing=True), "shard"
    ).groupBy("shard")
    return materialize_and_clean_shuffle(
        by_shard.agg(*(column.alias(name) for name, column in aggregations.items()))
    )


def _train_head(
    texts: DataFrame,
    layout: _ModelLayout,
    n_batches: int,
    n_tokens: int,
    penalty: float,
) -> Broadcast:
    sc = texts.sparkSession.sparkContext
    head = layout.head()
    weights, precision = (
        np.full(head.shape, initial, np.float32) for initial in (0, penalty)
    )
    # A task's gradient can be as large as the weight table, so amortize it over many tokens.
    n_tasks = max(sc.defaultParallelism, n_tokens // n_batches // _TOKENS_PER_HEAD_TASK)
    for batch_id in range(n_batches):
        factors = sc.broadcast(np.exp(weights))
        batch_texts = texts.where(col("batch") == batch_id)
        sums = head.no_sums()
        for block in _compute_head_gradient(
            batch_texts.coalesce(n_tasks), layout, factors
        ).toLocalIterator(True):
            gradient = np.frombuffer(block["touched"], _GRADIENT_DTYPE)
            sums[gradient["row"]] = gradient["sums"]
        factors.destroy()
        apply_newton_step(weights, precision, sums, len(layout.features))
    return sc.broadcast(np.exp(weights))


def _compute_head_gradient(
    texts: DataFrame, layout: _ModelLayout, factors: Broadcast
) -> DataFrame:
    """Sum the observed and expected counts of the head's `touched` rows, per `block` of rows."""

    def to_sparse_block(sums: np.ndarray, block_start: int) -> tuple:
        rows = np.flatnonzero(sums[:, 0].any(axis=1))
        gradient = np.empty(len(rows), _GRADIENT_DTYPE)
        gradient["row"], gradient["sums"] = block_start + rows, sums[rows]
        return [block_start], [gradient.tobytes()]

    def compute_partial_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        head = layout.head()
        sums = head.no_sums()
        for chunk in split_batches(batches, _CHUNK_BYTES):
            tokens, _ = layout.tokens(chunk["text"])
            head.count(
                factors.value,
                layout.hashed_features(tokens),
                layout.outcomes(tokens),
                sums,
            )
        for block_start in range(0, len(sums), _ROWS_PER_BLOCK):
            yield to_sparse_block(
                sums[block_start : block_start + _ROWS_PER_BLOCK], block_start
            )

    def merge_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block_start, first_row, chunks in _iter_groups(batches, "block"):
            sums = np.zeros((_ROWS_PER_BLOCK, 2, FAN_OUT))
            for block in chain.from_iterable(
                chunk["touched"] for chunk in chain([first_row], chunks)
            ):
                gradient = np.frombuffer(block.as_buffer(), _GRADIENT_DTYPE)
                sums[gradient["row"] - block_start] += gradient["sums"]
            yield to_sparse_block(sums, block_start)

    schema = "block long, touched binary"
    blocks = map_batches(
        texts.select("text"), compute_partial_gradients, schema
    ).repartition("block")
    return materialize_and_clean_shuffle(
        map_batches(blocks.sortWithinPartitions("block"), merge_gradients, schema)
    )


def _train_shards(
    texts: DataFrame, vocabularies: DataFrame, layout: _ModelLayout, penalty: float
) -> DataFrame:
    """Shuffle rare tokens to their shards and train each shard's weights one batch at a time."""

    def route_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in split_batches(batches, 4 * layout.piece_bytes):
            for batch_id in pc.unique(chunk["batch"]):
                tokens, _ = layout.tokens(
                    chunk["text"].filter(pc.equal(chunk["batch"], batch_id))
                )
                shards, lengths, rare_indices = layout.by_shard(layout.outcomes(tokens))
                packed = arrays.to_binary_array(tokens.take(rare_indices), lengths)
                yield shards, pa.repeat(batch_id, len(shards)), packed

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, vocab_row, token_chunks in _iter_groups(batches, "shard"):
            shard = _VocabularyShard(vocab_row)
            weights, precision = (
                np.full(shard.tree.shape, initial, np.float32)
                for initial in (0, penalty)
            )
            factors = np.ones_like(weights)
            sums = shard.tree.no_sums()
            for _, first_row, chunks in _iter_groups(token_chunks, "batch"):
                np.exp(weights, out=factors)
                sums.fill(0)
                for chunk in chain([first_row], chunks):
                    tokens, _ = _unpack_binaries(chunk["tokens"], layout.token_type)
                    features = layout.hashed_features(tokens)
                    shard.tree.count(factors, features, shard.outcomes(tokens), sums)
                apply_newton_step(weights, precision, sums, len(layout.features))
            yield vocab_row["shard"], vocab_row["words"], vocab_row["counts"], [
                weights.astype("<f2").tobytes()
            ]

    tokens = map_batches(texts, route_tokens, "shard long, batch long, tokens binary")
    shard_inputs = union_all([vocabularies, tokens], fill_missing=True)
    schema = "shard long, words array<long>, counts array<long>, weights binary"
    return map_batches(
        _partition_by_shard(shard_inputs, "batch"), train_partition, schema
    )


def _iter_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple]:
    """Group sorted batches by `key`, yielding each key value, its first row and its other rows.

    The other rows are streamed in chunks of up to a few megabytes.
    """

    def iter_keyed_chunks() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            for start, length in zip(*arrays.runs(batch[key].to_numpy())):
                run = batch.slice(start, length)
                step = max(length * _CHUNK_BYTES // run.nbytes, 1)
                chunks = [
                    run[:1],
                    *(run[offset : offset + step] for offset in range(1, length, step)),
                ]
                yield from ((run[key][0].as_py(), chunk) for chunk in chunks)

    for key_value, group in groupby(iter_keyed_chunks(), itemgetter(0)):
        chunks = map(itemgetter(1), group)
        yield key_value, next(chunks), chunks


def _sum_by_text(
    text_indices: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    log_probs: np.ndarray,
) -> np.ndarray:
    """Sum known tokens, log training counts and log probabilities over each text's token run."""
    sums = np.empty(len(starts), _TEXT_SUMS_DTYPE)
    sums["text"] = text_indices[starts]
    for name, values in zip(
        _TEXT_SUMS_DTYPE.names[1:], (np.sign(counts), np.log10(counts + 1), log_probs)
    ):
        sums[name] = np.add.reduceat(values, starts)
    return sums


def _unpack_binaries(
    packed: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array of `dtype` values and each row's offset into it."""
    data, offsets = arrays.to_bytes_and_offsets(packed)
    return np.frombuffer(data, dtype), offsets // np.dtype(dtype).itemsize


def _serialize_columns(columns: list) -> bytes:
    batch = pa.record_batch(columns, [""] * len(columns))
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, batch.schema) as writer:
        writer.write_batch(batch)
    return stream.getvalue().to_pybytes()


def _deserialize_columns(serialized: pa.Scalar) -> list[pa.Array]:
    return pa.ipc.open_stream(serialized.as_py()).read_next_batch().columns
