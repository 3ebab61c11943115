"""Store a corpus as one stream of token ids, in shards that can be queried without decoding.

Each shard is a single-row Parquet file holding a `WaveletMatrix` of its token ids, along with its
document ids and lengths. Each write task produces one *part* (partition) of the stream.
`manifest.json` is written last and records the start offset of each part.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from plumbline.llm.arrays import lengths_to_offsets, to_binary_array, to_list_array
from plumbline.llm.batches import map_batches, split_batches, sanitize_utf8
from plumbline.llm.tokenizing import TextEncoder, CachedWordEncoder
from plumbline.llm.wavelet_matrix import WaveletMatrix
from plumbline.session import get_shuffle_parallelism
from plumbline.sinks.files import StorageDirectory

SHARD_TOKENS = 1 << 21

_CHUNK_BYTES = 4 << 20
_MANIFEST = "manifest.json"
_SHARD_SCHEMA = """
    part int, start_in_part long, n_tokens long, doc_ids array<long>, doc_lengths array<long>,
    planes array<binary>, symbols array<long>, counts array<long>, code_lengths array<long>
"""


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    doc_lengths: np.ndarray
    matrix: WaveletMatrix


class TokenShards:
    """Reader for a folder of token shards. Positions are zero-based offsets in the full stream."""

    def __init__(self, spark: SparkSession, folder: str):
        self._part_starts = json.loads(
            StorageDirectory(spark, folder).read_text(_MANIFEST)
        )["part_starts"]
        self._files = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")

    def documents(self) -> DataFrame:
        """Return `doc_id, start, n_tokens, ids`, with `ids` packed as little-endian uint32."""

        def decode_documents(shard: _Shard) -> tuple:
            ids = to_binary_array(
                shard.matrix.tokens().astype("<u4"), shard.doc_lengths
            )
            starts = shard.start + lengths_to_offsets(shard.doc_lengths)[:-1]
            return shard.doc_ids, starts, shard.doc_lengths, ids

        return self._ask(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return `position, token` for the given positions, skipping any that are out of range."""
        requested = np.unique(np.asarray(positions, np.int64))

        def look_up_tokens(shard: _Shard) -> tuple:
            low, high = requested.searchsorted(
                [shard.start, shard.start + len(shard.matrix)]
            )
            return requested[low:high], shard.matrix.access(
                requested[low:high] - shard.start
            )

        return self._ask(look_up_tokens, "position long, token long")

    def counts(
        self, tokens: Sequence[int], start: int = 0, end: int = 1 << 62
    ) -> DataFrame:
        """Return `token, n`: each token's occurrence count in the position range `[start, end)`."""
        tokens = sorted(set(tokens))

        def count_in_shard(shard: _Shard) -> tuple:
            span = start - shard.start, end - shard.start
            return tokens, [shard.matrix.count(token, *span) for token in tokens]

        return (
            self._ask(count_in_shard, "token long, n long")
            .groupBy("token")
            .agg(F.sum("n").alias("n"))
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return `position, doc_id, offset` per occurrence, with `offset` relative to the document."""

        def find_occurrences(shard: _Shard) -> tuple:
            positions = shard.matrix.occurrences(token)
            doc_offsets = lengths_to_offsets(shard.doc_lengths)
            doc_indices = doc_offsets.searchsorted(positions, "right") - 1
            return (
                shard.start + positions,
                shard.doc_ids.take(doc_indices),
                positions - doc_offsets[doc_indices],
            )

        return self._ask(find_occurrences, "position long, doc_id long, offset long")

    def _ask(self, query_fn: Callable[[_Shard], Sequence], schema: str) -> DataFrame:
        part_starts = self._part_starts

        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            for batch in batches:
                for part, start, _, doc_ids, lengths, planes, *codebook in zip(
                    *batch.columns
                ):
                    codebook = (column.values.to_numpy() for column in codebook)
                    matrix = WaveletMatrix(planes.as_py(), *codebook)
                    start = part_starts[part.as_py()] + start.as_py()
                    yield query_fn(
                        _Shard(start, doc_ids.values, lengths.values.to_numpy(), matrix)
                    )

        return map_batches(self._files, query_shards, schema)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Encode each text, append `end_id`, and write the token ids to a new folder in `doc_id` order.

    `tokenizer_path` is a `tokenizers` JSON file. It is read on the driver and broadcast to the
    executors. Set `by_word` if the tokenizer discards whitespace; see `CachedWordEncoder`. A shard
    is flushed once it reaches `shard_tokens` tokens, and documents are never split across shards.

    A null or empty text is encoded as just `end_id`. Every row is written, including duplicates.
    Null document ids sort last, and ties on `doc_id` are broken by the hash of the text. Other
    columns are ignored, and an empty table produces an empty stream.
    """
    spark = docs.sparkSession
    n_parts = get_shuffle_parallelism(docs.sparkSession)
    encoder_cls = CachedWordEncoder if by_word else TextEncoder
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        # Workers cache broadcast values across tasks, so the encoder and its word cache are reused.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = encoder_cls(broadcast.value["definition"])
        part, start = TaskContext.get().partitionId(), 0
        encoded_batches = (
            (
                batch["doc_id"],
                *_append_end_token(
                    *broadcast.value["encoder"].encode(batch["text"]), end_id
                ),
            )
            for batch in split_batches(batches, min(_CHUNK_BYTES, 2 * shard_tokens))
        )
        for doc_ids, ids, lengths in _group_into_shards(encoded_batches, shard_tokens):
            matrix = WaveletMatrix.build(ids)
            planes = pa.array([plane.packed for plane in matrix.planes])
            arrays = (
                doc_ids,
                lengths,
                planes,
                matrix.symbols,
                matrix.counts,
                matrix.code_lengths,
            )
            yield [
                [part],
                [start],
                [len(ids)],
                *(to_list_array(array, [len(array)]) for array in arrays),
            ]
            start += len(ids)

    sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
    texts = docs.select(sanitize_utf8().alias("text"), col("doc_id").cast("long"))
    sorted_texts = texts.repartitionByRange(n_parts, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    options = {
        "maxRecordsPerFile": 1,
        "compression": "zstd",
        "parquet.enable.dictionary": False,
    }
    shards = map_batches(sorted_texts, build_shards, _SHARD_SCHEMA)
    shards.write.options(**options).parquet(f"{folder}/shards")

    written_shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    part_sizes = dict(written_shards.groupBy("part").agg(F.sum("n_tokens")).collect())
    manifest = {
        "tokenizer": Path(tokenizer_path).name,
        "end_id": end_id,
        "part_starts": lengths_to_offsets(
            [part_sizes.get(part, 0) for part in range(n_parts)]
        ).tolist(),
    }
    StorageDirectory(spark, folder).write_text(
        _MANIFEST, json.dumps(manifest), replace=False
    )
    return TokenShards(spark, folder)


def _append_end_token(
    ids: np.ndarray, lengths: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


def _group_into_shards(
    encoded_batches: Iterable[tuple], shard_tokens: int
) -> Iterator[tuple]:
    """Concatenate batches of (document ids, token ids, lengths) until they fill a shard."""

    def flush() -> tuple:
        doc_ids, ids, lengths = zip(*buffer)
        buffer.clear()
        return pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(lengths)

    buffer = []
    for batch in encoded_batches:
        buffer.append(batch)
        if sum(len(ids) for _, ids, _ in buffer) >= shard_tokens:
            yield flush()
    if buffer:
        yield flush()
