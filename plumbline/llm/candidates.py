"""Candidate generation for exact similarity joins, by grouping items that share a signature.

Each item emits keys such that any two similar items have at least one in common. A key's *anchor*
is one of the smallest ids with that key, and the items whose keys have the same anchor form a
*cell*. Near-duplicates share dozens of keys but only a few anchors, so each item is shuffled only
a few times and candidate pairs are never materialized. Cells are then split into *tiles* that fit
in one task.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from plumbline.llm.arrays import splitmix64, to_bytes_and_offsets, runs, to_binary_array
from plumbline.llm.batches import CHUNK_BYTES, map_batches, split_batches
from plumbline.operators.relational import (
    disable_broadcast,
    repartition_for_compute,
    with_group_totals,
)
from plumbline.session import get_shuffle_parallelism, materialize_and_clean_shuffle

POSTINGS_PER_BUCKET = 500_000

# Within each task, one posting per key is the leader and stores the task's count for that key.
# The rest are followers: their count is 0, and `above_leader` is their id minus the leader's id.
_POSTING_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("id", "<i8"),
        ("above_leader", "<i8"),
        ("n_holders", "<u4"),
        ("indexed", "?"),
    ]
)


def find_shared_keys(
    items: DataFrame,
    postings_fn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray | bool]],
    n_postings: float,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return `id, key, n_holders, anchor` for each posting of an indexed key that is not unique.

    `items` has the columns `text, id`. `postings_fn` maps texts to their keys, the number of keys
    per text, and whether each key is indexed or only probed. `n_postings` is an estimated total,
    used to size tasks.

    Most keys occur once, so postings are shuffled as packed records until those keys are dropped.
    To avoid skew, only leaders are partitioned by key: even a key shared by a third of all items
    sends one record per task to its bucket. A retried task must choose the same leaders, so
    `items` must be read from storage.
    """
    n_buckets = max(
        math.ceil(n_postings / POSTINGS_PER_BUCKET),
        get_shuffle_parallelism(items.sparkSession),
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        buffered = np.zeros(0, _POSTING_DTYPE)
        for chunk in split_batches(batches, piece_bytes):
            keys, counts, indexed = postings_fn(chunk["text"])
            records = np.zeros(len(keys), _POSTING_DTYPE)
            records["key"], records["indexed"] = keys, indexed
            records["id"] = np.repeat(chunk["id"].to_numpy(), counts)
            ready, buffered = _assign_leaders(records, buffered)
            if len(buffered) > POSTINGS_PER_BUCKET:
                ready = np.concatenate([ready, buffered])
                buffered = buffered[:0]
            yield _pack_by_bucket(ready, n_buckets)
        yield _pack_by_bucket(buffered, n_buckets)

    packed = map_batches(
        items.select("text", "id"), emit_postings, "bucket long, records binary"
    )
    counted = packed.groupBy("bucket").applyInArrow(
        _count_shared_keys,
        "id long, key long, leader long, n_holders long, anchor long",
    )
    leader_window = Window.partitionBy("key", "leader")
    key_stats = (
        F.max(name).over(leader_window).alias(name) for name in ("n_holders", "anchor")
    )
    return counted.select("id", "key", *key_stats).filter(col("anchor").isNotNull())


class Tiling:
    """Assigns tiles in two rounds, covering every pair in a cell that still needs comparing.

    `members` has one row per `anchor` and `id`, with the item's integer `load` and its `rank`.
    A cell whose total load exceeds `block_load` is split into blocks.
    """

    def __init__(self, members: DataFrame, block_load: int):
        self._block_load = block_load
        cells = with_group_totals(
            materialize_and_clean_shuffle(members),
            "anchor",
            "id",
            n_members=(F.sum, lit(1)),
            cell_load=(F.sum, "load"),
            first_rank=(F.min, "rank"),
        )
        n_blocks = ceil(col("cell_load") / block_load)
        self._members = materialize_and_clean_shuffle(
            cells.filter(col("n_members") > 1).select(
                "anchor",
                "id",
                "load",
                n_blocks.alias("n_blocks"),
                pmod(xxhash64("id", "anchor"), n_blocks).alias("block"),
                (col("rank") == col("first_rank")).alias("is_first"),
            )
        )
        self._in_cut_cells = self._members.filter(col("n_blocks") > 1)

    def first_round(self) -> DataFrame:
        """Return `id, tile` with one tile per block, each including its cell's first member.

        This resolves unsplit cells, and nearly all of a large near-duplicate group, in linear time.
        """
        all_blocks = sequence(lit(0), col("n_blocks") - 1)
        blocks = when(col("is_first"), all_blocks).otherwise(array("block"))
        assigned = self._members.withColumn("block", explode(blocks))
        return assigned.select("id", xxhash64("anchor", "block").alias("tile"))

    def needs_second_round(self) -> bool:
        return not self._in_cut_cells.isEmpty()

    def second_round(self, labels: DataFrame) -> DataFrame:
        """Return `id, tile` for the pairwise comparison of blocks within each split cell.

        `labels` assigns a `label` to some ids, and items with the same label need not be compared.
        Members with the cell's most common label (by load) are `settled`. All others are `open`
        and are compared with every member.
        """
        members = self._in_cut_cells.join(labels, "id", "left")
        label_loads = members.groupBy("anchor", "n_blocks", "label").agg(
            F.sum("load").alias("load")
        )
        load_and_label = when(col("label").isNotNull(), struct("load", "label"))
        cells = label_loads.groupBy("anchor", "n_blocks").agg(
            F.sum("load").alias("load"), F.max(load_and_label).alias("settled")
        )
        settled_load = coalesce("settled.load", lit(0))
        plans = cells.select(
            "anchor",
            explode(sequence(lit(0), col("n_blocks") - 1)).alias("block"),
            col("settled.label").alias("settled"),
            ceil((col("load") - settled_load) / self._block_load).alias("n_open"),
            ceil(settled_load / self._block_load).alias("n_settled"),
        )
        planned = members.join(plans.filter(col("n_open") > 0), ["anchor", "block"])

        is_settled = col("label") == col("settled")
        n_open = col("n_open")
        member_hash = xxhash64("anchor", "id")
        own_block = when(is_settled, n_open + pmod(member_hash, "n_settled")).otherwise(
            pmod(member_hash, n_open)
        )
        n_paired_blocks = when(is_settled, n_open).otherwise(n_open + col("n_settled"))
        block_pairs = planned.withColumn("own", own_block).withColumn(
            "other", explode(sequence(lit(0), n_paired_blocks - 1))
        )
        # A tile compares all its items, so a block needs a self-pair only if it is the only block.
        is_needed = (col("own") != col("other")) | (n_open + col("n_settled") == 1)
        tile = xxhash64("anchor", least("own", "other"), greatest("own", "other"))
        return block_pairs.filter(is_needed).select("id", tile.alias("tile"))


def map_tiles(
    tiles: DataFrame,
    items: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: str,
    order: str = "id",
) -> DataFrame:
    """Join items to their tiles on `id` and apply `func` to batches of complete, sorted tiles."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for tile_batch in _rebatch_by_tile(batches):
            yield from func(tile_batch)

    partitioned = repartition_for_compute(
        disable_broadcast(items).join(tiles, "id"), "tile"
    )
    return map_batches(
        partitioned.sortWithinPartitions("tile", order), process_partition, schema
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Re-split sorted batches on tile boundaries. Small tiles share a batch."""
    pending = []
    for batch in batches:
        starts, _ = runs(batch["tile"].to_numpy())
        offset = 0
        target_rows = len(batch) * CHUNK_BYTES / (2 * batch.nbytes + 1)
        for start in starts[1:].tolist():
            if start == starts[-1] or start - offset > target_rows:
                yield pa.concat_batches([*pending, batch.slice(offset, start - offset)])
                pending, offset = [], start
        pending.append(batch.slice(offset))
    if pending:
        yield pa.concat_batches(pending)


def _group_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the records sorted by key, with the start and length of each key's run."""
    records = records.take(np.argsort(records["key"]))
    return records, *runs(records["key"])


def _assign_leaders(
    records: np.ndarray, buffered: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign leaders to a chunk's postings. Return the postings to emit and the leaders to buffer.

    Leaders of repeated keys stay buffered, sorted by key, so that later chunks can reuse them.
    """
    records, starts, lengths = _group_by_key(records)
    leader_ids = np.minimum.reduceat(records["id"], starts)
    indexed = np.logical_or.reduceat(records["indexed"], starts)
    _, seen_idx, buffer_idx = np.intersect1d(
        records["key"][starts], buffered["key"], True, return_indices=True
    )
    leader_ids[seen_idx] = buffered["id"][buffer_idx]
    buffered["n_holders"][buffer_idx] += lengths[seen_idx].astype(np.uint32)
    buffered["indexed"][buffer_idx] |= indexed[seen_idx]

    is_new = np.ones(len(starts), bool)
    is_new[seen_idx] = False
    records["above_leader"] = records["id"] - np.repeat(leader_ids, lengths)
    candidate_idx = np.flatnonzero(
        (records["above_leader"] == 0) & np.repeat(is_new, lengths)
    )
    leader_idx = candidate_idx[runs(records["key"][candidate_idx])[0]]
    records["n_holders"][leader_idx], records["indexed"][leader_idx] = (
        lengths[is_new],
        indexed[is_new],
    )

    should_buffer = records["n_holders"] > 1
    buffered = np.insert(
        buffered,
        buffered["key"].searchsorted(records["key"][should_buffer]),
        records.compress(should_buffer),
    )
    return records.compress(~should_buffer), buffered


def _pack_by_bucket(records: np.ndarray, n_buckets: int) -> tuple[np.ndarray, pa.Array]:
    """Pack postings into hash buckets, partitioning leaders by key and followers by id."""
    partition_key = np.where(records["n_holders"] > 0, records["key"], records["id"])
    buckets = (splitmix64(partition_key) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    starts, lengths = runs(buckets[order])
    return buckets[order[starts]], to_binary_array(records.take(order), lengths)


def _count_shared_keys(bucket: pa.Table) -> pa.Table:
    """Return the leaders of shared keys with their count and anchor, and followers with nulls."""
    records = np.frombuffer(
        to_bytes_and_offsets(bucket["records"].combine_chunks())[0], _POSTING_DTYPE
    )
    followers = records.compress(records["n_holders"] == 0)
    leaders, starts, lengths = _group_by_key(records.compress(records["n_holders"] > 0))
    n_holders = np.add.reduceat(leaders["n_holders"], starts, dtype=np.int64)
    anchors = np.minimum.reduceat(leaders["id"], starts)
    is_shared = (n_holders > 1) & np.logical_or.reduceat(leaders["indexed"], starts)

    def expand_to_rows(values: np.ndarray) -> pa.Array:
        leader_values = pa.array(np.repeat(values[is_shared], lengths[is_shared]))
        return pa.concat_arrays(
            [leader_values, pa.nulls(len(followers), leader_values.type)]
        )

    output = np.concatenate(
        [leaders.compress(np.repeat(is_shared, lengths)), followers]
    )
    return pa.table(
        {
            "id": output["id"].copy(),
            "key": output["key"].copy(),
            "leader": output["id"] - output["above_leader"],
            "n_holders": expand_to_rows(n_holders),
            "anchor": expand_to_rows(anchors),
        }
    )
