"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score derived from the row's key, with
its weight as the rate, and the lowest score is selected. A shard's expected share of rows is thus
its share of the weight, and rows only move into or out of a subtree whose weight has changed.

A shard can be planned but out of service. A subtree containing such shards gets a score penalty:
the difference between its lowest in-service score and its lowest overall score. The exponential
distribution is memoryless, so shares stay exact, and putting a shard into or out of service moves
only that shard's rows.

Everything is implemented with Spark SQL expressions.
"""

import hashlib
import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    from_json,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from plumbline.llm.batches import unique_column_name
from plumbline.session import get_shuffle_parallelism

_LEVELS = 3


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    number: int
    weight: float = 1.0
    in_service: bool = True


def build_shard_grid(
    n_shards: int, racks_per_region: int = 4, shards_per_rack: int = 4
) -> list[Shard]:
    """Build equally weighted shards that fill racks and regions in order.

    The last region is padded with out-of-service shards. Increasing `n_shards` by one moves rows
    only into the new shard.
    """
    shards_per_region = racks_per_region * shards_per_rack
    return [
        Shard(
            f"region-{n // shards_per_region}",
            f"rack-{n // shards_per_rack}",
            n,
            1.0,
            n < n_shards,
        )
        for n in range(math.ceil(n_shards / shards_per_region) * shards_per_region)
    ]


def shard_for_key(key: Column | str, shards: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for a key. Equal keys, including nulls, map to the same shard.

    Scores are computed only for the children of nodes on the row's path, and within subtrees that
    contain out-of-service shards.
    """
    tree = _ShardTree(shards)
    key_hash = xxhash64(lit(seed), key)

    def compute_score(node_seed: Column, weight: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key_hash, node_seed), 12) + 0.5) / float(
            1 << 52
        )
        return -log(uniform) / weight

    def compute_penalty(path: tuple) -> Column:
        scores = {
            child: compute_score(
                lit(_node_seed(child)).cast("long"), lit(tree.weights[child])
            )
            for child in tree.children[path]
        }
        in_service_scores = [
            score + compute_penalty(child) if child in tree.with_gaps else score
            for child, score in scores.items()
            if child in tree.numbers
        ]
        return array_min(array(*in_service_scores)) - array_min(array(*scores.values()))

    def select_child(parent: Column, depth: int) -> Column:
        def score_child(child: Column) -> Column:
            penalties = [
                when(child["number"] == tree.numbers[path], compute_penalty(path))
                for path in tree.level(depth)
                if path in tree.with_gaps
            ]
            score = compute_score(child["seed"], child["weight"]) + coalesce(
                *penalties, lit(0.0)
            )
            return struct(score.alias("time"), child["number"].alias("number"))

        return array_min(transform(tree.entrants(depth)[parent], score_child))["number"]

    node = lit(0)
    for depth in range(1, _LEVELS + 1):
        node = select_child(node, depth)
    return node


def assign_shards(
    df: DataFrame,
    shards: Sequence[Shard],
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous 0-based index in the shard's shuffled order.

    The key and `tie_breakers` determine the order. Rows that are equal in all of them, including
    nulls, get adjacent slots. No other columns are read, existing `shard` or `slot` columns are
    overwritten, and empty input yields an empty result.

    Slots are numbered within blocks of a shard, so no task has to hold an entire shard.
    """
    block_col = unique_column_name(df, "block")
    offset_col = unique_column_name(df, "before")
    sort_hash = xxhash64(key, *tie_breakers, lit(seed))
    # Blocks are ranges of the sort hash, so the block count does not affect the slots.
    block_bits = get_shuffle_parallelism(df.sparkSession).bit_length()
    sharded_df = df.withColumns(
        {
            "shard": shard_for_key(key, shards, seed),
            block_col: shiftright(sort_hash, 64 - block_bits),
        }
    )
    block_sizes_df = sharded_df.groupBy("shard", block_col).count()
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(block_col))
    offsets_df = block_sizes_df.select(
        "shard", block_col, (running_count - col("count")).alias(offset_col)
    )

    block_window = Window.partitionBy("shard", block_col).orderBy(
        sort_hash, key, *tie_breakers
    )
    numbered_df = sharded_df.withColumn("slot", row_number().over(block_window) - 1)
    joined_df = numbered_df.join(offsets_df, ["shard", block_col])
    return joined_df.withColumn("slot", col("slot") + col(offset_col)).drop(
        block_col, offset_col
    )


class _ShardTree:
    """Shard topology with nodes keyed by path from the root. Only in-service nodes are numbered."""

    def __init__(self, shards: Sequence[Shard]):
        if len({shard.number for shard in shards}) < len(shards):
            raise ValueError("shard numbers must be distinct")
        if not any(shard.in_service for shard in shards):
            raise ValueError("at least one shard must be in service")
        if not all(shard.weight > 0 for shard in shards):
            raise ValueError(
                "weights must be positive; take a shard out of service instead"
            )
        self.children = defaultdict(list)
        self.weights = defaultdict(float)
        self.numbers = {}
        self.with_gaps = set()
        self._levels = defaultdict(list)
        for shard in sorted(shards, key=lambda s: s.number):
            for depth in range(_LEVELS + 1):
                path = (shard.region, shard.rack, shard.number)[:depth]
                if depth and path not in self.weights:
                    self.children[path[:-1]].append(path)
                self.weights[path] += shard.weight
                if not shard.in_service:
                    self.with_gaps.add(path)
                elif path not in self.numbers:
                    level_nodes = self._levels[depth]
                    self.numbers[path] = (
                        shard.number if depth == _LEVELS else len(level_nodes)
                    )
                    level_nodes.append(path)

    def level(self, depth: int) -> list[tuple]:
        return self._levels[depth]

    def entrants(self, depth: int) -> Column:
        """Return a constant array of the in-service nodes at `depth`, indexed by parent number."""
        children_by_parent = [
            [
                {
                    "number": self.numbers[path],
                    "seed": _node_seed(path),
                    "weight": self.weights[path],
                }
                for path in self.children[parent]
                if path in self.numbers
            ]
            for parent in self.level(depth - 1)
        ]
        schema = "array<array<struct<number: int, seed: bigint, weight: double>>>"
        return from_json(lit(json.dumps(children_by_parent)), schema)


def _node_seed(path: tuple) -> int:
    digest = hashlib.sha256(json.dumps(path).encode()).digest()
    return int.from_bytes(digest[:8], "big", signed=True)
