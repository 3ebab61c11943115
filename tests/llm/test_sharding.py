import math
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from plumbline.llm import queries
from plumbline.llm.sharding import (
    Shard,
    _node_seed,
    assign_shards,
    build_shard_grid,
    shard_for_key,
)
from tests.comparison import assert_rows_equal, data_dir, collect_rows
from tests.llm import corpora
from tests.plans import get_executed_plan, override_spark_conf

N_ROWS = 60_000
UNEVEN_SHARDS = [
    Shard(f"r{n % 2}", f"k{n % 3}", 10 + n, 1.0 + n % 5) for n in range(14)
]


def count_shard_moves(spark, before, after) -> Counter:
    assignments_df = spark.range(N_ROWS).select(
        shard_for_key("id", before), shard_for_key("id", after)
    )
    return Counter(collect_rows(assignments_df.toDF("before", "after")))


def assert_shares_follow_weights(moves: Counter, shards):
    total_weight = sum(shard.weight for shard in shards if shard.in_service)
    for shard in shards:
        actual = sum(
            count for (_, after), count in moves.items() if after == shard.number
        )
        expected = N_ROWS * shard.in_service * shard.weight / total_weight
        assert abs(actual - expected) <= 4.5 * expected**0.5


@pytest.mark.parametrize("n_shards", [1, 5, 15, 16, 40, 41])
def test_adding_a_shard_moves_only_its_share_of_rows(spark, n_shards):
    moves = count_shard_moves(
        spark, build_shard_grid(n_shards), build_shard_grid(n_shards + 1)
    )
    assert {after for before, after in moves if before != after} == {n_shards}
    assert_shares_follow_weights(moves, build_shard_grid(n_shards + 1))


def test_decommissioning_a_shard_moves_only_its_rows(spark):
    updated_shards = [
        replace(shard, in_service=shard.number != 13) for shard in UNEVEN_SHARDS
    ]
    moves = count_shard_moves(spark, UNEVEN_SHARDS, updated_shards)
    assert {before for before, after in moves if before != after} == {13}
    assert_shares_follow_weights(moves, updated_shards)


def test_rows_move_only_into_subtrees_that_gained_weight(spark):
    reweighted_shards = [replace(UNEVEN_SHARDS[0], weight=9.0), *UNEVEN_SHARDS[1:]]
    paths = {
        shard.number: (shard.region, shard.rack, shard.number)
        for shard in UNEVEN_SHARDS
    }
    moves = count_shard_moves(spark, UNEVEN_SHARDS, reweighted_shards)
    for old, new in (
        (paths[before], paths[after]) for before, after in moves if before != after
    ):
        branch_depth = next(depth for depth in (1, 2, 3) if old[:depth] != new[:depth])
        assert new[:branch_depth] == paths[10][:branch_depth]
    assert_shares_follow_weights(moves, reweighted_shards)


def test_slots_are_contiguous_for_any_partitioning_without_python_udfs(spark):
    sharded_df = queries.document_shards(spark, data_dir("sf0.01"))
    assert not any(
        keyword in get_executed_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    slots_by_shard = defaultdict(list)
    table = sharded_df.toArrow()
    for shard, slot in collect_rows(table, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert sorted(slots_by_shard) == list(range(40))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    texts = {row["doc_id"]: row["text"].encode() for row in corpora.load_sample_rows()}
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_rows_equal(collect_rows(table, "doc_id", "size", "text_crc32"), expected)
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "67"}):
        assert_rows_equal(
            collect_rows(queries.document_shards(spark, data_dir("sf0.01"))),
            collect_rows(table),
        )


def test_assignments_match_reference_hierarchical_rendezvous_hashing(spark, tmp_path):
    def select_shard(path: tuple, hashes: dict, n_shards: int) -> tuple[float, int]:
        """Return (score above the subtree minimum, number) for its best in-service shard."""
        if len(path) == 3:
            return 0.0 if path[2] < n_shards else math.inf, path[2]
        scores = {
            child: -math.log((hashes[child] % 2**64 // 2**12 + 0.5) / 2**52)
            / weights[child]
            for child in weights
            if child[:-1] == path
        }
        candidates = (
            (score, *select_shard(child, hashes, n_shards))
            for child, score in scores.items()
        )
        best_score, shard = min(
            (score + penalty, shard) for score, penalty, shard in candidates
        )
        return best_score - min(scores.values()), shard

    paths = [(shard.region, shard.rack, shard.number) for shard in build_shard_grid(40)]
    weights = Counter(path[:depth] for path in paths for depth in (1, 2, 3))
    docs = corpora.create_df(spark, [(doc_id, None) for doc_id in range(-200, 200)])
    hash_exprs = (
        f"xxhash64(xxhash64(0, doc_id), {_node_seed(path)}L)" for path in weights
    )
    expected = [
        (
            doc_id,
            16,
            0,
            *(select_shard((), dict(zip(weights, hashes)), n)[1] for n in (40, 41)),
        )
        for doc_id, *hashes in docs.selectExpr("doc_id", *hash_exprs).collect()
    ]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.document_shards(spark, str(tmp_path))
    assert_rows_equal(
        collect_rows(actual, "doc_id", "size", "text_crc32", "shard", "grown_shard"),
        expected,
    )


def test_handles_null_keys_duplicate_rows_conflicting_columns_and_empty_input(spark):
    rows = [*enumerate(corpora.EDGE_CASE_TEXTS), (None, "a"), (None, "b")] * 2
    docs = corpora.with_conflicting_columns(
        corpora.create_df(spark, rows), "block before count slot"
    )
    sharded = assign_shards(docs, build_shard_grid(3)).toArrow()
    assert len(set(collect_rows(sharded, "shard", "slot"))) == len(rows)
    assert len(set(collect_rows(sharded, "doc_id", "shard"))) == len(dict(rows))
    assert set(collect_rows(sharded, "block", "before", "count")) == {
        ("block", "before", "count")
    }
    assert assign_shards(docs.limit(0), build_shard_grid(3)).isEmpty()


@pytest.mark.parametrize(
    "shards", [[], UNEVEN_SHARDS * 2, [replace(UNEVEN_SHARDS[0], weight=0)]]
)
def test_rejects_invalid_shard_topology(spark, shards):
    with pytest.raises(ValueError):
        shard_for_key("id", shards)
