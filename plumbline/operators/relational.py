"""Aggregation, join and partitioning helpers that handle data skew."""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from plumbline.session import fits_broadcast, get_shuffle_parallelism

ROWS_PER_SLICE = 2_000
ROWS_PER_TASK = 500_000
MAX_HOT_KEYS = 10_000
MAX_PUSHDOWN_KEYS = 1_000

_MIN_TRAINING_TASKS = 4


def union_all(frames: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    return reduce(lambda acc, frame: acc.unionByName(frame, fill_missing), frames)


def align_to_schema(template: DataFrame, frame: DataFrame) -> DataFrame:
    """Select and cast `frame` to the schema of `template`, filling missing columns with null."""
    source_cols = {name: f"`{name}`" for name in frame.columns}
    return frame.selectExpr(
        *(
            f"CAST({source_cols.get(name, 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in template.dtypes
        )
    )


def explode_values(
    frame: DataFrame, name: str, values: Sequence, data_type: str
) -> DataFrame:
    """Repeat every row once per configured value, such as a horizon or an as-of date."""
    return frame.withColumn(
        name, explode(lit(list(values)).cast(f"array<{data_type}>"))
    )


def repartition_for_compute(frame: DataFrame, *keys: str, n_rows: int = 0) -> DataFrame:
    """Repartition by `keys` at full parallelism before a compute-heavy step.

    Adaptive query execution (AQE) only considers byte size and would coalesce small partitions.
    Given an estimated `n_rows`, the partition count grows to target at most `ROWS_PER_TASK` each.
    """
    n_tasks = max(
        get_shuffle_parallelism(frame.sparkSession), math.ceil(n_rows / ROWS_PER_TASK)
    )
    return frame.repartition(n_tasks, *keys)


def repartition_if_large(frame: DataFrame, *keys: str, n_rows: int) -> DataFrame:
    """Apply `repartition_for_compute` only if `n_rows` exceeds `ROWS_PER_TASK`."""
    return (
        repartition_for_compute(frame, *keys, n_rows=n_rows)
        if n_rows > ROWS_PER_TASK
        else frame
    )


def repartition_deterministically(
    frame: DataFrame, unique_key: Sequence[str], n_tasks: float
) -> DataFrame:
    """Repartition and sort by `unique_key` so that the layout depends only on row content.

    MLlib samples per partition, so a seeded model needs a deterministic layout to be reproducible
    across runs, clusters and input file layouts.
    """
    partitioned = frame.repartition(
        max(math.ceil(n_tasks), _MIN_TRAINING_TASKS), *unique_key
    )
    return partitioned.sortWithinPartitions(*unique_key)


def disable_broadcast(frame: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for data that is much larger than its compressed size suggests."""
    return frame.hint("merge")


def get_latest_per_key(
    frame: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `version`; nulls sort lowest.

    Partial aggregation means each task shuffles one row per key, however many duplicates it reads.
    """
    value_cols = [name for name in frame.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*version))
    return frame.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def get_top_k_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows per key, with a 1-based `rank` column.

    Spark applies the limit in every task before the shuffle, for `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, so no task receives all rows of a large group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_k = frame.withColumn("rank", rank).filter(col("rank") <= k)
    return top_k.withColumn("rank", col("rank").cast("bigint"))


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    AQE broadcasts the lookup table if it is small, and otherwise splits skewed partitions. Skew
    handling requires both sides to come directly from a shuffle, which is not true of a lookup
    table already grouped by the join key. The `coalesce` merges no partitions; it only makes Spark
    discard the known output partitioning.
    """
    return facts.join(lookup.coalesce(1 << 20), on, how)


def salted_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left lookup join, salting hot keys by row count rather than byte size.

    A lookup table that Spark knows to be small is broadcast. Otherwise a hot key's fact rows are
    hashed into salt buckets by `salt_cols`, and its lookup rows are replicated to every bucket.
    Only the `MAX_HOT_KEYS` largest keys are salted, which bounds the broadcast key list. Keys are
    counted in `sized_by` if given: a cheaper DataFrame with similar row counts per key.
    """
    key = _as_list(key)
    if fits_broadcast(lookup):
        return facts.join(lookup, key, how)
    bucket_counts = (facts if sized_by is None else sized_by).groupBy(*key)
    bucket_counts = bucket_counts.agg(
        _salt_bucket_count(facts, count("*"), ROWS_PER_SLICE).alias("_slice")
    )
    hot_keys = (
        bucket_counts.filter(col("_slice") > 1)
        .orderBy(desc("_slice"), *key)
        .limit(MAX_HOT_KEYS)
    )

    def with_salt_bucket(frame: DataFrame, bucket: Column) -> DataFrame:
        return frame.join(broadcast(hot_keys), key, "left").withColumn("_slice", bucket)

    n_buckets = coalesce("_slice", lit(1))
    salt = xxhash64(*salt_cols)
    # Null keys never match, so their rows can go to any partition.
    salted_facts = with_salt_bucket(
        facts, when(isnull(key[0]), salt).otherwise(pmod(salt, n_buckets))
    )
    replicated_lookup = with_salt_bucket(
        lookup, explode(sequence(lit(0), n_buckets - 1))
    )
    return salted_facts.join(replicated_lookup, [*key, "_slice"], how).drop("_slice")


def with_group_totals(
    frame: DataFrame,
    key: str | Sequence[str],
    salt_col: str,
    **aggregations: tuple[Callable, Column | str],
) -> DataFrame:
    """Add per-key aggregates to each row, like a window function but salted across many tasks.

    Each aggregation is a pair such as `(F.sum, "weight")`. It runs per salt bucket and then across
    buckets, so the function must be able to merge its own partial results. Rows with null keys are
    dropped.
    """
    key, n_buckets = _as_list(key), lit(get_shuffle_parallelism(frame.sparkSession))
    salted = frame.withColumn("_slice", pmod(xxhash64(salt_col), n_buckets))
    partial_aggs = salted.groupBy(*key, "_slice").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items())
    )
    final_aggs = {
        name: agg_fn(name).over(Window.partitionBy(key))
        for name, (agg_fn, _) in aggregations.items()
    }
    return salted.join(partial_aggs.withColumns(final_aggs), [*key, "_slice"]).drop(
        "_slice"
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str | Sequence[str],
    sized_by: tuple[DataFrame, DataFrame] | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys on both sides.

    AQE detects skew from input bytes, so it misses keys that are skewed only in the output. Here a
    hot key's rows are split into salt buckets on each side, and every left bucket is joined to
    every right bucket. Other keys are not salted. Only the `MAX_HOT_KEYS` largest keys are salted,
    which bounds the broadcast; any remaining key is at most `1 / MAX_HOT_KEYS` of the work.

    Keys are counted first, in `sized_by` if given: two cheaper DataFrames with similar row counts.
    """
    key, bucket_cols = _as_list(key), ("_left", "_right")
    tagged_keys = union_all(
        frame.select(*key, lit(name).alias("side"))
        for name, frame in zip(bucket_cols, sized_by or (left, right))
    )
    bucket_counts = tagged_keys.groupBy(*key).agg(
        *(
            _salt_bucket_count(
                left, count_if(col("side") == name), rows_per_slice
            ).alias(name)
            for name in bucket_cols
        )
    )
    n_bucket_pairs = col("_left") * col("_right")
    hot_key_table = (
        bucket_counts.filter(n_bucket_pairs > 1)
        .orderBy(n_bucket_pairs.desc(), *key)
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    if not len(hot_key_table):
        return repartition_for_compute(left, *key).join(right, key)
    hot_keys = broadcast(left.sparkSession.createDataFrame(hot_key_table))

    def salt_and_replicate(
        frame: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        salted = (
            _with_salt(frame.join(hot_keys, key))
            .withColumn(salt_col, pmod("_salt", salt_col))
            .withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
        )
        unsalted = frame.join(hot_keys, key, "left_anti").withColumns(
            dict.fromkeys(bucket_cols, lit(0))
        )
        return disable_broadcast(
            repartition_for_compute(
                unsalted.unionByName(salted.drop("_salt")), *key, *bucket_cols
            )
        )

    return (
        salt_and_replicate(left, *bucket_cols)
        .join(salt_and_replicate(right, *bucket_cols[::-1]), [*key, *bucket_cols])
        .drop(*bucket_cols)
    )


def _as_list(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _salt_bucket_count(frame: DataFrame, n_rows: Column, rows_per_slice: int) -> Column:
    return least(
        ceil(n_rows / rows_per_slice),
        lit(4 * get_shuffle_parallelism(frame.sparkSession)),
    )


def filter_by_keys(frame: DataFrame, filter_keys: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose `column` value appears in `filter_keys`.

    Up to `MAX_PUSHDOWN_KEYS` values become an `IN` predicate, which can be pushed down so that the
    scan skips most of its input. Larger key sets use a semi join.
    """
    distinct_keys = filter_keys.select(column).dropna().distinct()
    collected_keys = (
        distinct_keys.limit(MAX_PUSHDOWN_KEYS + 1).toArrow()[column].to_pylist()
    )
    if len(collected_keys) <= MAX_PUSHDOWN_KEYS:
        return frame.filter(col(column).isin(collected_keys))
    return lookup_join(frame, distinct_keys, column, "left_semi").select(*frame.columns)


def sort_with_salt(frame: DataFrame, *order: Column | str) -> DataFrame:
    """Sort like `orderBy`, with a salt tiebreaker so that many tied rows can span partitions."""
    return _with_salt(frame).orderBy(*order, "_salt").drop("_salt")


def _with_salt(frame: DataFrame) -> DataFrame:
    """Add a pseudorandom `_salt` column that differs even between duplicate rows.

    Row IDs are assigned after sorting within partitions. A retried task may read its input in a
    different order, but must still send the same rows to the same shuffle partitions.
    """
    locally_sorted = frame.sortWithinPartitions(
        xxhash64(*frame.columns), *frame.columns
    )
    return locally_sorted.withColumn("_salt", xxhash64(monotonically_increasing_id()))
