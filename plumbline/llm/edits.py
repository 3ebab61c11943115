"""Apply a deterministic edit to each document to measure fingerprint sensitivity to partial changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    lead,
    left,
    length,
    lit,
    percentile_approx,
    pmod,
    when,
)

from plumbline.operators.relational import repartition_for_compute
from plumbline.session import get_shuffle_parallelism


def splice_next_text_endings(docs: DataFrame) -> DataFrame:
    """Replace the last quarter of each text with the start of the next document's text.

    Returns `doc_id, text, next, n_chars, edited`. Documents are ordered by ascending `doc_id`, and
    the last wraps around to the first. Null ids sort first, and ties are broken by text. A null
    text is treated as empty, a single document is its own successor, and an empty input returns no
    rows. Other columns are ignored.
    """
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    n_chars = col("n_chars")
    quarter = expr("n_chars div 4")
    return (
        _with_next_text(texts)
        .withColumn("n_chars", length("text").cast("long"))
        .withColumn(
            "edited", concat(left("text", n_chars - quarter), left("next", quarter))
        )
    )


def _with_next_text(docs: DataFrame) -> DataFrame:
    """Add `next`, the following text in id order with wraparound, shuffling the texts only once.

    Ids are range-partitioned so that each range starts at an existing id. Rows with that id are
    also replicated to the previous range, where they sort last.
    """
    sort_key = coalesce("doc_id", lit(-(1 << 63)))
    n_ranges = 8 * get_shuffle_parallelism(docs.sparkSession)
    quantiles = expr(f"array({', '.join(f'{i / n_ranges}D' for i in range(n_ranges))})")
    boundaries = docs.agg(percentile_approx(sort_key, quantiles)).first()[0] or [0]
    # Percentiles are computed as doubles, so a boundary may not be an existing id.
    ranges = (
        docs.groupBy(_find_range_index(sort_key, sorted(set(boundaries))))
        .agg(F.min(sort_key))
        .collect()
    )
    range_starts = sorted(min_id for _, min_id in ranges) or [0]

    is_range_start = get(_long_array_literal(range_starts), col("own")) == sort_key
    replicated = (
        docs.withColumn("own", _find_range_index(sort_key, range_starts))
        .withColumn(
            "visits", explode(when(is_range_start, lit([0, 1])).otherwise(lit([0])))
        )
        .withColumn("range", pmod(col("own") - col("visits"), lit(len(range_starts))))
    )
    range_window = Window.partitionBy("range").orderBy("visits", "doc_id", "text")
    with_next = repartition_for_compute(replicated, "range").withColumn(
        "next", lead("text", 1, "").over(range_window)
    )
    return with_next.filter(col("visits") == 0).select("doc_id", "text", "next")


def _find_range_index(value: Column, starts: list[int]) -> Column:
    """Binary search for the index of the last start at or before `value`, or 0 if there is none."""
    strides = lit([1 << bit for bit in reversed(range(len(starts).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(_long_array_literal(starts), index + stride) <= value, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)


def _long_array_literal(values: list[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")
