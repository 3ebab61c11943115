"""Corpus-wide line deduplication, by exact match or small edit distance."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from plumbline.llm.arrays import concat_ranges
from plumbline.llm.batches import CHUNK_BYTES, unique_column_name, sanitize_utf8
from plumbline.llm.candidates import Tiling, map_tiles, find_shared_keys
from plumbline.llm.edit_distance import LineMatcher
from plumbline.llm.words import WHITE_SPACE
from plumbline.operators.relational import disable_broadcast
from plumbline.session import materialize_and_clean_shuffle

BLOCK_CHARS = 500_000
CHARS_PER_EDIT = 10

# Minimum length charged per line, which bounds the number of lines in a block.
_MIN_LOAD = 250
_PAIRS_PER_ROUND = 50_000


class _LengthBand(NamedTuple):
    """A range of line lengths compared with a maximum edit distance of `n_edits`."""

    n_edits: int
    shortest: int
    longest: float = np.inf

    def places(self, texts: pa.Array) -> np.ndarray:
        lengths = pc.utf8_length(texts).to_numpy()
        return np.flatnonzero((self.shortest <= lengths) & (lengths <= self.longest))


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int = 3,
    min_chars: int | None = None,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Remove duplicate lines from `text` and add `n_lines, exact_lines, near_lines`.

    Lines are split on line feeds and ordered by `doc_id`, then by position. A line is removed if it
    equals an earlier line (`exact_lines`, zero-based), or otherwise if it is a near duplicate of
    any earlier line, retained or not (`near_lines`). Near duplicates may differ by one edit per ten
    code points of the shorter line, up to `max_edits`, so "Yes." is not a duplicate of "No.". If
    `min_chars` is set, lines with at least that many code points may instead differ by the full
    `max_edits`, and shorter lines must match exactly.

    Blank lines are retained. A null text stays null and has no lines; a text with all lines removed
    becomes empty. Null ids sort first, and texts with the same id are ordered by hash. Rows with
    the same id and text are treated as one document and get the same result. Lines are compared in
    full, regardless of length. Other columns pass through, except that existing columns with the
    same names as the three added columns are overwritten.
    """
    if not 0 <= max_edits <= 31 or (
        min_chars is not None and min_chars <= 2 * max_edits
    ):
        raise ValueError(
            "max_edits must be 0 to 31, and min_chars more than twice as much"
        )
    doc_key = struct(col("doc_id").alias("id"), xxhash64("text").alias("text_hash"))
    all_lines = split(sanitize_utf8(), "\n")

    lines = docs.select(
        doc_key.alias("document"), posexplode(all_lines).alias("number", "text")
    )
    # Including the hash in the grouping key lets Spark sort on integers instead of long strings.
    first_occurrences = materialize_and_clean_shuffle(
        lines.filter(~_is_blank(col("text")))
        .groupBy(xxhash64("text"), "text")
        .agg(F.min(struct("document", "number")).alias("rank"))
        .select("text", "rank", length("text").alias("n_chars"))
        .withColumn("id", monotonically_increasing_id())
    )
    bands = (
        _build_length_bands(max_edits)
        if min_chars is None
        else [_LengthBand(max_edits, min_chars)]
    )
    eligible_lines = first_occurrences.filter(col("n_chars") >= bands[0].shortest)
    near_duplicates = _find_near_duplicate_lines(eligible_lines, bands, block_chars)

    is_near_duplicate = col("label").isNotNull()
    line_number = col("rank.number")
    key_col, result_col, lines_col = (
        unique_column_name(docs, name) for name in ("owner", "verdict", "split")
    )
    doc_results = (
        first_occurrences.join(near_duplicates, "id", "left")
        .groupBy(col("rank.document").alias(key_col))
        .agg(
            struct(
                collect_list(when(~is_near_duplicate, line_number)).alias("kept"),
                sort_array(collect_list(when(is_near_duplicate, line_number))).alias(
                    "near"
                ),
            ).alias(result_col)
        )
    )
    joined = docs.join(disable_broadcast(doc_results), doc_key == col(key_col), "left")
    deduped = joined.withColumn(lines_col, all_lines).withColumns(
        _build_dedup_columns(col(lines_col), col(result_col))
    )
    return deduped.drop(key_col, result_col, lines_col)


def _build_length_bands(max_edits: int) -> list[_LengthBand]:
    """Build one band per edit distance. Each overlaps the next to include longer matching lines."""
    lower_bands = (
        _LengthBand(n, n * CHARS_PER_EDIT, (n + 1) * CHARS_PER_EDIT - 1 + n)
        for n in range(1, max_edits)
    )
    return [*lower_bands, _LengthBand(max_edits, max_edits * CHARS_PER_EDIT)]


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(WHITE_SPACE.decode())) == ""


def _build_dedup_columns(lines: Column, doc_result: Column) -> dict[str, Column]:
    """Build the output columns from a text's lines and the line numbers of first occurrences."""
    empty_array = array().cast("array<int>")
    unique_lines = coalesce(doc_result["kept"], empty_array)
    near_lines = coalesce(doc_result["near"], empty_array)
    line_numbers = coalesce(transform(lines, lambda _, i: i), empty_array)
    retained_lines = concat(
        unique_lines, F.filter(line_numbers, lambda i: _is_blank(lines[i]))
    )
    return {
        "text": when(
            lines.isNotNull(),
            array_join(transform(sort_array(retained_lines), lambda i: lines[i]), "\n"),
        ),
        "n_lines": size(line_numbers).cast("long"),
        "exact_lines": array_except(line_numbers, concat(retained_lines, near_lines)),
        "near_lines": near_lines,
    }


def _find_near_duplicate_lines(
    lines: DataFrame, bands: list[_LengthBand], block_chars: int
) -> DataFrame:
    """Return `id` and a constant `label` for each near duplicate of a line with a lower `rank`."""

    def build_postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        band_postings = []
        for band in bands:
            indices = band.places(texts)
            keys, is_index_key = LineMatcher(
                texts.take(indices), band.n_edits
            ).signatures(range(band.n_edits + 1))
            band_postings.append(
                (
                    keys.ravel(),
                    np.repeat(indices, len(is_index_key)),
                    np.tile(is_index_key, len(indices)),
                )
            )
        keys, line_indices, is_index_key = map(np.concatenate, zip(*band_postings))
        order = np.argsort(line_indices, kind="stable")
        return (
            keys[order],
            np.bincount(line_indices, minlength=len(texts)),
            is_index_key[order],
        )

    def match_by_band(tiles: pa.RecordBatch) -> Iterator[list]:
        for band in bands:
            if len(indices := band.places(tiles["text"])):
                yield from _find_duplicates_in_tiles(tiles.take(indices), band.n_edits)

    def find_duplicates(tiles: DataFrame) -> DataFrame:
        duplicates = map_tiles(
            tiles, lines.select("id", "rank", "text"), match_by_band, "id long", "rank"
        )
        return duplicates.withColumn("label", lit(1))

    n_postings = lines.count() * (bands[-1].n_edits + 1) ** 3 / 2
    candidates = find_shared_keys(
        lines, build_postings, n_postings, CHUNK_BYTES // 2
    ).select("anchor", "id")
    loads = lines.select(
        "id", "rank", greatest("n_chars", lit(_MIN_LOAD)).alias("load")
    )
    tiling = Tiling(candidates.distinct().join(loads, "id"), block_chars)

    duplicates = materialize_and_clean_shuffle(
        find_duplicates(tiling.first_round()).distinct()
    )
    if tiling.needs_second_round():
        duplicates = materialize_and_clean_shuffle(
            find_duplicates(tiling.second_round(duplicates))
            .unionByName(duplicates)
            .distinct()
        )
    return duplicates


def _find_duplicates_in_tiles(tiles: pa.RecordBatch, max_edits: int) -> Iterator[list]:
    """Yield the ids of lines that are near duplicates of an earlier line in the same tile.

    Each line probes its tile's segment index and stops once it has a match. Candidates are verified
    earliest first, in batches of increasing size, so a line with thousands of near duplicates is
    resolved after only a few comparisons.
    """
    matcher = LineMatcher(tiles["text"], max_edits)
    n_lines = len(tiles)
    keys, is_index_key = matcher.signatures(range(-max_edits, max_edits + 1))
    keys ^= tiles["tile"].to_numpy()[:, None]
    segments = keys[:, is_index_key].ravel()
    order = np.argsort(segments, kind="stable")
    index_keys = segments[order]
    index_lines = np.append(order // is_index_key.sum(), n_lines)

    probe_lines = np.repeat(np.arange(n_lines), len(is_index_key))
    cursors, ends = (
        index_keys.searchsorted(keys.ravel(), side) for side in ("left", "right")
    )
    is_duplicate = np.zeros(n_lines, bool)
    batch_size = 1
    while (
        is_active := (cursors < ends)
        & (index_lines[cursors] < probe_lines)
        & ~is_duplicate[probe_lines]
    ).any():
        probe_lines = probe_lines[is_active]
        cursors = cursors[is_active]
        ends = ends[is_active]
        batch_size = min(batch_size, max(_PAIRS_PER_ROUND // len(probe_lines), 1))
        counts = np.minimum(ends - cursors, batch_size)
        later = np.repeat(probe_lines, counts)
        earlier = index_lines[concat_ranges(cursors, counts)]
        later, earlier = np.divmod(
            np.unique((later * n_lines + earlier)[earlier < later]), n_lines
        )
        is_duplicate[later[matcher.are_close(later, earlier)]] = True
        cursors = cursors + counts
        batch_size = 8 * batch_size
    yield [tiles["id"].filter(is_duplicate)]
