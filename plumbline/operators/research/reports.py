"""Render research outputs as a Markdown summary and JSON dashboard feeds.

Documents are aggregated by asset class, so they stay small regardless of the number of benchmarks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
)

from plumbline.functions.text import fill, format_percent, sentence_case
from plumbline.operators.relational import union_all
from plumbline.settings import ResearchSettings

# Summary templates, in output order.
TITLE = "# {cadence} Cross-Asset Summary – {as_of}"
COVERAGE_HEADING = "## Data Coverage"
COVERAGE_LINE = (
    "- **{asset_class}**: coverage {coverage} ({actual} of {expected} benchmarks)"
)
TIMING_HEADING = "## Factor Timing Highlights"
TIMING_INTRODUCTION = (
    "Factor timing ran. Each signal is the sign of the trailing return."
)
TIMING_LINE = "- **{asset_class}**, {horizon} days: {trailing_return}, signal {signal}"
TIMING_DISABLED = "## Factor Timing\n\nFactor timing models are disabled in the current configuration."
NOTES = (
    "## Notes\n\n- All metrics are preliminary and subject to data vendor revisions.\n"
)

FEED_SCHEMA = """
    meta struct<cadence string, feed string, as_of date, description string>,
    data struct<
        diagnostics map<string, struct<expected bigint, actual bigint, coverage double>>,
        factor_timing struct<signals map<string, array<struct<
            horizon bigint, n_obs bigint, trailing_return double, signal double>>>>,
        saa struct<base_saa_id string, proposed_tilts array<struct<
            risk_aversion double, profile string, asset_class string, tilt double>>>>
"""


def build_report_data(
    dates: DataFrame,
    coverage: DataFrame,
    timing: DataFrame | None,
    tilts: DataFrame | None,
) -> DataFrame:
    """Return one row per `as_of` in `dates`, with sorted `coverage`, `timing` and `tilts` arrays.

    Pass None for a model that didn't run; its column is omitted.
    """
    sections = {
        "coverage": (
            coverage,
            ["first_entry", "asset_class", "expected", "actual", "coverage"],
        ),
        "timing": (
            timing,
            ["asset_class", "horizon", "n_obs", "trailing_return", "signal"],
        ),
        "tilts": (tilts, ["risk_aversion", "profile", "asset_class", "tilt"]),
    }
    section_dfs = {
        name: df.select("as_of", struct(*fields).alias(name))
        for name, (df, fields) in sections.items()
        if df is not None
    }
    combined = union_all(
        [dates.select("as_of"), *section_dfs.values()], fill_missing=True
    )
    sorted_arrays = (sort_array(collect_list(name)).alias(name) for name in section_dfs)
    return combined.groupBy("as_of").agg(*sorted_arrays)


def _coverage_line(entry: Column) -> Column:
    return fill(
        COVERAGE_LINE,
        asset_class=sentence_case(entry["asset_class"]),
        coverage=format_percent(entry["coverage"]),
        actual=entry["actual"],
        expected=entry["expected"],
    )


def build_coverage_summary(coverage: DataFrame) -> DataFrame:
    """Return the summary's coverage lines as rows, numbered in configured asset class order."""
    seq = row_number().over(Window.partitionBy("as_of").orderBy("first_entry"))
    line = _coverage_line(struct(*coverage.columns))
    return coverage.select(
        "as_of", seq.cast("bigint").alias("seq"), "asset_class", line.alias("line")
    )


def summary_markdown(timing_ran: bool) -> Column:
    """Render the Markdown summary from a `build_report_data` row with a `cadence` column."""

    def format_timing_line(entry: Column) -> Column:
        return fill(
            TIMING_LINE,
            asset_class=sentence_case(entry["asset_class"]),
            horizon=entry["horizon"],
            trailing_return=format_percent(entry["trailing_return"]),
            signal=entry["signal"].cast("int"),
        )

    timing_section = [TIMING_DISABLED]
    if timing_ran:
        signals = array_join(transform("timing", format_timing_line), "\n")
        timing_section = [TIMING_HEADING, TIMING_INTRODUCTION, signals]
    paragraphs = [
        fill(TITLE, cadence=sentence_case("cadence")),
        COVERAGE_HEADING,
        array_join(transform("coverage", _coverage_line), "\n"),
        *timing_section,
        NOTES,
    ]
    return concat_ws("\n\n", *map(lit, paragraphs))


def feed_json(settings: ResearchSettings) -> Column:
    """Serialize a `build_report_data` row with `cadence, feed, description` columns to JSON.

    Every feed contains the same data, and a disabled model is serialized as an empty object.
    """
    timing = saa = create_map().cast("map<string, string>")
    if settings.timing.enabled:
        config = struct(
            lit(list(settings.timing.horizons)).alias("horizons"),
            lit(settings.timing.min_obs).alias("min_obs"),
        )
        timing = struct(
            config.alias("config"), _map_by_asset_class("timing").alias("signals")
        )
    if settings.allocation.enabled:
        profiles = settings.allocation.risk_aversion
        aversions = map_from_arrays(lit(list(profiles)), lit(list(profiles.values())))
        saa = struct(
            lit(settings.allocation.base_saa_id).alias("base_saa_id"),
            aversions.alias("risk_aversion"),
            col("tilts").alias("proposed_tilts"),
        )
    diagnostics = map_from_arrays(
        "coverage.asset_class",
        transform(
            "coverage", lambda entry: entry.dropFields("first_entry", "asset_class")
        ),
    )
    data = struct(
        diagnostics.alias("diagnostics"),
        timing.alias("factor_timing"),
        saa.alias("saa"),
    )
    meta = struct("cadence", "feed", "as_of", "description")
    document = struct(meta.alias("meta"), data.alias("data"))
    return to_json(document, {"ignoreNullFields": "false"})


def _map_by_asset_class(array_col: str) -> Column:
    """Group an array of structs into a map from each asset class to its entries."""

    def get_class_entries(asset_class: Column) -> Column:
        matching = F.filter(
            array_col, lambda entry: entry["asset_class"] == asset_class
        )
        return transform(matching, lambda entry: entry.dropFields("asset_class"))

    classes = array_distinct(f"{array_col}.asset_class")
    return map_from_arrays(classes, transform(classes, get_class_entries))


def extract_feed_class_rows(
    feeds: DataFrame, horizon: int = 21, profile: str = "base"
) -> DataFrame:
    """Flatten each feed to a row per class with its coverage, `horizon` signal and `profile` tilt."""
    asset_class = col("asset_class")
    signals = try_element_at("data.factor_timing.signals", asset_class)
    signal = F.filter(signals, lambda entry: entry["horizon"] == horizon)
    tilt = F.filter(
        "data.saa.proposed_tilts",
        lambda entry: (entry["asset_class"] == asset_class)
        & (entry["profile"] == profile),
    )
    classes = feeds.select(
        "*", explode("data.diagnostics").alias("asset_class", "diagnostics")
    )
    return classes.select(
        "meta.*",
        asset_class,
        "diagnostics.*",
        get(signal, 0)["trailing_return"].alias(f"trailing_return_{horizon}"),
        get(signal, 0)["signal"].alias(f"signal_{horizon}"),
        get(tilt, 0)["tilt"].alias(f"{profile}_tilt"),
    )


def extract_feed_signals(feeds: DataFrame) -> DataFrame:
    """Extract the `factor_timing_grid` rows from published feeds."""
    by_class = explode("data.factor_timing.signals").alias("asset_class", "signals")
    return feeds.select("meta.as_of", by_class).select(
        "as_of", "asset_class", inline("signals")
    )


def extract_feed_tilts(feeds: DataFrame) -> DataFrame:
    """Extract the `compute_saa_tilts` rows from published feeds."""
    tilts = feeds.select(
        "meta.as_of", "data.saa.base_saa_id", inline("data.saa.proposed_tilts")
    )
    return tilts.select(
        "as_of", "base_saa_id", "profile", "risk_aversion", "asset_class", "tilt"
    )
