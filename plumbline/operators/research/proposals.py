"""Allocation proposals: optimal tilts for each stored base allocation, within its weight limits."""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    map_from_arrays,
    sort_array,
    struct,
)

from plumbline.functions.numeric import TRADING_DAYS, null_to_zero
from plumbline.functions.solvers import annualized_covariance, bounded_tilts
from plumbline.operators.relational import (
    explode_values,
    salted_lookup_join,
    repartition_for_compute,
)
from plumbline.session import reliable_checkpoint
from plumbline.settings import AllocationSettings

_TILTS_DDL = "base_saa_id string, profile string, asset_class string, tilt double"


def get_effective_base_weights(base_weights: DataFrame, as_of: date) -> DataFrame:
    """Return class weights and tilt bounds from each base allocation's latest version at `as_of`.

    A null weight defaults to 0, and null limits default to 0 and 1. Limits that exclude the base
    weight are widened to include it, so `least_tilt <= 0 <= most_tilt`.
    """
    history = base_weights.where(col("effective_date") <= as_of)
    version_col = "effective_date"
    latest_versions = history.groupBy("base_saa_id").agg(
        F.max(version_col).alias(version_col)
    )
    base_weight = null_to_zero("base_weight")
    zero = lit(0.0)
    weights = salted_lookup_join(
        history, latest_versions, ["base_saa_id", version_col], ["asset_class"]
    ).select(
        "base_saa_id",
        "asset_class",
        base_weight.alias("base_weight"),
        least(null_to_zero("min_weight") - base_weight, zero).alias("least_tilt"),
        greatest(coalesce("max_weight", lit(1.0)) - base_weight, zero).alias(
            "most_tilt"
        ),
    )
    return weights.distinct()


def build_saa_proposals(
    class_daily: DataFrame,
    base_weights: DataFrame,
    as_of: date,
    settings: AllocationSettings = AllocationSettings(),
) -> DataFrame:
    """Return the optimal bounded `tilt` and `proposed_weight` per base, profile and listed class.

    Uses the same objective as `compute_saa_tilts`, and each base allocation's tilts sum to 0.
    Classes that it doesn't list, or that have no returns, aren't tilted. If the class covariance
    can't be estimated, all tilts are null. Each base is solved as a small, independent problem.
    """
    bases = reliable_checkpoint(get_effective_base_weights(base_weights, as_of))
    profiles = dict(settings.risk_aversion)
    aversions = lit([float(value) for value in profiles.values()]).cast("array<double>")
    proposals = explode_values(bases, "profile", profiles, "string").withColumn(
        "risk_aversion", map_from_arrays(lit(list(profiles)), aversions)[col("profile")]
    )
    moments = _compute_class_moments(class_daily)
    if len(moments):
        join_keys = ["base_saa_id", "profile", "asset_class"]
        proposals = proposals.join(
            _solve_bounded_tilts(bases, moments, profiles), join_keys, "left"
        ).fillna({"tilt": 0})
    else:
        proposals = proposals.withColumn("tilt", lit(None).cast("double"))
    return proposals.select(
        "base_saa_id",
        "profile",
        "risk_aversion",
        "asset_class",
        "base_weight",
        "tilt",
        (col("base_weight") + col("tilt")).alias("proposed_weight"),
    )


def _compute_class_moments(class_daily: DataFrame) -> pa.Table:
    """Collect each class's annualized `mean` and `covariance` row; empty if not estimable.

    Estimation requires more dates than classes, so the number of dates bounds the collected size.
    """

    def compute_moments(history: pd.DataFrame) -> pd.DataFrame:
        returns = history.pivot(
            index="trade_date", columns="asset_class", values="return"
        ).dropna()
        covariance = annualized_covariance(returns.to_numpy())
        if covariance is None:
            return pd.DataFrame()
        mean = returns.mean().to_numpy() * TRADING_DAYS
        columns = {
            "asset_class": returns.columns,
            "mean": mean,
            "covariance": list(covariance),
        }
        return pd.DataFrame({"at": range(len(mean)), **columns})

    schema = "at int, asset_class string, mean double, covariance array<double>"
    return (
        class_daily.groupBy()
        .applyInPandas(compute_moments, schema)
        .toArrow()
        .sort_by("at")
    )


def _solve_bounded_tilts(
    bases: DataFrame, moments: pa.Table, profiles: dict[str, float]
) -> DataFrame:
    classes = moments["asset_class"].to_pylist()
    mean = moments["mean"].to_numpy()
    covariance = np.array(moments["covariance"].to_pylist())

    def solve_base(base: dict) -> Iterator[dict]:
        names, min_tilts, max_tilts = zip(
            *(entry.values() for entry in base.pop("classes"))
        )
        indices = [classes.index(name) for name in names]
        for profile, aversion in profiles.items():
            penalty = aversion * covariance[np.ix_(indices, indices)]
            tilts = bounded_tilts(
                mean[indices], penalty, np.array(min_tilts), np.array(max_tilts)
            )
            for name, tilt in zip(names, tilts):
                yield {**base, "profile": profile, "asset_class": name, "tilt": tilt}

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = [row for base in batch.to_pylist() for row in solve_base(base)]
            yield pa.RecordBatch.from_pylist(rows)

    limits = sort_array(collect_list(struct("asset_class", "least_tilt", "most_tilt")))
    with_returns = repartition_for_compute(
        bases.where(col("asset_class").isin(classes)), "base_saa_id"
    )
    problems = with_returns.groupBy("base_saa_id").agg(limits.alias("classes"))
    return problems.mapInArrow(solve_batches, _TILTS_DDL)
