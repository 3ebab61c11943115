"""Risk parity weights, which give every member of an asset class an equal risk contribution."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from plumbline.functions.solvers import solve_risk_parity_direction, risk_parity_terms
from plumbline.functions.vectors import dot, to_matrix
from plumbline.operators.panels import sum_over_vectors
from plumbline.operators.relational import lookup_join, disable_broadcast, union_all
from plumbline.operators.returns import universe_members
from plumbline.session import reliable_checkpoint, run_concurrently

MAX_MEMBERS_PER_TASK = 5000

_SOLUTION_DDL = "asset_class string, direction array<double>, series array<double>"


def compute_risk_parity_weights(
    vectors: DataFrame,
    universe: DataFrame,
    max_members_per_task: int = MAX_MEMBERS_PER_TASK,
) -> DataFrame:
    """Compute each member's weight and resulting risk share from `build_unit_vectors` output.

    Both are null for a class in which some long-only portfolio has zero variance, since risk parity
    is then infeasible. The member covariance matrix is never materialized. Small classes are solved
    in a single task; larger ones stay distributed, with one pass over the members per Newton step.
    """
    memberships = universe_members(universe)
    members = reliable_checkpoint(
        memberships.join(disable_broadcast(vectors), "benchmark_id")
    )
    large_classes = (
        members.groupBy("asset_class")
        .agg(count("*").alias("n_members"), F.max(size("vector")).alias("n_dates"))
        .filter(col("n_members") > max_members_per_task)
        .collect()
    )
    small_class_members = members.filter(
        ~col("asset_class").isin([row.asset_class for row in large_classes])
    )
    distributed_jobs = [
        partial(_solve_distributed, members, *row) for row in large_classes
    ]
    solutions = union_all(
        [
            small_class_members.groupBy("asset_class").applyInArrow(
                _solve_single_task, _SOLUTION_DDL
            ),
            *run_concurrently(members.sparkSession, distributed_jobs),
        ]
    )

    exposure = 1 / dot("vector", "direction")
    raw_weights = reliable_checkpoint(
        lookup_join(members, solutions, "asset_class").select(
            "asset_class",
            "benchmark_id",
            (exposure / col("length")).alias("weight"),
            (exposure * dot("vector", "series") / dot("series", "series")).alias(
                "risk_share"
            ),
        )
    )
    class_totals = raw_weights.groupBy("asset_class").agg(
        F.sum("weight").alias("class_weight")
    )
    normalized = col("weight") / col("class_weight")
    return (
        lookup_join(raw_weights, class_totals, "asset_class")
        .withColumn("weight", normalized)
        .drop("class_weight")
    )


def _solve_single_task(members: pa.Table) -> pa.Table:
    matrix = to_matrix(members["vector"])
    return _solve(
        members["asset_class"][0].as_py(),
        partial(risk_parity_terms, matrix),
        *matrix.shape
    )


def _solve_distributed(
    members: DataFrame, asset_class: str, n_members: int, n_dates: int
) -> DataFrame:
    class_members = members.filter(col("asset_class") == asset_class)

    def sum_terms(direction: np.ndarray, floor: float) -> np.ndarray:
        return sum_over_vectors(
            class_members, partial(risk_parity_terms, direction=direction, floor=floor)
        )

    solution = _solve(asset_class, sum_terms, n_members, n_dates)
    return members.sparkSession.createDataFrame(solution, _SOLUTION_DDL)


def _solve(
    asset_class: str, sum_terms: Callable, n_members: int, n_dates: int
) -> pa.Table:
    """Return one row with the solved direction and the portfolio series its weights produce."""
    direction = series = solve_risk_parity_direction(sum_terms, n_members, n_dates)
    if direction is not None:
        series = sum_terms(direction, np.finfo(float).tiny)[2 : 2 + n_dates]
    vector_type = pa.list_(pa.float64())
    return pa.table(
        {
            "asset_class": [asset_class],
            "direction": pa.array([direction], vector_type),
            "series": pa.array([series], vector_type),
        }
    )
