"""Return forecasts from gradient-boosted trees (Friedman, 2001) on trailing returns."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    lead,
    lit,
    sqrt,
    stddev_pop,
    struct,
    trunc,
)

from plumbline.operators.relational import repartition_deterministically, union_all
from plumbline.operators.research.timing import (
    compound_return_between,
    benchmark_history_window,
    with_running_growth,
)
from plumbline.operators.returns import DAY_KEY, drop_extreme_returns
from plumbline.session import reliable_checkpoint, run_concurrently
from plumbline.settings import TimingSettings

_EXAMPLES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class BoostingParams:
    """Model hyperparameters. Tune them on the error from `run_factor_timing_walk_forward`."""

    n_trees: int = 8
    max_depth: int = 3
    learning_rate: float = 0.2
    min_examples: int = 500
    seed: int = 7


def forecast_factor_timing(
    daily_returns: DataFrame,
    settings: TimingSettings = TimingSettings(),
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Forecast each series with enough history from its latest date, one pooled model per horizon.

    Training uses only examples whose full label period lies within `daily_returns`.
    `baseline_rmse` is the error of always predicting the mean label.
    """
    examples = _build_examples(daily_returns, settings.horizons, settings.horizons)
    latest_examples = examples.filter(
        col("is_latest") & (col("obs_no") >= settings.min_obs)
    )

    def forecast_horizon(horizon: int) -> DataFrame:
        labelled_examples = _get_labelled_examples(examples, horizon)
        model, n_train = _fit(labelled_examples, params)
        error = col("prediction") - col("label")
        train_predictions = _predict(model, labelled_examples).filter(error.isNotNull())
        baseline_rmse, train_rmse = train_predictions.agg(
            stddev_pop("label"), sqrt(avg(error * error))
        ).first()
        return _predict(model, latest_examples).select(
            "benchmark_id",
            lit(horizon).cast("bigint").alias("horizon"),
            col("trade_date").alias("feature_date"),
            lit(n_train).cast("bigint").alias("n_train"),
            lit(baseline_rmse).cast("double").alias("baseline_rmse"),
            "prediction",
            lit(train_rmse).cast("double").alias("train_rmse"),
        )

    jobs = [partial(forecast_horizon, horizon) for horizon in settings.horizons]
    return union_all(run_concurrently(daily_returns.sparkSession, jobs))


def run_factor_timing_walk_forward(
    daily_returns: DataFrame,
    year: int,
    horizon: int = 21,
    settings: TimingSettings = TimingSettings(),
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Return out-of-sample predictions and actual returns for each quarter of `year`.

    To avoid look-ahead bias, each quarter's model trains only on labels that ended before the
    quarter began. Quarters with too few training examples are skipped.
    """
    labelled_examples = _get_labelled_examples(
        _build_examples(daily_returns, settings.horizons, [horizon]), horizon
    )

    def evaluate_quarter(quarter_start: date) -> DataFrame:
        model, n_train = _fit(
            labelled_examples.filter(col("label_end") < quarter_start), params
        )
        test_examples = labelled_examples.filter(
            trunc("trade_date", "quarter") == quarter_start
        )
        return _predict(model, test_examples.filter(lit(model is not None))).select(
            *DAY_KEY,
            lit(n_train).cast("bigint").alias("n_train"),
            col("label").alias("actual"),
            "prediction",
        )

    jobs = [partial(evaluate_quarter, date(year, month, 1)) for month in (1, 4, 7, 10)]
    return union_all(run_concurrently(daily_returns.sparkSession, jobs))


def _build_examples(
    daily_returns: DataFrame, lookbacks: Sequence[int], horizons: Sequence[int]
) -> DataFrame:
    """Build trailing-return features and per-horizon labels for rows with a full lookback."""
    label_cols = [
        struct(
            compound_return_between(0, horizon).alias("label"),
            lead("trade_date", horizon)
            .over(benchmark_history_window())
            .alias("label_end"),
        ).alias(f"outcome_{horizon}")
        for horizon in horizons
    ]
    observations = with_running_growth(drop_extreme_returns(daily_returns)).select(
        *DAY_KEY,
        "obs_no",
        lead("trade_date").over(benchmark_history_window()).isNull().alias("is_latest"),
        array(*(compound_return_between(-lookback, 0) for lookback in lookbacks)).alias(
            "trailing"
        ),
        *label_cols,
    )
    examples = reliable_checkpoint(observations.filter(col("obs_no") >= max(lookbacks)))
    return examples.withColumn("features", array_to_vector("trailing"))


def _get_labelled_examples(examples: DataFrame, horizon: int) -> DataFrame:
    horizon_examples = examples.select(*DAY_KEY, "features", f"outcome_{horizon}.*")
    return horizon_examples.filter(col("label_end").isNotNull())


def _fit(
    train_examples: DataFrame, params: BoostingParams
) -> tuple[GBTRegressionModel | None, int]:
    """Fit a model and return `(model, n_train)`. The model is None if examples are too few."""
    n_train = train_examples.count()
    if n_train < params.min_examples:
        return None, n_train
    regressor = GBTRegressor(
        maxIter=params.n_trees,
        maxDepth=params.max_depth,
        stepSize=params.learning_rate,
        seed=params.seed,
    )
    partitioned = repartition_deterministically(
        train_examples, DAY_KEY, n_train / _EXAMPLES_PER_TASK
    )
    return (
        regressor.fit(reliable_checkpoint(partitioned.select("features", "label"))),
        n_train,
    )


def _predict(model: GBTRegressionModel | None, examples: DataFrame) -> DataFrame:
    if model is None:
        return examples.withColumn("prediction", lit(None).cast("double"))
    return model.transform(examples)
