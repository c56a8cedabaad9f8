"""Model comparison: fit eight candidates on the pooled zones and rank them by holdout MAE."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.models import challenger, linear
from wattcurve.models.boosting import fit_boosted
from wattcurve.models.forest import fit_pooled
from wattcurve.names import HOLDOUT, PREDICTION, SEASONAL_NAIVE, SPLIT, TARGET, TRAIN
from wattcurve.operators.metrics import (
    TAIL_QUANTILES,
    mae,
    miss,
    split_error_aggregates,
)
from wattcurve.operators.pairs import with_naive_forecast
from wattcurve.operators.percentiles import APPROXIMATE_ACCURACY
from wattcurve.operators.skew import Skew
from wattcurve.session import run_concurrently
from wattcurve.settings import BoostingSettings, ForestSettings, Settings
from wattcurve.sources.tables import create_small_dataframe

SCHEMA = """
    model string, hold_samples bigint, val_mae double, val_rmse double, hold_mae double,
    hold_rmse double, tail_hi double, tail_lo double, train_s double, model_rank int"""

# A Predictor adds ``y_pred`` to a DataFrame; a Candidate fits a Predictor on the usable rows.
Predictor = Callable[[DataFrame], DataFrame]
Candidate = Callable[[DataFrame], Predictor]


def _train_rows(usable: DataFrame) -> DataFrame:
    return usable.filter(F.col(SPLIT) == TRAIN)


def _make_predictor(prediction: Column) -> Predictor:
    return lambda rows: rows.withColumn(PREDICTION, prediction)


def _fit_seasonal_naive(usable: DataFrame) -> Predictor:
    return partial(with_naive_forecast, within=[SPLIT], skew=Skew.of(usable))


def _fit_linear(
    solve: Callable[[linear.Moments], linear.LinearFit], usable: DataFrame
) -> Predictor:
    return _make_predictor(
        solve(linear.pooled_moments(_train_rows(usable))).prediction()
    )


def _fit_random_forest(settings: ForestSettings, usable: DataFrame) -> Predictor:
    return partial(challenger.predict, challenger.fit(_train_rows(usable), settings))


def _fit_randomized_trees(settings: ForestSettings, usable: DataFrame) -> Predictor:
    return _make_predictor(fit_pooled(_train_rows(usable), settings))


def _fit_boosted_trees(settings: BoostingSettings, usable: DataFrame) -> Predictor:
    return _make_predictor(fit_boosted(usable, settings).kept.prediction())


def default_candidates(settings: Settings) -> dict[str, Candidate]:
    """Return the default candidate models, keyed by name."""
    plain_boosting = replace(
        settings.boosting, max_trees=200, max_depth=5, input_share=1.0, patience=None
    )
    return {
        SEASONAL_NAIVE: _fit_seasonal_naive,
        "ridge": partial(_fit_linear, linear.fit_ridge),
        **{
            name: partial(
                _fit_linear, partial(linear.fit_elastic_net, l1_share=l1_share)
            )
            for name, l1_share in linear.L1_SHARES.items()
        },
        "random_forest": partial(_fit_random_forest, settings.forest),
        "randomized_trees": partial(_fit_randomized_trees, settings.forest),
        "gradient_boosting": partial(_fit_boosted_trees, plain_boosting),
        "boosting_early_stop": partial(_fit_boosted_trees, settings.boosting),
    }


def _scores(tail_thresholds: list[float]) -> list[Column]:
    is_holdout = F.col(SPLIT) == HOLDOUT
    low_threshold, high_threshold = tail_thresholds or (None, None)
    return [
        F.count(miss(where=is_holdout)).alias("hold_samples"),
        *split_error_aggregates(),
        mae(miss(where=is_holdout & (F.col(TARGET) >= high_threshold))).alias(
            "tail_hi"
        ),
        mae(miss(where=is_holdout & (F.col(TARGET) <= low_threshold))).alias("tail_lo"),
    ]


def compare(
    usable: DataFrame, candidates: dict[str, Candidate], max_concurrency: int
) -> DataFrame:
    """Fit, evaluate and rank the candidates, running up to ``max_concurrency`` at a time.

    ``train_s`` is each candidate's wall-clock time. Without training rows, only the baseline has
    error metrics, and the other candidates rank below it.
    """
    spark = usable.sparkSession
    has_train_rows = not _train_rows(usable).isEmpty()
    holdout_df = usable.filter(F.col(SPLIT) == HOLDOUT)
    tail_thresholds = holdout_df.approxQuantile(
        TARGET, [*TAIL_QUANTILES.values()], 1 / APPROXIMATE_ACCURACY
    )
    metric_exprs = _scores(tail_thresholds)

    def evaluate(name: str) -> dict:
        start_time = time.monotonic()
        if has_train_rows or name == SEASONAL_NAIVE:
            predict = candidates[name](usable)
        else:
            predict = _make_predictor(F.lit(None).cast("double"))
        metrics = (
            predict(usable.filter(F.col(SPLIT) != TRAIN)).agg(*metric_exprs).first()
        )
        return {
            "model": name,
            **metrics.asDict(),
            "train_s": time.monotonic() - start_time,
        }

    results = run_concurrently(
        spark,
        *(partial(evaluate, name) for name in candidates),
        at_once=max_concurrency,
    )
    results.sort(
        key=lambda result: (
            result["hold_mae"] is None,
            result["hold_mae"],
            result["model"],
        )
    )
    ranked = [(*result.values(), rank) for rank, result in enumerate(results, start=1)]
    return create_small_dataframe(spark, ranked, SCHEMA)
