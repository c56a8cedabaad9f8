"""Blocked validation: compare a model with the baseline in each validation quarter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcurve.functions.basic import round_columns
from wattcurve.functions.calendar import SPLIT_SETTINGS, fold_columns, split_name
from wattcurve.names import PREDICTION, TIMESTAMP, VALIDATION, ZONE
from wattcurve.operators.metrics import PRICE_DECIMALS, mae, miss, rmse
from wattcurve.operators.pairs import (
    non_null_forecasts,
    filter_incumbent,
    with_naive_forecast,
)
from wattcurve.operators.panel import Panel, with_settings
from wattcurve.operators.skew import Skew

FOLD_START = "fold_start"
FOLD_STARTS = "fold_starts"
FOLD_DATES = [FOLD_START, "fold_end"]
FOLD_KEY = [ZONE, FOLD_START]
FOLD_ERRORS = ["naive_mae", "naive_rmse", "model_mae", "model_rmse"]


def with_fold(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Filter to validation rows and add their fold's start and end dates."""
    return (
        with_settings(df, zones, *SPLIT_SETTINGS)
        .filter(split_name() == VALIDATION)
        .withColumns(fold_columns(F.to_date(TIMESTAMP)))
        .drop(*SPLIT_SETTINGS)
    )


def fold_starts(zones: DataFrame) -> DataFrame:
    """Return an array of fold start dates for each zone."""
    first_quarter = F.trunc(F.date_add("train_end", 1), "quarter")
    quarters = F.sequence(
        first_quarter, "validation_end", F.make_ym_interval(months=F.lit(3))
    )
    starts = F.transform(quarters, lambda quarter: fold_columns(quarter)[FOLD_START])
    return zones.select(ZONE, starts.alias(FOLD_STARTS))


def fold_errors(
    df: DataFrame, skew: Skew, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute per-fold count, MAE and RMSE for the baseline and ``y_pred``, each where non-null."""
    aggs = []
    for name, forecast in (("naive", "naive"), ("model", PREDICTION)):
        error = miss(forecast)
        aggs += [
            F.count(forecast).alias(f"{name}_n"),
            mae(error).alias(f"{name}_mae"),
            rmse(error).alias(f"{name}_rmse"),
        ]
    forecast_rows = with_naive_forecast(df, [FOLD_START], skew, "naive")
    return forecast_rows.groupBy(ZONE, *FOLD_DATES).agg(*aggs, *extra_aggs)


def incumbent_fold_errors(panel: Panel, forecasts: DataFrame) -> DataFrame:
    """Compute :func:`fold_errors` for the incumbent model and add per-zone means across folds."""
    prices = with_fold(panel.prices(), panel.zones).dropDuplicates([ZONE, TIMESTAMP])
    incumbent = non_null_forecasts(filter_incumbent(forecasts), panel.zones, VALIDATION)
    errors = fold_errors(prices.join(incumbent, [ZONE, TIMESTAMP], "left"), panel.skew)
    zone_window = Window.partitionBy(ZONE)
    return errors.withColumns(
        {f"{name}_mean": F.avg(name).over(zone_window) for name in FOLD_ERRORS}
    )


def fold_summaries(errors: DataFrame) -> DataFrame:
    """Return one row per zone with its sorted folds and the unweighted means of their errors."""
    fold = F.struct(*FOLD_DATES, *round_columns(FOLD_ERRORS, PRICE_DECIMALS))
    return errors.groupBy(ZONE).agg(
        F.count("*").alias("n_folds"),
        F.sort_array(F.collect_list(fold)).alias("folds"),
        *(
            F.bround(F.avg(name), PRICE_DECIMALS).alias(f"{name}_mean")
            for name in FOLD_ERRORS
        ),
    )
