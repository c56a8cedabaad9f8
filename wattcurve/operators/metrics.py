"""Forecast error metrics: overall, in the price tails, daily and over a trailing week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcurve.functions.basic import round_columns
from wattcurve.names import (
    HOLDOUT,
    LOCAL_DATE,
    MODEL,
    PREDICTION,
    SPLIT,
    TARGET,
    VALIDATION,
    ZONE,
)
from wattcurve.operators.percentiles import with_percentiles
from wattcurve.operators.skew import Skew

METRICS = ["mae", "rmse", "tail_mae_high", "tail_mae_low", "daily_baseload_mae"]
# The tails are the bottom and top deciles of the actual prices.
TAIL_QUANTILES = {"low_cut": 0.1, "high_cut": 0.9}
# Decimal places for prices and errors in the output.
PRICE_DECIMALS = 4
RECENT_DAYS = 7


def miss(forecast_col: str = PREDICTION, where: Column | None = None) -> Column:
    """Return the residual (actual minus forecast), or null for rows not matching ``where``."""
    residual = F.col(TARGET) - F.col(forecast_col)
    return residual if where is None else F.when(where, residual)


def mae(error: Column) -> Column:
    return F.avg(F.abs(error))


def rmse(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def basic_error_aggregates() -> list[Column]:
    """Return aggregate expressions for sample count, MAE and RMSE."""
    return [
        F.count("*").alias("n_samples"),
        mae(miss()).alias("mae"),
        rmse(miss()).alias("rmse"),
    ]


def split_error_aggregates() -> list[Column]:
    """Return MAE and RMSE aggregate expressions for the validation and holdout splits."""
    aggregates = []
    for prefix, split in (("val", VALIDATION), ("hold", HOLDOUT)):
        error = miss(where=F.col(SPLIT) == split)
        aggregates += [
            mae(error).alias(f"{prefix}_mae"),
            rmse(error).alias(f"{prefix}_rmse"),
        ]
    return aggregates


def error_metrics(pairs: DataFrame, group_keys: list[str], skew: Skew) -> DataFrame:
    """Compute the sample count and ``METRICS`` for each group."""
    abs_error = F.abs(miss())
    error_terms = {
        "all": abs_error,
        "squared": abs_error * abs_error,
        "high": F.when(F.col(TARGET) >= F.col("high_cut"), abs_error),
        "low": F.when(F.col(TARGET) <= F.col("low_cut"), abs_error),
    }

    def pooled_mean(term: str) -> Column:
        return F.try_divide(F.sum(f"{term}_sum"), F.sum(f"{term}_count"))

    return (
        with_percentiles(pairs, group_keys, TARGET, TAIL_QUANTILES, skew)
        .groupBy(*group_keys, LOCAL_DATE)
        .agg(
            F.avg(miss()).alias("baseload_miss"),
            *(
                F.sum(column).alias(f"{term}_sum")
                for term, column in error_terms.items()
            ),
            *(
                F.count(column).alias(f"{term}_count")
                for term, column in error_terms.items()
            ),
        )
        .groupBy(group_keys)
        .agg(
            F.sum("all_count").alias("n_samples"),
            pooled_mean("all").alias("mae"),
            F.sqrt(pooled_mean("squared")).alias("rmse"),
            pooled_mean("high").alias("tail_mae_high"),
            pooled_mean("low").alias("tail_mae_low"),
            mae(F.col("baseload_miss")).alias("daily_baseload_mae"),
        )
    )


def metrics_entry(label: Column) -> Column:
    """Format a row of :func:`error_metrics` as a struct for the output document."""
    return F.struct(
        label.alias("label"), "n_samples", *round_columns(METRICS, PRICE_DECIMALS)
    )


def build_metrics_documents(metrics: DataFrame) -> DataFrame:
    """Return one row per zone with a map of model metrics keyed by ``<model>_<split>``."""
    label = F.concat_ws("_", MODEL, SPLIT)
    entries = F.sort_array(F.collect_list(F.struct(label, metrics_entry(label))))
    return metrics.groupBy(ZONE).agg(F.map_from_entries(entries).alias("metrics"))


def daily_comparison(pairs: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute the mean actual, mean forecast and hourly error metrics per group and local date."""
    return pairs.groupBy(*group_keys, LOCAL_DATE).agg(
        F.count("*").alias("hours"),
        F.avg(TARGET).alias("actual_mean"),
        F.avg(PREDICTION).alias("forecast_mean"),
        mae(miss()).alias("mae"),
        F.max(F.abs(miss())).alias("max_abs_error"),
    )


def compute_rolling_errors(
    pairs: DataFrame, window_days: int = RECENT_DAYS
) -> DataFrame:
    """Compare each holdout day's MAE over the last ``window_days`` calendar days to validation MAE."""
    model_window = Window.partitionBy(ZONE, MODEL)
    rolling_window = model_window.orderBy(F.unix_date(LOCAL_DATE)).rangeBetween(
        1 - window_days, 0
    )

    def sum_for_split(column: str, split: str, window) -> Column:
        return F.sum(F.when(F.col(SPLIT) == split, F.col(column))).over(window)

    def mae_for_split(split: str, window) -> Column:
        return sum_for_split("error_sum", split, window) / sum_for_split(
            "pairs", split, window
        )

    return (
        pairs.groupBy(ZONE, MODEL, SPLIT, LOCAL_DATE)
        .agg(F.count("*").alias("pairs"), F.sum(F.abs(miss())).alias("error_sum"))
        .withColumns(
            {
                "recent_n": sum_for_split("pairs", HOLDOUT, rolling_window),
                "recent_mae": mae_for_split(HOLDOUT, rolling_window),
                "validation_mae": mae_for_split(VALIDATION, model_window),
            }
        )
        .filter(F.col(SPLIT) == HOLDOUT)
        .select(ZONE, MODEL, LOCAL_DATE, "recent_n", "recent_mae", "validation_mae")
        .withColumn("error_ratio", F.try_divide("recent_mae", "validation_mae"))
    )
