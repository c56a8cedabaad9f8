"""Week and month scenarios that repeat the latest day's features, varying only the weekday."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcurve.functions.basic import explode_literals
from wattcurve.functions.calendar import weekday_columns
from wattcurve.names import HOLDOUT, HOUR_OF_DAY, PREDICTION, TIMESTAMP, ZONE
from wattcurve.operators.features import FORECAST_COLUMNS, LAG_ROWS
from wattcurve.operators.panel import with_split
from wattcurve.operators.ranking import PLACE, latest_per_zone

TEMPLATE_ROWS = 24
WEEK_DAYS = 7
MONTH_DAYS = 30
SCENARIO_OUTPUT = "SCENARIO_FAIR_VALUE"


def repeat_template_day(df: DataFrame, days: int) -> DataFrame:
    """Repeat each zone's last 24 rows for ``day_ahead`` 1 to ``days``, advancing the weekday."""
    weekday = (F.col("day_of_week") + F.col("day_ahead")) % WEEK_DAYS
    return (
        latest_per_zone(df, TEMPLATE_ROWS)
        .drop(PLACE)
        .withColumn("day_ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
        .withColumns(weekday_columns(weekday))
    )


def scenario_inputs(features: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a month of scenario rows from each zone's latest holdout rows with both price lags."""
    holdout_with_lags = with_split(features, zones, HOLDOUT).dropna(
        subset=list(LAG_ROWS)
    )
    return repeat_template_day(holdout_with_lags, MONTH_DAYS).select(
        ZONE,
        F.col(TIMESTAMP).alias("template_utc"),
        "day_ahead",
        (F.col("day_ahead") <= WEEK_DAYS).alias("in_week"),
        "day_of_week",
        "day_sin",
        "day_cos",
        "is_weekend",
        HOUR_OF_DAY,
        "month",
        *FORECAST_COLUMNS.values(),
        "residual_load_mw",
        "renewable_share_pct",
        *LAG_ROWS,
    )


def scenario_values(
    df: DataFrame, predict: Callable[[DataFrame, list[str]], DataFrame]
) -> DataFrame:
    """Return each zone's mean prediction over the next 7 and the next 30 scenario days."""
    return horizon_values(predict(scenario_week(df), [ZONE, TIMESTAMP, "day_ahead"]))


def scenario_week(df: DataFrame) -> DataFrame:
    """Build the week of scenario rows to score for :func:`horizon_values`."""
    return repeat_template_day(df, WEEK_DAYS)


def horizon_values(scored_week: DataFrame) -> DataFrame:
    """Compute :func:`scenario_values` from the predictions for a :func:`scenario_week`.

    Scenario days repeat weekly, so only one week is scored and each of its days is weighted by
    how often it occurs within the horizon.
    """
    occurrences = F.floor((F.col("horizon_days") - F.col("day_ahead")) / WEEK_DAYS) + 1
    weighted_mean = F.sum(occurrences * F.col(PREDICTION)) / F.sum(occurrences)
    # Clamp so that rounding error cannot push the mean of identical predictions out of range.
    clamped_mean = F.least(
        F.greatest(weighted_mean, F.min(PREDICTION)), F.max(PREDICTION)
    )
    return (
        scored_week.withColumn(
            "horizon_days", explode_literals([WEEK_DAYS, MONTH_DAYS])
        )
        .groupBy(ZONE, "horizon_days")
        .agg(
            F.min(TIMESTAMP).alias("template_start"),
            F.max(TIMESTAMP).alias("template_end"),
            F.sum(occurrences).alias("scored_hours"),
            clamped_mean.alias("baseload_eur_mwh"),
        )
        .withColumn("output_type", F.lit(SCENARIO_OUTPUT))
    )
