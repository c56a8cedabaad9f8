"""Join forecasts to actual prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcurve.names import (
    HOLDOUT,
    INCUMBENT,
    MODEL,
    PREDICTION,
    SPLIT,
    TIMESTAMP,
    TARGET,
    VALIDATION,
    ZONE,
)
from wattcurve.operators.panel import Panel, with_split
from wattcurve.operators.skew import Skew
from wattcurve.operators.timeline import Timeline

SCORED_SPLITS = (VALIDATION, HOLDOUT)
# The seasonal naive baseline lags the price by one week of hourly rows.
SEASON_ROWS = 168


def filter_incumbent(forecasts: DataFrame) -> DataFrame:
    return forecasts.filter(F.col(MODEL) == INCUMBENT)


def non_null_forecasts(
    forecasts: DataFrame, zones: DataFrame, *splits: str, local: bool = False
) -> DataFrame:
    """Return deduplicated, non-null forecasts for the given zones and splits."""
    non_null_df = forecasts.filter(F.col(PREDICTION).isNotNull())
    return with_split(non_null_df, zones, *splits, local=local).drop(SPLIT).distinct()


def forecast_pairs(panel: Panel, forecasts: DataFrame, *splits: str) -> DataFrame:
    """Inner join the non-null forecasts in the given splits to their actual price (``target``)."""
    actuals = with_split(panel.prices(), panel.zones, *splits, local=True).distinct()
    return non_null_forecasts(forecasts, panel.zones, *splits).join(
        actuals, [ZONE, TIMESTAMP]
    )


def with_naive_forecast(
    rows: DataFrame, within: Sequence[str], skew: Skew, name: str = PREDICTION
) -> DataFrame:
    """Add the target lagged by 168 rows, partitioned by zone and the ``within`` columns."""
    timeline = Timeline.of(rows, [ZONE, *within], skew, rows_back=SEASON_ROWS)
    return timeline.derive(**{name: timeline.lag(TARGET, SEASON_ROWS)}).result()


def naive_forecasts(panel: Panel) -> DataFrame:
    """Return the seasonal naive forecast for each non-null validation and holdout price."""
    prices = with_split(panel.prices(), panel.zones, *SCORED_SPLITS)
    forecasts = with_naive_forecast(prices, [SPLIT], panel.skew)
    return forecasts.select(ZONE, TIMESTAMP, SPLIT, TARGET, PREDICTION)
