"""Model-agnostic inputs for curve views and trading signals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcurve.names import TIMESTAMP, ZONE
from wattcurve.operators import bands
from wattcurve.operators.pairs import filter_incumbent
from wattcurve.operators.panel import Panel, with_settings


@dataclass(frozen=True)
class Outlook:
    """Holdout forecasts and the quality indicators used to assess confidence in them.

    ``hours`` holds the forecasts with their local date, hour and prediction band. ``standing`` has
    one row per zone: ``all_checks_passed``, ``common_end`` and ``validation_rmse``.
    """

    hours: DataFrame
    standing: DataFrame


def trim_to_common_end(df: DataFrame, zone_quality: DataFrame) -> DataFrame:
    """Drop rows after the last hour common to all of the zone's series, if there is one."""
    is_covered = F.col("common_end").isNull() | (
        F.col(TIMESTAMP) <= F.col("common_end")
    )
    return (
        with_settings(df, zone_quality, "common_end")
        .filter(is_covered)
        .drop("common_end")
    )


def incumbent_bands(panel: Panel, forecasts: DataFrame) -> DataFrame:
    """Compute the incumbent model's bands, each with the sum of squared errors needed for RMSE."""
    squared_error = F.sum(F.col("residual") * F.col("residual")).alias("squared_error")
    return bands.forecaster_bands(panel, filter_incumbent(forecasts), [squared_error])


def incumbent_outlook(
    forecasts: DataFrame,
    bands_df: DataFrame,
    quality_results: DataFrame,
    zones: DataFrame,
) -> Outlook:
    """Build the outlook for the model used in trading, given :func:`incumbent_bands` output."""
    rmse = F.sqrt(F.sum("squared_error") / F.sum("n_samples")).alias("validation_rmse")
    return Outlook(
        bands.holdout_with_bands(filter_incumbent(forecasts), bands_df, zones),
        quality_results.join(bands_df.groupBy(ZONE).agg(rmse), ZONE, "left"),
    )
