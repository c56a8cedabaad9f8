"""Confidence bands derived from each model's validation residuals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.names import (
    HOLDOUT,
    HOUR_OF_DAY,
    MODEL,
    PREDICTION,
    SPLIT,
    TARGET,
    VALIDATION,
    ZONE,
)
from wattcurve.operators.lookup import lookup_join
from wattcurve.operators.metrics import miss
from wattcurve.operators.pairs import forecast_pairs, non_null_forecasts
from wattcurve.operators.panel import Panel
from wattcurve.operators.percentiles import (
    APPROXIMATE_ACCURACY,
    exact_percentiles,
    unpack_array,
)
from wattcurve.operators.skew import Skew
from wattcurve.session import materialize

BAND_PERCENTILES = {"p10_residual": 0.1, "p90_residual": 0.9}
FORECASTER_HOUR = [ZONE, MODEL, HOUR_OF_DAY]
# Prices within this tolerance are treated as equal.
PRICE_TOLERANCE = 1e-9


def residual_bands(
    pairs: DataFrame,
    group_keys: list[str],
    skew: Skew,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute the 10th and 90th percentiles of the ``residual`` (actual minus forecast) per group."""
    residuals = pairs.select(*group_keys, miss().alias("residual"))
    aggs = [F.count("*").alias("n_samples"), *extra_aggs]
    return exact_percentiles(
        residuals, group_keys, "residual", BAND_PERCENTILES, skew, aggs
    )


def with_bands(
    forecasts: DataFrame, bands: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add ``p10_band`` and ``p90_band`` to each forecast, or nulls if no band matches."""
    return (
        lookup_join(
            forecasts, bands.select(*join_keys, *BAND_PERCENTILES), join_keys, "left"
        )
        .withColumn("p10_band", F.col(PREDICTION) + F.col("p10_residual"))
        .withColumn("p90_band", F.col(PREDICTION) + F.col("p90_residual"))
        .drop(*BAND_PERCENTILES)
    )


def forecaster_bands(
    panel: Panel, forecasts: DataFrame, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute residual bands for each external model by zone and local hour."""
    pairs = forecast_pairs(panel, forecasts, VALIDATION)
    return residual_bands(pairs, FORECASTER_HOUR, panel.skew, extra_aggs)


def holdout_with_bands(
    forecasts: DataFrame, bands: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return all non-null holdout forecasts with their local date, hour and band."""
    holdout = non_null_forecasts(forecasts, zones, HOLDOUT, local=True)
    return with_bands(holdout, bands, FORECASTER_HOUR)


def calibration(panel: Panel, forecasts: DataFrame) -> DataFrame:
    """Measure how often holdout prices fall below, inside and above the bands, per zone and model."""
    pairs = materialize(
        forecast_pairs(panel, forecasts, VALIDATION, HOLDOUT), "forecast-pairs"
    )
    validation, holdout = (
        pairs.filter(F.col(SPLIT) == split) for split in (VALIDATION, HOLDOUT)
    )
    bands = materialize(
        residual_bands(validation, FORECASTER_HOUR, panel.skew), "bands"
    )
    below_count = F.count_if(F.col("p10_band") - F.col(TARGET) > PRICE_TOLERANCE)
    above_count = F.count_if(F.col(TARGET) - F.col("p90_band") > PRICE_TOLERANCE)
    return (
        with_bands(holdout, bands, FORECASTER_HOUR)
        .filter(F.col("p10_band").isNotNull())
        .groupBy(ZONE, MODEL)
        .agg(
            F.count("*").alias("n_samples"),
            below_count.alias("below"),
            above_count.alias("above"),
            (100 * (F.count("*") - below_count - above_count) / F.count("*")).alias(
                "inside_pct"
            ),
            F.avg(F.col("p90_band") - F.col("p10_band")).alias("mean_width"),
        )
    )


def pooled_bands(pairs: DataFrame) -> DataFrame:
    """Compute approximate bands per model and local hour across zones, using mergeable sketches."""
    group_keys = [MODEL, HOUR_OF_DAY]
    approx_percentiles = F.percentile_approx(
        miss(), list(BAND_PERCENTILES.values()), APPROXIMATE_ACCURACY
    )
    sample_counts = (
        pairs.groupBy(*group_keys, ZONE)
        .agg(F.count(miss()).alias("pairs"))
        .groupBy(group_keys)
        .agg(F.count("*").alias("zones"), F.sum("pairs").alias("n_samples"))
    )
    return (
        sample_counts.join(
            pairs.groupBy(group_keys).agg(approx_percentiles.alias("found")), group_keys
        )
        .withColumns(unpack_array("found", BAND_PERCENTILES))
        .drop("found")
    )
