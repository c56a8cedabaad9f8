"""Aggregate hourly prices into traded products: baseload, peak, off-peak and peak-base spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.functions.basic import explode_literals
from wattcurve.functions.calendar import forecast_origin, is_peak
from wattcurve.names import (
    HOUR_OF_DAY,
    LOCAL_DATE,
    MODEL,
    ORIGIN,
    PREDICTION,
    TARGET,
    TIME_ZONE,
    ZONE,
)
from wattcurve.operators.pairs import non_null_forecasts
from wattcurve.operators.panel import Panel, with_settings, with_split

BASELOAD = "da_baseload_eur_mwh"
PEAK = "da_peak_eur_mwh"
OFF_PEAK = "da_offpeak_eur_mwh"
SPREAD = "peak_base_spread_eur_mwh"
PRODUCTS = [BASELOAD, PEAK, OFF_PEAK, SPREAD]


def _named_products(baseload: Column, peak: Column, off_peak: Column) -> list[Column]:
    prices = (baseload, peak, off_peak, peak - baseload)
    return [price.alias(name) for price, name in zip(prices, PRODUCTS)]


def _peak_and_off_peak(price_col: str) -> tuple[Column, Column]:
    is_peak_hour = is_peak(HOUR_OF_DAY)
    return F.when(is_peak_hour, F.col(price_col)), F.when(
        ~is_peak_hour, F.col(price_col)
    )


def day_aggregates() -> list[Column]:
    """Return aggregate expressions for a day's hourly forecast count and ``PRODUCTS``."""
    peak, off_peak = _peak_and_off_peak(PREDICTION)
    products = _named_products(F.avg(PREDICTION), F.avg(peak), F.avg(off_peak))
    return [F.count("*").alias("hours"), *products]


def with_origin(
    daily_df: DataFrame, zones: DataFrame, date_col: str = LOCAL_DATE
) -> DataFrame:
    joined_df = with_settings(daily_df, zones, TIME_ZONE)
    return joined_df.withColumn(ORIGIN, forecast_origin(date_col)).drop(TIME_ZONE)


def daily_products(forecasts: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute product fair values per zone, model and local delivery day."""
    hourly_df = non_null_forecasts(forecasts, zones, local=True)
    return with_origin(
        hourly_df.groupBy(ZONE, MODEL, LOCAL_DATE).agg(*day_aggregates()), zones
    )


def period_products(panel: Panel) -> DataFrame:
    """Compute realised product prices for each WEEK and MONTH.

    Baseload weights each day equally regardless of its price count; peak and off-peak weight
    each price equally.
    """
    peak, off_peak = _peak_and_off_peak(TARGET)

    def pooled_mean(prefix: str) -> Column:
        return F.try_divide(F.sum(f"{prefix}_sum"), F.sum(f"{prefix}_count"))

    return (
        with_split(panel.prices().distinct(), panel.zones, local=True)
        .groupBy(ZONE, LOCAL_DATE)
        .agg(
            F.avg(TARGET).alias("day_mean"),
            F.sum(peak).alias("peak_sum"),
            F.count(peak).alias("peak_count"),
            F.sum(off_peak).alias("off_peak_sum"),
            F.count(off_peak).alias("off_peak_count"),
        )
        .withColumn("period_type", explode_literals(["WEEK", "MONTH"]))
        .withColumn("period_start", F.call_function("trunc", LOCAL_DATE, "period_type"))
        .groupBy(ZONE, "period_type", "period_start")
        .agg(
            F.count("*").alias("days"),
            F.sum(F.col("peak_count") + F.col("off_peak_count")).alias("prices"),
            *_named_products(
                F.avg("day_mean"), pooled_mean("peak"), pooled_mean("off_peak")
            ),
        )
    )
