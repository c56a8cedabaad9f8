"""Detect and prevent data leakage from values published after the forecast origin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcurve.functions.calendar import forecast_origin, local_columns
from wattcurve.functions.clock import floor_hour
from wattcurve.names import (
    FUNDAMENTALS,
    LOCAL_DATE,
    ORIGIN,
    POINT_KEY,
    SERIES,
    SERIES_KEY,
    TIMESTAMP,
    TIME_ZONE,
    VALUE,
    ZONE,
)
from wattcurve.operators import feed
from wattcurve.operators.features import AVAILABLE_AT, FORECAST_COLUMNS, supply_columns
from wattcurve.operators.panel import filter_series, with_settings
from wattcurve.operators.ranking import first_per_key
from wattcurve.operators.skew import Skew


def assert_no_leakage(features: DataFrame) -> DataFrame:
    """Add a lazy check that raises if a row becomes available after its forecast origin."""
    error_message = F.concat_ws(
        " ", F.lit("Feature available after its origin in zone"), ZONE, TIMESTAMP
    )
    is_late = F.col(AVAILABLE_AT) > F.col(ORIGIN)
    checked = F.when(is_late, F.raise_error(error_message)).otherwise(
        F.col(AVAILABLE_AT)
    )
    return features.withColumn(AVAILABLE_AT, checked)


def _with_origin(points: DataFrame, zones: DataFrame) -> DataFrame:
    localized = with_settings(points, zones, TIME_ZONE).withColumns(local_columns())
    return localized.withColumn(ORIGIN, forecast_origin(LOCAL_DATE))


def publication_audit(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Count deduplicated values published late or at unknown times, per series and delivery day."""
    deduplicated = feed.winning_points(filter_series(points, FUNDAMENTALS))
    return (
        _with_origin(deduplicated.filter(F.col(VALUE).isNotNull()), zones)
        .groupBy(*SERIES_KEY, LOCAL_DATE, ORIGIN)
        .agg(
            F.count("*").alias("points"),
            F.count_if(F.col("published_at") > F.col(ORIGIN)).alias("late_points"),
            F.count_if(F.col("published_at").isNull()).alias("unknown_points"),
            F.max("published_at").alias(AVAILABLE_AT),
        )
        .withColumn("passed", F.col("late_points") + F.col("unknown_points") == 0)
    )


def fundamentals_at_origin(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute hourly load, wind and solar from the latest values as of each forecast origin."""
    with_origin = _with_origin(filter_series(points, FUNDAMENTALS), zones)
    eligible = with_origin.filter(F.col("published_at") <= F.col(ORIGIN))
    means = [
        F.avg(F.when(F.col(SERIES) == series, F.col(VALUE))).alias(name)
        for series, name in FORECAST_COLUMNS.items()
    ]

    def keep_latest_published(df: DataFrame) -> DataFrame:
        return first_per_key(
            df, POINT_KEY, [F.desc("published_at"), *feed.latest_pull_first()]
        )

    return (
        keep_latest_published(
            Skew.of(points).deal(eligible, [ZONE], keep_latest_published)
        )
        .groupBy(ZONE, floor_hour(TIMESTAMP).alias(TIMESTAMP))
        .agg(*means)
        .withColumns(supply_columns())
    )
