"""Detect outliers using fixed bounds and, for load, deviation from the rolling mean.

Outliers are reported, never removed. Negative prices in particular are normal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.functions.basic import any_of, lookup_by_key
from wattcurve.names import (
    LOAD,
    POINT_KEY,
    PRICES,
    SERIES,
    SERIES_KEY,
    SOLAR,
    TIMESTAMP,
    VALUE,
    WIND,
    ZONE,
)
from wattcurve.operators.panel import Panel, filter_series
from wattcurve.operators.ranking import top_n_per_key
from wattcurve.operators.rolling import trailing_moments
from wattcurve.operators.skew import Skew
from wattcurve.operators.timeline import Timeline

# Plausible ranges, in EUR/MWh for prices and in MW otherwise. Load has no upper bound.
LOWER_BOUNDS = {PRICES: -200.0, LOAD: 0.0, WIND: 0.0, SOLAR: 0.0}
UPPER_BOUNDS = {PRICES: 1_000.0, WIND: 90_000.0, SOLAR: 90_000.0}

# Rolling z-score check: 28 days of hourly rows, at least 24 values, three standard deviations.
ROLLING_ROWS = 28 * 24
ROLLING_MIN_VALUES = 24
ROLLING_SIGMAS = 3

MAX_REPORTED_OUTLIERS = 5


def _out_of_bounds_flags() -> tuple[Column, Column]:
    """Return predicates for values below the lower bound and above the upper bound."""
    value, series = F.col(VALUE), F.col(SERIES)
    # Simple comparisons allow predicate pushdown, so the scan can skip pages of in-range values.
    is_low = any_of(
        (value < bound) & (series == name) for name, bound in LOWER_BOUNDS.items()
    )
    is_high = any_of(
        (value > bound) & (series == name) for name, bound in UPPER_BOUNDS.items()
    )
    return is_low, is_high


def bound_outliers(df: DataFrame) -> DataFrame:
    """Return distinct rows strictly outside their series' bounds, with the violated bound."""
    is_low, is_high = _out_of_bounds_flags()
    lower = lookup_by_key(SERIES, LOWER_BOUNDS)
    upper = lookup_by_key(SERIES, UPPER_BOUNDS)
    return (
        df.filter(is_low | is_high)
        .distinct()
        .withColumn("side", F.when(is_low, "LOW").otherwise("HIGH"))
        .withColumn("crossed_bound", F.when(is_low, lower).otherwise(upper))
    )


def _with_rolling_stats(load_df: DataFrame, skew: Skew) -> DataFrame:
    timeline = Timeline.of(
        load_df.select(ZONE, TIMESTAMP, VALUE), [ZONE], skew, rows_back=ROLLING_ROWS
    )
    return trailing_moments(timeline, ROLLING_ROWS, VALUE).result()


def _has_history() -> Column:
    return F.col("rolling_n") >= ROLLING_MIN_VALUES


def _exceeds_sigma_threshold() -> Column:
    deviation = F.abs(F.col(VALUE) - F.col("rolling_mean"))
    return _has_history() & (deviation > ROLLING_SIGMAS * F.col("rolling_std"))


def rolling_outliers(load_df: DataFrame, skew: Skew) -> DataFrame:
    """Return load values that fail the rolling z-score check, with their window statistics."""
    return _with_rolling_stats(load_df, skew).filter(_exceeds_sigma_threshold())


def load_alerts(load_df: DataFrame, skew: Skew) -> DataFrame:
    """Return load values that are NEGATIVE or else fail the rolling z-score check (SIGMA)."""
    is_negative = F.col(VALUE) < LOWER_BOUNDS[LOAD]
    return (
        _with_rolling_stats(load_df, skew)
        .filter(is_negative | _exceeds_sigma_threshold())
        .select(
            ZONE,
            TIMESTAMP,
            VALUE,
            F.when(_has_history(), F.col("rolling_mean")).alias("rolling_mean"),
            F.when(_has_history(), F.col("rolling_std")).alias("rolling_std"),
            F.when(is_negative, "NEGATIVE").otherwise("SIGMA").alias("reason"),
        )
    )


def all_outliers(df: DataFrame, skew: Skew) -> DataFrame:
    """Return rows that fail either outlier check. The output is distinct if the input is."""
    columns = [*POINT_KEY, VALUE]
    is_out_of_bounds = any_of(_out_of_bounds_flags())
    rolling_df = rolling_outliers(filter_series(df, [LOAD]), skew).withColumn(
        SERIES, F.lit(LOAD)
    )
    rolling_only_df = rolling_df.filter(~is_out_of_bounds).select(columns)
    return df.filter(is_out_of_bounds).select(columns).union(rolling_only_df)


def outlier_summary(panel: Panel) -> DataFrame:
    """Return the outlier count and the earliest few outliers for each expected series."""
    outliers = all_outliers(panel.on_grid(), panel.skew).distinct()
    # Count VALUE so that both branches need the same columns and can reuse one shuffle.
    counts = outliers.groupBy(SERIES_KEY).agg(F.count(VALUE).alias("outlier_count"))
    samples = (
        top_n_per_key(outliers, SERIES_KEY, [TIMESTAMP], MAX_REPORTED_OUTLIERS)
        .groupBy(SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct(TIMESTAMP, VALUE))).alias(
                "sample_outliers"
            )
        )
    )
    return (
        panel.expected_series()
        .join(counts.join(samples, SERIES_KEY), SERIES_KEY, "left")
        .fillna({"outlier_count": 0})
        .withColumn("sample_outliers", F.coalesce("sample_outliers", F.array()))
    )
