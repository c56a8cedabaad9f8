"""Data quality checks for hourly coverage, duplicate timestamps and alignment between series."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.functions import hour_masks
from wattcurve.functions.clock import HOURS_PER_DAY, day_number, hour_number, hour_start
from wattcurve.names import (
    ALL_SERIES,
    LOCAL_DATE,
    POINT_KEY,
    SERIES,
    SERIES_KEY,
    TIMESTAMP,
    VALUE,
    ZONE,
)
from wattcurve.operators.grid import build_delivery_days
from wattcurve.operators.panel import Panel, expand_per_series

MIN_COVERAGE_PCT = 99.0
# Decimal places used for reported quality metrics and for the coverage threshold check.
QUALITY_DECIMALS = 3

DAY = "day"


def day_masks(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return bitmasks of hours with a row and with a value, plus row count, per series and UTC day."""
    hour_bit = hour_masks.hour_bit(TIMESTAMP)
    return df.groupBy(*SERIES_KEY, day_number(TIMESTAMP).alias(DAY)).agg(
        F.bit_or(hour_bit).alias("row_mask"),
        F.bit_or(F.when(F.col(VALUE).isNotNull(), hour_bit).otherwise(0)).alias(
            "value_mask"
        ),
        F.count("*").alias("row_count"),
        *extra_aggs,
    )


def day_values() -> Column:
    """Aggregate a day's 24 ``values`` for :func:`day_masks`; assumes hour-aligned timestamps."""
    hourly_exprs = (
        f"max(if(hour({TIMESTAMP}) = {hour}, {VALUE}, null))"
        for hour in range(HOURS_PER_DAY)
    )
    return F.expr(f"array({', '.join(hourly_exprs)})").alias("values")


def explode_to_hourly_rows(daily_values: DataFrame) -> DataFrame:
    """Explode :func:`day_values` arrays back into deduplicated hourly rows."""
    timestamp = hour_start(F.col(DAY) * HOURS_PER_DAY + F.col("hour"))
    return (
        daily_values.select("*", F.posexplode("values").alias("hour", VALUE))
        .filter(F.getbit("row_mask", F.col("hour")) == 1)
        .select(*SERIES_KEY, timestamp.alias(TIMESTAMP), VALUE)
    )


def is_well_covered(coverage_pct: Column) -> Column:
    return F.bround(coverage_pct, QUALITY_DECIMALS) >= MIN_COVERAGE_PCT


def _pivot_series(daily_masks: DataFrame) -> DataFrame:
    """Pivot to one row per zone and day with each series' row mask, non-null hours and duplicates."""
    metrics = {
        "mask": F.col("row_mask"),
        "valued": F.bit_count("value_mask"),
        "repeats": F.col("row_count") - F.bit_count("row_mask"),
    }
    aggs = []
    for series in ALL_SERIES:
        is_series = F.col(SERIES) == series
        for name, metric in metrics.items():
            aggs.append(
                F.max(F.when(is_series, metric).otherwise(0)).alias(f"{series}_{name}")
            )
    return daily_masks.groupBy(ZONE, DAY).agg(*aggs)


def _sum_or_zero(column: Column | str) -> Column:
    return F.zeroifnull(F.sum(column))


def _first_timestamp(mask: Column | str) -> Column:
    return hour_start(F.min(hour_masks.first_hour(DAY, mask)))


def _last_timestamp(mask: Column | str) -> Column:
    return hour_start(F.max(hour_masks.last_hour(DAY, mask)))


def zone_coverage(panel: Panel, daily_masks: DataFrame | None = None) -> DataFrame:
    """Return per-series coverage and duplicate counts, common hours and the QA result for each zone.

    A zone passes if all four series meet the coverage threshold and have no duplicate timestamps.
    Gaps and outliers alone never fail it. Pass ``daily_masks`` to reuse the grid's precomputed
    :func:`day_masks`.
    """
    mask_cols = [F.col(f"{series}_mask") for series in ALL_SERIES]
    daily_masks = _pivot_series(daily_masks or day_masks(panel.on_grid())).withColumns(
        {
            "in_all": reduce(lambda a, b: a.bitwiseAND(b), mask_cols),
            "in_any": reduce(lambda a, b: a.bitwiseOR(b), mask_cols),
        }
    )
    hours_expected = (hour_number("grid_end") - hour_number("grid_start") + 1).cast(
        "bigint"
    )

    def build_coverage_struct(series: str) -> Column:
        hours_present = F.zeroifnull(f"{series}_valued")
        return F.struct(
            F.lit(series).alias(SERIES),
            hours_present.alias("hours_present"),
            (100 * hours_present / F.col("hours_expected")).alias("coverage_pct"),
            F.zeroifnull(f"{series}_repeats").alias("duplicate_utc_count"),
        )

    def passes_checks(coverage: Column) -> Column:
        return is_well_covered(coverage["coverage_pct"]) & (
            coverage["duplicate_utc_count"] == 0
        )

    count_cols = [
        f"{series}_{name}" for series in ALL_SERIES for name in ("valued", "repeats")
    ]
    totals = daily_masks.groupBy(ZONE).agg(
        *(F.sum(name).alias(name) for name in count_cols),
        F.sum(F.bit_count("in_all")).alias("common_timestamps"),
        F.sum(F.bit_count("in_any")).alias("union_timestamps"),
        _first_timestamp("in_all").alias("common_start"),
        _last_timestamp("in_all").alias("common_end"),
    )
    return (
        panel.grids.select(ZONE, hours_expected.alias("hours_expected"))
        .join(totals, ZONE, "left")
        .fillna(0, ["common_timestamps", "union_timestamps"])
        .withColumn(
            "missing_from_any", F.col("union_timestamps") - F.col("common_timestamps")
        )
        .withColumn("coverage", F.array(*map(build_coverage_struct, ALL_SERIES)))
        .withColumn("all_checks_passed", F.forall("coverage", passes_checks))
        .drop(*count_cols)
    )


def zone_verdicts(panel: Panel) -> DataFrame:
    """Return each zone's QA result and last common hour for downstream stages."""
    return zone_coverage(panel).select(ZONE, "all_checks_passed", "common_end")


def alignment(panel: Panel) -> DataFrame:
    """Check whether each zone's four series share the same hours, and report their date ranges."""
    date_ranges = (
        panel.on_grid()
        .groupBy(SERIES_KEY)
        .agg(F.min(TIMESTAMP).alias("first_utc"), F.max(TIMESTAMP).alias("last_utc"))
        .groupBy(ZONE)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(SERIES, "first_utc", "last_utc"))
            ).alias("spans")
        )
    )
    return (
        zone_coverage(panel)
        .join(date_ranges, ZONE, "left")
        .select(
            ZONE,
            "common_timestamps",
            "union_timestamps",
            "missing_from_any",
            (F.col("missing_from_any") == 0).alias("aligned"),
            "common_start",
            "common_end",
            F.coalesce("spans", F.array()).alias("date_ranges"),
        )
    )


def daily_coverage(panel: Panel) -> DataFrame:
    """Count the expected hours that are present, null or missing, per series and local day."""
    utc_days = F.sequence(
        F.floor(F.col("first_hour") / HOURS_PER_DAY).cast("int"),
        F.floor(F.col("last_hour") / HOURS_PER_DAY).cast("int"),
    )
    # A local day overlaps up to two UTC days; a bitmask selects its hours within each.
    overlaps = (
        build_delivery_days(panel.zones)
        .withColumn(DAY, F.explode(utc_days))
        .withColumn(
            "expected", hour_masks.hour_range_mask(DAY, "first_hour", "last_hour")
        )
    )

    def count_hours(mask: str) -> Column:
        return _sum_or_zero(F.bit_count(F.col(mask).bitwiseAND(F.col("expected"))))

    hours_expected = count_hours("expected")
    hours_with_row = count_hours("row_mask")
    hours_present = count_hours("value_mask")
    return (
        expand_per_series(overlaps)
        .join(day_masks(panel.on_grid()), [*SERIES_KEY, DAY], "left")
        .groupBy(*SERIES_KEY, LOCAL_DATE)
        .agg(
            hours_expected.alias("hours_expected"),
            hours_present.alias("hours_present"),
            (hours_with_row - hours_present).alias("null_hours"),
            (hours_expected - hours_with_row).alias("missing_hours"),
            (100 * hours_present / hours_expected).alias("coverage_pct"),
        )
        .withColumn("flagged", F.col("coverage_pct") < MIN_COVERAGE_PCT)
    )


def series_with_duplicates(df: DataFrame) -> DataFrame:
    """Return the series with duplicate timestamps, including timestamps outside the grid."""
    return (
        df.groupBy(POINT_KEY)
        .count()
        .filter(F.col("count") > 1)
        .groupBy(SERIES_KEY)
        .agg(
            F.count("*").alias("repeated_stamps"),
            F.min(TIMESTAMP).alias("first_repeated_utc"),
        )
    )
