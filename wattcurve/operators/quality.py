"""Build the data quality metrics table and the JSON summary read by downstream stages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.functions.basic import round_columns
from wattcurve.functions.clock import HOURS_PER_DAY, parse_instant, format_utc
from wattcurve.names import ALL_SERIES, SERIES, SERIES_KEY, VALUE, ZONE
from wattcurve.operators import coverage, distribution, gaps, outliers
from wattcurve.operators.panel import Panel
from wattcurve.operators.skew import Skew
from wattcurve.session import materialize

QUALITY_CHECK_COLUMNS = [
    *SERIES_KEY,
    "hours_expected",
    "hours_present",
    "coverage_pct",
    "total_missing_hours",
    "gaps_le2h",
    "gaps_gt2h",
    "duplicate_utc_count",
    "outliers",
    "common_start",
    "common_end",
    "all_checks_passed",
]

SUMMARY_FIELDS = """
    run_date string,
    series map<string, struct<
        coverage_pct double, gaps_gt2h bigint, outliers bigint, duplicate_utc boolean>>,
    aligned boolean, common_start string, common_end string, all_checks_passed boolean"""


def compute_quality_metrics(
    panel: Panel, *, with_distribution: bool = False
) -> DataFrame:
    """Compute ``QUALITY_CHECK_COLUMNS`` and zone alignment counts for each expected series.

    The series are scanned once and materialized as daily rows, from which all metrics are derived.
    """
    daily_df = materialize(
        coverage.day_masks(panel.on_grid(), coverage.day_values()), "series-days"
    )
    hourly_df = coverage.explode_to_hourly_rows(daily_df)
    skew = Skew.of(daily_df, weight=HOURS_PER_DAY)
    gap_counts = (
        gaps.grid_gaps(panel, daily_df)
        .groupBy(SERIES_KEY)
        .agg(
            F.sum("hours").alias("total_missing_hours"),
            F.count_if(~F.col("is_long")).alias("gaps_le2h"),
            F.count_if("is_long").alias("gaps_gt2h"),
        )
    )
    outlier_counts = outliers.all_outliers(hourly_df, skew).groupBy(SERIES_KEY).count()
    metrics = (
        coverage.zone_coverage(panel, daily_df)
        .select("*", F.inline("coverage"))
        .join(gap_counts, SERIES_KEY, "left")
        .join(outlier_counts.withColumnRenamed("count", "outliers"), SERIES_KEY, "left")
        .fillna(0, ["total_missing_hours", "gaps_le2h", "gaps_gt2h", "outliers"])
        .select(*QUALITY_CHECK_COLUMNS, "common_timestamps", "missing_from_any")
    )
    if not with_distribution:
        return metrics
    non_null_df = coverage.explode_to_hourly_rows(skew.gather(daily_df)).dropna(
        subset=VALUE
    )
    distribution_stats = distribution.series_statistics(
        non_null_df, panel.expected_series(), skew
    )
    return metrics.join(distribution_stats, SERIES_KEY)


def series_position() -> Column:
    """Return the 1-based position of the row's series in reports and summaries."""
    return F.array_position(F.lit(list(ALL_SERIES)), F.col(SERIES)).cast("int")


def build_summary_documents(metrics: DataFrame, run_date: date) -> DataFrame:
    """Return one row per zone with the ``SUMMARY_FIELDS``."""
    entry = F.struct(
        *round_columns(["coverage_pct"], coverage.QUALITY_DECIMALS),
        "gaps_gt2h",
        "outliers",
        (F.col("duplicate_utc_count") > 0).alias("duplicate_utc"),
    )
    sortable_entry = F.struct(series_position(), SERIES, entry.alias("entry"))
    return (
        metrics.groupBy(ZONE, "common_start", "common_end", "all_checks_passed")
        .agg(F.sort_array(F.collect_list(sortable_entry)).alias("placed"))
        .select(
            ZONE,
            F.lit(run_date.isoformat()).alias("run_date"),
            F.map_from_arrays("placed.series", "placed.entry").alias(SERIES),
            # The summary refers to the common hours, where the series are aligned by definition.
            F.lit(True).alias("aligned"),
            format_utc("common_start").alias("common_start"),
            format_utc("common_end").alias("common_end"),
            "all_checks_passed",
        )
    )


def with_series_list(summaries: DataFrame) -> DataFrame:
    """Convert each summary's series map to an array of structs with a ``name`` field."""

    def build_entry(series_name: Column) -> Column:
        entry = F.col(SERIES)[series_name]
        fields = ("coverage_pct", "gaps_gt2h", "outliers", "duplicate_utc")
        return F.struct(
            series_name.alias("name"), *(entry[field].alias(field) for field in fields)
        )

    return summaries.withColumn(
        SERIES, F.transform(F.lit(list(ALL_SERIES)), build_entry)
    )


def summary_verdicts(summaries: DataFrame) -> DataFrame:
    """Extract each zone's pass/fail result and last common hour from its saved summary."""
    common_end = parse_instant("common_end").alias("common_end")
    return summaries.select(ZONE, "all_checks_passed", common_end)


def count_flagged_outliers(series_map: Column) -> Column:
    """Sum the outlier counts in a summary's series map, returning 0 if there are none."""

    def add_outliers(acc: Column, entry: Column) -> Column:
        return acc + F.zeroifnull(entry["outliers"])

    return F.zeroifnull(
        F.aggregate(F.map_values(series_map), F.lit(0).cast("bigint"), add_outliers)
    )
