"""Detect gaps (consecutive missing hours) in each series.

Gaps are derived from the intervals of hours that are present, so missing hours are never
enumerated. The only window runs over those intervals, usually one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcurve.functions import hour_masks
from wattcurve.functions.clock import hour_number, hour_start, add_hours
from wattcurve.names import PRICES, SERIES, SERIES_KEY, TIMESTAMP
from wattcurve.operators.coverage import DAY, day_masks
from wattcurve.operators.panel import Panel

# Gaps up to this length count as short, and may be filled in series other than prices.
SHORT_GAP_HOURS = 2
# Maximum number of long gaps listed in a summary, and maximum hours reported for each.
SHOWN_GAPS = 10
SHOWN_GAP_HOURS = 200


def present_intervals(masks: DataFrame) -> DataFrame:
    return masks.select(
        *SERIES_KEY, F.inline(hour_masks.contiguous_ranges(DAY, "row_mask"))
    )


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping hour intervals within each series."""
    window = Window.partitionBy(SERIES_KEY).orderBy("first_hour")
    previous_max_end = F.max("last_hour").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("follows_gap", F.col("first_hour") > previous_max_end + 1)
        .withColumn("gaps_before", F.count_if("follows_gap").over(window))
        .groupBy(*SERIES_KEY, "gaps_before")
        .agg(
            F.min("first_hour").alias("first_hour"),
            F.max("last_hour").alias("last_hour"),
        )
        .drop("gaps_before")
    )


def gaps_between(intervals: DataFrame) -> DataFrame:
    """Return the gaps between consecutive intervals of each series."""
    window = Window.partitionBy(SERIES_KEY).orderBy("first_hour")
    return (
        intervals.withColumn("resumes", F.lag("last_hour").over(window) + 1)
        .withColumn("hours", (F.col("first_hour") - F.col("resumes")).cast("bigint"))
        .filter(F.col("hours") > 0)
        .select(
            *SERIES_KEY,
            hour_start("resumes").alias("gap_start"),
            hour_start(F.col("first_hour") - 1).alias("gap_end"),
            "hours",
            (F.col("hours") > SHORT_GAP_HOURS).alias("is_long"),
        )
    )


def grid_gaps(panel: Panel, masks: DataFrame | None = None) -> DataFrame:
    """Find runs of expected hours that have no row. An empty series yields a single gap.

    Pass ``masks`` to reuse the grid's precomputed day masks.
    """
    sentinels = panel.fences().select(
        *SERIES_KEY, hour_number(TIMESTAMP), hour_number(TIMESTAMP)
    )
    return gaps_between(
        present_intervals(masks or day_masks(panel.on_grid())).union(sentinels)
    )


def imputation_note(series: Column) -> Column:
    """Describe the imputation policy for a series."""
    return F.when(
        series == PRICES, "Prices are never imputed; hours without a price are dropped."
    ).otherwise(
        f"Short gaps of up to {SHORT_GAP_HOURS} hours are forward-filled; "
        "longer ones are left out of training."
    )


def gap_summary(panel: Panel) -> DataFrame:
    """Summarize missing hours, short and long gaps, and the first long gaps per expected series."""
    is_long = F.col("is_long")
    capped_hours = F.least("hours", F.lit(SHOWN_GAP_HOURS))
    reported_gap = F.struct(
        "gap_start",
        add_hours("gap_start", capped_hours - 1).alias("gap_end"),
        capped_hours.alias("hours"),
    )
    long_gap_rank = F.count_if(is_long).over(
        Window.partitionBy(SERIES_KEY).orderBy("gap_start")
    )
    summary = (
        grid_gaps(panel)
        .withColumn(
            "shown", F.when(is_long & (long_gap_rank <= SHOWN_GAPS), reported_gap)
        )
        .groupBy(SERIES_KEY)
        .agg(
            F.sum("hours").alias("total_missing_hours"),
            F.count_if(~is_long).alias("gaps_le2h_count"),
            F.count_if(is_long).alias("gaps_gt2h_count"),
            F.sort_array(F.collect_list("shown")).alias("first_long_gaps"),
        )
    )
    return (
        panel.expected_series()
        .join(summary, SERIES_KEY, "left")
        .fillna(0, ["total_missing_hours", "gaps_le2h_count", "gaps_gt2h_count"])
        .withColumns(
            {
                "first_long_gaps": F.coalesce("first_long_gaps", F.array()),
                "is_target": F.col(SERIES) == PRICES,
                "impute_note": imputation_note(F.col(SERIES)),
            }
        )
    )
