"""Forward-fill short gaps in load, wind and solar. Prices are never filled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.functions.clock import hour_number
from wattcurve.names import FUNDAMENTALS, POINT_KEY, SERIES_KEY, TIMESTAMP, VALUE
from wattcurve.operators.gaps import SHORT_GAP_HOURS
from wattcurve.operators.grid import explode_hours
from wattcurve.operators.panel import Panel, filter_series
from wattcurve.operators.skew import Skew
from wattcurve.operators.timeline import Timeline

MAX_FILLED_ROWS = 2


def _last_non_null(timeline: Timeline, column: Column, lookback_rows: int) -> Column:
    """Return the last non-null value in the current row and the ``lookback_rows`` before it."""
    return F.coalesce(
        column,
        *(timeline.lag(column, offset) for offset in range(1, lookback_rows + 1)),
    )


def forward_fill(
    series: DataFrame, skew: Skew, max_rows: int = MAX_FILLED_ROWS
) -> DataFrame:
    """Forward-fill up to ``max_rows`` consecutive nulls, recording the source timestamp."""
    timeline = Timeline.of(
        filter_series(series, FUNDAMENTALS), SERIES_KEY, skew, rows_back=max_rows
    )
    observed_timestamp = F.when(F.col(VALUE).isNotNull(), F.col(TIMESTAMP))
    filled = timeline.derive(
        filled=_last_non_null(timeline, F.col(VALUE), max_rows),
        source_utc=_last_non_null(timeline, observed_timestamp, max_rows),
    )
    was_filled = F.col(VALUE).isNull() & F.col("filled").isNotNull()
    return filled.result().select(
        *POINT_KEY,
        F.col("filled").alias(VALUE),
        "source_utc",
        was_filled.alias("was_filled"),
    )


def fill_short_holes(panel: Panel) -> DataFrame:
    """Forward-fill short gaps and label every expected hour OBSERVED, FILLED or EXCLUDED.

    Unlike :func:`forward_fill`, this measures gaps in hours and leaves long gaps entirely null.
    """
    non_null = panel.on_grid(FUNDAMENTALS).filter(F.col(VALUE).isNotNull())
    with_sentinels = non_null.unionByName(
        panel.fences(FUNDAMENTALS), allowMissingColumns=True
    )
    timeline = Timeline.of(with_sentinels, SERIES_KEY, panel.skew, rows_back=1)
    observed = timeline.result().filter(F.col(VALUE).isNotNull())

    gap_hours = F.col("last_hour") - F.col("first_hour") + 1
    gaps = (
        timeline.derive(
            first_hour=hour_number(timeline.lag(TIMESTAMP, 1)) + 1,
            last_hour=hour_number(TIMESTAMP) - 1,
            value=timeline.lag(VALUE, 1),
        )
        .result()
        .filter(gap_hours > 0)
        .withColumn("hole_hours", gap_hours.cast("bigint"))
        .withColumn(VALUE, F.when(gap_hours <= SHORT_GAP_HOURS, F.col(VALUE)))
    )
    status = (
        F.when(F.col("hole_hours") == 0, "OBSERVED")
        .when(F.col(VALUE).isNotNull(), "FILLED")
        .otherwise("EXCLUDED")
    )
    hours = observed.withColumn("hole_hours", F.lit(0)).unionByName(explode_hours(gaps))
    return hours.withColumn("fill_status", status)
