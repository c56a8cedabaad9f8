"""Build time series from landed feed points, which may contain duplicate timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.functions.clock import floor_hour, hour_number
from wattcurve.names import POINT_KEY, SERIES_KEY, TIMESTAMP, VALUE
from wattcurve.operators.grid import explode_hours
from wattcurve.operators.lookup import lookup_join
from wattcurve.operators.ranking import first_per_key

# Columns that determine precedence among points with the same timestamp.
PROVENANCE = ["pulled_at", "request_id", "point_no"]


def latest_pull_first() -> list[Column]:
    """Return the deduplication order: latest pull first, then the first point within a pull."""
    return [F.desc("pulled_at"), F.asc("request_id"), F.asc("point_no")]


def winning_points(points: DataFrame) -> DataFrame:
    """Keep the top-ranked point per zone, series and timestamp, even if its value is null."""
    return first_per_key(points, POINT_KEY, latest_pull_first())


def merge_chunks(points: DataFrame) -> DataFrame:
    """Merge each pull's chunks, keeping the first point per timestamp and counting the rest."""
    key = [*SERIES_KEY, "pulled_at", TIMESTAMP]
    return (
        points.select(*key, "request_id", "point_no", VALUE)
        .distinct()
        .groupBy(key)
        .agg(
            F.min(F.struct("request_id", "point_no", VALUE)).alias("first"),
            (F.count("*") - 1).alias("dropped_points"),
        )
        .select(
            *key, "first.value", "first.request_id", "first.point_no", "dropped_points"
        )
    )


def hour_spans(points: DataFrame) -> DataFrame:
    """Return the first and last hour number in which each series has a point."""
    return points.groupBy(SERIES_KEY).agg(
        hour_number(F.min(TIMESTAMP)).alias("first_hour"),
        hour_number(F.max(TIMESTAMP)).alias("last_hour"),
    )


def hourly_means(deduplicated: DataFrame, spans: DataFrame | None = None) -> DataFrame:
    """Average and count values per UTC hour, which keeps the repeated autumn DST hour separate.

    If ``spans`` is given (see :func:`hour_spans`), its hours without points get a null value.
    """
    df = deduplicated.select(*POINT_KEY, VALUE)
    if spans is not None:
        df = df.unionByName(
            explode_hours(spans).select(POINT_KEY), allowMissingColumns=True
        )
    return df.groupBy(*SERIES_KEY, floor_hour(TIMESTAMP).alias(TIMESTAMP)).agg(
        F.avg(VALUE).alias(VALUE), F.count(VALUE).alias("points")
    )


def resample_to_hours(points: DataFrame, after: DataFrame | None = None) -> DataFrame:
    """Resample each series to contiguous hours, from its first point's hour through its last.

    For a series with a ``last_stamp`` in ``after``, only hours that start later are returned.
    """
    spans = hour_spans(points)
    if after is not None:
        starts = after.select(
            *SERIES_KEY, (hour_number("last_stamp") + 1).alias("start")
        )
        is_in_range = F.col("start").isNull() | (
            hour_number(TIMESTAMP) >= F.col("start")
        )
        points = (
            lookup_join(points, starts, SERIES_KEY, "left")
            .filter(is_in_range)
            .drop("start")
        )
        spans = spans.join(starts, SERIES_KEY, "left")
        spans = spans.withColumn("first_hour", F.greatest("first_hour", "start"))
    return hourly_means(winning_points(points), spans)
