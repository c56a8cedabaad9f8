"""Measure late-arriving data and its impact on a feed ingested in monthly batches."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcurve.functions.clock import (
    day_number,
    floor_hour,
    hour_number,
    hour_start,
    add_hours,
)
from wattcurve.names import POINT_KEY, SERIES_KEY, TIMESTAMP, VALUE, ZONE
from wattcurve.operators import feed
from wattcurve.operators.skew import Skew
from wattcurve.session import dealt, is_broadcastable, materialize

PULL_MONTH = "pull_month"
# Floating-point tolerance for comparing means, since summation order is nondeterministic.
_TOLERANCE_MW = 1e-6


def with_pull_month(points: DataFrame) -> DataFrame:
    return points.withColumn(PULL_MONTH, F.trunc(F.to_date("pulled_at"), "month"))


def _lead_hours() -> Column:
    return hour_number(TIMESTAMP) - hour_number("pulled_at")


def is_premature(max_lead_hours: int | None) -> Column:
    """Flag points more than ``max_lead_hours`` ahead of their pull; ``None`` disables the check."""
    return F.lit(False) if max_lead_hours is None else _lead_hours() > max_lead_hours


def points_per_hour(points: DataFrame) -> DataFrame:
    """Count ``points`` per monthly batch and hour, across all zones."""
    counts = points.groupBy(PULL_MONTH, hour_number(TIMESTAMP).alias("hour")).count()
    return counts.select(
        PULL_MONTH, hour_start("hour").alias(TIMESTAMP), F.col("count").alias("points")
    )


def delivery_range_bucket(counts: DataFrame, num_buckets: int) -> Column:
    """Split the hours of :func:`points_per_hour` into range buckets with similar point counts.

    Returns each point's bucket ID. IDs have a fixed width, so they also sort correctly as strings.
    """
    fractions = [index / num_buckets for index in range(num_buckets)]
    [boundaries] = counts.agg(
        F.percentile(hour_number(TIMESTAMP), fractions, F.col("points"))
    ).first()

    def bisect_buckets(start: int, stop: int) -> Column:
        if stop - start == 1:
            return F.lit(10 ** len(str(num_buckets)) + start)
        middle = (start + stop) // 2
        is_before = F.col(TIMESTAMP) < hour_start(
            F.lit(math.floor(boundaries[middle]) + 1)
        )
        return F.when(is_before, bisect_buckets(start, middle)).otherwise(
            bisect_buckets(middle, stop)
        )

    return bisect_buckets(0, num_buckets)


def compute_lateness_hours(
    points: DataFrame, initial_max_hour: int
) -> tuple[Column, int]:
    """Return each point's lateness in hours and the maximum hour number across all batches.

    Lateness is relative to the maximum hour of earlier batches. ``initial_max_hour`` is the maximum
    hour number seen before these points. An hour is closed once it falls behind by more than the
    allowed lateness. Only one value per batch is collected to the driver.
    """
    batch_max_hours = sorted(
        points.groupBy(PULL_MONTH).agg(hour_number(F.max(TIMESTAMP))).collect()
    )
    *prior_max_hours, final_max_hour = accumulate(
        (hour for _, hour in batch_max_hours), max, initial=initial_max_hour
    )
    prior_max_by_month = F.map_from_arrays(
        F.lit([month for month, _ in batch_max_hours]).cast("array<date>"),
        F.lit(prior_max_hours).cast("array<int>"),
    )
    return (
        prior_max_by_month[F.col(PULL_MONTH)] - hour_number(TIMESTAMP),
        final_max_hour,
    )


def lateness_profile(
    points: DataFrame, lateness_hours: int, max_lead_hours: int | None = None
) -> DataFrame:
    """Count total, late and premature points per series, with the smallest limits that drop none.

    Premature points are never counted as late and do not affect the lateness of other points.
    """
    points = with_pull_month(points)
    premature = is_premature(max_lead_hours)
    hours_late, _ = compute_lateness_hours(points.filter(~premature), lateness_hours)
    timing_columns = {
        "behind": F.when(~premature, hours_late),
        "lead": _lead_hours(),
        "premature": premature,
    }
    return (
        points.withColumns(timing_columns)
        .select(*SERIES_KEY, "request_id", "point_no", *timing_columns)
        .distinct()
        .groupBy(SERIES_KEY)
        .agg(
            F.count("*").alias("points"),
            F.count_if(F.col("behind") > lateness_hours).alias("late_points"),
            F.greatest(F.max("behind"), F.lit(0)).alias("needed_lateness_hours"),
            F.count_if("premature").alias("premature_points"),
            F.greatest(F.max("lead"), F.lit(0)).alias("needed_lead_hours"),
        )
    )


def count_late_per_hour(late: DataFrame) -> DataFrame:
    """Count ``late_points`` per series and hour."""
    by_hour = late.groupBy(*SERIES_KEY, floor_hour(TIMESTAMP).alias(TIMESTAMP))
    return by_hour.agg(F.count("*").alias("late_points"))


def _prune_to_late_range(late: DataFrame, rows: DataFrame) -> DataFrame:
    """Prune ``rows`` to the range from each series' first through last hour with ``late`` points.

    To avoid a shuffle, ``rows`` is returned unfiltered if the ranges are too large to broadcast.
    """
    bounds = floor_hour(F.min(TIMESTAMP)), add_hours(floor_hour(F.max(TIMESTAMP)), 1)
    spans = late.groupBy(SERIES_KEY).agg(
        bounds[0].alias("start"), bounds[1].alias("stop")
    )
    if not is_broadcastable(spans := materialize(spans, "late-spans")):
        return rows
    is_in_range = (F.col(TIMESTAMP) >= F.col("start")) & (
        F.col(TIMESTAMP) < F.col("stop")
    )
    return (
        rows.join(F.broadcast(spans), SERIES_KEY)
        .filter(is_in_range)
        .select(rows.columns)
    )


def _compact_late_points(late: DataFrame) -> DataFrame:
    """Compact late points to one point per timestamp, plus one row per hour with their count."""
    deduplicated = feed.winning_points(late).withColumn("late_points", F.lit(0))
    return deduplicated.unionByName(
        count_late_per_hour(late.distinct()), allowMissingColumns=True
    )


def corrections(published: DataFrame, late: DataFrame, on_time: DataFrame) -> DataFrame:
    """Compare the ``published`` mean with the recomputed mean for each hour with ``late`` points.

    An hour is ADDED if only the corrected mean is non-null, WITHDRAWN if only the published mean
    is, REVISED if they differ, and CONFIRMED otherwise. Duplicate points are counted once.

    Points and means are combined in a single shuffle. Skewed zones are deduplicated beforehand,
    so a repeatedly polled timestamp is shuffled only once.
    """
    skew = Skew.of(on_time.select(ZONE).union(late.select(ZONE)))
    late = late.dropna(subset=POINT_KEY).withColumn("late_points", F.lit(1))
    means = published.select(*POINT_KEY, F.col(VALUE).alias("published_value"))
    existing = skew.thinned(
        on_time.select(*POINT_KEY, VALUE, *feed.PROVENANCE), feed.winning_points
    )
    existing = _prune_to_late_range(
        late, existing.unionByName(means, allowMissingColumns=True)
    )
    rows = skew.thinned(late, _compact_late_points).unionByName(
        existing, allowMissingColumns=True
    )

    day_key = [*SERIES_KEY, "day"]
    tiebreakers = [
        name for name in rows.columns if name not in (*POINT_KEY, *feed.PROVENANCE)
    ]
    window = Window.partitionBy(*day_key, TIMESTAMP).orderBy(
        *feed.latest_pull_first(), *tiebreakers
    )
    row_number = F.row_number().over(window)
    # The window covers every column, so only exact duplicates share a rank.
    masked_columns = {
        VALUE: F.when(row_number == 1, F.col(VALUE)),
        "late_points": F.when(
            row_number == F.rank().over(window), F.col("late_points")
        ),
    }
    corrected = (
        dealt(rows.withColumn("day", day_number(TIMESTAMP)), day_key, skew.row_count)
        .withColumns(masked_columns)
        .groupBy(*day_key, hour_number(TIMESTAMP).alias("hour"))
        .agg(
            F.sum("late_points").alias("late_points"),
            F.max("published_value").alias("published_value"),
            F.avg(VALUE).alias("corrected_value"),
            F.count(VALUE).alias("corrected_points"),
        )
        .filter(F.col("late_points") > 0)
    )
    before = F.col("published_value")
    after = F.col("corrected_value")
    correction_type = (
        F.when(before.isNull() & after.isNotNull(), "ADDED")
        .when(before.isNotNull() & after.isNull(), "WITHDRAWN")
        .when(F.abs(after - before) > _TOLERANCE_MW, "REVISED")
        .otherwise("CONFIRMED")
    )
    return corrected.withColumn(TIMESTAMP, hour_start("hour")).select(
        *POINT_KEY,
        "late_points",
        before,
        after,
        "corrected_points",
        correction_type.alias("correction"),
    )
