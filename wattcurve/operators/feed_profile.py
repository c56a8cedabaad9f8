"""Profile duplicates and value distributions in the landed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcurve.names import POINT_KEY, SERIES, SERIES_KEY, TIMESTAMP, VALUE, ZONE
from wattcurve.operators.distribution import REPORTED_PERCENTILES
from wattcurve.operators.percentiles import APPROXIMATE_ACCURACY, unpack_array

# 2**16 HyperLogLog registers give a standard error of 0.4% on distinct counts.
SKETCH_SIZE_LOG2 = 16


def _count_distinct_points(points: DataFrame) -> DataFrame:
    """Count distinct (request_id, point_no) pairs per series, using a 64-bit bitmap per row."""
    point_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod("point_no", 64)
    )
    return (
        points.groupBy(*SERIES_KEY, "request_id", F.shiftright("point_no", 6))
        .agg(F.bit_or(point_bit).alias("places"))
        .groupBy(SERIES_KEY)
        .agg(F.sum(F.bit_count("places")).alias("distinct_points"))
    )


def duplicate_counts(points: DataFrame) -> DataFrame:
    """Count duplicate timestamps, re-ingested rows and conflicting timestamps per series."""
    timestamp_stats = points.groupBy(POINT_KEY).agg(
        F.count("*").alias("rows"), (F.min(VALUE) < F.max(VALUE)).alias("in_conflict")
    )
    totals = timestamp_stats.groupBy(SERIES_KEY).agg(
        F.sum("rows").alias("total_rows"),
        F.count("*").alias("distinct_stamps"),
        F.count_if("in_conflict").alias("conflicting_stamps"),
    )
    duplicate_count = F.col("total_rows") - F.col("distinct_stamps")
    return totals.join(_count_distinct_points(points), SERIES_KEY).select(
        *SERIES_KEY,
        "total_rows",
        "distinct_stamps",
        duplicate_count.alias("duplicate_utc_count"),
        (F.col("total_rows") - F.col("distinct_points")).alias("exact_repeats"),
        "conflicting_stamps",
        (duplicate_count == 0).alias("passed"),
    )


def approx_distribution(points: DataFrame) -> DataFrame:
    """Estimate percentiles of all landed values, using one mergeable sketch per series."""
    fractions = list(REPORTED_PERCENTILES.values())
    return (
        points.filter(F.col(VALUE).isNotNull())
        .groupBy(SERIES_KEY)
        .agg(
            F.count("*").alias("n_values"),
            F.avg(VALUE).alias("mean"),
            F.min(VALUE).alias("min_value"),
            F.max(VALUE).alias("max_value"),
            F.percentile_approx(VALUE, fractions, APPROXIMATE_ACCURACY).alias("found"),
        )
        .withColumns(unpack_array("found", REPORTED_PERCENTILES))
        .select(
            *SERIES_KEY,
            "n_values",
            "mean",
            "min_value",
            *REPORTED_PERCENTILES,
            "max_value",
        )
    )


def approx_redundancy(points: DataFrame) -> DataFrame:
    """Estimate the share of duplicate (zone, timestamp) rows per series and delivery month."""
    sketch = F.hll_sketch_agg(F.xxhash64(ZONE, TIMESTAMP), SKETCH_SIZE_LOG2)
    return (
        points.groupBy(
            SERIES, F.trunc(F.to_date(TIMESTAMP), "month").alias("month_start")
        )
        .agg(
            F.count("*").alias("total_rows"),
            F.least(F.hll_sketch_estimate(sketch), F.count("*")).alias("approx_stamps"),
        )
        .withColumn(
            "redundancy_pct", 100 * (1 - F.col("approx_stamps") / F.col("total_rows"))
        )
    )
