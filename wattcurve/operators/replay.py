"""Replay a history of price pulls as successive incremental syncs, in a single pass.

Each pull resumes one hour after the previous high watermark, so pulls are sequentially
dependent. The dependency involves only each pull's latest timestamp, so it is resolved on those
timestamps alone and the points are then filtered in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcurve.functions.clock import add_hours
from wattcurve.names import PRICES, TIMESTAMP, VALUE, ZONE
from wattcurve.operators import feed, sync
from wattcurve.operators.lookup import lookup_join
from wattcurve.operators.panel import filter_series


def _advancing_pulls(points: DataFrame) -> DataFrame:
    """Return the pulls that advance their zone's maximum timestamp; only these can add rows."""
    pull_window = Window.partitionBy(ZONE).orderBy("pulled_at")
    previous_max = F.max("last_stamp").over(
        pull_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        points.groupBy(ZONE, "pulled_at")
        .agg(F.max(TIMESTAMP).alias("last_stamp"))
        # Keep at most one pull per timestamp in the zone's window, regardless of polling frequency.
        .groupBy(ZONE, "last_stamp")
        .agg(F.min("pulled_at").alias("pulled_at"))
        .withColumn("reached", previous_max)
        .filter(F.col("reached").isNull() | (F.col("last_stamp") > F.col("reached")))
    )


def _append_if_hour_ahead(kept: Column, pull: Column) -> Column:
    resume_at = add_hours(F.try_element_at(kept, F.lit(-1))["last_stamp"], 1)
    return F.when(pull["last_stamp"] < resume_at, kept).otherwise(
        F.array_append(kept, pull)
    )


def _pulls_adding_rows(points: DataFrame) -> DataFrame:
    """Return the pulls that add rows, each with its resume timestamp (null for the first).

    A pull that advances by a full hour adds rows regardless of earlier pulls. Only the chains of
    smaller increments between such pulls must be processed sequentially.
    """
    pull_window = Window.partitionBy(ZONE).orderBy("pulled_at")
    is_chain_start = F.col("last_stamp") >= add_hours("reached", 1)
    sorted_pulls = F.sort_array(F.collect_list(F.struct("pulled_at", "last_stamp")))
    empty_pulls = F.array().cast(
        "array<struct<pulled_at timestamp_ntz, last_stamp timestamp_ntz>>"
    )
    return (
        _advancing_pulls(points)
        .withColumn("chain", F.count_if(is_chain_start).over(pull_window))
        .groupBy(ZONE, "chain")
        .agg(sorted_pulls.alias("pulls"))
        .select(
            ZONE, F.inline(F.aggregate("pulls", empty_pulls, _append_if_hour_ahead))
        )
        .withColumn("resume", add_hours(F.lag("last_stamp").over(pull_window), 1))
    )


def replay_prices(points: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the rows that a sync after every pull would have added, each with its source pull."""
    candidates = sync.points_in_windows(filter_series(points, [PRICES]), windows)
    is_added = F.col("resume").isNull() | (F.col(TIMESTAMP) >= F.col("resume"))
    added = lookup_join(
        candidates, _pulls_adding_rows(candidates), [ZONE, "pulled_at"]
    ).filter(is_added)
    return feed.winning_points(added).select(ZONE, TIMESTAMP, VALUE, "pulled_at")
