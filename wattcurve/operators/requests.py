"""Plan requests to the data source and resolve their outcomes from the fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcurve.functions.calendar import day_start
from wattcurve.functions.clock import add_hours, to_local
from wattcurve.names import PRICES, SERIES, SERIES_KEY, TIME_ZONE
from wattcurve.operators.panel import with_settings

# Statuses of a logged request.
OK = "OK"
NO_DATA = "NO_DATA"
ERROR = "ERROR"


def request_plan(windows: DataFrame, zones: DataFrame) -> DataFrame:
    """Split missing windows into chunks: local months for prices, years for the other series.

    Each request overlaps the next chunk by one hour, in case the source drops its last hour.
    """
    is_price = F.col(SERIES) == PRICES
    chunk_months = F.when(is_price, 1).otherwise(12)

    def truncate_to_chunk(price_ts, other_ts):
        local_month = F.trunc(F.to_date(to_local(price_ts)), "month")
        return F.when(is_price, local_month).otherwise(
            F.trunc(F.to_date(other_ts), "year")
        )

    chunks = F.sequence(
        "first_chunk", "last_chunk", F.make_ym_interval(months=chunk_months)
    )
    return (
        with_settings(windows, zones, TIME_ZONE)
        .withColumn("first_chunk", truncate_to_chunk("window_start", "window_start"))
        .withColumn(
            "last_chunk", truncate_to_chunk(add_hours("window_end", -1), "window_end")
        )
        .filter(F.col("first_chunk") <= F.col("last_chunk"))
        .select(
            *SERIES_KEY, TIME_ZONE, F.posexplode(chunks).alias("index", "chunk_start")
        )
        .select(
            *SERIES_KEY,
            "chunk_start",
            (F.col("index") + 1).alias("chunk_no"),
            day_start("chunk_start").alias("request_start_utc"),
            add_hours(day_start(F.add_months("chunk_start", chunk_months)), 1).alias(
                "request_end_utc"
            ),
        )
    )


def chunk_outcomes(fetch_log: DataFrame) -> DataFrame:
    """Resolve each chunk's attempts into USED, NO_DATA, FAILED or STOPPED.

    Prices are published in order, so a month without data ends a price pull. Failed chunks, and
    empty years of other series, are skipped without ending the pull.
    """
    pull_key = ["pull_id", *SERIES_KEY]
    pull_window = Window.partitionBy(pull_key)
    first_empty_chunk = F.min(F.when(F.col("was_empty"), F.col("chunk_start"))).over(
        pull_window
    )
    outcome = (
        F.when(
            (F.col(SERIES) == PRICES) & (F.col("chunk_start") > first_empty_chunk),
            "STOPPED",
        )
        .when(F.col("last.status") == OK, "USED")
        .when(F.col("last.status") == NO_DATA, NO_DATA)
        .otherwise("FAILED")
    )
    return (
        fetch_log.groupBy(*pull_key, "chunk_start")
        .agg(
            F.count("*").alias("attempts"),
            F.max(F.struct("attempt", "request_id", "status")).alias("last"),
            F.bool_or(F.col("status") == NO_DATA).alias("was_empty"),
        )
        .select(
            *pull_key,
            "chunk_start",
            "attempts",
            F.col("last.request_id").alias("last_request_id"),
            outcome.alias("outcome"),
        )
        .withColumn(
            "pull_failed", ~F.bool_or(F.col("outcome") == "USED").over(pull_window)
        )
    )


def drop_stopped_prices(points: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Drop the price points of months that follow a month without data in the same pull."""
    first_empty_chunks = (
        fetch_log.filter(F.col("status") == NO_DATA)
        .groupBy("pull_id")
        .agg(F.min("chunk_start").alias("first_empty"))
    )
    stopped_requests = (
        fetch_log.join(first_empty_chunks, "pull_id")
        .filter(F.col("chunk_start") > F.col("first_empty"))
        .select("request_id", F.lit(PRICES).alias(SERIES))
    )
    return points.join(stopped_requests, ["request_id", SERIES], "left_anti")


def last_errors(fetch_log: DataFrame) -> DataFrame:
    """Return the error message of the latest failed request for each series."""
    latest_error = F.max_by("error_text", F.struct("requested_at", "request_id"))
    failures = fetch_log.filter(F.col("status") == ERROR)
    return failures.groupBy(SERIES_KEY).agg(latest_error.alias("last_error"))
