"""Streaming jobs over the landing feed: current prices, hourly means and open gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattcurve.functions.clock import hour_number
from wattcurve.names import (
    FUNDAMENTALS,
    MONTH,
    POINT_KEY,
    PRICES,
    SERIES_KEY,
    TIMESTAMP,
    VALUE,
    ZONE,
)
from wattcurve.operators import feed, gaps
from wattcurve.operators.coverage import day_masks
from wattcurve.operators.panel import filter_series, with_month
from wattcurve.run import RunContext
from wattcurve.sources import tables
from wattcurve.sources.keyed_table import KeyedTable
from wattcurve.streaming.upkeep import Upkeep, absorb, stored_groups

_LATEST_POINT_KEY = [MONTH, *POINT_KEY]
_LATEST_POINT_SCHEMA = f"""
    {MONTH} date, zone_id bigint, series string, delivery_start_utc timestamp_ntz, value double,
    pulled_at timestamp_ntz, request_id bigint, point_no int"""
HOURLY_SCHEMA = """
    zone_id bigint, series string, delivery_start_utc timestamp_ntz, value double, points bigint"""
_INTERVAL_SCHEMA = "zone_id bigint, series string, first_hour int, last_hour int"
_GAP_SCHEMA = """
    zone_id bigint, series string, gap_start timestamp_ntz, gap_end timestamp_ntz,
    hours bigint, is_long boolean"""


def _read_point_stream(run: RunContext, names: list[str]) -> DataFrame:
    points = filter_series(run.stream("feed_points"), names).select(
        *POINT_KEY, VALUE, *feed.PROVENANCE
    )
    return with_month(points, TIMESTAMP)


def _resolve_latest_points(table: KeyedTable, points: DataFrame) -> DataFrame:
    """Return the latest point for each key in ``points``, across incoming and stored rows."""
    if table.version:
        points = points.unionByName(stored_groups(table, points, POINT_KEY))
    return feed.winning_points(points)


def stream_upsert(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Upsert incoming price points into the stored prices, keeping the latest pull."""
    run = RunContext(spark, data_dir, **options)
    upkeep = Upkeep(run, "prices")
    stored = with_month(
        filter_series(run.store.read(with_copies=True), [PRICES]), TIMESTAMP
    )
    seed = tables.empty_table(spark, _LATEST_POINT_SCHEMA).unionByName(
        stored, allowMissingColumns=True
    )
    prices = upkeep.table("current", _LATEST_POINT_SCHEMA, _LATEST_POINT_KEY, seed=seed)
    # Feed points always override seed rows, so compare a batch only with previously merged points.
    merged_points = upkeep.table("current", _LATEST_POINT_SCHEMA, _LATEST_POINT_KEY)

    def process_batch(points: DataFrame) -> None:
        prices.merge(_resolve_latest_points(merged_points, points))

    upkeep.follow(_read_point_stream(run, [PRICES]), process_batch)
    return prices.read().select(ZONE, TIMESTAMP, VALUE, "pulled_at", "request_id")


def stream_hourly_resample(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Maintain hourly load, wind and solar means, updating them for late or revised points."""
    run = RunContext(spark, data_dir, **options)
    upkeep = Upkeep(run, "hourly_means")
    latest_points = upkeep.table(
        "fundamentals", f"{_LATEST_POINT_SCHEMA}, hour int", _LATEST_POINT_KEY
    )
    hourly_means = upkeep.table("current", HOURLY_SCHEMA, POINT_KEY)

    def process_batch(points: DataFrame) -> None:
        affected_points = absorb(
            latest_points,
            _resolve_latest_points(latest_points, points),
            [*SERIES_KEY, "hour"],
        )
        hourly_means.merge(feed.hourly_means(affected_points))

    points = _read_point_stream(run, FUNDAMENTALS).withColumn(
        "hour", hour_number(TIMESTAMP)
    )
    upkeep.follow(points, process_batch)
    return hourly_means.read()


def stream_gap_runs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Maintain a table of open gaps in the feed, which late points can shrink, split or close."""
    run = RunContext(spark, data_dir, **options)
    upkeep = Upkeep(run, "open_gaps")
    intervals = upkeep.table(
        "seen_hours", _INTERVAL_SCHEMA, [*SERIES_KEY, "first_hour"]
    )
    open_gaps = upkeep.table("current", _GAP_SCHEMA, [*SERIES_KEY, "gap_start"])

    def process_batch(points: DataFrame) -> None:
        # The only state per series is its contiguous intervals: n + 1 rows for n gaps.
        new_intervals = upkeep.folder.save(
            "arrived", gaps.present_intervals(day_masks(points))
        )
        affected_series = new_intervals.select(SERIES_KEY).distinct()
        existing_intervals = intervals.read().join(
            affected_series, SERIES_KEY, "left_semi"
        )
        merged = upkeep.replace_part(
            intervals,
            existing_intervals,
            gaps.merge_intervals(existing_intervals.union(new_intervals)),
        )
        existing_gaps = open_gaps.read().join(affected_series, SERIES_KEY, "left_semi")
        upkeep.replace_part(open_gaps, existing_gaps, gaps.gaps_between(merged))

    upkeep.follow(run.stream("feed_points").select(*POINT_KEY, VALUE), process_batch)
    return open_gaps.read()
