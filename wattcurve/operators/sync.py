"""Update the stored series by incremental sync of their missing windows, or by full backfill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.functions.calendar import target_range_columns
from wattcurve.functions.clock import hour_number, is_hour_aligned, add_hours
from wattcurve.names import (
    FUNDAMENTALS,
    POINT_KEY,
    PRICES,
    SERIES_KEY,
    TIMESTAMP,
    VALUE,
)
from wattcurve.operators import feed, requests
from wattcurve.operators.lookup import lookup_join
from wattcurve.operators.panel import filter_series, expand_per_series, with_settings
from wattcurve.operators.skew import Skew
from wattcurve.session import dealt

# Ingestion modes: where a run sources a series from.
CACHE_COMPLETE = "CACHE_COMPLETE"
LIVE_PULL = "LIVE_PULL"
STALE_CACHE = "STALE_CACHE"
NO_LIVE_OR_CACHE = "NO_LIVE_OR_CACHE"

# Hourly means of the same points may differ by up to this much, depending on summation order.
ROUNDING_TOLERANCE = 1e-9


def _first_whole_hour() -> Column:
    return hour_number("window_start") + (~is_hour_aligned("window_start")).cast("int")


def _in_target_range() -> Column:
    return F.col(TIMESTAMP).between(F.col("target_start"), F.col("target_end"))


def _filter_by_target_range(
    df: DataFrame, zones: DataFrame, condition: Column
) -> DataFrame:
    range_columns = target_range_columns()
    return (
        with_settings(df, zones.withColumns(range_columns), *range_columns)
        .filter(condition)
        .drop(*range_columns)
    )


def inside_target_range(df: DataFrame, zones: DataFrame) -> DataFrame:
    return _filter_by_target_range(df, zones, _in_target_range())


def outside_target_range(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the distinct rows outside their zone's target range."""
    return _filter_by_target_range(df, zones, ~_in_target_range()).distinct()


def latest_stamps(stored: DataFrame) -> DataFrame:
    """Return each series' high watermark (latest stored timestamp) as ``stored_max``."""
    return stored.groupBy(SERIES_KEY).agg(F.max(TIMESTAMP).alias("stored_max"))


def advance_high_watermarks(watermarks: DataFrame, added: DataFrame) -> DataFrame:
    """Return the high watermarks after a sync. Any rows it trims precede the ``added`` rows."""
    previous = watermarks.select(*SERIES_KEY, F.col("stored_max").alias(TIMESTAMP))
    return latest_stamps(previous.union(added.select(POINT_KEY)))


def missing_windows(watermarks: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the part of the target range after the high watermark, per zone and series.

    Earlier gaps are left to a backfill. A complete series has a null window.
    """
    start = F.greatest("target_start", add_hours("stored_max", 1))
    is_incomplete = start <= F.col("target_end")
    hours = hour_number("window_end") - _first_whole_hour() + 1
    return (
        expand_per_series(zones.withColumns(target_range_columns()))
        .join(watermarks, SERIES_KEY, "left")
        .select(
            *SERIES_KEY,
            "stored_max",
            F.when(is_incomplete, start).alias("window_start"),
            F.when(is_incomplete, F.col("target_end")).alias("window_end"),
        )
        .withColumn("hours_to_pull", F.zeroifnull(hours).cast("bigint"))
    )


def points_in_windows(points: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the points whose timestamp falls within their series' missing window."""
    in_window = F.col(TIMESTAMP).between(F.col("window_start"), F.col("window_end"))
    return (
        lookup_join(points, windows, SERIES_KEY)
        .filter(in_window)
        .select(points.columns)
    )


def new_prices(
    points: DataFrame, fetch_log: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return the prices that a sync adds, at their published resolution."""
    candidates = points_in_windows(filter_series(points, [PRICES]), windows)
    usable = requests.drop_stopped_prices(candidates, fetch_log)
    return feed.winning_points(usable).select(*POINT_KEY, VALUE)


def new_fundamentals(points: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the hourly load, wind and solar rows a sync adds; hours without values are null."""
    points = filter_series(points, FUNDAMENTALS)
    hour_bounds = windows.filter(F.col("window_start").isNotNull()).select(
        *SERIES_KEY,
        _first_whole_hour().alias("first_wanted"),
        hour_number("window_end").alias("last_wanted"),
    )
    in_bounds = hour_number(TIMESTAMP).between(
        F.col("first_wanted"), F.col("last_wanted")
    )
    spans = (
        feed.hour_spans(points)
        .join(hour_bounds, SERIES_KEY)
        .select(
            *SERIES_KEY,
            F.greatest("first_hour", "first_wanted").alias("first_hour"),
            F.least("last_hour", "last_wanted").alias("last_hour"),
        )
    )
    deduplicated = feed.winning_points(
        lookup_join(points, hour_bounds, SERIES_KEY).filter(in_bounds)
    )
    return feed.hourly_means(deduplicated, spans).select(*POINT_KEY, VALUE)


def trimmed_rows(stored: DataFrame, added: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the out-of-range stored rows a sync drops. Only series with new rows are trimmed."""
    updated_series = added.select(SERIES_KEY).distinct()
    return lookup_join(
        outside_target_range(stored, zones), updated_series, SERIES_KEY, "left_semi"
    )


def target_ranges_to_trim(added: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each series with new rows and the target range that a sync trims it to."""
    range_columns = target_range_columns()
    return with_settings(
        added.select(SERIES_KEY).distinct(),
        zones.withColumns(range_columns),
        *range_columns,
    )


def trim_to_ranges(stored: DataFrame, ranges: DataFrame) -> DataFrame:
    """Filter each series to its range, keeping all rows of series that have no range."""
    is_retained = F.col("target_start").isNull() | _in_target_range()
    return (
        lookup_join(stored, ranges, SERIES_KEY, "left")
        .filter(is_retained)
        .select(stored.columns)
    )


def ingestion_modes(windows: DataFrame, pulled: DataFrame) -> DataFrame:
    """Add each window's ingestion mode. ``pulled`` has one row per timestamp received for it."""
    pulled_counts = pulled.groupBy(SERIES_KEY).agg(F.count("*").alias("window_stamps"))
    mode = (
        F.when(F.col("window_start").isNull(), CACHE_COMPLETE)
        .when(F.col("window_stamps") > 0, LIVE_PULL)
        .when(F.col("stored_max").isNotNull(), STALE_CACHE)
        .otherwise(NO_LIVE_OR_CACHE)
    )
    windows_with_counts = windows.join(pulled_counts, SERIES_KEY, "left").fillna(
        {"window_stamps": 0}
    )
    return windows_with_counts.withColumn("ingestion_mode", mode)


def source_modes(
    stored: DataFrame, points: DataFrame, fetch_log: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return each series' ingestion mode, with its timestamp counts and last request error."""
    pulled = requests.drop_stopped_prices(points_in_windows(points, windows), fetch_log)
    stored_counts = stored.groupBy(SERIES_KEY).agg(
        F.count_distinct(TIMESTAMP).alias("stored_stamps")
    )
    return (
        ingestion_modes(windows, pulled.select(POINT_KEY).distinct())
        .join(stored_counts, SERIES_KEY, "left")
        .join(requests.last_errors(fetch_log), SERIES_KEY, "left")
        .fillna({"stored_stamps": 0})
        .select(
            *SERIES_KEY,
            "stored_stamps",
            "window_stamps",
            "ingestion_mode",
            "last_error",
        )
    )


def revised_rows(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Return deduplicated feed data in the target ranges: prices as published, the rest hourly."""
    skew = Skew.of(points)

    def deduplicate_series(*series_names: str) -> DataFrame:
        partitioned = skew.deal(
            filter_series(points, series_names), SERIES_KEY, feed.winning_points
        )
        return feed.winning_points(partitioned)

    prices = deduplicate_series(PRICES)
    fundamentals = feed.hourly_means(deduplicate_series(*FUNDAMENTALS))
    columns = [*POINT_KEY, VALUE]
    return inside_target_range(
        prices.select(columns).union(fundamentals.select(columns)), zones
    )


def merge_actions(
    stored: DataFrame, incoming: DataFrame, row_count: int = 0
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, returning each point's old value, new value and action.

    If neither input has duplicate keys, map-side aggregation gains nothing. When their combined
    ``row_count`` is given, the rows are repartitioned by series before aggregating.
    """
    from_feed = F.col("from_feed")
    combined = stored.withColumn("from_feed", F.lit(False)).unionByName(
        incoming.withColumn("from_feed", F.lit(True))
    )
    combined = dealt(combined, SERIES_KEY, row_count) if row_count else combined
    is_incoming = F.max(from_feed)
    is_stored = F.max(~from_feed)
    previous_value = F.max(F.when(~from_feed, F.col(VALUE)))
    incoming_value = F.max(F.when(from_feed, F.col(VALUE)))
    action = (
        F.when(~is_stored, "INSERTED").when(is_incoming, "REPLACED").otherwise("KEPT")
    )
    return combined.groupBy(POINT_KEY).agg(
        F.when(is_incoming, incoming_value).otherwise(previous_value).alias(VALUE),
        previous_value.alias("previous_value"),
        action.alias("merge_action"),
    )


def filter_material_changes(actions: DataFrame) -> DataFrame:
    """Filter :func:`merge_actions` to inserts and value changes beyond the rounding tolerance."""
    current = F.col(VALUE)
    previous = F.col("previous_value")
    has_changed = (current.isNull() != previous.isNull()) | (
        F.abs(current - previous) > ROUNDING_TOLERANCE
    )
    return actions.filter((F.col("merge_action") == "INSERTED") | has_changed)
