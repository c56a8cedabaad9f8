"""Jobs that plan requests, land responses and sync the series store."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcurve.names import (
    ALL_SERIES,
    FUNDAMENTALS,
    LOCAL_DATE,
    LOCAL_TIME,
    POINT_KEY,
    PRICES,
    SERIES,
    SERIES_KEY,
    VALUE,
)
from wattcurve.operators import feed, legacy, localize, replay, requests, sync
from wattcurve.operators.panel import filter_series, with_local_time, with_settings
from wattcurve.run import RunContext
from wattcurve.session import run_concurrently
from wattcurve.sources import fetching, market_data, tables
from wattcurve.sources.keyed_table import VERSION
from wattcurve.sources.series_store import by_zone_and_series

IMPORTED_CACHE = "ingestion/imported_cache"
HIGH_WATERMARKS = "store/latest_stamps"
_HIGH_WATERMARKS_SCHEMA = "zone_id bigint, series string, stored_max timestamp_ntz"


def _load_high_watermarks(run: RunContext) -> DataFrame:
    """Load the last sync's high watermarks, or recompute them if the series have since changed."""
    if run.workspace.note(HIGH_WATERMARKS) == run.series_basis():
        return run.workspace.load(HIGH_WATERMARKS, _HIGH_WATERMARKS_SCHEMA)
    return sync.latest_stamps(run.store.read(with_copies=True))


def _windows(run: RunContext) -> DataFrame:
    return sync.missing_windows(_load_high_watermarks(run), run.zones)


def _materialize_missing_windows(run: RunContext) -> DataFrame:
    """Materialize the missing windows so Spark has size statistics when joining the feed."""
    return run.workspace.save("ingestion/windows", _windows(run))


def run_fetch_stage(run: RunContext, source: market_data.Source) -> DataFrame:
    """Fetch every missing window, land the responses, and return the log of request attempts."""
    return fetch_windows(run, _windows(run), source)


def fetch_windows(
    run: RunContext, windows: DataFrame, source: market_data.Source
) -> DataFrame:
    """Like :func:`run_fetch_stage`, but fetch the given windows, e.g. for another store."""
    plan = with_settings(
        requests.request_plan(windows, run.zones), run.zones, "area_code"
    )
    first_id = tables.next_id(
        run.landed("fetch_log", missing_ok=True), "request_id", "pull_id"
    )
    attempts = fetching.send_requests(plan, source, run.settings.feed, first_id)
    attempts = run.workspace.save_bulky("ingestion/last_pull", attempts)
    # Write the log first so request IDs are not reused if the job fails between the two writes.
    run.land("fetch_log", fetching.build_request_log(attempts))
    run.land("feed_points", fetching.extract_feed_points(attempts))
    return fetching.build_request_log(attempts)


def landed_rows_in_windows(
    run: RunContext, windows: DataFrame, names: Sequence[str] = ALL_SERIES
) -> DataFrame:
    """Build new rows for the named series from landed points within the missing windows."""
    points = run.landed("feed_points", missing_ok=True)
    dfs = []
    if PRICES in names:
        dfs.append(
            sync.new_prices(points, run.landed("fetch_log", missing_ok=True), windows)
        )
    if set(names) & set(FUNDAMENTALS):
        dfs.append(sync.new_fundamentals(points, windows))
    return reduce(DataFrame.unionByName, dfs)


def report_unfilled_windows(
    run: RunContext, windows: DataFrame, new_df: DataFrame
) -> None:
    """Report series that remain stale as warnings and series with no data as errors."""
    modes = sync.ingestion_modes(windows, new_df).select(
        *SERIES_KEY, "stored_max", "ingestion_mode"
    )
    stale_series = modes.filter(F.col("ingestion_mode") == sync.STALE_CACHE)
    missing_series = modes.filter(F.col("ingestion_mode") == sync.NO_LIVE_OR_CACHE)
    run_concurrently(
        run.spark,
        lambda: run.workspace.report("stale_series", stale_series, logging.WARNING),
        lambda: run.workspace.report("series_without_data", missing_series),
    )


def run_sync_stage(run: RunContext, names: Sequence[str] = ALL_SERIES) -> None:
    """Merge landed data for the missing windows of the named series into the store.

    Only new and trimmed rows are written, in one atomic merge. A series with no usable landed
    data is left unchanged and reported. High watermarks are saved for the new store version, so
    the next windows can be computed without scanning the store.
    """
    workspace = run.workspace
    source_state = run.series_basis()
    stored_df = run.store.read(with_copies=True)
    all_windows = _materialize_missing_windows(run)
    windows = filter_series(all_windows, names)
    new_df = workspace.save(
        "ingestion/last_added", landed_rows_in_windows(run, windows, names)
    )

    workspace.save_note(HIGH_WATERMARKS)
    run_concurrently(
        run.spark,
        lambda: run.store.merge(
            new_df, sync.trimmed_rows(stored_df, new_df, run.zones)
        ),
        lambda: workspace.save(
            HIGH_WATERMARKS, sync.advance_high_watermarks(all_windows, new_df)
        ),
        lambda: report_unfilled_windows(run, windows, new_df),
    )
    workspace.save_note(
        HIGH_WATERMARKS, **source_state | {"store_version": run.store.version}
    )


def _synced_rows(run: RunContext, names: Sequence[str]) -> DataFrame:
    run_sync_stage(run, names)
    synced_df = with_local_time(
        filter_series(run.store.read(with_version=True), names), run.zones
    )
    is_new = F.col(VERSION) == run.store.version
    return synced_df.select(
        *POINT_KEY, LOCAL_TIME, LOCAL_DATE, VALUE, is_new.alias("is_new")
    )


def sync_prices(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Sync landed prices for each zone's missing window and return all stored prices."""
    return _synced_rows(RunContext(spark, data_dir, **options), [PRICES]).drop(SERIES)


def sync_load_wind_solar(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Sync missing load, wind and solar hours and return all stored rows for those series."""
    return _synced_rows(RunContext(spark, data_dir, **options), FUNDAMENTALS)


def upsert_revisions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Backfill the store from the full feed to apply revisions and fill gaps."""
    run = RunContext(spark, data_dir, **options)
    stored_df = filter_series(run.store.read(with_copies=True), ALL_SERIES)
    revised_df = sync.revised_rows(run.landed("feed_points"), run.zones)
    merged_df = run.store.merge(
        revised_df, sync.outside_target_range(stored_df, run.zones)
    )
    return sync.merge_actions(sync.inside_target_range(stored_df, run.zones), merged_df)


def replay_price_syncs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rebuild the stored prices by replaying one sync per pull, and return the added rows."""
    run = RunContext(spark, data_dir, **options)
    windows = filter_series(_materialize_missing_windows(run), [PRICES])
    new_df = replay.replay_prices(run.landed("feed_points"), windows)
    new_df = run.workspace.save("ingestion/replayed_prices", new_df)
    run.store.merge(new_df.withColumn(SERIES, F.lit(PRICES)))
    return new_df


def missing_windows(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the time range the next pull must request, per zone and series."""
    return _windows(RunContext(spark, data_dir, **options))


def source_modes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Classify each series as complete, extendable, stale or missing."""
    run = RunContext(spark, data_dir, **options)
    points = run.landed("feed_points")
    fetch_log = run.landed("fetch_log")
    stored_df = run.store.read(with_copies=True)
    return sync.source_modes(
        stored_df, points, fetch_log, _materialize_missing_windows(run)
    )


def request_plan(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Plan the monthly and yearly requests that cover all missing windows."""
    run = RunContext(spark, data_dir, **options)
    return requests.request_plan(_windows(run), run.zones)


def fetch_chunks_with_retry(
    spark: SparkSession,
    data_dir: str,
    source: market_data.Source | None = None,
    **options,
) -> DataFrame:
    """Send the planned requests with retries, land the responses and return every attempt."""
    run = RunContext(spark, data_dir, **options)
    source = source or market_data.create_source(run.settings.feed)
    if source is None:
        raise ValueError(
            f"Fetching needs a feed endpoint and {market_data.TOKEN_VARIABLE}."
        )
    return run_fetch_stage(run, source)


def chunk_outcomes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the final status of each requested chunk after retries."""
    return requests.chunk_outcomes(
        RunContext(spark, data_dir, **options).landed("fetch_log")
    )


def merge_pull_chunks(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Merge each pull's overlapping chunks into one series, deduplicated by timestamp."""
    return feed.merge_chunks(
        RunContext(spark, data_dir, **options).landed("feed_points")
    )


def hourly_resample(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Resample landed load, wind and solar forecasts to means on a continuous hourly grid."""
    run = RunContext(spark, data_dir, **options)
    hourly_df = feed.resample_to_hours(
        filter_series(run.landed("feed_points"), FUNDAMENTALS)
    )
    return with_local_time(hourly_df, run.zones).select(
        *POINT_KEY, LOCAL_TIME, VALUE, "points"
    )


def localize_responses(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Convert local-time responses to UTC, quarantining those with unresolvable timestamps."""
    run = RunContext(spark, data_dir, **options)
    points = localize.localize(run.table("local_responses"), run.zones)
    points = run.workspace.save("ingestion/localized_points", points)
    run.workspace.report("rejected_responses", localize.rejected_responses(points))
    return localize.accepted_points(points)


def import_validated_cache(
    run: RunContext, validated_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Import valid rows and report rejects; return saved validation results and imported rows."""
    workspace = run.workspace
    validated_df = workspace.save("ingestion/examined_cache", validated_df)
    accepted_df = by_zone_and_series(legacy.imported_rows(validated_df, run.zones))
    imported_df, *_ = run_concurrently(
        run.spark,
        lambda: workspace.save(IMPORTED_CACHE, accepted_df),
        lambda: workspace.report(
            "rejected_cache_files", legacy.rejected_files(validated_df)
        ),
        lambda: workspace.report(
            "rejected_cache_rows", legacy.rejected_rows(validated_df)
        ),
    )
    return validated_df, imported_df


def import_legacy_cache(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Migrate legacy cache files to the UTC-keyed schema, quarantining unparseable data."""
    run = RunContext(spark, data_dir, **options)
    cache = legacy.with_value_column(run.table("legacy_cache"))
    _, imported_df = import_validated_cache(
        run, legacy.validate_cache_rows(cache, run.zones)
    )
    return imported_df
