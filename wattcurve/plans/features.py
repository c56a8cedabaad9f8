"""Jobs that build, refresh and audit the model features."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattcurve.names import ORIGIN, TIMESTAMP, TIME_ZONE, ZONE
from wattcurve.operators import availability, features, filling, grid, leakage, scenario
from wattcurve.operators.features import FEATURE_KEY, FEATURE_SCHEMA, SERIES_COLUMNS
from wattcurve.operators.panel import Panel
from wattcurve.operators.point_in_time import as_known_at_origin
from wattcurve.operators.skew import Skew
from wattcurve.plans.ingestion import run_sync_stage
from wattcurve.run import RunContext
from wattcurve.session import run_concurrently
from wattcurve.sources import tables
from wattcurve.sources.keyed_table import KeyedTable

logger = logging.getLogger(__name__)

FEATURE_TABLE = "features/table"
LAST_CHANGES = "features/last_changes"
AVAILABILITY = "features/availability"
AT_ORIGIN = "features/at_origin"
ROW_COUNTS = "reports/feature_row_counts"
# Source state the table was built from: the input versions and each zone's time zone.
SOURCE_STATE = "features/basis"
SOURCE_STATE_ZONES = "features/basis_zones"


def feature_table(run: RunContext) -> KeyedTable:
    return KeyedTable(
        run.spark, run.workspace.path(FEATURE_TABLE), FEATURE_SCHEMA, FEATURE_KEY
    )


def _report_row_counts(run: RunContext, price_rows: int, feature_rows: int) -> None:
    dropped_rows = price_rows - feature_rows
    logger.info("Dropped %d of %d rows for lack of a price", dropped_rows, price_rows)
    schema = "price_rows bigint, feature_rows bigint, dropped_rows bigint"
    report = tables.create_small_dataframe(
        run.spark, [(price_rows, feature_rows, dropped_rows)], schema
    )
    run.workspace.save(ROW_COUNTS, report, "json")


def run_feature_stage(run: RunContext) -> DataFrame:
    """Rebuild the feature table and, in the same pass, count rows dropped for a missing price."""
    source_state = run.series_basis()
    workspace = run.workspace
    observation = Observation()
    series = (
        run.store.read(with_copies=True)
        if source_state["store_version"]
        else run.series
    )
    features_df = leakage.assert_no_leakage(
        features.feature_rows(Panel(run.zones, series), observation)
    )
    workspace.save_note(SOURCE_STATE)
    saved_df, _ = run_concurrently(
        run.spark,
        lambda: feature_table(run).replace(features_df),
        lambda: workspace.save(SOURCE_STATE_ZONES, run.zones.select(ZONE, TIME_ZONE)),
    )
    workspace.save_note(SOURCE_STATE, **source_state)
    _report_row_counts(run, **observation.get)
    return saved_df


def _find_stale_zones(
    run: RunContext, previous_state: dict, current_state: dict
) -> DataFrame:
    """Return zones whose features may be stale from ``since`` onward; null means all history."""
    null_since = F.lit(None).cast("timestamp_ntz").alias("since")
    if (
        not previous_state
        or previous_state["given_series"] != current_state["given_series"]
    ):
        existing_zones = feature_table(run).read().select(ZONE)
        return (
            run.zones.select(ZONE)
            .union(existing_zones)
            .distinct()
            .select(ZONE, null_since)
        )
    previous_zones = run.workspace.load(SOURCE_STATE_ZONES)
    current_zones = run.zones.select(ZONE, TIME_ZONE)
    changed_zones = (
        previous_zones.union(current_zones)
        .groupBy(ZONE, TIME_ZONE)
        .count()
        .filter(F.col("count") == 1)
    )
    merged_keys = run.store.keys_merged_since(previous_state["store_version"]).select(
        ZONE, TIMESTAMP
    )
    since = F.when(F.count("since") == F.count("*"), F.min("since"))
    return (
        changed_zones.select(ZONE, null_since)
        .union(merged_keys)
        .groupBy(ZONE)
        .agg(since.alias("since"))
    )


def _update_features(run: RunContext) -> DataFrame:
    """Recompute potentially stale features, then merge and return the changed rows."""
    table = feature_table(run)
    workspace = run.workspace
    source_state = run.series_basis()
    stale_zones = _find_stale_zones(run, workspace.note(SOURCE_STATE), source_state)
    stale_zones = workspace.save("features/outdated_zones", stale_zones)
    input_series = features.filter_since_with_lookback(
        run.store.read(with_copies=True), stale_zones
    )
    input_series = workspace.save("features/recomputed_from", input_series)
    recomputed_df = leakage.assert_no_leakage(
        features.feature_rows(Panel(run.zones, input_series))
    )
    old_df, new_df = (
        features.filter_since(df, stale_zones) for df in (table.read(), recomputed_df)
    )
    changes = workspace.save(LAST_CHANGES, features.feature_changes(old_df, new_df))

    is_deleted = F.col("change_type") == "DELETED"
    workspace.save_note(SOURCE_STATE)
    run_concurrently(
        run.spark,
        lambda: table.merge(changes.filter(~is_deleted), changes.filter(is_deleted)),
        lambda: workspace.save(SOURCE_STATE_ZONES, run.zones.select(ZONE, TIME_ZONE)),
    )
    workspace.save_note(SOURCE_STATE, **source_state)
    return changes


def _existing_table(run: RunContext) -> KeyedTable:
    table = feature_table(run)
    if table.version:
        table.check_layout()
    else:
        run_feature_stage(run)
    return table


def load_feature_table(run: RunContext) -> KeyedTable:
    """Load the feature table and validate its schema, building or updating it first if needed."""
    table = _existing_table(run)
    if run.workspace.note(SOURCE_STATE) != run.series_basis():
        logger.warning(
            "Series or zones have changed, so the feature table is updated first."
        )
        _update_features(run)
    return table


def build_features(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Join prices with filled fundamentals, add calendar and lags, and write the feature table."""
    return run_feature_stage(RunContext(spark, data_dir, **options))


def refresh_features(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Sync the series, incrementally update the feature table, and return the changed values.

    A zone is recomputed from its earliest synced change, or in full if it was added or removed or
    its time zone changed. If the input series have changed, all zones are recomputed in full. Only
    changed rows are written.
    """
    run = RunContext(spark, data_dir, **options)
    _existing_table(run)
    run_sync_stage(run)
    changes = _update_features(run).filter(F.col("change_type") != "REDATED")
    return changes.select(*FEATURE_KEY, "change_type", *SERIES_COLUMNS)


def delivery_calendar(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each zone's hourly grid with local calendar, peak flag, forecast origin and split."""
    return grid.delivery_calendar(RunContext(spark, data_dir, **options).zones)


def bounded_forward_fill(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forward-fill load, wind and solar over at most two consecutive null rows."""
    series = RunContext(spark, data_dir, **options).series
    return filling.forward_fill(series, Skew.of(series))


def fill_short_gaps_on_grid(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Align load, wind and solar to the hourly grid, filling only gaps of up to two hours."""
    return filling.fill_short_holes(RunContext(spark, data_dir, **options).panel)


def price_lag_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Flag where gaps or extra rows make the model's row-based lags differ from time-based lags."""
    series = RunContext(spark, data_dir, **options).series
    return features.lag_comparison(series, Skew.of(series))


def leakage_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Flag delivery days whose fundamentals were published after the forecast origin."""
    run = RunContext(spark, data_dir, **options)
    return leakage.publication_audit(run.landed("feed_points"), run.zones)


def _save_availability(run: RunContext) -> DataFrame:
    availability_df = availability.input_availability(
        run.panel, run.landed("feed_points")
    )
    return run.workspace.save(AVAILABILITY, availability_df)


def without_hindsight(run: RunContext, rows: DataFrame) -> DataFrame:
    """Return the run's feature rows as of their forecast origins, based on the landed feed."""
    fundamentals = leakage.fundamentals_at_origin(run.landed("feed_points"), run.zones)
    return as_known_at_origin(
        rows, _save_availability(run), fundamentals, run.panel.skew
    )


def feature_availability(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Look up when each feature input was published and flag those after the forecast origin.

    Publication times are written alongside the feature table, with each input's source timestamp.
    A zone with late rows is reported as an error without blocking other zones.
    """
    run = RunContext(spark, data_dir, **options)
    availability_df = _save_availability(run)
    run.workspace.report(
        "zones_with_leakage", availability.leaking_zones(availability_df)
    )
    return availability_df.drop(*availability.SOURCE_COLUMNS)


def point_in_time_features(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write a copy of the feature table with late inputs as of their forecast origin.

    An input with no value published by the origin becomes null. The result contains the
    series-derived columns; the saved table also includes the calendar columns.
    """
    run = RunContext(spark, data_dir, **options)
    features_df = without_hindsight(run, features.feature_rows(run.panel))
    saved_df = run.workspace.save(AT_ORIGIN, features_df.drop("as_stored"))
    output_columns = [
        *SERIES_COLUMNS,
        *features.supply_columns(),
        "late_inputs",
        "lacking_inputs",
    ]
    return saved_df.select(*FEATURE_KEY, ORIGIN, *output_columns)


def fundamentals_as_of_origin(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return hourly fundamentals as of each forecast origin, for leakage-free backtests."""
    run = RunContext(spark, data_dir, **options)
    return leakage.fundamentals_at_origin(run.landed("feed_points"), run.zones)


def chronological_splits(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count each zone's train, validation and holdout rows, before and after filtering."""
    return features.split_counts(RunContext(spark, data_dir, **options).panel)


def scenario_feature_rows(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Repeat each zone's latest 24 feature rows over the next 30 days."""
    run = RunContext(spark, data_dir, **options)
    return scenario.scenario_inputs(features.feature_rows(run.panel), run.zones)
