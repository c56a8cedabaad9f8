"""Build the feature table: prices with their fundamentals, calendar features and lags."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from wattcurve.functions.basic import all_of, explode_literals, nan_to_null
from wattcurve.functions.calendar import (
    calendar_columns,
    forecast_origin,
    local_columns,
)
from wattcurve.functions.clock import (
    HOURS_PER_DAY,
    MICROS_PER_HOUR,
    epoch_micros,
    floor_hour,
    add_hours,
)
from wattcurve.names import (
    ALL_SERIES,
    LOAD,
    LOCAL_DATE,
    ORIGIN,
    PRICES,
    SERIES,
    SOLAR,
    SPLIT,
    SPLITS,
    TIMESTAMP,
    TARGET,
    TIME_ZONE,
    VALUE,
    WIND,
    ZONE,
)
from wattcurve.operators.filling import MAX_FILLED_ROWS
from wattcurve.operators.lookup import lookup_join
from wattcurve.operators.panel import Panel, filter_series, with_settings, with_split
from wattcurve.operators.skew import Skew
from wattcurve.operators.timeline import Timeline
from wattcurve.session import materialize

FEATURE_KEY = [ZONE, TIMESTAMP]
FEATURE_SCHEMA = """
    zone_id bigint, delivery_start_utc timestamp_ntz,
    delivery_start_local timestamp_ntz, delivery_date_local date, target double,
    load_forecast_mw double, wind_forecast_mw double, solar_forecast_mw double,
    hour_of_day int, hour_sin double, hour_cos double,
    day_of_week int, day_sin double, day_cos double,
    month int, month_sin double, month_cos double, is_weekend int,
    residual_load_mw double, renewable_share_pct double,
    da_price_lag_24h double, da_price_lag_168h double,
    forecast_origin_utc timestamp_ntz, feature_available_at_utc timestamp_ntz"""
FEATURE_COLUMNS = [field.split()[0] for field in FEATURE_SCHEMA.split(",")]

AVAILABLE_AT = "feature_available_at_utc"
FORECAST_COLUMNS = {
    LOAD: "load_forecast_mw",
    WIND: "wind_forecast_mw",
    SOLAR: "solar_forecast_mw",
}
DAY_LAG = "da_price_lag_24h"
WEEK_LAG = "da_price_lag_168h"
LAG_ROWS = {DAY_LAG: 24, WEEK_LAG: 168}

MODEL_INPUTS = [
    "hour_sin",
    "hour_cos",
    "day_sin",
    "day_cos",
    "month_sin",
    "month_cos",
    "is_weekend",
    *FORECAST_COLUMNS.values(),
    "residual_load_mw",
    "renewable_share_pct",
    *LAG_ROWS,
]
# Columns sourced from the stored series; all others are derived from these and the timestamp.
SERIES_COLUMNS = [TARGET, *FORECAST_COLUMNS.values(), *LAG_ROWS]


def supply_columns() -> dict[str, Column]:
    """Return expressions for residual load (net of wind and solar) and renewable share."""
    load, wind, solar = map(F.col, FORECAST_COLUMNS.values())
    return {
        "residual_load_mw": load - wind - solar,
        "renewable_share_pct": F.try_divide(100 * (wind + solar), load),
    }


def pivot_stored_series(series: DataFrame) -> DataFrame:
    """Pivot to one row per zone and timestamp, with a column for each of the four series.

    Pivoting first replaces three joins and leaves a quarter of the rows to shuffle and sort.
    Lags and fills still count each series' own rows: a stored row with a null value becomes NaN
    and counts toward the offset, while a missing row becomes null and is skipped.
    """
    value_or_nan = F.coalesce(VALUE, F.lit(math.nan))
    return (
        filter_series(series, ALL_SERIES)
        .groupBy(FEATURE_KEY)
        .agg(
            *(
                F.max(F.when(F.col(SERIES) == name, value_or_nan)).alias(name)
                for name in ALL_SERIES
            )
        )
    )


def input_timeline(pivoted: DataFrame, skew: Skew) -> Timeline:
    """Build a per-zone timeline with enough lookback in each series for the longest lag."""
    lookback_rows = max(LAG_ROWS.values())
    return Timeline.of(
        pivoted, [ZONE], skew, rows_back=lookback_rows, counted=ALL_SERIES
    )


def _series_columns(panel: Panel) -> DataFrame:
    """Compute ``SERIES_COLUMNS`` for every price timestamp."""
    timeline = input_timeline(pivot_stored_series(panel.series), panel.skew)

    def forward_fill(series: str) -> Column:
        lags = [
            timeline.known_lag(series, offset + 1) for offset in range(MAX_FILLED_ROWS)
        ]
        return reduce(F.nanvl, lags, F.col(series))

    columns = {
        TARGET: F.col(PRICES),
        **{name: forward_fill(series) for series, name in FORECAST_COLUMNS.items()},
        **{
            name: timeline.known_lag(PRICES, offset)
            for name, offset in LAG_ROWS.items()
        },
    }
    derived = timeline.derive(
        **{name: nan_to_null(column) for name, column in columns.items()}
    )
    return derived.result().filter(F.col(PRICES).isNotNull())


def price_timestamp_features(panel: Panel) -> DataFrame:
    """Build features for every stored price timestamp in listed zones, including null prices."""
    return (
        with_settings(_series_columns(panel), panel.zones, TIME_ZONE)
        .withColumns({**local_columns(), **supply_columns()})
        .withColumns({**calendar_columns(), ORIGIN: forecast_origin(LOCAL_DATE)})
        # Stored day-ahead forecasts have no publication time; assume availability at the origin.
        .withColumn(AVAILABLE_AT, F.col(ORIGIN))
        .select(FEATURE_COLUMNS)
    )


def feature_rows(panel: Panel, observation: Observation | None = None) -> DataFrame:
    """Build features for every non-null price. Lags are computed before null prices are dropped.

    If given, ``observation`` records row counts in the same pass: ``price_rows`` before the
    filter and ``feature_rows`` after it.
    """
    features = price_timestamp_features(panel)
    if observation is not None:
        metrics = F.count("*").alias("price_rows"), F.count(TARGET).alias(
            "feature_rows"
        )
        features = features.observe(observation, *metrics)
    return features.filter(F.col(TARGET).isNotNull())


def has_all_inputs() -> Column:
    """Return a predicate that is true when all model inputs are non-null.

    Calendar features are never null, and a non-null renewable share implies all three forecasts.
    """
    return all_of(
        F.col(name).isNotNull() for name in ["renewable_share_pct", *LAG_ROWS]
    )


def usable_rows(features: DataFrame, zones: DataFrame, *splits: str) -> DataFrame:
    """Return rows with all model inputs, labeled by split and optionally filtered to ``splits``."""
    return with_split(features.filter(has_all_inputs()), zones, *splits)


def split_counts(panel: Panel) -> DataFrame:
    """Count price timestamps, non-null prices and usable rows per zone and split."""
    usable_timestamp = F.when(
        F.col(TARGET).isNotNull() & has_all_inputs(), F.col(TIMESTAMP)
    )
    counts = (
        with_split(price_timestamp_features(panel), panel.zones)
        .withColumn("usable_stamp", usable_timestamp)
        .groupBy(ZONE, SPLIT)
        .agg(
            F.count("*").alias("price_rows"),
            F.count(TARGET).alias("feature_rows"),
            F.count("usable_stamp").alias("usable_rows"),
            F.min("usable_stamp").alias("first_utc"),
            F.max("usable_stamp").alias("last_utc"),
        )
    )
    return (
        panel.zones.select(ZONE, explode_literals(SPLITS).alias(SPLIT))
        .join(counts, [ZONE, SPLIT], "left")
        .fillna(0, ["price_rows", "feature_rows", "usable_rows"])
    )


def filter_since(df: DataFrame, starts: DataFrame) -> DataFrame:
    """Keep rows at or after ``since`` for each zone in ``starts``; a null ``since`` keeps all."""
    is_in_range = F.col("since").isNull() | (F.col(TIMESTAMP) >= F.col("since"))
    return with_settings(df, starts, "since").filter(is_in_range).drop("since")


def filter_since_with_lookback(series: DataFrame, starts: DataFrame) -> DataFrame:
    """Return the :func:`filter_since` rows plus the preceding rows needed for the longest lag."""
    history = with_settings(series, starts, "since").filter(
        F.col(TIMESTAMP) < F.col("since")
    )
    recency_rank = F.dense_rank().over(
        Window.partitionBy(ZONE, SERIES).orderBy(F.desc(TIMESTAMP))
    )
    lookback = history.withColumn("back", recency_rank).filter(
        F.col("back") <= max(LAG_ROWS.values())
    )
    return filter_since(series, starts).unionByName(lookback.drop("since", "back"))


def feature_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the INSERTED and UPDATED rows of ``after``, and the DELETED keys.

    A row that differs only in its calendar columns, e.g. after a time zone change, is REDATED.
    """
    structs = {
        "UPDATED": F.struct(*SERIES_COLUMNS),
        "REDATED": F.struct(*FEATURE_COLUMNS[2:]),
    }
    previous = before.select(
        *FEATURE_KEY, *(struct.alias(name) for name, struct in structs.items())
    )
    change_type = F.coalesce(
        F.when(F.col("UPDATED").isNull(), "INSERTED").when(
            F.col(TARGET).isNull(), "DELETED"
        ),
        *(F.when(F.col(name) != struct, name) for name, struct in structs.items()),
    )
    joined = after.join(previous, FEATURE_KEY, "full").withColumn(
        "change_type", change_type
    )
    return joined.filter(F.col("change_type").isNotNull()).drop(*structs)


def series_last_timestamps(panel: Panel) -> DataFrame:
    """Return each series' latest timestamp as ``last_stamp``, ignoring null prices."""
    is_eligible = (F.col(SERIES) != PRICES) | F.col(VALUE).isNotNull()
    by_series = (
        filter_series(panel.series, ALL_SERIES)
        .filter(is_eligible)
        .groupBy(ZONE, SERIES)
    )
    return materialize(
        by_series.agg(F.max(TIMESTAMP).alias("last_stamp")), "series-ends"
    )


def next_day_rows(
    panel: Panel, last_timestamps: DataFrame, landed_hours: DataFrame
) -> DataFrame:
    """Build unlabeled features for the 24 whole hours after each zone's last non-null price.

    Load, wind and solar are extended with ``landed_hours`` past :func:`series_last_timestamps`.
    """
    series = filter_series(panel.series, ALL_SERIES)
    is_price = F.col(SERIES) == PRICES
    next_hour = add_hours(floor_hour("last_stamp"), 1)
    starts = last_timestamps.filter(is_price).select(
        ZONE, SERIES, next_hour.alias("since")
    )

    is_newer = F.col("last_stamp").isNull() | (F.col(TIMESTAMP) > F.col("last_stamp"))
    stored = lookup_join(series, last_timestamps, [ZONE, SERIES]).filter(~is_newer)
    landed = lookup_join(landed_hours, last_timestamps, [ZONE, SERIES], "left").filter(
        is_newer & ~is_price
    )
    horizon = starts.withColumn(
        "hour", explode_literals(range(HOURS_PER_DAY))
    ).withColumns(
        {
            TIMESTAMP: add_hours("since", F.col("hour")),
            VALUE: F.lit(None).cast("double"),
        }
    )
    inputs = filter_since_with_lookback(
        stored.select(series.columns).union(landed.select(series.columns)), starts
    )
    extended = materialize(
        inputs.unionByName(horizon.select(series.columns)), "next-day-series"
    )
    return filter_since(price_timestamp_features(Panel(panel.zones, extended)), starts)


def lag_comparison(series: DataFrame, skew: Skew) -> DataFrame:
    """Compare row-based and time-based day and week lags for each price."""
    steps = list(LAG_ROWS.values())
    prices = filter_series(series, [PRICES]).select(
        ZONE, TIMESTAMP, F.col(VALUE).alias("price")
    )
    timeline = Timeline.of(
        prices,
        [ZONE],
        skew,
        rows_back=max(steps),
        days_back=max(steps) // HOURS_PER_DAY,
    )
    time_window = Window.partitionBy(*timeline.partition).orderBy("micros")

    def lag_by_hours(hours: int) -> Column:
        offset = -hours * MICROS_PER_HOUR
        return F.max("price").over(time_window.rangeBetween(offset, offset))

    row_lags = {f"row_lag_{step}": timeline.lag("price", step) for step in steps}
    time_lags = {f"time_lag_{step}h": lag_by_hours(step) for step in steps}
    lags_match = all_of(
        F.col(row_lag).eqNullSafe(F.col(time_lag))
        for row_lag, time_lag in zip(row_lags, time_lags)
    )
    lagged = timeline.derive(micros=epoch_micros(TIMESTAMP), **row_lags).derive(
        **time_lags
    )
    return lagged.result().drop("micros").withColumn("lags_differ", ~lags_match)
