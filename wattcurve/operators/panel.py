"""Zone settings, stored time series, and the derived views that operators use as input."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcurve.functions.basic import explode_literals
from wattcurve.functions.calendar import (
    SPLIT_SETTINGS,
    grid_columns,
    local_columns,
    split_name,
)
from wattcurve.functions.clock import is_hour_aligned, add_hours
from wattcurve.names import (
    ALL_SERIES,
    HOUR_OF_DAY,
    LOCAL_TIME,
    MONTH,
    POINT_KEY,
    PRICES,
    SERIES,
    SERIES_KEY,
    SPLIT,
    TIMESTAMP,
    TARGET,
    TIME_ZONE,
    VALUE,
    ZONE,
)
from wattcurve.operators.lookup import lookup_join
from wattcurve.operators.skew import Skew


def with_settings(df: DataFrame, zones: DataFrame, *settings: str) -> DataFrame:
    """Filter to the given zones and add the requested zone settings.

    Inputs without a timestamp column are aggregates, with too few rows per zone to need salting.
    """
    settings_df = zones.select(ZONE, *settings)
    return (
        lookup_join(df, settings_df, [ZONE])
        if TIMESTAMP in df.columns
        else df.join(settings_df, ZONE)
    )


def filter_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    return with_settings(df, zones)


def with_local_time(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Filter to the given zones and add the local time and delivery date."""
    return (
        with_settings(df, zones, TIME_ZONE).withColumns(local_columns()).drop(TIME_ZONE)
    )


def with_split(
    df: DataFrame, zones: DataFrame, *splits: str, local: bool = False
) -> DataFrame:
    """Filter to the given zones and label each row's split, keeping only ``splits`` if given.

    If ``local`` is true, also add the local delivery date and hour of day using the same join.
    """
    settings = [*SPLIT_SETTINGS, TIME_ZONE] if local else SPLIT_SETTINGS
    labeled_df = with_settings(df, zones, *settings).withColumn(SPLIT, split_name())
    if local:
        localized_df = labeled_df.withColumns(local_columns())
        labeled_df = localized_df.withColumn(HOUR_OF_DAY, F.hour(LOCAL_TIME)).drop(
            LOCAL_TIME
        )
    filtered_df = (
        labeled_df.filter(F.col(SPLIT).isin(*splits)) if splits else labeled_df
    )
    return filtered_df.drop(*settings)


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    return df.filter(F.col(SPLIT).isin(*splits))


def with_month(df: DataFrame, delivery_col: str) -> DataFrame:
    return df.withColumn(MONTH, F.trunc(F.to_date(delivery_col), "month"))


def filter_series(df: DataFrame, series_names: Sequence[str]) -> DataFrame:
    return df.filter(F.col(SERIES).isin(*series_names))


def expand_per_series(
    zones: DataFrame, series_names: Sequence[str] = ALL_SERIES
) -> DataFrame:
    """Expand each row of ``zones`` to one row per series, whether or not the series has data."""
    return zones.withColumn(SERIES, explode_literals(series_names))


@dataclass(frozen=True)
class Panel:
    """Zone settings and stored series. The series may contain duplicates and unlisted zones."""

    zones: DataFrame
    series: DataFrame

    @cached_property
    def skew(self) -> Skew:
        """Data skew, measured once. Also an upper bound for data derived per stored timestamp."""
        return Skew.of(self.series)

    @cached_property
    def grids(self) -> DataFrame:
        """The zones with the start and end of their expected hourly grid."""
        return self.zones.withColumns(grid_columns())

    def on_grid(self, series_names: Sequence[str] | None = ALL_SERIES) -> DataFrame:
        """Return rows whose timestamp is exactly on their zone's hourly grid, including duplicates.

        If ``series_names`` is None, no series filter is applied.
        """
        series_df = (
            self.series
            if series_names is None
            else filter_series(self.series, series_names)
        )
        df = with_settings(series_df, self.grids, "grid_start", "grid_end")
        in_range = F.col(TIMESTAMP).between(F.col("grid_start"), F.col("grid_end"))
        return df.filter(in_range & is_hour_aligned(TIMESTAMP)).select(
            *POINT_KEY, VALUE
        )

    def fences(self, series_names: Sequence[str] = ALL_SERIES) -> DataFrame:
        """Return sentinel rows one hour before and one hour after each series' grid.

        Treating them as present lets leading and trailing gaps be detected like any other gap.
        """
        sentinels = F.array(add_hours("grid_start", -1), add_hours("grid_end", 1))
        return expand_per_series(self.grids, series_names).select(
            *SERIES_KEY, F.explode(sentinels).alias(TIMESTAMP)
        )

    def prices(self) -> DataFrame:
        """Return non-null prices as ``target``, including duplicates."""
        non_null_df = filter_series(self.series, [PRICES]).filter(
            F.col(VALUE).isNotNull()
        )
        return non_null_df.select(ZONE, TIMESTAMP, F.col(VALUE).alias(TARGET))

    def expected_series(self) -> DataFrame:
        """Return the key of every series expected for the configured zones."""
        return expand_per_series(self.zones.select(ZONE))
