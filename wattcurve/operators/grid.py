"""Generate hourly and daily delivery grids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.functions.calendar import (
    SPLIT_SETTINGS,
    calendar_columns,
    day_start,
    forecast_origin,
    grid_columns,
    is_peak,
    split_name,
)
from wattcurve.functions.clock import day_number, hour_number, hour_start, to_local
from wattcurve.names import (
    HOUR_OF_DAY,
    LOCAL_DATE,
    LOCAL_TIME,
    ORIGIN,
    SPLIT,
    TIMESTAMP,
    TIME_ZONE,
    ZONE,
)
from wattcurve.session import get_parallelism

_BLOCK_SIZE = 512


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Explode each zone's row into one row per integer from ``first`` through ``last``, if any.

    Ranges are split into blocks and repartitioned before exploding, so a long range does not
    overload a single task.
    """
    block_end = F.least(F.col("block_start") + (_BLOCK_SIZE - 1), F.col("range_last"))
    return (
        df.filter(first <= last)
        .withColumn("range_last", last)
        .withColumn(
            "block_start",
            F.explode(F.sequence(first, "range_last", F.lit(_BLOCK_SIZE))),
        )
        .repartition(get_parallelism(df.sparkSession), ZONE, "block_start")
        .withColumn(output_col, F.explode(F.sequence("block_start", block_end)))
        .drop("block_start", "range_last")
    )


def explode_hours(df: DataFrame) -> DataFrame:
    """Explode the inclusive ``first_hour`` to ``last_hour`` number range into hourly timestamps."""
    hours = explode_range(df, F.col("first_hour"), F.col("last_hour"), "hour")
    return hours.withColumn(TIMESTAMP, hour_start("hour")).drop(
        "hour", "first_hour", "last_hour"
    )


def build_delivery_days(zones: DataFrame) -> DataFrame:
    """Build one row per zone and local day, with the day's length and first and last grid hour."""
    first_day = day_number(to_local("grid_start"))
    last_day = F.unix_date("range_end")
    return (
        explode_range(
            zones.withColumns(grid_columns()), first_day, last_day, "local_day"
        )
        .withColumn(LOCAL_DATE, F.date_from_unix_date("local_day"))
        .withColumn("opens", hour_number(day_start(LOCAL_DATE)))
        .withColumn("closes", hour_number(day_start(F.date_add(LOCAL_DATE, 1))))
        .select(
            ZONE,
            TIME_ZONE,
            *SPLIT_SETTINGS,
            LOCAL_DATE,
            (F.col("closes") - F.col("opens")).alias("hours_in_day"),
            F.greatest("opens", hour_number("grid_start")).alias("first_hour"),
            F.least(F.col("closes") - 1, hour_number("grid_end")).alias("last_hour"),
        )
        .filter(F.col("first_hour") <= F.col("last_hour"))
    )


def delivery_calendar(zones: DataFrame) -> DataFrame:
    """Build one row per zone and expected hour, with local calendar, forecast origin and split."""
    return (
        build_delivery_days(zones)
        .withColumn(ORIGIN, forecast_origin(LOCAL_DATE))
        .withColumn("hour", F.explode(F.sequence("first_hour", "last_hour")))
        .withColumn(TIMESTAMP, hour_start("hour"))
        .withColumn(LOCAL_TIME, to_local(TIMESTAMP))
        .withColumns(calendar_columns())
        .select(
            ZONE,
            TIMESTAMP,
            LOCAL_TIME,
            LOCAL_DATE,
            HOUR_OF_DAY,
            "day_of_week",
            "month",
            "is_weekend",
            is_peak(HOUR_OF_DAY).alias("is_peak"),
            "hours_in_day",
            ORIGIN,
            split_name().alias(SPLIT),
        )
    )
