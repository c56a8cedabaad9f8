"""The market calendar: local delivery days, peak hours, forecast origins, splits and folds.

The expressions read zone settings (time zone, date range, split end dates) from the row's columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattcurve.functions.basic import ColumnOrName, as_column
from wattcurve.functions.clock import at_hour, to_local, to_utc
from wattcurve.names import (
    HOLDOUT,
    HOUR_OF_DAY,
    LOCAL_DATE,
    LOCAL_TIME,
    TIMESTAMP,
    TRAIN,
    VALIDATION,
)

# First and last local hour of the peak product, on every day of the week.
PEAK_HOURS = (9, 19)
# Local hour at which the day-ahead auction closes on the day before delivery.
AUCTION_HOUR = 12
SATURDAY = 5

SPLIT_SETTINGS = ("train_end", "validation_end")


def local_columns() -> dict[str, Column]:
    """Return the local time and delivery date columns for the row's timestamp."""
    local_time = to_local(TIMESTAMP)
    return {LOCAL_TIME: local_time, LOCAL_DATE: F.to_date(local_time)}


def _cyclical_encoding(name: str, value: Column, period: int) -> dict[str, Column]:
    angle = value * (2 * math.pi) / period
    return {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}


def weekday_columns(weekday: Column) -> dict[str, Column]:
    """Return the day of week (Monday is 0) and the features derived from it."""
    return {
        "day_of_week": weekday,
        **_cyclical_encoding("day", weekday, 7),
        "is_weekend": (weekday >= SATURDAY).cast("int"),
    }


def calendar_columns() -> dict[str, Column]:
    """Return the local hour, weekday and month with their cyclical (sin/cos) encodings."""
    hour = F.hour(LOCAL_TIME)
    month = F.month(LOCAL_DATE)
    return {
        HOUR_OF_DAY: hour,
        **_cyclical_encoding("hour", hour, 24),
        **weekday_columns(F.weekday(LOCAL_DATE)),
        "month": month,
        **_cyclical_encoding("month", month, 12),
    }


def is_peak(local_hour: ColumnOrName) -> Column:
    return as_column(local_hour).between(*PEAK_HOURS)


def forecast_origin(delivery_date: ColumnOrName) -> Column:
    """Return the forecast cutoff in UTC: local noon on the day before delivery."""
    return to_utc(at_hour(F.date_sub(delivery_date, 1), AUCTION_HOUR))


def day_start(local_date: ColumnOrName) -> Column:
    """Return the UTC timestamp at which a local day starts."""
    return to_utc(at_hour(local_date))


def grid_columns() -> dict[str, Column]:
    """Return the first and last hour for which a zone is expected to have data."""
    return {
        "grid_start": at_hour("range_start"),
        "grid_end": to_utc(at_hour("range_end", 23)),
    }


def target_range_columns() -> dict[str, Column]:
    """Return the first and last timestamp to sync, extending the range to the end of its last month."""
    return {
        "target_start": at_hour("range_start"),
        "target_end": at_hour(F.last_day("range_end"), 23),
    }


def split_name() -> Column:
    """Assign the row to the train, validation or holdout split by its UTC date."""
    utc_date = F.to_date(TIMESTAMP)
    return (
        F.when(utc_date <= F.col("train_end"), TRAIN)
        .when(utc_date <= F.col("validation_end"), VALIDATION)
        .otherwise(HOLDOUT)
    )


def fold_columns(day: ColumnOrName) -> dict[str, Column]:
    """Return the fold bounds for a date: its calendar quarter, clipped to the validation period."""
    quarter_start = F.trunc(day, "quarter")
    quarter_end = F.last_day(F.add_months(quarter_start, 2))
    return {
        "fold_start": F.greatest(quarter_start, F.date_add("train_end", 1)),
        "fold_end": F.least(quarter_end, F.col("validation_end")),
    }
