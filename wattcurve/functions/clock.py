"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Unlike ``date_trunc`` and ``date_format``, these functions do not depend on the session time zone.
Hour and day numbers are counted from the Unix epoch (1970-01-01 00:00).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattcurve.functions.basic import ColumnOrName, as_column
from wattcurve.names import TIME_ZONE

HOURS_PER_DAY = 24
MICROS_PER_HOUR = 3_600_000_000

# ISO date and time separated by T or a space, with an optional Z or UTC offset.
ISO_INSTANT = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?\z"
)
_SECONDS_FORMAT_LENGTH = len("YYYY-MM-DD HH:MM:SS")
_MICROS_FORMAT_LENGTH = len("YYYY-MM-DD HH:MM:SS.ffffff")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return F.call_function(
        "div", as_column(timestamp) - _epoch(), F.expr("INTERVAL 1 MICROSECOND")
    )


def from_epoch_micros(micros: Column) -> Column:
    return _epoch() + F.expr("INTERVAL 1 MICROSECOND") * micros


def day_number(timestamp: ColumnOrName) -> Column:
    return F.unix_date(F.to_date(timestamp))


def hour_number(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to hours since the epoch, rounded down."""
    return day_number(timestamp) * HOURS_PER_DAY + F.hour(timestamp)


def hour_start(epoch_hour: ColumnOrName) -> Column:
    """Convert hours since the epoch to the timestamp at the start of that hour."""
    return add_hours(_epoch(), as_column(epoch_hour))


def floor_hour(timestamp: ColumnOrName) -> Column:
    return hour_start(hour_number(timestamp))


def is_hour_aligned(timestamp: ColumnOrName) -> Column:
    return epoch_micros(timestamp) % MICROS_PER_HOUR == 0


def add_hours(timestamp: ColumnOrName, hours: Column | int) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours), timestamp)


def at_hour(day: ColumnOrName, hour: int = 0) -> Column:
    """Return the timestamp for the given wall-clock hour on a date."""
    midnight = as_column(day).cast("timestamp_ntz")
    return add_hours(midnight, hour) if hour else midnight


def to_local(timestamp: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local time in the row's time zone."""
    return F.convert_timezone(F.lit("UTC"), F.col(TIME_ZONE), timestamp)


def to_utc(local_time: ColumnOrName) -> Column:
    """Convert local time to UTC, resolving ambiguous DST times to the earlier instant."""
    return F.convert_timezone(F.col(TIME_ZONE), F.lit("UTC"), local_time)


def format_utc(timestamp: ColumnOrName) -> Column:
    """Format as ``YYYY-MM-DD HH:MM:SS+00:00``, with six fractional digits unless all are zero."""
    text = as_column(timestamp).cast("string")
    padded = F.when(
        F.length(text) > _SECONDS_FORMAT_LENGTH,
        F.rpad(text, _MICROS_FORMAT_LENGTH, "0"),
    )
    return F.concat(padded.otherwise(text), F.lit("+00:00"))


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ``ISO_INSTANT`` to a UTC timestamp; return null for other formats or invalid dates."""
    text = as_column(text)
    local_time = F.substring(text, 1, _SECONDS_FORMAT_LENGTH).try_cast("timestamp_ntz")
    offset = F.substring(text, _SECONDS_FORMAT_LENGTH + 1, len("+HH:MM"))
    offset_minutes = F.when(
        F.length(offset) > 1,
        F.substring(offset, 2, 2).try_cast("int") * 60
        + F.substring(offset, 5, 2).try_cast("int"),
    ).otherwise(0)
    minutes_to_utc = F.when(offset.startswith("-"), offset_minutes).otherwise(
        -offset_minutes
    )
    return F.when(
        text.rlike(ISO_INSTANT), F.timestamp_add("MINUTE", minutes_to_utc, local_time)
    )
