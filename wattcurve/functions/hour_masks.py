"""Sets of hours within one UTC day, encoded as a bitmask in the low 24 bits of an integer.

Masks are aggregated with a bitwise OR, so checks built on them are unaffected by duplicate rows
and shuffle one row per day instead of one per hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattcurve.functions.basic import ColumnOrName, as_column
from wattcurve.functions.clock import HOURS_PER_DAY


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), position)


def hour_bit(timestamp: ColumnOrName) -> Column:
    """Return a mask with only the bit for the timestamp's hour set."""
    return _bit(F.hour(timestamp))


def hour_range_mask(
    day: ColumnOrName, first_hour: ColumnOrName, last_hour: ColumnOrName
) -> Column:
    """Return the mask of the day's hours within an inclusive range of hour numbers.

    The range must overlap the day.
    """
    midnight = as_column(day) * HOURS_PER_DAY
    start = F.greatest(as_column(first_hour) - midnight, F.lit(0))
    stop = F.least(as_column(last_hour) - midnight + 1, F.lit(HOURS_PER_DAY))
    return _bit(stop) - _bit(start)


def first_hour(day: ColumnOrName, mask: ColumnOrName) -> Column:
    """Return the earliest hour number in the mask, or null if the mask is empty."""
    mask = as_column(mask)
    position = F.bit_count(mask.bitwiseAND(-mask) - 1)
    return F.when(mask != 0, as_column(day) * HOURS_PER_DAY + position)


def last_hour(day: ColumnOrName, mask: ColumnOrName) -> Column:
    """Return the latest hour number in the mask, or null if the mask is empty."""
    mask = as_column(mask)
    return F.when(mask != 0, as_column(day) * HOURS_PER_DAY + F.length(F.bin(mask)) - 1)


def contiguous_ranges(day: ColumnOrName, mask: ColumnOrName) -> Column:
    """Return the mask's contiguous ranges as an array of (``first_hour``, ``last_hour``) structs."""
    mask = as_column(mask)
    range_starts = mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))

    def build_range(position: Column) -> Column:
        shifted = F.call_function("shiftright", mask, position)
        length = F.bit_count(shifted.bitwiseXOR(shifted + 1)) - 1
        first = as_column(day) * HOURS_PER_DAY + position
        return F.struct(
            first.alias("first_hour"), (first + length - 1).alias("last_hour")
        )

    positions = F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))
    return F.transform(
        F.filter(positions, lambda pos: F.getbit(range_starts, pos) == 1), build_range
    )
