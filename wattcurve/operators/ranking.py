"""Select the top N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcurve.functions.basic import ColumnOrName
from wattcurve.names import TIMESTAMP, ZONE

PLACE = "place"


def top_n_per_key(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per group, with their 1-based row number in ``place``.

    Spark applies the limit within each task before the shuffle, so even the largest group
    contributes at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn(PLACE, row_number).filter(F.col(PLACE) <= n)


def first_per_key(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    return top_n_per_key(df, group_keys, order_by, 1).drop(PLACE)


def latest_per_zone(df: DataFrame, n: int) -> DataFrame:
    """Return each zone's latest ``n`` rows by UTC timestamp; the most recent has ``place`` 1."""
    return top_n_per_key(df, [ZONE], [F.desc(TIMESTAMP)], n)
