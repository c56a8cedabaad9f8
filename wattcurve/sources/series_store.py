"""Storage for the price, load, wind and solar time series."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcurve.names import POINT_KEY, SERIES, TIMESTAMP, ZONE
from wattcurve.session import estimate_num_partitions
from wattcurve.sources.keyed_table import KeyedTable
from wattcurve.sources.tables import SCHEMAS
from wattcurve.sources.workspace import Workspace

SERIES_STORE = "store/series"


def by_zone_and_series(
    rows: DataFrame,
    within: Sequence[str] = (),
    row_count: int = 0,
    resolve: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Range-partition and sort by zone, series and UTC timestamp; duplicate keys fail the job.

    Files hold contiguous key ranges, which enables data skipping by zone and spreads a long series
    across tasks. The uniqueness check reuses the sort and fails before anything is committed.
    The ``within`` columns lead the sort order and must be derived from the timestamp.
    ``row_count`` is used to bound partition size. ``resolve`` can drop rows after the shuffle has
    co-located those with the same key.
    """
    sort_columns = [*within, *POINT_KEY]
    row_number = F.row_number().over(
        Window.partitionBy(*sort_columns).orderBy(TIMESTAMP)
    )
    error_message = F.concat_ws(
        " ", F.lit("Repeated UTC stamp in zone"), ZONE, SERIES, TIMESTAMP
    )
    num_partitions = estimate_num_partitions(rows.sparkSession, row_count)
    partitioned_df = (
        rows.repartitionByRange(num_partitions, *sort_columns)
        if num_partitions
        else rows.repartitionByRange(*sort_columns)
    )
    return (
        (resolve(partitioned_df) if resolve else partitioned_df)
        .withColumn("copy_number", row_number)
        .filter(F.assert_true(F.col("copy_number") == 1, error_message).isNull())
        .drop("copy_number")
        .sortWithinPartitions(sort_columns)
    )


def get_series_store(workspace: Workspace, seed_df: DataFrame) -> KeyedTable:
    """Return the workspace's series table: ``seed_df`` with all synced changes applied."""
    return KeyedTable(
        workspace.spark,
        workspace.path(SERIES_STORE),
        SCHEMAS["hourly_series"],
        POINT_KEY,
        seed=seed_df,
        layout=by_zone_and_series,
    )
