"""Detect data skew: heavy zones that are too large for a single task.

Sums and counts are partially aggregated before the shuffle, so they tolerate skew. Row windows
and exact percentiles do not, so they use this module to find the zones that must be split.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.names import ZONE
from wattcurve.session import dealt, materialize

HEAVY_ZONE_ROWS_SETTING = "spark.wattcurve.heavyZoneRows"
HEAVY_ZONE_ROWS = 2_000_000
# With more heavy zones than this, their ids are not all collected and every zone is treated as heavy.
MAX_NAMED_ZONES = 2_000
# Chunks are much smaller than the threshold so that they distribute evenly across tasks.
_CHUNKS_AT_THRESHOLD = 16

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Skew:
    """Zone skew information, used to choose an execution strategy.

    ``is_heavy`` is a predicate matching the rows of heavy zones, or None if there are none.
    The heavy and light paths give the same result, so the choice only affects performance.
    ``row_count`` is the total across all zones, or 0 if the rows were not counted.
    """

    is_heavy: Column | None
    piece_rows: int
    row_count: int = 0

    @classmethod
    def of(cls, rows: DataFrame, weight: int = 1, most_rows: float = math.inf) -> Skew:
        """Measure skew in ``rows``, duplicates included, in one job reading only the zone column.

        Each input row may represent up to ``weight`` rows. The job is skipped if ``most_rows``, a
        known upper bound on rows per zone, rules out heavy zones.
        """
        threshold = int(
            rows.sparkSession.conf.get(HEAVY_ZONE_ROWS_SETTING, str(HEAVY_ZONE_ROWS))
        )
        chunk_size = max(threshold // _CHUNKS_AT_THRESHOLD, 1)
        if most_rows * weight <= threshold:
            return cls(None, chunk_size)
        zone_size = F.col("count") * weight
        heavy_zones = F.sort_array(
            F.collect_list(F.when(zone_size > threshold, F.col(ZONE)))
        )
        aggs = F.slice(heavy_zones, 1, MAX_NAMED_ZONES + 1), F.zeroifnull(
            F.sum(zone_size)
        )
        [(heavy_ids, row_count)] = rows.groupBy(ZONE).count().agg(*aggs).collect()
        if not heavy_ids:
            return cls(None, chunk_size, row_count)
        is_heavy = (
            F.lit(True)
            if len(heavy_ids) > MAX_NAMED_ZONES
            else F.col(ZONE).isin(heavy_ids)
        )
        return cls(is_heavy, chunk_size, row_count)

    def route(
        self, rows: DataFrame, light_func: Transform, heavy_func: Transform
    ) -> DataFrame:
        """Apply ``heavy_func`` to the rows of heavy zones and ``light_func`` to all others.

        With heavy zones the input is read several times, so it is materialized first.
        """
        if self.is_heavy is None:
            return light_func(rows)
        rows = materialize(rows, "routed-rows")
        return light_func(rows.filter(~self.is_heavy)).unionByName(
            heavy_func(rows.filter(self.is_heavy))
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by zone if no zone is heavy, so that later per-zone steps avoid a shuffle."""
        return dealt(rows, [ZONE], self.row_count) if self.is_heavy is None else rows

    def thinned(
        self, rows: DataFrame, deduplicate: Transform = DataFrame.distinct
    ) -> DataFrame:
        """Apply ``deduplicate`` to the rows of heavy zones, without first partitioning by zone."""
        if self.is_heavy is None:
            return rows
        return rows.filter(~self.is_heavy.eqNullSafe(True)).union(
            deduplicate(rows.filter(self.is_heavy))
        )

    def deal(
        self,
        rows: DataFrame,
        key: Sequence[str],
        deduplicate: Transform = DataFrame.distinct,
    ) -> DataFrame:
        """Deduplicate heavy zones, then repartition by ``key`` so per-key steps avoid a shuffle."""
        return dealt(self.thinned(rows, deduplicate), key, self.row_count)
