"""Exact row windows over series of any size.

Lags, fills and rolling statistics count rows, not hours, so no fixed time overlap is guaranteed
to contain the rows they need: a gap may be months long. A heavy series is therefore split into
chunks by its actual daily row counts, and each chunk overlaps exactly the earlier days that its
lookback requires. Series of light zones are not split and cost a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattcurve.functions.basic import ColumnOrName
from wattcurve.functions.clock import day_number
from wattcurve.names import TIMESTAMP
from wattcurve.operators.skew import Skew

# Sequential row index within a timeline. Only differences between positions are meaningful.
POSITION = "position"
_CHUNK = "piece"
_IS_OVERLAP = "is_borrowed"


class _Lookback(NamedTuple):
    rows: int
    days: int
    counted: Sequence[str]


@dataclass(frozen=True)
class Timeline:
    """Time series in UTC order, one row per timestamp, prepared for lookback windows."""

    rows: DataFrame
    partition: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        skew: Skew,
        *,
        rows_back: int,
        days_back: int = 0,
        counted: Sequence[str] = (TIMESTAMP,),
    ) -> Timeline:
        """Build a timeline with one ordered series per ``key``, which must include the zone.

        Rows with the same key and timestamp must be exact duplicates; one is kept. Windows may look
        back ``days_back`` days, or ``rows_back`` non-null rows of each ``counted`` column.
        """
        if skew.is_heavy is None:
            timeline = cls(
                skew.gather(df).withColumn(_IS_OVERLAP, F.lit(False)), tuple(key)
            )
        else:
            single_chunk_columns = {
                _CHUNK: F.lit(0).cast("bigint"),
                _IS_OVERLAP: F.lit(False),
            }
            lookback = _Lookback(rows_back, days_back, counted)
            chunked = skew.route(
                df,
                lambda light_df: light_df.withColumns(single_chunk_columns),
                lambda heavy_df: _split_with_overlap(
                    heavy_df.distinct(), key, skew.piece_rows, lookback
                ),
            )
            timeline = cls(chunked, (*key, _CHUNK))
        is_duplicate = timeline.lag(TIMESTAMP, 1).eqNullSafe(F.col(TIMESTAMP))
        helper_columns = {
            "is_copy": is_duplicate,
            POSITION: F.dense_rank().over(timeline.window),
        }
        deduplicated = timeline.rows.withColumns(helper_columns).filter(
            ~F.col("is_copy")
        )
        return replace(timeline, rows=deduplicated.drop("is_copy"))

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(TIMESTAMP)

    def lag(self, column: ColumnOrName, offset: int) -> Column:
        return F.lag(column, offset).over(self.window)

    def known_lag(self, column: str, offset: int) -> Column:
        """Lag the column by ``offset`` rows, ignoring nulls."""
        return F.expr(f"lag(`{column}`, {offset}) IGNORE NULLS").over(self.window)

    def derive(self, **columns: Column) -> Timeline:
        return replace(self, rows=self.rows.withColumns(columns))

    def without(self, *columns: str) -> Timeline:
        return replace(self, rows=self.rows.drop(*columns))

    def result(self) -> DataFrame:
        """Return the series with all derived columns, dropping overlap rows and helper columns."""
        return self.rows.filter(~F.col(_IS_OVERLAP)).drop(POSITION, _CHUNK, _IS_OVERLAP)


def _split_with_overlap(
    df: DataFrame, key: Sequence[str], chunk_size: int, lookback: _Lookback
) -> DataFrame:
    """Assign each row to a chunk and replicate it to later chunks whose lookback includes it."""
    with_day = df.withColumn("day", day_number(TIMESTAMP))
    series_window = Window.partitionBy(*key)
    day_window = series_window.orderBy("day")

    def count_preceding_rows(column: str) -> Column:
        return F.sum(column).over(day_window) - F.col(column)

    def get_last_chunk_in_range(column: str) -> Column:
        lookahead_window = series_window.orderBy(f"{column}_before").rangeBetween(
            0, lookback.rows - 1
        )
        return F.max("home").over(lookahead_window)

    # A day's last row is needed by the next `lookback.rows` rows, starting at the next day's first.
    dependent_chunks = [
        F.when(F.col(c) > 0, F.lead(f"{c}_next").over(day_window))
        for c in lookback.counted
    ]
    last_dependent_chunk = F.greatest(
        F.max("home").over(day_window.rangeBetween(0, lookback.days)), *dependent_chunks
    )
    chunk_ranges = (
        with_day.groupBy(*key, "day")
        .agg(
            F.count("*").alias("all_rows"),
            *(F.count(c).alias(c) for c in lookback.counted),
        )
        .withColumn("home", F.floor(count_preceding_rows("all_rows") / chunk_size))
        .withColumns({f"{c}_before": count_preceding_rows(c) for c in lookback.counted})
        .withColumns(
            {f"{c}_next": get_last_chunk_in_range(c) for c in lookback.counted}
        )
        .select(*key, "day", "home", last_dependent_chunk.alias("last_borrower"))
    )
    return (
        with_day.join(chunk_ranges, [*key, "day"])
        .withColumn(_CHUNK, F.explode(F.sequence("home", "last_borrower")))
        .withColumn(_IS_OVERLAP, F.col(_CHUNK) != F.col("home"))
        .drop("day", "home", "last_borrower")
    )
