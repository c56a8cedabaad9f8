"""Time series stored as plain Parquet, partitioned by delivery month, with a statistics index.

Any Parquet reader can query ``rows`` directly and prune partitions by month. Updates use dynamic
partition overwrite to rewrite only the affected months of both the data and the index.

That overwrite is not atomic, so new data is first staged in ``pending`` and is committed once its
months are recorded in a metadata file. Until the overwrite finishes, this store reads those months
from ``pending``, and a restart replays the overwrite. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcurve.names import MONTH, POINT_KEY, SERIES_KEY, TIMESTAMP
from wattcurve.operators.skew import Skew, Transform
from wattcurve.session import run_concurrently
from wattcurve.sources import filesystem, tables
from wattcurve.sources.series_store import by_zone_and_series
from wattcurve.sources.workspace import Workspace, create_overwrite_writer

_ROWS, _INDEX = "rows", "index"
_SCHEMAS = {
    _ROWS: f"{tables.SCHEMAS['hourly_series']}, {MONTH} date",
    _INDEX: f"""
        zone_id bigint, series string, stored_rows bigint,
        first_utc timestamp_ntz, latest_utc timestamp_ntz, {MONTH} date""",
}
_CREATED, _PENDING = "created", "pending"


def collect_distinct_months(df: DataFrame) -> list[date]:
    """Return the sorted distinct delivery months, which are few enough to collect safely."""
    return sorted(row[MONTH] for row in df.select(MONTH).distinct().collect())


def _drop_superseded_rows(df: DataFrame) -> DataFrame:
    has_new = F.max("is_new").over(Window.partitionBy(MONTH, *POINT_KEY))
    return (
        df.withColumn("has_new", has_new)
        .filter("is_new = has_new")
        .drop("is_new", "has_new")
    )


class MonthlyStore:
    """A table keyed by zone, series and timestamp. Input rows must include ``delivery_month``."""

    def __init__(self, folder: Workspace) -> None:
        self._folder, self._spark = folder, folder.spark

    @property
    def exists(self) -> bool:
        return filesystem.exists(self._spark, self._folder.path(_CREATED))

    def rows(self, months: Sequence[date] | None = None) -> DataFrame:
        """Return the stored rows, pruned to the partitions for ``months`` if given."""
        df = self._current(_ROWS)
        return df if months is None else df.filter(F.col(MONTH).isin(list(months)))

    def index(self) -> DataFrame:
        """Return the row count and min/max timestamp per zone, series and month."""
        return self._current(_INDEX)

    def latest_stamps(self) -> DataFrame:
        """Return each series' latest timestamp as ``stored_max``, reading only the index."""
        return (
            self.index()
            .groupBy(SERIES_KEY)
            .agg(F.max("latest_utc").alias("stored_max"))
        )

    def row_count(self, months: Sequence[date]) -> int:
        """Count the rows in the given months, reading only the index."""
        index_df = self.index().filter(F.col(MONTH).isin(list(months)))
        return index_df.agg(F.zeroifnull(F.sum("stored_rows"))).first()[0]

    def put(self, df: DataFrame, *, with_copies: bool = False) -> None:
        """Upsert rows by zone, series and timestamp. The first call creates the store.

        Set ``with_copies`` if the input may contain exact duplicates. They are dropped along with
        superseded rows, in the same shuffle that partitions the output.
        """
        skew = Skew.of(df)
        deduplicate = DataFrame.distinct if with_copies else lambda x: x
        df = skew.thinned(df) if with_copies else df
        if self.exists:
            months = collect_distinct_months(df)
            existing_df = self.rows(months).withColumn("is_new", F.lit(False))
            combined_df = existing_df.unionByName(df.withColumn("is_new", F.lit(True)))
            self.rewrite(
                months,
                combined_df,
                skew.row_count,
                lambda x: _drop_superseded_rows(deduplicate(x)),
            )
        else:
            self._write(self._folder, df, skew.row_count, deduplicate)
            filesystem.write_atomically(self._spark, self._folder.path(_CREATED), b"")

    def rewrite(
        self,
        months: Sequence[date],
        df: DataFrame,
        extra_row_count: int = 0,
        deduplicate: Transform | None = None,
    ) -> None:
        """Overwrite the partitions for ``months`` with ``df``, which may be derived from the store.

        Tasks are sized for the existing rows in those months plus ``extra_row_count``; see
        :func:`by_zone_and_series`.
        """
        if self._pending_months():
            raise RuntimeError(
                "An earlier change was stopped; call complete() before reading."
            )
        if months:
            self._write(
                self._pending, df, self.row_count(months) + extra_row_count, deduplicate
            )
            self._folder.save_note(_PENDING, months=list(map(str, months)))
            self.complete()

    def complete(self) -> None:
        """Apply the pending partition overwrite, if any. This is idempotent."""
        if not (months := self._pending_months()):
            return
        empty_months = set(months) - set(
            collect_distinct_months(self._pending.load(_INDEX, _SCHEMAS[_INDEX]))
        )
        run_concurrently(
            self._spark,
            *(partial(self._overwrite, name, empty_months) for name in _SCHEMAS),
        )
        self._folder.save_note(_PENDING)

    @property
    def _pending(self) -> Workspace:
        return Workspace(self._spark, self._folder.path(_PENDING))

    def _pending_months(self) -> list[date]:
        return list(
            map(date.fromisoformat, self._folder.note(_PENDING).get("months", ()))
        )

    def _current(self, name: str) -> DataFrame:
        if not self.exists:
            return tables.empty_table(self._spark, _SCHEMAS[name])
        base_df = self._folder.load(name, _SCHEMAS[name])
        if not (months := self._pending_months()):
            return base_df
        pending_df = self._pending.load(name, _SCHEMAS[name])
        return base_df.filter(~F.col(MONTH).isin(months)).union(pending_df)

    def _write(
        self,
        folder: Workspace,
        df: DataFrame,
        row_count: int,
        deduplicate: Transform | None,
    ) -> None:
        """Write the data, then build the index from the files that were actually written."""
        sorted_df = by_zone_and_series(df, [MONTH], row_count, deduplicate)
        create_overwrite_writer(sorted_df, "parquet").partitionBy(MONTH).save(
            folder.path(_ROWS)
        )
        index_df = (
            folder.load(_ROWS, _SCHEMAS[_ROWS])
            .groupBy(*SERIES_KEY, MONTH)
            .agg(
                F.count("*").alias("stored_rows"),
                F.min(TIMESTAMP).alias("first_utc"),
                F.max(TIMESTAMP).alias("latest_utc"),
            )
            .hint("rebalance", MONTH)
        )
        create_overwrite_writer(index_df, "parquet").partitionBy(MONTH).save(
            folder.path(_INDEX)
        )

    def _overwrite(self, name: str, empty_months: set[date]) -> None:
        pending_df = self._pending.load(name, _SCHEMAS[name])
        sorted_df = pending_df.sortWithinPartitions(MONTH, *pending_df.columns[:3])
        writer = create_overwrite_writer(sorted_df, "parquet").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(MONTH).save(self._folder.path(name))
        # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
        for month in empty_months:
            self._folder.save(
                f"{name}/{MONTH}={month}", pending_df.drop(MONTH).limit(0)
            )
