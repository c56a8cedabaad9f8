"""Run context holding a job's input tables, output workspace and settings."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wattcurve.operators.panel import Panel
from wattcurve.settings import Settings
from wattcurve.sources import tables
from wattcurve.sources.keyed_table import KeyedTable
from wattcurve.sources.series_store import get_series_store
from wattcurve.sources.workspace import Workspace

LANDING = "landing"


class RunContext:
    """Inputs, outputs and settings of a job.

    ``data_dir`` holds the input tables and is read-only. Jobs that share an ``output_dir``
    reuse each other's outputs and resume after an interruption. If it is omitted, the job
    writes to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        settings: Settings | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.workspace = Workspace(spark, output_dir)
        self.settings = settings or Settings()
        self.run_date = self.settings.run_date or date.today()

    @cached_property
    def zones(self) -> DataFrame:
        return self.table("market_zones")

    @cached_property
    def store(self) -> KeyedTable:
        """The series store: synced changes on top of the current ``hourly_series`` input, if any."""
        return get_series_store(
            self.workspace, self.table("hourly_series", missing_ok=True)
        )

    @cached_property
    def series(self) -> DataFrame:
        """The latest synced series, or the raw, uncleaned input if no sync has run yet."""
        is_synced = not self.workspace.is_unused and self.store.version
        return self.store.read() if is_synced else self.table("hourly_series")

    @cached_property
    def panel(self) -> Panel:
        return Panel(self.zones, self.series)

    def series_basis(self) -> dict:
        """Return a fingerprint of the series and zones, used to detect stale outputs."""
        return {
            "store_version": self.store.version,
            "given_series": tables.get_table_fingerprint(
                self.spark, self.data_dir, "hourly_series"
            ),
            "zones": tables.get_table_fingerprint(
                self.spark, self.data_dir, "market_zones"
            ),
        }

    def table(self, name: str, *, missing_ok: bool = False) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name, missing_ok=missing_ok)

    def landed(self, name: str, *, missing_ok: bool = False) -> DataFrame:
        """Union an input table with any rows this library has appended to its landing table."""
        workspace = self.workspace
        if workspace.is_unused or not tables.has_table(
            self.spark, workspace.path(LANDING), name
        ):
            return self.table(name, missing_ok=missing_ok)
        landed_df = tables.read_table(self.spark, workspace.path(LANDING), name)
        return landed_df.unionByName(self.table(name, missing_ok=True))

    def land(self, name: str, df: DataFrame) -> None:
        """Append rows to the landing table read by :meth:`landed`."""
        tables.append_to_table(df, self.workspace.path(LANDING), name)

    def stream(self, name: str) -> DataFrame:
        files_per_batch = self.settings.stream.files_per_batch
        return tables.stream_table(self.spark, self.data_dir, name, files_per_batch)

    def reopened(self) -> RunContext:
        """Return a fresh context for the same run that picks up series synced since it started."""
        return RunContext(self.spark, self.data_dir, self.workspace.root, self.settings)
