"""A run's output directory. Each output is a subdirectory that is overwritten on rerun."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattcurve.names import ZONE
from wattcurve.session import new_shared_path, get_parallelism
from wattcurve.sources import filesystem

logger = logging.getLogger(__name__)

# Shared by readers and writers so that values round-trip unchanged.
FORMAT_OPTIONS = {
    "parquet": {},
    "text": {},
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "escape": '"',
    },
    "json": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}
READ_ERRORS = (PySparkException, Py4JJavaError)
_BULKY_ROWS_PER_FILE = 128


def create_overwrite_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Create a writer that overwrites its target directory and writes a success marker."""
    return (
        df.write.mode("overwrite")
        .format(file_format)
        .options(**FORMAT_OPTIONS[file_format])
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


class Workspace:
    """Named outputs under one root, by default a new directory on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self._root = str(root).rstrip("/") if root else None
        self._naming = Lock()

    @property
    def root(self) -> str:
        with self._naming:
            self._root = self._root or new_shared_path(self.spark, "run")
        return self._root

    @property
    def is_unused(self) -> bool:
        """Whether no root has been provided or lazily assigned, so there is nothing to read."""
        return self._root is None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the output is complete, as indicated by its success marker."""
        if self.is_unused:
            return False
        return filesystem.exists(
            self.spark, f"{self.path(name)}/{filesystem.SUCCESS_MARKER}"
        )

    def has_files(self, name: str) -> bool:
        """Return whether the output is complete and contains data files or partitions."""
        return self._first_entry(name) is not None

    def has_rows(self, name: str, file_format: str) -> bool:
        """Return whether the output is complete and has at least one readable row.

        Checks the first file or partition first, which usually avoids listing every zone partition.
        """
        if not (first_entry := self._first_entry(name)):
            return False
        reader = self.spark.read.format(file_format).options(
            **FORMAT_OPTIONS[file_format]
        )
        try:
            paths = filesystem.escape_glob(first_entry), self.path(name)
            return any(not reader.load(path).isEmpty() for path in paths)
        except READ_ERRORS:
            return False

    def _first_entry(self, name: str) -> str | None:
        pattern = f"{filesystem.escape_glob(self.path(name))}/[^_.]*"
        return filesystem.first_match(self.spark, pattern) if self.has(name) else None

    def written_at(self, name: str) -> datetime:
        """Return the output's completion time in UTC."""
        marker_path = f"{self.path(name)}/{filesystem.SUCCESS_MARKER}"
        *_, mtime_ms = filesystem.get_fingerprint(self.spark, marker_path)
        return datetime(1970, 1, 1) + timedelta(milliseconds=mtime_ms)

    def load(
        self,
        name: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        options = FORMAT_OPTIONS[file_format]
        return self.spark.read.load(self.path(name), file_format, schema, **options)

    def save(self, name: str, df: DataFrame, file_format: str = "parquet") -> DataFrame:
        """Write a DataFrame and read it back, which also truncates its lineage."""
        create_overwrite_writer(df, file_format).save(self.path(name))
        return self.load(name, df.schema, file_format)

    def save_bulky(self, name: str, df: DataFrame) -> DataFrame:
        """Like :meth:`save`, but cap rows per file so large arrays fit in a reader's memory."""
        create_overwrite_writer(df, "parquet").save(
            self.path(name), maxRecordsPerFile=_BULKY_ROWS_PER_FILE
        )
        return self.load(name, df.schema)

    def save_per_zone(
        self,
        name: str,
        df: DataFrame,
        columns: Sequence[str],
        file_format: str,
        order: Sequence[str] = (),
    ) -> None:
        """Write ``columns`` partitioned by zone and sorted by ``order``.

        Sorted output is range-partitioned, so several tasks can write a large zone and file name
        order matches row order. Without ``order``, each zone is assumed to have a single row.
        """
        repartition = df.repartitionByRange if order else df.repartition
        partitioned_df = repartition(get_parallelism(self.spark), ZONE, *order)
        sorted_df = partitioned_df.sortWithinPartitions(ZONE, *order).select(
            ZONE, *columns
        )
        create_overwrite_writer(sorted_df, file_format).partitionBy(ZONE).save(
            self.path(name)
        )

    def note(self, name: str) -> dict:
        """Read the JSON metadata saved under ``name``, or return an empty dict if there is none."""
        return json.loads(
            filesystem.read_bytes(self.spark, self.path(f"{name}.json")) or "{}"
        )

    def save_note(self, name: str, **metadata) -> None:
        filesystem.write_bytes(
            self.spark, self.path(f"{name}.json"), json.dumps(metadata).encode()
        )

    def report(
        self, name: str, findings_df: DataFrame, level: int = logging.ERROR
    ) -> DataFrame:
        """Write findings to ``reports/<name>`` and log if there are any, without failing the job."""
        report_dir = f"reports/{name}"
        report_df = findings_df.withColumn("level", F.lit(logging.getLevelName(level)))
        saved_df = self.save(report_dir, report_df, "json").drop("level")
        if logger.isEnabledFor(level) and not saved_df.isEmpty():
            logger.log(
                level,
                "%s: see %s",
                name.replace("_", " ").capitalize(),
                self.path(report_dir),
            )
        return saved_df
