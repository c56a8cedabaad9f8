"""Distributed listing and reading of small files in a large directory tree.

Spark's readers collect every file's status on the driver. To avoid that, tasks list the first two
directory levels, repartition the entries and read them recursively. Spark's reader is only used
as a fallback for file systems that Arrow cannot open.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from contextlib import suppress
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcurve.session import repartition_by_hash, get_parallelism
from wattcurve.sources import filesystem, tables

_ENTRIES = "path string, is_folder boolean"
_TEXTS = "path string, text string"
_DISTRIBUTED_LISTING_DEPTH = 2
_BATCH_BYTES = 2**21

Batches = Iterator[pa.RecordBatch]
Entries = Iterable[tuple[str, bool]]


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def _expand_directories(
    files: FileSystem, names: Collection[str], entries: Entries, deep: bool
) -> Entries:
    """Expand each directory into its subdirectories and matching files, recursively if ``deep``."""
    for path, is_dir in entries:
        if not is_dir:
            yield path, False
            continue
        children = [
            (entry.path, not entry.is_file)
            for entry in files.get_file_info(FileSelector(path))
            if (entry.is_file and entry.base_name in names)
            or (entry.type == FileType.Directory and not _is_hidden(entry.base_name))
        ]
        yield from (
            _expand_directories(files, names, children, deep) if deep else children
        )


def _batch_to_entries(batch: pa.RecordBatch) -> Entries:
    return zip(*batch.to_pydict().values())


def _expand_entry_batches(
    files: FileSystem, names: Collection[str], batches: Batches
) -> Batches:
    for batch in batches:
        if entries := list(
            _expand_directories(files, names, _batch_to_entries(batch), deep=False)
        ):
            yield pa.record_batch(list(zip(*entries)), schema=batch.schema)


def _read(
    files: FileSystem, names: Collection[str], top: str, uri: str, given: Batches
) -> Batches:
    schema = pa.schema({"path": pa.string(), "text": pa.binary()})
    buffer = []
    buffered_bytes = 0
    for batch in given:
        for path, _ in _expand_directories(
            files, names, _batch_to_entries(batch), deep=True
        ):
            with files.open_input_file(path) as stream:
                content = stream.read()
            buffer.append((uri + quote(path.removeprefix(top), safe="/="), content))
            if (
                buffered_bytes := buffered_bytes + len(path) + len(content)
            ) >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=schema)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def _resolve_arrow_path(uri: str) -> tuple[FileSystem, str] | None:
    scheme, _, rest = uri.partition(":")
    if scheme in filesystem.ARROW_SCHEMES:
        with suppress(OSError, pa.ArrowException):
            fs, root_path = FileSystem.from_uri(
                f"{filesystem.ARROW_SCHEMES[scheme]}:{rest}"
            )
            if fs.get_file_info(root_path).type == FileType.Directory:
                return fs, root_path
    return None


def _read_with_spark(
    spark: SparkSession, root: str, names: Collection[str]
) -> DataFrame:
    files_df = spark.read.text(
        filesystem.escape_glob(root),
        wholetext=True,
        pathGlobFilter=f"{{{','.join(names)}}}",
        recursiveFileLookup=True,
    )
    text_df = files_df.select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")
    )
    # Scans skip zero-byte files, so add an empty-text row for every file that Spark listed.
    placeholder_rows = ((path, "") for path in files_df.inputFiles())
    return text_df.union(tables.create_small_dataframe(spark, placeholder_rows, _TEXTS))


def read_text_files(
    spark: SparkSession, root: str, names: Collection[str]
) -> DataFrame:
    """Recursively read the ``path`` and full ``text`` of files under ``root`` matching ``names``.

    A file may also appear in a second row with empty text.
    """
    uri = filesystem.full_uri(spark, root)
    names = sorted(names)
    if not (resolved := _resolve_arrow_path(uri)):
        return _read_with_spark(spark, root, names)
    fs, root_path = resolved
    entries_df = tables.create_small_dataframe(spark, [(root_path, True)], _ENTRIES)
    for _ in range(_DISTRIBUTED_LISTING_DEPTH):
        children_df = entries_df.mapInArrow(
            partial(_expand_entry_batches, fs, names), _ENTRIES
        )
        entries_df = repartition_by_hash(children_df, ["path"], get_parallelism(spark))
    files_df = entries_df.mapInArrow(
        partial(_read, fs, names, root_path, uri), "path string, text binary"
    )
    return files_df.withColumn("text", F.col("text").cast("string"))
