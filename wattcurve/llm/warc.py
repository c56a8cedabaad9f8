"""WARC archives (ISO 28500): packing pages into them, and listing and hashing their records.

The listing covers every byte. Unparseable data is reported as a corrupt byte range that ends at
the next record, so corruption in one place does not prevent reading the rest.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import reduce
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcurve.llm.batches import map_chunks
from wattcurve.llm.expressions import text_or_empty
from wattcurve.session import get_parallelism
from wattcurve.sources import filesystem

_RECORDS_SCHEMA = """replica string, archive string, offset long, length long, sha256 string,
    record_id string, target_uri string, intact boolean"""
_CHUNK_BYTES = 1 << 16
_TASK_BYTES = 1 << 25
_BLANK_LINE = b"\r\n\r\n"
_PLAIN_START = b"WARC/1."
_GZIP_START = b"\x1f\x8b\x08"
_HEADER_FIELD_PATTERN = re.compile(r"^([\w-]+):[ \t]*([^\r\n]*)", re.M)

ParsedRecord = tuple[int, dict[str, str], bool]


def pack_pages(
    pages_df: DataFrame, captured_at: datetime, archive_bytes: int = 1 << 21
) -> DataFrame:
    """Pack pages as resource records into archives of roughly ``archive_bytes`` each.

    The result has ``archive`` and ``content`` columns. Null HTML becomes empty, a null URL becomes
    ``about:blank``, and duplicate rows are dropped. A page is never split, so a long one produces a
    larger archive. Other columns are ignored, and empty input produces no archives.
    """
    html = text_or_empty("html")
    uri = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\r\n]", "")
    header = F.format_string(
        "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:%s>\r\n"
        f"WARC-Date: {captured_at:%Y-%m-%dT%H:%M:%SZ}\r\nWARC-Target-URI: %s\r\n"
        "WARC-Block-Digest: sha256:%s\r\nContent-Type: text/html\r\nContent-Length: %d\r\n\r\n",
        *("page_id", uri, F.sha2(html, 256), F.octet_length(html)),
    )
    header_bytes = 300
    total_bytes = (
        pages_df.agg(F.sum(F.octet_length(html) + header_bytes)).first()[0] or 1
    )
    num_archives = math.ceil(total_bytes / archive_bytes)
    num_partitions = min(
        num_archives,
        max(
            get_parallelism(pages_df.sparkSession), math.ceil(total_bytes / _TASK_BYTES)
        ),
    )
    archive_id = F.pmod(F.hash("record"), F.lit(num_archives))
    sorted_records = F.array_join(F.sort_array(F.collect_set("record")), "")
    return (
        pages_df.select(
            F.concat(header, html, F.lit(_BLANK_LINE.decode())).alias("record")
        )
        .withColumn("task", archive_id % num_partitions)
        .repartitionById(num_partitions, "task")
        .groupBy(
            "task", F.format_string("pages-%08d.warc", archive_id).alias("archive")
        )
        .agg(sorted_records.cast("binary").alias("content"))
        .drop("task")
    )


def read_records_from_contents(archives_df: DataFrame) -> DataFrame:
    """List the records in archives given as rows of ``replica``, ``archive`` and binary ``content``.

    Each record or corrupt byte range has its ``offset``, ``length`` and the ``sha256`` of its raw
    bytes. It is ``intact`` if it is well formed and matches its own block digest or gzip checksum.
    An archive named ``.gz`` holds one gzip member per record. Null or empty content has no records.
    """

    def scan_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for replica, archive, content in zip(*batch.columns, strict=True):
                file = pa.BufferReader(content.as_buffer() or b"")
                yield from _scan_records(replica.as_py(), archive.as_py(), file)

    contents_df = archives_df.select("replica", "archive", "content")
    return map_chunks(contents_df, scan_contents, _RECORDS_SCHEMA, bulky="content")


def read_records_from_folders(
    spark: SparkSession, folders: Mapping[str, str]
) -> DataFrame:
    """Like :func:`read_records_from_contents`, but scan each replica's folder recursively.

    An archive is named by its path relative to that folder. Files are streamed in small chunks, so
    they may be of any size. The folders must exist, on a file system that Arrow also supports, such
    as a shared disk, HDFS or S3.
    """

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for row in batch.to_pylist():
                with _open_file(row["uri"]) as file:
                    yield from _scan_records(row["replica"], row["archive"], file)

    file_dfs = (
        _list_archive_files(spark, folder).withColumn("replica", F.lit(replica))
        for replica, folder in folders.items()
    )
    return map_chunks(
        reduce(DataFrame.union, file_dfs), scan_files, _RECORDS_SCHEMA, bulky="uri"
    )


def _list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's ``uri`` and ``archive`` name without reading its content."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files_df = spark.read.load(filesystem.escape_glob(folder), "binaryFile", **options)
    [root] = filesystem.matching_paths(spark, filesystem.escape_glob(folder))
    relative_path = F.substr("path", F.lit(len(root.rstrip("/")) + 2))
    return files_df.select(
        F.col("_metadata.file_path").alias("uri"), relative_path.alias("archive")
    )


def _open_file(uri: str) -> pa.NativeFile:
    """Open a Spark URI with Arrow, which needs non-ASCII escaped and ``s3:`` instead of ``s3a:``."""
    file_system, path = FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", uri), safe=punctuation)
    )
    return file_system.open_input_file(path)


def _scan_records(
    replica: str | None, archive: str | None, file: pa.NativeFile
) -> Iterator[list]:
    is_gzip = (archive or "").endswith(".gz")
    parse, marker = (
        (_parse_gzip_record, _GZIP_START)
        if is_gzip
        else (_parse_plain_record, _PLAIN_START)
    )
    rows, offset = [], 0
    while offset < file.size():
        end, fields, intact = parse(file, offset) or (
            _find_marker(file, marker, offset + 1),
            {},
            False,
        )
        digest = _digest("sha256", file, offset, end).hex()
        identifiers = fields.get("warc-record-id"), fields.get("warc-target-uri")
        rows.append(
            (replica, archive, offset, end - offset, digest, *identifiers, intact)
        )
        offset = end
        if len(rows) == _CHUNK_BYTES or offset == file.size():
            yield list(map(list, zip(*rows, strict=True)))
            rows = []


def _read(file: pa.NativeFile, start: int, end: int) -> bytes:
    return (
        file.read_at(min(end, file.size()) - start, start)
        if start < file.size()
        else b""
    )


def _digest(algorithm: str, file: pa.NativeFile, start: int, end: int) -> bytes:
    digest = hashlib.new(algorithm)
    for position in range(start, end, _CHUNK_BYTES):
        digest.update(_read(file, position, min(position + _CHUNK_BYTES, end)))
    return digest.digest()


def _find_marker(file: pa.NativeFile, marker: bytes, start: int) -> int:
    for position in range(start, file.size(), _CHUNK_BYTES):
        if (
            index := _read(file, position, position + _CHUNK_BYTES + len(marker)).find(
                marker
            )
        ) >= 0:
            return position + index
    return file.size()


def _fields(header: bytes) -> dict[str, str]:
    return {
        name.lower(): value
        for name, value in _HEADER_FIELD_PATTERN.findall(
            header.decode(errors="replace")
        )
    }


def _parse_plain_record(file: pa.NativeFile, offset: int) -> ParsedRecord | None:
    if _read(file, offset, offset + len(_PLAIN_START)) != _PLAIN_START:
        return None
    if (header_end := _find_marker(file, _BLANK_LINE, offset)) == file.size():
        return None
    fields = _fields(_read(file, offset, header_end))
    if not re.fullmatch(r"[0-9]{1,18} *", fields.get("content-length", "")):
        return None
    start = header_end + len(_BLANK_LINE)
    end = start + int(fields["content-length"])
    if _read(file, end, end + len(_BLANK_LINE)) != _BLANK_LINE:
        return None

    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    intact = True
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = _digest(algorithm, file, start, end)
        base32 = base64.b32encode(digest).decode().lower().rstrip("=")
        intact = expected_digest.rstrip("= ") in (digest.hex(), base32)
    return end + len(_BLANK_LINE), fields, intact


def _parse_gzip_record(file: pa.NativeFile, offset: int) -> ParsedRecord | None:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    header = b""
    position = offset
    while not decompressor.eof:
        chunk = decompressor.unconsumed_tail
        if not chunk:
            chunk = _read(file, position, position + _CHUNK_BYTES)
            position += len(chunk)
        try:
            decompressed = decompressor.decompress(chunk, _CHUNK_BYTES)
        except zlib.error:
            return None
        if not (chunk or decompressed or decompressor.eof):
            return None
        if (
            _PLAIN_START.startswith(header[: len(_PLAIN_START)])
            and _BLANK_LINE not in header
        ):
            header += decompressed
    fields = _fields(header.partition(_BLANK_LINE)[0])
    return (
        position - len(decompressor.unused_data),
        fields,
        header.startswith(_PLAIN_START),
    )
