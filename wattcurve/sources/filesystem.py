"""Path and file helpers for any Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession

# Spark writes this marker file to an output directory once all of its data is committed.
SUCCESS_MARKER = "_SUCCESS"
# Maps Spark URI schemes to Arrow schemes for the file systems that tasks can open with Arrow.
ARROW_SCHEMES = {"": "", "file": "file", "hdfs": "hdfs", "s3a": "s3", "gs": "gs"}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _resolve_hadoop_path(spark: SparkSession, text: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(text)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI for a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def first_match(spark: SparkSession, pattern: str) -> str | None:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return (
        matches[0].getPath().toString()
        if (matches := fs.globStatus(hadoop_path))
        else None
    )


def has_match(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def exists(spark: SparkSession, path: str) -> bool:
    return has_match(spark, escape_glob(path))


def get_fingerprint(spark: SparkSession, path: str) -> list[int] | None:
    """Return a path's file count, byte size and mtime for change detection, or None if missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    summary = fs.getContentSummary(hadoop_path)
    status = fs.getFileStatus(hadoop_path)
    return [summary.getFileCount(), summary.getLength(), status.getModificationTime()]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def write_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a new file atomically by writing a temporary file and renaming it."""
    parent_dir, _, name = path.rpartition("/")
    write_bytes(spark, f"{parent_dir}/_{name}", content)
    move(spark, f"{parent_dir}/_{name}", path)


def supports_atomic_rename(spark: SparkSession, path: str) -> bool:
    """Return whether directory renames are atomic. Object stores move files one at a time."""
    return full_uri(spark, path).startswith(("file:", "hdfs:"))


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to ``new_path``, which must not already exist."""
    (fs, source), (_, destination) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, new_path)
    fs.mkdirs(destination.getParent())
    if not fs.rename(source, destination):
        raise OSError(f"Could not publish {new_path}; is there a second writer?")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, returning empty bytes if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return b""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())
