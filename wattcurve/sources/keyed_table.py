"""Upserts into plain files that remain readable if a job is interrupted.

A merge writes only its own rows, to a new delta directory. Deltas are periodically compacted into
one without rewriting the base rows. A full snapshot goes to whichever of ``rows-0`` and ``rows-1``
is inactive. A write is committed once it has a marker file under ``commits``, so batch and
streaming readers never see a partial write. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcurve.names import TIMESTAMP
from wattcurve.operators.ranking import first_per_key
from wattcurve.session import is_broadcastable
from wattcurve.sources import filesystem, tables
from wattcurve.sources.workspace import FORMAT_OPTIONS, create_overwrite_writer

VERSION = "table_version"
DELETED = "is_deleted"

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_FOLDED = "folded"


class _Commit(NamedTuple):
    """A committed write covering versions ``first`` through ``last``, inclusive."""

    first: int
    last: int
    kind: str

    @classmethod
    def named(cls, path: str) -> _Commit:
        kind, first, last = path.rpartition("/")[2].split("-")
        return cls(int(first), int(last), kind)

    @property
    def name(self) -> str:
        return f"{self.kind}-{self.first}-{self.last}"


@dataclass(frozen=True)
class KeyedTable:
    """A file-backed table with one row per key.

    ``seed`` provides the base rows until the table is replaced. It is never copied, so rows added
    to it are visible immediately; seed rows that share a key must be exact duplicates. ``layout``
    partitions and sorts rows for writing; by default each file is sorted by key. Once
    ``max_changes`` deltas cover the same number of merges, they are compacted to keep reads cheap.
    """

    spark: SparkSession
    path: str
    schema: str
    key: list[str]
    seed: DataFrame | None = None
    layout: Callable[[DataFrame], DataFrame] | None = None
    file_format: str = "parquet"
    max_changes: int = 50

    @property
    def version(self) -> int:
        """The version of the latest merge or snapshot, or 0 if there are no commits."""
        return max((commit.last for commit in self._commits()), default=0)

    @property
    def snapshot_version(self) -> int:
        """The version of the latest snapshot, which supersedes all earlier writes."""
        return max((commit.last for commit in self._commits(_SNAPSHOT)), default=0)

    def read(
        self, *, with_version: bool = False, with_copies: bool = False
    ) -> DataFrame:
        """Return the current rows, optionally with the version that last wrote each one.

        Set ``with_copies`` to skip deduplicating the seed, which avoids a shuffle.
        """
        if snapshot_version := self.snapshot_version:
            df = self._load([self._snapshot_folder()])
        else:
            seed_df = self._empty if self.seed is None else self.seed
            df = self._marked(seed_df if with_copies else seed_df.distinct(), 0)
        if commits := self._changes_after(snapshot_version):
            changes_df = self._load_changes(commits)
            latest_df = changes_df if len(commits) == 1 else self.latest(changes_df)
            unchanged_df = self._without(df, changes_df.select(self.key))
            df = latest_df.filter(~F.col(DELETED)).unionByName(unchanged_df)
        return df.drop(DELETED) if with_version else df.drop(DELETED, VERSION)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with a snapshot of ``rows`` and return the written rows."""
        version = self.version + 1
        commit = _Commit(version, version, _SNAPSHOT)
        return self._write(
            self._marked(rows, version), commit, self._snapshot_folder(ahead=1)
        )

    def merge(self, rows: DataFrame, deleted: DataFrame | None = None) -> DataFrame:
        """Atomically upsert ``rows`` and delete the keys in ``deleted``; return the upserted rows.

        Keys must be unique across both inputs combined.
        """
        version = self.version + 1
        if self.seed is None and version == 1:
            return self.replace(rows)
        self._fold_if_due()
        changes_df = self._marked(rows, version)
        if deleted is not None:
            tombstones_df = self._empty.unionByName(
                deleted.select(self.key), allowMissingColumns=True
            )
            changes_df = changes_df.unionByName(
                self._marked(tombstones_df, version, deleted=True)
            )
        return self._write(changes_df, _Commit(version, version, _CHANGES))

    def keys_merged_since(self, version: int) -> DataFrame:
        """Return the keys upserted or deleted by merges after ``version``; may have duplicates."""
        changes_df = self._load_changes(self._changes_after(version))
        return changes_df.filter(F.col(VERSION) > version).select(self.key)

    def stream_commits(self, commits_per_batch: int | None = None) -> DataFrame:
        """Stream one row per committed merge or snapshot; see :meth:`written_by`."""
        reader = tables.stream_reader(self.spark, "name string", commits_per_batch)
        return reader.text(
            f"{filesystem.escape_glob(self.path)}/commits/{{{_SNAPSHOT},{_CHANGES}}}-*"
        )

    def written_by(self, commits_df: DataFrame) -> DataFrame:
        """Return the rows written by a batch of commits, with their version and tombstone flag.

        Commits superseded by the latest snapshot are skipped.
        """
        snapshot_version = self.snapshot_version
        commits = [_Commit.named(row["name"]) for row in commits_df.collect()]
        paths = [
            f"{self.path}/{commit.name}"
            for commit in commits
            if commit.last > snapshot_version
        ]
        if any(commit.last == snapshot_version for commit in commits):
            paths.append(self._snapshot_folder())
        return self._load(paths)

    def latest(self, versioned_df: DataFrame) -> DataFrame:
        """Deduplicate rows written to this table, keeping the latest version of each key."""
        return first_per_key(versioned_df, self.key, [F.desc(VERSION)])

    def check_layout(self) -> None:
        """Raise if the current snapshot is missing a column of the declared schema."""
        tables.require_columns(
            self.snapshot_files(), self._empty.columns, f"Table {self.path}"
        )

    def snapshot_files(self) -> DataFrame:
        """Read the current snapshot with its inferred schema; empty if there is no snapshot."""
        if not self.snapshot_version:
            return self._empty
        return self.spark.read.load(self._snapshot_folder(), self.file_format)

    @property
    def _file_schema(self) -> str:
        return f"{self.schema}, {VERSION} int, {DELETED} boolean"

    @cached_property
    def _empty(self) -> DataFrame:
        return tables.empty_table(self.spark, self.schema)

    def _commits(self, kind: str = "[a-z]*") -> list[_Commit]:
        pattern = f"{filesystem.escape_glob(self.path)}/commits/{kind}-*"
        return sorted(
            map(_Commit.named, filesystem.matching_paths(self.spark, pattern))
        )

    def _changes_after(self, version: int) -> list[_Commit]:
        """Return the fewest commits that cover all merges after ``version``, oldest first."""
        selected = []
        merges = (commit for commit in self._commits() if commit.kind != _SNAPSHOT)
        for commit in sorted(merges, key=lambda commit: (commit.first, -commit.last)):
            if commit.last > version:
                selected.append(commit)
                version = commit.last
        return selected

    def _without(self, rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Anti-join ``rows`` against ``keys_df`` on the table key.

        If the keys are too large to broadcast, a plain join would shuffle the full history. Changes
        usually fall in a few recent months, so only the affected months are joined.
        """
        if TIMESTAMP not in self.key or is_broadcastable(keys_df):
            return rows.join(keys_df, self.key, "left_anti")
        month = F.trunc(F.to_date(TIMESTAMP), "month")
        if not (months := keys_df.agg(F.collect_set(month)).first()[0]):
            return rows
        is_affected = F.col(TIMESTAMP).isNotNull() & month.isin(months)
        is_in_range = F.col(TIMESTAMP) >= F.lit(min(months)).cast("timestamp_ntz")
        unmatched_df = rows.filter(is_in_range & is_affected).join(
            keys_df, self.key, "left_anti"
        )
        return rows.filter(~is_affected).unionByName(unmatched_df)

    def _fold_if_due(self) -> None:
        commits = self._changes_after(self.snapshot_version)[-self.max_changes :]
        version_spans = {commit.last - commit.first for commit in commits}
        if len(commits) == self.max_changes > 1 and len(version_spans) == 1:
            latest_df = self.latest(self._load_changes(commits))
            commit = _Commit(commits[0].first, commits[-1].last, _FOLDED)
            self._write(
                latest_df if self.layout else latest_df.repartitionByRange(*self.key),
                commit,
            )
            self._fold_if_due()

    def _snapshot_folder(self, ahead: int = 0) -> str:
        return f"{self.path}/rows-{(len(self._commits(_SNAPSHOT)) + ahead) % 2}"

    def _marked(
        self, rows: DataFrame, version: int, deleted: bool = False
    ) -> DataFrame:
        metadata_columns = {VERSION: F.lit(version), DELETED: F.lit(deleted)}
        return rows.select(self._empty.columns).withColumns(metadata_columns)

    def _load(self, paths: list[str]) -> DataFrame:
        options = FORMAT_OPTIONS[self.file_format]
        return self.spark.read.load(
            paths, self.file_format, self._file_schema, **options
        )

    def _load_changes(self, commits: list[_Commit]) -> DataFrame:
        return self._load([f"{self.path}/{commit.name}" for commit in commits])

    def _write(
        self, rows: DataFrame, commit: _Commit, output_dir: str | None = None
    ) -> DataFrame:
        output_dir = output_dir or f"{self.path}/{commit.name}"
        output_df = (
            self.layout(rows) if self.layout else rows.sortWithinPartitions(self.key)
        )
        create_overwrite_writer(output_df, self.file_format).save(output_dir)
        filesystem.write_atomically(
            self.spark, f"{self.path}/commits/{commit.name}", commit.name.encode()
        )
        return self._load([output_dir]).filter(~F.col(DELETED)).drop(DELETED, VERSION)
