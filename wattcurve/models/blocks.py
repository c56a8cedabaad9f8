"""Rows stored as blocks of arrays, for models fitted with many short aggregation passes.

Each task aggregates its own blocks, and only the fixed-size partial sums are merged. The blocks
are kept in an RDD so that every pass reads the cached arrays without conversion.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from wattcurve.session import shared_folder

# Maximum rows per task (about 70 MB of features), and the number of rows processed at a time.
MAX_TASK_ROWS = 524_288
BLOCK_ROWS = 65_536
# Number of rows needed to justify using another core.
MIN_TASK_ROWS = 8_192
# Number of task results merged at each node of the tree reduction.
FAN_IN = 8
_COPIES_PER_CHECKPOINT = 10
_GC_THRESHOLD = 20_000

Sums = list[np.ndarray]


def choose_task_count(spark: SparkSession, row_count: int, max_task_rows: int) -> int:
    """Return a task count, at least 2, that respects ``max_task_rows`` and keeps the cores busy."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / MIN_TASK_ROWS)
    )
    return max(math.ceil(row_count / max_task_rows), parallelism, 2)


def of(
    rows: DataFrame,
    row_count: int,
    num_partitions: int | None = None,
    block_rows: int | None = None,
    compact: Callable[[list[np.ndarray]], object] = list,
) -> RDD:
    """Hash-partition the rows and convert them to blocks, each a list of column arrays.

    Rows should be distinct to spread evenly. ``num_partitions`` is derived from ``row_count`` by
    default. ``compact`` may shrink each block before it is copied to the JVM and back.
    """
    num_partitions = num_partitions or choose_task_count(
        rows.sparkSession, row_count, MAX_TASK_ROWS
    )
    block_rows = block_rows or BLOCK_ROWS

    def serialize_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = [
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        ]
        return pa.RecordBatch.from_pydict({"block": [pickle.dumps(compact(columns))]})

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= block_rows:
                yield serialize_block(buffer)
                buffer = []
        if buffer:
            yield serialize_block(buffer)

    partitioned_df = rows.repartition(num_partitions, *rows.columns)
    return partitioned_df.mapInArrow(build_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row["block"])
    )


def tree_reduce(results: RDD, combine: Callable):
    """Merge per-block results with a tree reduction on the executors."""
    depth = max(math.ceil(math.log(results.getNumPartitions(), FAN_IN)), 1)
    return results.treeReduce(combine, depth)


def added(some: Sums, others: Sums) -> Sums:
    return [left + right for left, right in zip(some, others)]


def summed(blocks: RDD, sums_of: Callable[..., Sums]) -> Sums:
    """Apply ``sums_of`` to each block and sum the resulting arrays in a single pass."""

    def aggregate_block(block) -> Sums:
        # Workers run garbage collection after each task. Scanning every object held by imported
        # libraries would take longer than the task itself, so freeze them.
        if len(gc.get_objects()) > _GC_THRESHOLD:
            gc.freeze()
        return sums_of(block)

    return tree_reduce(blocks.map(aggregate_block), added)


def _apply_changes(changes: Sequence[Callable], block):
    for transform in changes:
        block = transform(block)
    return block


class CachedBlocks:
    """Blocks cached across aggregation passes, with optional transformations between passes.

    Each pass applies the pending transformations, and caches a new copy once ``changes_per_copy``
    have accumulated. Every tenth copy is checkpointed to the shared folder to truncate the lineage,
    so a block lost with its executor is recomputed in a bounded number of steps.
    """

    def __init__(self, blocks: RDD, changes_per_copy: int = 1) -> None:
        self._cached = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self._changes_per_copy = changes_per_copy
        self._copies = 0
        self._due: tuple[Callable, ...] = ()

    def __enter__(self) -> CachedBlocks:
        return self

    def __exit__(self, *_) -> None:
        self._cached.unpersist()

    def change(self, transform: Callable) -> None:
        """Queue ``transform`` for later passes. It must be a pure function of the block."""
        self._due += (transform,)

    def summed(self, sums_of: Callable[..., Sums]) -> Sums:
        current_rdd = self._cached.map(partial(_apply_changes, self._due))
        if len(self._due) < self._changes_per_copy:
            return summed(current_rdd, sums_of)

        stale_rdd, self._cached = self._cached, current_rdd.persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._due, self._copies = (), self._copies + 1
        if self._copies % _COPIES_PER_CHECKPOINT == 0:
            if current_rdd.context.getCheckpointDir() is None:
                current_rdd.context.setCheckpointDir(
                    shared_folder(SparkSession.active())
                )
            current_rdd.checkpoint()
        try:
            return summed(current_rdd, sums_of)
        finally:
            stale_rdd.unpersist()
