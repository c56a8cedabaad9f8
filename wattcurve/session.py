"""Spark session setup and cluster-aware helpers for partitioning and materialization."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Performance tuning only; none of these settings affect results.
TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

ROWS_PER_TASK_KEY = "spark.wattcurve.taskRows"
DEFAULT_ROWS_PER_TASK = 500_000
# Input split limits: bytes per target row (16 MB per split by default) and files per split.
_SPLIT_BYTES_PER_TASK_ROW = 32
_FILES_PER_SPLIT = 32


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session tuned for these jobs; ``config`` overrides the tuning defaults."""
    builder = SparkSession.builder.appName("wattcurve").config(
        map={**TUNING_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, config: Mapping[str, str]) -> SparkSession:
    """Clone the session on the same cluster with ``config`` overrides; ``spark`` is unchanged."""
    cloned_session = spark.newSession()
    for name, value in {**spark.conf.getAll, **config}.items():
        if cloned_session.conf.isModifiable(name):
            cloned_session.conf.set(name, value)
    return cloned_session


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``, else the warehouse.

    On a cluster, a warehouse on the local file system does not count as shared.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        shared_dir = spark.conf.get("spark.sql.warehouse.dir")
        if shared_dir.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/wattcurve/{label}-{uuid.uuid4().hex}"


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``rows`` to shared Parquet so they are computed once and survive executor loss."""
    return _written(rows, new_shared_path(rows.sparkSession, label))


def materialize_steps(
    rows: DataFrame, steps: Mapping[str, Callable[..., DataFrame]]
) -> DataFrame:
    """Apply the named steps in order, checkpointing each result as :func:`materialize` does.

    Each intermediate table is deleted once the next is written, so at most two exist at a time.
    """
    spark, previous_path = rows.sparkSession, None
    for label, step in steps.items():
        path = new_shared_path(spark, label)
        rows = _written(step(rows), path)
        if previous_path is not None:
            previous_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                previous_path, True
            )
        previous_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return rows


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for stages that cost far more than their shuffle size suggests."""
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true"
    )
    return max(
        cores,
        (
            shuffle_partitions
            if dynamic_allocation
            else min(shuffle_partitions, 4 * cores)
        ),
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort, group or hold."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Estimate the partitions needed to sort or group ``row_count`` rows.

    Return None if one is enough, leaving the choice to Spark. Spark sizes partitions by
    compressed bytes, but series data is about ten times larger in memory.
    """
    min_partitions = math.ceil(row_count / get_rows_per_task(spark))
    return (
        max(min_partitions, spark.sparkContext.defaultParallelism)
        if min_partitions > 1
        else None
    )


def dealt(rows: DataFrame, key: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by key, scaling the partition count with the estimated ``row_count``."""
    num_partitions = estimate_num_partitions(rows.sparkSession, row_count)
    return (
        rows.repartition(num_partitions, *key)
        if num_partitions
        else rows.repartition(*key)
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def read_with_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Run ``read_fn`` with a capped split size, so larger inputs get more tasks, not larger ones.

    A task feeding a wide shuffle buffers all its rows, up to 25 million for Spark's 128 MB splits.
    A scan takes its split size from the session that created it, so ``spark`` is not modified.
    """
    df = read_fn(spark)
    max_split_bytes = _SPLIT_BYTES_PER_TASK_ROW * get_rows_per_task(spark)
    bytes_per_core = _estimate_size_bytes(df) / spark.sparkContext.defaultParallelism
    if min(bytes_per_core, spark._jconf.filesMaxPartitionBytes()) <= max_split_bytes:
        return df
    sizes = {
        "maxPartitionBytes": max_split_bytes,
        "openCostInBytes": max_split_bytes // _FILES_PER_SPLIT,
    }
    scan_session = clone_session(
        spark, {f"spark.sql.files.{key}": str(size) for key, size in sizes.items()}
    )
    # Union with an empty DataFrame to bind the scan to the caller's session.
    return df.limit(0).union(read_fn(scan_session))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast join threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return _estimate_size_bytes(df) <= threshold


def repartition_by_hash(
    rows: DataFrame, key: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition by a hash of the key into exactly ``num_partitions`` partitions.

    Hashing the key prevents Spark from reusing an earlier shuffle on the same key and then
    coalescing its small partitions into a single task.
    """
    return rows.repartition(num_partitions, F.xxhash64(*key))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], at_once: int | None = None
) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(at_once or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
