"""Append-only hourly means, published once the watermark has passed them and never revised.

The latest point for each timestamp is held in Spark's state store until its hour closes. The hourly
mean is then appended to a file sink and its state is evicted, so only open hours hold state.

Spark advances the watermark between micro-batches and silently drops rows behind it. Each arrival
(a batch of new files) is therefore staged first: late points go to a side table, and the rest are
released in one batch per pull month. A backfill thus closes hours as live processing would have.

With the late points removed, the means no longer depend on that batching. A long or large backlog
is therefore released in size-bounded chunks by delivery hour, each closing the previous one's hours.

The watermark never moves back, so one bad timestamp far in the future would make all later points
late. If ``max_lead_hours`` is set, staging also quarantines these premature points.
"""

from __future__ import annotations

import logging
import math
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattcurve.functions.clock import epoch_micros, floor_hour
from wattcurve.names import FUNDAMENTALS, POINT_KEY, SERIES_KEY, TIMESTAMP, VALUE
from wattcurve.operators import lateness
from wattcurve.operators.lateness import (
    PULL_MONTH,
    compute_lateness_hours,
    with_pull_month,
)
from wattcurve.operators.panel import filter_series
from wattcurve.run import RunContext
from wattcurve.session import (
    read_with_small_splits,
    run_concurrently,
    clone_session,
    materialize,
    get_rows_per_task,
)
from wattcurve.settings import StreamSettings
from wattcurve.sources import filesystem, tables
from wattcurve.sources.workspace import Workspace, create_overwrite_writer
from wattcurve.streaming.feed import HOURLY_SCHEMA
from wattcurve.streaming.upkeep import Upkeep

logger = logging.getLogger(__name__)

HOURS = "hours"
LATE_POINTS = "late_points"
STATE = "closing_checkpoint"
PREMATURE_POINTS = "premature_points"
CORRECTIONS = "corrections"
_STREAM = "closed_hours"
_ARRIVALS = "arrivals"
_WAITING = "waiting"
_ROUNDS = "rounds"
_POINTS_SCHEMA = tables.SCHEMAS["feed_points"]
_CHUNK = "portion"
# Each micro-batch has a second or two of overhead, so batch by pull month only up to this many.
_SMALL_ROUND_COUNT = 4
# A task writes up to this many chunks concurrently before it falls back to sorting its rows.
_MAX_OPEN_CHUNKS = 128
_STREAM_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.maxBatchesToRetainInMemory": "1",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


def aggregate_finalized_hours(points: DataFrame, lateness_hours: int) -> DataFrame:
    """Return a stream of hourly means, emitted once event time is ``lateness_hours`` past hour end.

    State holds one point per timestamp, regardless of how often it is revised.
    """
    event_time = F.timestamp_micros(epoch_micros(TIMESTAMP))
    precedence = F.struct(
        "pulled_at", F.bitwise_not("request_id"), F.bitwise_not("point_no")
    )
    return (
        points.withColumn("event_time", event_time)
        .withWatermark("event_time", f"{lateness_hours} hours")
        .groupBy(*POINT_KEY, F.window("event_time", "1 hour"))
        .agg(F.max_by(VALUE, precedence).alias("winner"))
        .groupBy(*SERIES_KEY, floor_hour(TIMESTAMP).alias(TIMESTAMP), "window")
        .agg(F.avg("winner").alias(VALUE), F.count("winner").alias("points"))
        .drop("window")
    )


class HourlyFinalizer:
    """Stages points and runs the hourly aggregation, with tables and checkpoint in one folder."""

    def __init__(self, folder: Workspace, settings: StreamSettings) -> None:
        self._folder = folder
        self._lateness_hours = settings.lateness_hours
        self._max_lead_hours = settings.max_lead_hours
        num_partitions = (
            settings.state_partitions or folder.spark.sparkContext.defaultParallelism
        )
        stream_conf = {
            **_STREAM_SETTINGS,
            "spark.sql.shuffle.partitions": str(num_partitions),
        }
        self._spark = clone_session(folder.spark, stream_conf)
        self._portion_points = num_partitions * get_rows_per_task(folder.spark)
        self._query: StreamingQuery | None = None

    def take_in(self, points: DataFrame, arrival_id: int) -> None:
        """Process one arrival idempotently: a retry runs only the unfinished steps."""
        pattern = (
            f"{filesystem.escape_glob(self._folder.path(_WAITING))}/{arrival_id}/*=*"
        )
        try:
            if self._folder.note(f"{_ARRIVALS}/{arrival_id}"):
                self._release_nothing()
                self._catch_up(is_last=True)
            else:
                self._sort_out(points, arrival_id)
            for path in (
                staged_paths := sorted(filesystem.matching_paths(self._spark, pattern))
            ):
                if not filesystem.supports_atomic_rename(self._spark, path):
                    # A partially moved chunk would advance the watermark past its remaining rows.
                    self._stop()
                target_dir = (
                    f"{_ROUNDS}/{arrival_id}-{basename(path).partition('=')[2]}"
                )
                filesystem.move(self._spark, path, self._folder.path(target_dir))
                self._catch_up(is_last=path == staged_paths[-1])
        finally:
            self._stop()

    def published_hours(self) -> DataFrame:
        return self._written(HOURS, HOURLY_SCHEMA)

    def late_points(self, *, with_copies: bool = False) -> DataFrame:
        """Return the distinct points whose hour closed before their pull-month batch.

        Callers that tolerate duplicates can set ``with_copies`` to avoid a shuffle.
        """
        late = self._written(LATE_POINTS, _POINTS_SCHEMA)
        return late if with_copies else late.distinct()

    def premature_points(self) -> DataFrame:
        """Return the distinct points whose timestamp is too far ahead of their pull time."""
        return self._written(PREMATURE_POINTS, _POINTS_SCHEMA).distinct()

    def timely_points(self) -> DataFrame:
        """Return the points released to the stream, including duplicates."""
        if not filesystem.exists(self._spark, self._folder.path(_ROUNDS)):
            return tables.empty_table(self._folder.spark, _POINTS_SCHEMA)
        return self._read(self._released, _POINTS_SCHEMA)

    @property
    def _released(self) -> str:
        return f"{filesystem.escape_glob(self._folder.path(_ROUNDS))}/*"

    def _read(self, path: str, schema: str) -> DataFrame:
        spark = self._folder.spark
        return read_with_small_splits(
            spark, lambda session: session.read.schema(schema).parquet(path)
        )

    def _written(self, name: str, schema: str) -> DataFrame:
        empty_df = tables.empty_table(self._folder.spark, schema)
        path = self._folder.path(name)
        path_exists = filesystem.exists(self._spark, path)
        return (
            self._read(path, schema).select(empty_df.columns)
            if path_exists
            else empty_df
        )

    def _believable(self, points: DataFrame, arrival_id: int) -> DataFrame:
        """Quarantine premature points and return the rest."""
        if self._max_lead_hours is None:
            return points
        is_premature = lateness.is_premature(self._max_lead_hours)
        name = f"{PREMATURE_POINTS}/arrival={arrival_id}"
        if not self._folder.save(name, points.filter(is_premature)).isEmpty():
            logger.warning(
                "Points are stamped too far ahead: see %s", self._folder.path(name)
            )
        return points.filter(~is_premature)

    def _sort_out(self, points: DataFrame, arrival_id: int) -> None:
        """Write late points, stage on-time points in chunks, and record the first open hour.

        Like Spark's watermark, that hour starts at 0 and is retained if ``lateness_hours`` changes.
        """
        first_open_hour = self._folder.note(f"{_ARRIVALS}/{arrival_id - 1}").get(
            "first_open_hour", 0
        )
        points = with_pull_month(self._believable(points, arrival_id))
        hourly_counts = materialize(lateness.points_per_hour(points), "points-per-hour")
        hours_late, max_hour = compute_lateness_hours(
            hourly_counts, first_open_hour + self._lateness_hours
        )
        is_late = hours_late > self._lateness_hours
        late = points.filter(is_late).drop(PULL_MONTH)
        on_time = points.filter(~is_late)
        on_time = on_time.withColumn(
            _CHUNK, self._portion(hourly_counts, is_late)
        ).drop(PULL_MONTH)
        chunk_writer = create_overwrite_writer(on_time, "parquet").partitionBy(_CHUNK)
        run_concurrently(
            self._spark,
            lambda: self._folder.save(f"{LATE_POINTS}/arrival={arrival_id}", late),
            lambda: chunk_writer.save(self._folder.path(f"{_WAITING}/{arrival_id}")),
        )
        first_open_hour = max_hour - self._lateness_hours
        self._folder.save_note(
            f"{_ARRIVALS}/{arrival_id}", first_open_hour=first_open_hour
        )

    def _portion(self, hourly_counts: DataFrame, is_late: Column) -> Column:
        """Return the chunk (micro-batch) key for each on-time point. Keys sort in release order."""
        on_time = hourly_counts.filter(~is_late)
        num_months, num_points = on_time.agg(
            F.count_distinct(PULL_MONTH), F.zeroifnull(F.sum("points"))
        ).first()
        if num_months <= _SMALL_ROUND_COUNT and num_points <= self._portion_points:
            return F.col(PULL_MONTH)
        return lateness.delivery_range_bucket(
            on_time, math.ceil(num_points / self._portion_points)
        )

    def _release_nothing(self) -> None:
        """Write an empty file, as the stream needs new input to emit hours behind the watermark."""
        empty_df = tables.empty_table(self._spark, _POINTS_SCHEMA)
        empty_df.write.parquet(self._folder.path(f"{_ROUNDS}/empty"), mode="append")

    def _catch_up(self, is_last: bool) -> None:
        """Process the released files as one micro-batch.

        The hours it closes are emitted by the next batch, so an empty batch follows the last one.
        The query stays running between batches because a restart would reload all its state.
        """
        if self._query is None:
            points = self._spark.readStream.schema(_POINTS_SCHEMA).parquet(
                self._released
            )
            self._query = (
                aggregate_finalized_hours(points, self._lateness_hours)
                .writeStream.outputMode("append")
                .option("checkpointLocation", self._folder.path(STATE))
                .start(self._folder.path(HOURS), "parquet")
            )
        self._await_released()
        if is_last:
            self._release_nothing()
            self._await_released()
        watermark = self._query.lastProgress["eventTime"].get("watermark")
        logger.info("Hours are published to %s", watermark)

    def _await_released(self) -> None:
        # Wait twice: the first call may return on a file listing that started before the release.
        self._query.processAllAvailable()
        self._query.processAllAvailable()
        if not self._query.isActive:
            raise RuntimeError(
                "The stream was stopped before it had taken in all points."
            )

    def _stop(self) -> None:
        if self._query is not None:
            self._query.stop()
            self._query = None


def _catch_up_finalizer(run: RunContext, upkeep: Upkeep) -> HourlyFinalizer:
    finalizer = HourlyFinalizer(upkeep.folder, run.settings.stream)

    def process_batch(batch_df: DataFrame, arrival_id: int) -> None:
        # Set this on the micro-batch's session, which is the streaming query's own clone.
        batch_df.sparkSession.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_CHUNKS
        )
        finalizer.take_in(batch_df, arrival_id)

    # Treat all new files as one arrival, because file order does not reflect pull order.
    points = filter_series(
        tables.stream_table(run.spark, run.data_dir, "feed_points"), FUNDAMENTALS
    )
    upkeep.follow_numbered(points, process_batch)
    return finalizer


def stream_closed_hours(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish hourly load, wind and solar means as each hour closes, and count late points.

    An hour closes when a batch contains a timestamp, from any zone, at least two hours after its
    end. A closed hour with only late points is returned with a null value.
    """
    run = RunContext(spark, data_dir, **options)
    finalizer = _catch_up_finalizer(run, Upkeep(run, _STREAM))
    late_counts = lateness.count_late_per_hour(finalizer.late_points())
    hours = finalizer.published_hours().join(late_counts, POINT_KEY, "full")
    return hours.fillna(0, ["points", "late_points"])


def closed_hour_corrections(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Recompute closed hours with their late points, as corrections for downstream consumers.

    The stream is caught up first. Published hours are left unchanged, and the separate corrections
    table is overwritten.
    """
    run = RunContext(spark, data_dir, **options)
    finalizer = _catch_up_finalizer(run, upkeep := Upkeep(run, _STREAM))
    points = finalizer.late_points(with_copies=True), finalizer.timely_points()
    return upkeep.folder.save(
        CORRECTIONS, lateness.corrections(finalizer.published_hours(), *points)
    )


def feed_lateness(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report how many feed points would be late, and the watermark delay needed to include them.

    Published hours cannot be retracted, so use this to choose ``lateness_hours`` and
    ``max_lead_hours`` in advance.
    """
    run = RunContext(spark, data_dir, **options)
    points = filter_series(run.table("feed_points"), FUNDAMENTALS)
    settings = run.settings.stream
    return lateness.lateness_profile(
        points, settings.lateness_hours, settings.max_lead_hours
    )
