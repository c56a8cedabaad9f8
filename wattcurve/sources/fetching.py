"""Send planned requests from the executors, with retries."""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattcurve.names import PRICES, SERIES, SERIES_KEY, ZONE
from wattcurve.operators.requests import ERROR, NO_DATA, OK
from wattcurve.session import repartition_by_hash
from wattcurve.settings import FeedSettings
from wattcurve.sources.market_data import POINTS, Chunk, Source

_ATTEMPT_SCHEMA = """
    zone_id bigint, series string, chunk_start date, place_in_pull int, attempt int,
    requested_at timestamp_ntz, status string, error_text string,
    points array<struct<
        delivery_start_utc timestamp_ntz, value double, published_at timestamp_ntz>>"""


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _fetch_with_retries(
    chunk: Chunk, source: Source, settings: FeedSettings
) -> Iterator[dict]:
    """Fetch a chunk with exponential backoff up to the attempt limit, yielding each attempt."""
    for attempt in range(1, settings.attempts + 1):
        if attempt > 1:
            time.sleep(settings.first_wait_s * 2 ** (attempt - 2))
        record = {"attempt": attempt, "requested_at": utc_now()}
        try:
            points = source(chunk).select(POINTS.names).cast(POINTS)
        except Exception as exc:
            yield {
                **record,
                "status": ERROR,
                "error_text": f"{type(exc).__name__}: {exc}",
            }
        else:
            yield {
                **record,
                "status": OK if points.num_rows else NO_DATA,
                "points": points,
            }
            return


def _fetch_series(
    requests: Iterable[dict], source: Source, settings: FeedSettings
) -> Iterator[dict]:
    """Yield attempts for one series' chunks in time order. Prices stop at the first empty month."""
    for row in requests:
        chunk = Chunk(
            row["area_code"],
            row[SERIES],
            row["request_start_utc"],
            row["request_end_utc"],
        )
        for attempt in _fetch_with_retries(chunk, source, settings):
            yield {**row, **attempt}
            if attempt["status"] == NO_DATA and chunk.series == PRICES:
                return


def _to_record_batch(attempt: dict, schema: pa.Schema) -> pa.RecordBatch:
    response = attempt.get("points", POINTS.empty_table())
    points = pa.StructArray.from_arrays(
        [c.combine_chunks() for c in response.columns], POINTS.names
    )
    fields = {name: [attempt.get(name)] for name in schema.names}
    fields["points"] = pa.ListArray.from_arrays([0, len(points)], points)
    return pa.RecordBatch.from_pydict(fields, schema)


def send_requests(
    plan_df: DataFrame, source: Source, settings: FeedSettings, first_request_id: int
) -> DataFrame:
    """Return one row per attempt with its fetched points. ``plan_df`` must include ``area_code``.

    Evaluating the result sends the requests, so materialize it once and use that copy downstream.
    Requests are read-only, so task retries after executor loss are safe.
    """
    schema = StructType.fromDDL(_ATTEMPT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, requests in groupby(rows, itemgetter(ZONE, SERIES)):
            for index, attempt in enumerate(_fetch_series(requests, source, settings)):
                yield _to_record_batch(
                    {**attempt, "place_in_pull": index}, arrow_schema
                )

    return (
        repartition_by_hash(plan_df, SERIES_KEY, settings.connections)
        .sortWithinPartitions(*SERIES_KEY, "chunk_no")
        .mapInArrow(fetch_partition, schema)
        .withColumn("request_id", F.monotonically_increasing_id() + first_request_id)
        .withColumn("pull_id", F.col("request_id") - F.col("place_in_pull"))
        .withColumn("pulled_at", F.lit(utc_now().isoformat()).cast("timestamp_ntz"))
    )


def build_request_log(attempts_df: DataFrame) -> DataFrame:
    """Project attempts onto the fetch log schema, with a point count per attempt."""
    return attempts_df.select(
        "request_id",
        "pull_id",
        *SERIES_KEY,
        "chunk_start",
        "attempt",
        "requested_at",
        "status",
        "error_text",
        F.zeroifnull(F.array_size("points")).alias("points"),
    )


def extract_feed_points(attempts_df: DataFrame) -> DataFrame:
    """Explode responses into one row per point, matching the feed schema."""
    request_cols = [*SERIES_KEY, "pulled_at", "request_id"]
    points_df = attempts_df.select(
        *request_cols, F.posexplode("points").alias("index", "point")
    )
    return points_df.select(
        *request_cols, "point.*", (F.col("index") + 1).alias("point_no")
    )
