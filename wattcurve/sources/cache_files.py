"""Read legacy Parquet cache files with differing schemas in a single scan.

Files are partitioned as ``zone_id=Z/series=S/file_id=N``, where a higher ``file_id`` is newer.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattcurve.functions.clock import from_epoch_micros, format_utc
from wattcurve.names import SERIES, TIMESTAMP, ZONE
from wattcurve.operators.legacy import VALUE_COLUMNS, resolve_value_column
from wattcurve.sources import filesystem

# Schema merging cannot distinguish a missing column from an all-null one, so the reader fills
# missing columns with this sentinel, using the column default mechanism for schema evolution.
_MISSING_SENTINEL = -sys.float_info.max
# Upper bounds for epoch millis and micros, used to infer the unit. Valid for times since 1973.
_MOST_MILLIS, _MOST_MICROS = 10**14, 10**17


def read_cache_files(spark: SparkSession, cache_dir: str) -> DataFrame:
    """Read all cache files, adding each row's source ``path`` and resolved ``value_column``.

    A missing ``row_no`` defaults to the row's position in its file. A missing ``delivery_start``
    string falls back to a ``delivery_start_utc`` timestamp of any resolution, as written for a
    pandas index; naive timestamps are treated as UTC. An invalid Parquet file fails the job with
    an error that names the file.
    """
    schema = StructType.fromDDL(
        f"row_no int, delivery_start string, {TIMESTAMP} bigint,"
        f"{ZONE} bigint, {SERIES} string, file_id bigint"
    )
    for name in VALUE_COLUMNS:
        schema.add(
            name, "double", metadata={"EXISTS_DEFAULT": f"{_MISSING_SENTINEL!r}D"}
        )
    epoch_time = F.col(TIMESTAMP)
    micros = (
        F.when(F.abs(epoch_time) < _MOST_MILLIS, epoch_time * 1000)
        .when(F.abs(epoch_time) < _MOST_MICROS, epoch_time)
        .otherwise(F.call_function("div", epoch_time, F.lit(1000)))
    )
    raw_df = spark.read.schema(schema).parquet(
        filesystem.escape_glob(cache_dir), pathGlobFilter="*.parquet"
    )
    return raw_df.select(
        "file_id",
        F.coalesce("row_no", (F.col("_metadata.row_index") + 1).cast("int")).alias(
            "row_no"
        ),
        ZONE,
        # Spark reads an empty partition value as null.
        F.coalesce(SERIES, F.lit("")).alias(SERIES),
        F.coalesce("delivery_start", format_utc(from_epoch_micros(micros))).alias(
            "delivery_start"
        ),
        *VALUE_COLUMNS,
        resolve_value_column(lambda name: ~F.col(name).eqNullSafe(_MISSING_SENTINEL)),
        F.col("_metadata.file_path").alias("path"),
    )
