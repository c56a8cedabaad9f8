"""Input table schemas, with batch and streaming readers.

Each table is stored at ``<data_dir>/<name>.parquet``, as a single file or a directory of files.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wattcurve.functions.basic import nan_to_null
from wattcurve.session import read_with_small_splits
from wattcurve.sources import filesystem

SCHEMAS = {
    "market_zones": """
        zone_id bigint, zone_name string, area_code string, tz_name string,
        range_start date, range_end date, train_end date, validation_end date""",
    "hourly_series": """
        zone_id bigint, series string, delivery_start_utc timestamp_ntz, value double""",
    "fetch_log": """
        request_id bigint, pull_id bigint, zone_id bigint, series string, chunk_start date,
        attempt int, requested_at timestamp_ntz, status string, error_text string""",
    "feed_points": """
        zone_id bigint, series string, delivery_start_utc timestamp_ntz, value double,
        published_at timestamp_ntz, pulled_at timestamp_ntz, request_id bigint, point_no int""",
    "local_responses": """
        response_id bigint, zone_id bigint, series string, column_names array<string>,
        points array<struct<local_time timestamp_ntz, readings array<double>>>""",
    "legacy_cache": """
        file_id bigint, row_no int, zone_id bigint, series string, delivery_start string,
        value double, da_price_eur_mwh double, load_mw double, wind_mw double, solar_mw double""",
    "price_forecasts": """
        zone_id bigint, model string, delivery_start_utc timestamp_ntz, y_pred double""",
    "market_quotes": """
        quote_id bigint, zone_id bigint, delivery_date date, product string,
        price_eur_mwh double, quoted_at timestamp_ntz""",
    "run_archive": """
        run_id bigint, zone_id bigint, finished_at timestamp_ntz,
        qa_summary string, metrics string, curve_doc string""",
    "commentary_calls": """
        call_id bigint, zone_id bigint, timestamp_utc timestamp_ntz, forecast_date string,
        model string, temperature double, system_prompt string, context_json string,
        response_text string, prompt_tokens int, completion_tokens int, total_tokens int,
        latency_ms int, success boolean, error_text string""",
}

# Per table, the measurement column in which NaN means a missing value. The legacy cache is
# excluded because there a NaN indicates that the column was present in the source file.
_MEASUREMENT_COLUMNS = {
    "hourly_series": "value",
    "feed_points": "value",
    "price_forecasts": "y_pred",
    "market_quotes": "price_eur_mwh",
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str], description: str) -> None:
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{description} lacks the columns: {', '.join(missing)}"
        )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_struct = F.lit(None).cast(f"struct<{schema}>").alias("blank")
    return spark.range(1).select(null_struct).select("blank.*").limit(0)


def create_small_dataframe(
    spark: SparkSession, records: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a small collection of records on the driver."""
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(spark_schema.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def _table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _replace_nan_with_null(df: DataFrame, name: str) -> DataFrame:
    column = _MEASUREMENT_COLUMNS.get(name)
    return df.withColumn(column, nan_to_null(column)) if column else df


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return filesystem.exists(spark, _table_path(data_dir, name))


def get_table_fingerprint(
    spark: SparkSession, data_dir: str, name: str
) -> list[int] | None:
    return filesystem.get_fingerprint(spark, _table_path(data_dir, name))


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, missing_ok: bool = False
) -> DataFrame:
    """Read a table with its declared schema. With ``missing_ok``, a missing table reads as empty."""
    if missing_ok and not has_table(spark, data_dir, name):
        return empty_table(spark, SCHEMAS[name])
    schema = SCHEMAS[name]
    path = _table_path(data_dir, name)
    df = read_with_small_splits(
        spark, lambda session: session.read.schema(schema).parquet(path)
    )
    return _replace_nan_with_null(df, name)


def check_layout(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if the files are missing a declared column, which a read would fill with nulls."""
    expected_columns = empty_table(spark, SCHEMAS[name]).columns
    require_columns(
        spark.read.parquet(_table_path(data_dir, name)),
        expected_columns,
        f"Table {name}",
    )


def next_id(df: DataFrame, *id_columns: str) -> int:
    """Return the maximum ID across the given columns plus one."""
    max_ids = df.agg(*(F.max(column) for column in id_columns)).first()
    return max(max_id or 0 for max_id in max_ids) + 1


def append_to_table(df: DataFrame, data_dir: str, name: str) -> None:
    schema = empty_table(df.sparkSession, SCHEMAS[name]).schema
    df.to(schema).write.mode("append").parquet(_table_path(data_dir, name))


def stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    # The streaming file source rejects a path to a single file but accepts a glob that matches it.
    pattern = _table_path(filesystem.escape_glob(str(data_dir)), f"{{{name}}}")
    return _replace_nan_with_null(
        stream_reader(spark, SCHEMAS[name], files_per_batch).parquet(pattern), name
    )
