"""Import legacy cache files, whose value column and timestamp format vary by file."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.functions.basic import lookup_by_key, nan_to_null
from wattcurve.functions.clock import parse_instant
from wattcurve.names import (
    LOAD,
    LOCAL_DATE,
    LOCAL_TIME,
    POINT_KEY,
    PRICES,
    SERIES,
    SERIES_KEY,
    SOLAR,
    TIMESTAMP,
    TIME_ZONE,
    VALUE,
    WIND,
    ZONE,
)
from wattcurve.operators.lookup import lookup_join
from wattcurve.operators.panel import with_local_time
from wattcurve.operators.ranking import first_per_key

# Value column name for each series in legacy files.
SERIES_VALUE_COLUMNS = {
    PRICES: "da_price_eur_mwh",
    LOAD: "load_mw",
    WIND: "wind_mw",
    SOLAR: "solar_mw",
}
VALUE_COLUMNS = [VALUE, *SERIES_VALUE_COLUMNS.values()]

FILE_KEY = ["file_id", *SERIES_KEY]


def resolve_value_column(has_column: Callable[[str], Column]) -> Column:
    """Resolve a file's value column, preferring the series-specific column over ``value``."""
    series_column = lookup_by_key(
        SERIES,
        {
            series: F.when(has_column(name), name)
            for series, name in SERIES_VALUE_COLUMNS.items()
        },
    )
    return F.coalesce(series_column, F.when(has_column(VALUE), VALUE)).alias(
        "value_column"
    )


def with_value_column(cache: DataFrame) -> DataFrame:
    """Add ``value_column`` to a multi-file table, treating a file's all-null columns as absent."""
    files = cache.groupBy(FILE_KEY).agg(
        resolve_value_column(lambda name: F.count(name) > 0)
    )
    return lookup_join(cache, files, FILE_KEY)


def validate_cache_rows(cache: DataFrame, zones: DataFrame) -> DataFrame:
    """Parse each row's timestamp and value, and add its file's rejection reason, if any.

    A null timestamp marks a rejected row. Requires ``value_column``; keeps ``path`` if present.
    """
    series_columns = {
        series: F.col(name) for series, name in SERIES_VALUE_COLUMNS.items()
    }
    value_column = F.col("value_column")
    value = F.when(value_column == VALUE, F.col(VALUE)).when(
        value_column.isNotNull(), lookup_by_key(SERIES, series_columns)
    )
    file_rejection = F.when(F.col(TIME_ZONE).isNull(), "UNLISTED_ZONE").when(
        value_column.isNull(), "NO_VALUE_COLUMN"
    )
    return lookup_join(cache, zones.select(ZONE, TIME_ZONE), [ZONE], "left").select(
        *_file_columns(cache),
        "row_no",
        "delivery_start",
        parse_instant("delivery_start").alias(TIMESTAMP),
        nan_to_null(value).alias(VALUE),
        value_column,
        file_rejection.alias("file_rejection"),
    )


def _file_columns(df: DataFrame) -> list[str]:
    return [*FILE_KEY, "path"] if "path" in df.columns else FILE_KEY


def rejected_files(validated: DataFrame) -> DataFrame:
    reason = F.col("file_rejection").alias("reason")
    return (
        validated.select(*_file_columns(validated), reason)
        .dropna(subset="reason")
        .distinct()
    )


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return rows from accepted files whose timestamp is missing or unparseable."""
    reason = F.when(F.col("delivery_start").isNull(), "MISSING_TIME").otherwise(
        "UNREADABLE_TIME"
    )
    rejected = validated.filter(
        F.col("file_rejection").isNull() & F.col(TIMESTAMP).isNull()
    )
    return rejected.select(
        *_file_columns(rejected), "row_no", "delivery_start", reason.alias("reason")
    )


def imported_rows(validated: DataFrame, zones: DataFrame) -> DataFrame:
    """Return accepted rows in the standard schema, keeping the newest file's last row per key."""
    accepted = validated.filter(
        F.col("file_rejection").isNull() & F.col(TIMESTAMP).isNotNull()
    )
    deduplicated = first_per_key(
        accepted, POINT_KEY, [F.desc("file_id"), F.desc("row_no")]
    )
    localized = with_local_time(deduplicated, zones)
    return localized.select(*POINT_KEY, LOCAL_TIME, LOCAL_DATE, VALUE, "file_id")


def summarize_file_imports(validated: DataFrame, imported: DataFrame) -> DataFrame:
    """Summarize each file's status, value column, time range and rows kept after deduplication."""
    status = F.coalesce("file_rejection", F.lit("OK")).alias("status")
    file_stats = validated.groupBy(*FILE_KEY, "value_column", status).agg(
        F.count("*").alias("file_rows"),
        F.count_if(F.col(TIMESTAMP).isNull()).alias("bad_times"),
        F.min(TIMESTAMP).alias("first_utc"),
        F.max(TIMESTAMP).alias("last_utc"),
    )
    import_stats = imported.groupBy(FILE_KEY).agg(
        F.count("*").alias("imported_rows"), F.avg(VALUE).alias("imported_mean")
    )
    return file_stats.join(import_stats, FILE_KEY, "left").fillna({"imported_rows": 0})
