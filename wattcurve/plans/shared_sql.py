"""Shared SQL fragments for the DuckDB reference queries that tests compare job output against.

The queries deliberately favour simplicity: full grids and full windows, with no bitmasks or
chunking. ``SHARED_CTES`` opens a WITH clause that a query can extend with its own CTEs.
"""


def to_local_sql(utc_timestamp: str) -> str:
    return f"timezone(tz_name, timezone('UTC', {utc_timestamp}))"


def to_utc_sql(local_timestamp: str) -> str:
    return f"timezone('UTC', timezone(tz_name, CAST({local_timestamp} AS TIMESTAMP)))"


def forecast_origin_sql(delivery_date: str) -> str:
    return to_utc_sql(f"{delivery_date} - INTERVAL 12 HOUR")


def nan_to_null_sql(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


LOCAL_DELIVERY_START = to_local_sql("delivery_start_utc")
SPLIT = """CASE WHEN delivery_start_utc::DATE <= train_end THEN 'train'
    WHEN delivery_start_utc::DATE <= validation_end THEN 'validation' ELSE 'holdout' END"""
FUNDAMENTALS = "('load', 'wind', 'solar')"
ALL_SERIES = "['da_prices', 'load', 'wind', 'solar']"

SHARED_CTES = f"""
WITH zones AS (
    SELECT *, range_start::TIMESTAMP AS range_first,
        {to_utc_sql("range_end + INTERVAL 23 HOUR")} AS grid_end,
        last_day(range_end) + INTERVAL 23 HOUR AS target_end
    FROM market_zones
), expected AS (
    SELECT *, unnest({ALL_SERIES}) AS series FROM zones
), grid AS (
    SELECT zone_id,
        unnest(generate_series(range_first, grid_end, INTERVAL 1 HOUR)) AS delivery_start_utc
    FROM zones
), stored AS (
    SELECT zone_id, series, delivery_start_utc, max({nan_to_null_sql("value")}) AS value, count(*) AS copies
    FROM hourly_series GROUP BY ALL
), slots AS (
    SELECT zone_id, series, delivery_start_utc, value, copies
    FROM grid JOIN expected USING (zone_id)
    LEFT JOIN stored USING (zone_id, series, delivery_start_utc)
), on_grid AS (
    SELECT * FROM slots WHERE copies IS NOT NULL
), prices AS (
    SELECT zone_id, delivery_start_utc, value AS target, {SPLIT} AS split,
        {LOCAL_DELIVERY_START}::DATE AS delivery_date_local, hour({LOCAL_DELIVERY_START})::INT AS hour_of_day
    FROM stored JOIN zones USING (zone_id) WHERE series = 'da_prices' AND value IS NOT NULL
), forecasts AS (
    SELECT DISTINCT zone_id, model, delivery_start_utc, y_pred, {SPLIT} AS split,
        {LOCAL_DELIVERY_START}::DATE AS delivery_date_local, hour({LOCAL_DELIVERY_START})::INT AS hour_of_day
    FROM price_forecasts JOIN zones USING (zone_id) WHERE NOT isnan(y_pred)
), pairs AS (
    SELECT forecasts.*, target, target - y_pred AS miss
    FROM forecasts JOIN prices USING (zone_id, delivery_start_utc)
), points AS (
    SELECT DISTINCT * REPLACE ({nan_to_null_sql("value")} AS value) FROM feed_points
), winners AS (
    SELECT * FROM points
    QUALIFY row_number() OVER (
        PARTITION BY zone_id, series, delivery_start_utc
        ORDER BY pulled_at DESC, request_id, point_no) = 1
)"""
