"""DuckDB SQL equivalents of the feature jobs."""

from wattcurve.plans.ingestion_sql import SYNCED
from wattcurve.plans.shared_sql import (
    FUNDAMENTALS,
    LOCAL_DELIVERY_START,
    SHARED_CTES,
    SPLIT,
    forecast_origin_sql,
    to_utc_sql,
)

_SUPPLY = """load_forecast_mw - wind_forecast_mw - solar_forecast_mw AS residual_load_mw,
    100 * (wind_forecast_mw + solar_forecast_mw) / nullif(load_forecast_mw, 0)
        AS renewable_share_pct"""


def _priced_rows(source: str) -> str:
    """Build SQL for non-null prices in ``source`` with lags and forward-filled fundamentals."""

    def build_forward_fill_join(series: str) -> str:
        return f"""LEFT JOIN (
            SELECT zone_id, delivery_start_utc, last_value(value IGNORE NULLS) OVER (
                PARTITION BY zone_id ORDER BY delivery_start_utc ROWS 2 PRECEDING
            ) AS {series}_forecast_mw
            FROM {source} WHERE series = '{series}') USING (zone_id, delivery_start_utc)"""

    return f"""
    SELECT * FROM (
        SELECT zone_id, delivery_start_utc, value AS target,
            lag(value, 24) OVER in_order AS da_price_lag_24h,
            lag(value, 168) OVER in_order AS da_price_lag_168h
        FROM {source} JOIN zones USING (zone_id) WHERE series = 'da_prices'
        WINDOW in_order AS (PARTITION BY zone_id ORDER BY delivery_start_utc))
    {build_forward_fill_join("load")} {build_forward_fill_join("wind")} {build_forward_fill_join("solar")}
    WHERE target IS NOT NULL"""


FEATURES = f""",
features AS (
    SELECT zone_id, delivery_start_utc, {LOCAL_DELIVERY_START} AS delivery_start_local,
        delivery_start_local::DATE AS delivery_date_local,
        target, load_forecast_mw, wind_forecast_mw, solar_forecast_mw,
        hour(delivery_start_local)::INT AS hour_of_day,
        sin(2 * pi() * hour_of_day / 24) AS hour_sin, cos(2 * pi() * hour_of_day / 24) AS hour_cos,
        (isodow(delivery_date_local) - 1)::INT AS day_of_week,
        sin(2 * pi() * day_of_week / 7) AS day_sin, cos(2 * pi() * day_of_week / 7) AS day_cos,
        month(delivery_date_local)::INT AS month,
        sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
        (day_of_week >= 5)::INT AS is_weekend, {_SUPPLY}, da_price_lag_24h, da_price_lag_168h,
        {forecast_origin_sql("delivery_date_local")} AS forecast_origin_utc,
        forecast_origin_utc AS feature_available_at_utc
    FROM ({_priced_rows("stored")}) JOIN zones USING (zone_id)
), usable AS (
    SELECT features.*, {SPLIT} AS split FROM features JOIN zones USING (zone_id)
    WHERE renewable_share_pct + da_price_lag_24h + da_price_lag_168h IS NOT NULL
)"""

FEATURE_TABLE = f"{SHARED_CTES}{FEATURES} SELECT * FROM features"
USABLE_ROWS = f"{SHARED_CTES}{FEATURES} SELECT * FROM usable"

FEATURE_CHANGES = f"""{SHARED_CTES}{SYNCED},
earlier AS ({_priced_rows("stored")}), later AS ({_priced_rows("synced")})
SELECT zone_id, delivery_start_utc,
    CASE WHEN earlier.target IS NULL THEN 'INSERTED' WHEN later.target IS NULL THEN 'DELETED'
        ELSE 'UPDATED' END AS change_type,
    later.target, later.load_forecast_mw, later.wind_forecast_mw, later.solar_forecast_mw,
    later.da_price_lag_24h, later.da_price_lag_168h
FROM earlier FULL JOIN later USING (zone_id, delivery_start_utc)
WHERE earlier IS DISTINCT FROM later
"""

DELIVERY_CALENDAR = f"""{SHARED_CTES}
SELECT zone_id, delivery_start_utc, {LOCAL_DELIVERY_START} AS delivery_start_local,
    delivery_start_local::DATE AS delivery_date_local,
    hour(delivery_start_local)::INT AS hour_of_day,
    (isodow(delivery_date_local) - 1)::INT AS day_of_week, month(delivery_date_local)::INT AS month,
    (day_of_week >= 5)::INT AS is_weekend, hour_of_day BETWEEN 9 AND 19 AS is_peak,
    date_diff('hour', {to_utc_sql("delivery_date_local")}, {to_utc_sql("delivery_date_local + 1")})::INT
        AS hours_in_day,
    {forecast_origin_sql("delivery_date_local")} AS forecast_origin_utc, {SPLIT} AS split
FROM grid JOIN zones USING (zone_id)
"""

FORWARD_FILLED = f"""{SHARED_CTES}
SELECT zone_id, series, delivery_start_utc,
    last_value(stored.value IGNORE NULLS) OVER reach AS value,
    max(delivery_start_utc) FILTER (stored.value IS NOT NULL) OVER reach AS source_utc,
    coalesce(source_utc < delivery_start_utc, false) AS was_filled
FROM stored WHERE series IN {FUNDAMENTALS}
WINDOW reach AS (PARTITION BY zone_id, series ORDER BY delivery_start_utc ROWS 2 PRECEDING)
"""

SHORT_HOLES_FILLED = f"""{SHARED_CTES},
numbered AS (
    SELECT *, count(value) OVER (PARTITION BY zone_id, series ORDER BY delivery_start_utc) AS known
    FROM slots WHERE series IN {FUNDAMENTALS}
), measured AS (
    SELECT zone_id, series, delivery_start_utc, max(value) OVER stretch AS last_known,
        if(value IS NULL, count(*) FILTER (value IS NULL) OVER stretch, 0) AS hole_hours
    FROM numbered WINDOW stretch AS (PARTITION BY zone_id, series, known)
)
SELECT zone_id, series, delivery_start_utc, if(hole_hours <= 2, last_known, NULL) AS value,
    hole_hours,
    CASE WHEN hole_hours = 0 THEN 'OBSERVED' WHEN value IS NULL THEN 'EXCLUDED' ELSE 'FILLED' END
        AS fill_status
FROM measured
"""

PRICE_LAGS = f"""{SHARED_CTES},
all_prices AS (
    SELECT zone_id, delivery_start_utc, value FROM stored WHERE series = 'da_prices'
)
SELECT own.zone_id, own.delivery_start_utc, own.value AS price,
    lag(own.value, 24) OVER in_order AS row_lag_24,
    lag(own.value, 168) OVER in_order AS row_lag_168,
    day_ago.value AS time_lag_24h, week_ago.value AS time_lag_168h,
    row_lag_24 IS DISTINCT FROM time_lag_24h OR row_lag_168 IS DISTINCT FROM time_lag_168h
        AS lags_differ
FROM all_prices AS own
LEFT JOIN all_prices AS day_ago ON day_ago.zone_id = own.zone_id
    AND day_ago.delivery_start_utc = own.delivery_start_utc - INTERVAL 24 HOUR
LEFT JOIN all_prices AS week_ago ON week_ago.zone_id = own.zone_id
    AND week_ago.delivery_start_utc = own.delivery_start_utc - INTERVAL 168 HOUR
WINDOW in_order AS (PARTITION BY own.zone_id ORDER BY own.delivery_start_utc)
"""

PUBLICATION_AUDIT = f"""{SHARED_CTES},
dated AS (
    SELECT winners.*, {LOCAL_DELIVERY_START}::DATE AS delivery_date_local,
        {forecast_origin_sql("delivery_date_local")} AS forecast_origin_utc
    FROM winners JOIN zones USING (zone_id) WHERE series IN {FUNDAMENTALS} AND value IS NOT NULL
)
SELECT zone_id, series, delivery_date_local, forecast_origin_utc, count(*) AS points,
    count(*) FILTER (published_at > forecast_origin_utc) AS late_points,
    count(*) - count(published_at) AS unknown_points, max(published_at) AS feature_available_at_utc,
    late_points = 0 AND unknown_points = 0 AS passed
FROM dated GROUP BY zone_id, series, delivery_date_local, forecast_origin_utc
"""

FUNDAMENTALS_AT_ORIGIN = f"""{SHARED_CTES},
known AS (
    SELECT zone_id, series, date_trunc('hour', delivery_start_utc) AS hour_start, value
    FROM points JOIN zones USING (zone_id)
    WHERE series IN {FUNDAMENTALS} AND published_at <= {forecast_origin_sql(f"{LOCAL_DELIVERY_START}::DATE")}
    QUALIFY row_number() OVER (
        PARTITION BY zone_id, series, delivery_start_utc
        ORDER BY published_at DESC, pulled_at DESC, request_id, point_no) = 1
)
SELECT zone_id, hour_start AS delivery_start_utc,
    avg(value) FILTER (series = 'load') AS load_forecast_mw,
    avg(value) FILTER (series = 'wind') AS wind_forecast_mw,
    avg(value) FILTER (series = 'solar') AS solar_forecast_mw, {_SUPPLY}
FROM known GROUP BY zone_id, hour_start
"""

SPLIT_COUNTS = f"""{SHARED_CTES}{FEATURES}
SELECT zone_id, split, coalesce(price_rows, 0) AS price_rows,
    coalesce(feature_rows, 0) AS feature_rows, coalesce(usable_rows, 0) AS usable_rows,
    first_utc, last_utc
FROM (SELECT zone_id, unnest(['train', 'validation', 'holdout']) AS split FROM zones)
LEFT JOIN (
    SELECT zone_id, {SPLIT} AS split, count(*) AS price_rows, count(value) AS feature_rows
    FROM stored JOIN zones USING (zone_id) WHERE series = 'da_prices' GROUP BY ALL
) USING (zone_id, split)
LEFT JOIN (
    SELECT zone_id, split, count(*) AS usable_rows, min(delivery_start_utc) AS first_utc,
        max(delivery_start_utc) AS last_utc
    FROM usable GROUP BY ALL
) USING (zone_id, split)
"""

SCENARIO_INPUTS = f"""{SHARED_CTES}{FEATURES},
template AS (
    SELECT features.* FROM features JOIN zones USING (zone_id)
    WHERE delivery_start_utc::DATE > validation_end
        AND da_price_lag_24h + da_price_lag_168h IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY delivery_start_utc DESC) <= 24
), moved AS (
    SELECT * REPLACE ((day_of_week + day_ahead) % 7 AS day_of_week)
    FROM (SELECT *, unnest(generate_series(1, 30))::INT AS day_ahead FROM template)
)
SELECT zone_id, delivery_start_utc AS template_utc, day_ahead, day_ahead <= 7 AS in_week,
    day_of_week, sin(2 * pi() * day_of_week / 7) AS day_sin,
    cos(2 * pi() * day_of_week / 7) AS day_cos, (day_of_week >= 5)::INT AS is_weekend,
    hour_of_day, month, load_forecast_mw, wind_forecast_mw, solar_forecast_mw, residual_load_mw,
    renewable_share_pct, da_price_lag_24h, da_price_lag_168h
FROM moved
"""


def _lag_sources(offset: int) -> str:
    return f"""
    SELECT zone_id, delivery_start_utc, series, 'lag_{offset}h',
        lag(if(value IS NULL, NULL, delivery_start_utc), {offset}) OVER earlier
    FROM stored WHERE series = 'da_prices'
    WINDOW earlier AS (PARTITION BY zone_id ORDER BY delivery_start_utc)"""


def _pivot_by_input(column: str, *inputs: str) -> str:
    return ", ".join(
        f"max({column}) FILTER (input = '{name}') AS {name}_{column}" for name in inputs
    )


INPUT_AVAILABILITY = f"""{SHARED_CTES}{FEATURES},
sources AS (
    SELECT zone_id, delivery_start_utc, series, series AS input,
        date_trunc('hour', max(delivery_start_utc) FILTER (value IS NOT NULL) OVER (
            PARTITION BY zone_id, series ORDER BY delivery_start_utc ROWS 2 PRECEDING)) AS slot
    FROM stored WHERE series IN {FUNDAMENTALS}
    UNION ALL {_lag_sources(24)}
    UNION ALL {_lag_sources(168)}
), published AS (
    SELECT * EXCLUDE (delivery_start_utc),
        if(series = 'da_prices', delivery_start_utc, date_trunc('hour', delivery_start_utc)) AS slot
    FROM points WHERE published_at IS NOT NULL
), traced AS (
    SELECT zone_id, delivery_start_utc, input, max(published_at) AS available_utc,
        first(value ORDER BY published_at DESC, pulled_at DESC, request_id, point_no)
            FILTER (published_at <= forecast_origin_utc) AS at_origin
    FROM features JOIN sources USING (zone_id, delivery_start_utc)
    LEFT JOIN published USING (zone_id, series, slot)
    WHERE slot IS NOT NULL GROUP BY ALL
)
SELECT zone_id, delivery_start_utc, forecast_origin_utc,
    {_pivot_by_input("available_utc", "load", "wind", "solar", "lag_24h", "lag_168h")},
    max(available_utc) AS feature_available_at_utc,
    {_pivot_by_input("at_origin", "lag_24h", "lag_168h")},
    CASE WHEN max(available_utc) > forecast_origin_utc THEN 'LATE'
        WHEN count(available_utc) < count(input) THEN 'UNKNOWN' ELSE 'OK' END AS verdict
FROM features LEFT JOIN traced USING (zone_id, delivery_start_utc)
GROUP BY zone_id, delivery_start_utc, forecast_origin_utc
"""

# Maps each input to its feature column and the column holding its value as of the forecast origin.
_POINT_IN_TIME_INPUTS = {
    "load": ("load_forecast_mw", "hourly.load_forecast_mw"),
    "wind": ("wind_forecast_mw", "hourly.wind_forecast_mw"),
    "solar": ("solar_forecast_mw", "hourly.solar_forecast_mw"),
    "lag_24h": ("da_price_lag_24h", "lag_24h_at_origin"),
    "lag_168h": ("da_price_lag_168h", "lag_168h_at_origin"),
}


def _format_traced_inputs(template: str, separator: str) -> str:
    return separator.join(
        template.format(
            late=f"{name}_available_utc > forecast_origin_utc",
            own=feature_column,
            known=as_of_column,
        )
        for name, (feature_column, as_of_column) in _POINT_IN_TIME_INPUTS.items()
    )


FEATURES_AT_ORIGIN = f"""{SHARED_CTES}{FEATURES},
set_back AS (
    SELECT features.zone_id, features.delivery_start_utc, forecast_origin_utc, target,
        {_format_traced_inputs("if({late}, {known}, features.{own}) AS {own}", ", ")},
        {_format_traced_inputs("if({late}, 1, 0)", " + ")} AS late_inputs,
        {_format_traced_inputs("if({late} AND {known} IS NULL, 1, 0)", " + ")} AS lacking_inputs
    FROM features
    JOIN ({INPUT_AVAILABILITY}) USING (zone_id, delivery_start_utc, forecast_origin_utc)
    LEFT JOIN ({FUNDAMENTALS_AT_ORIGIN}) AS hourly ON hourly.zone_id = features.zone_id
        AND hourly.delivery_start_utc = date_trunc('hour', features.delivery_start_utc)
)
SELECT * EXCLUDE (late_inputs, lacking_inputs), {_SUPPLY}, late_inputs, lacking_inputs
FROM set_back
"""
