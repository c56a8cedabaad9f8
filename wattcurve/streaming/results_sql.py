"""DuckDB reference queries for the expected output of the streaming jobs, used in tests."""

from wattcurve.plans.commentary_sql import CHECKED_CALLS
from wattcurve.plans.curve_sql import SIGNALLED_QUOTES
from wattcurve.plans.ingestion_sql import RESAMPLED
from wattcurve.plans.shared_sql import FUNDAMENTALS, SHARED_CTES

CURRENT_PRICES = f"""{SHARED_CTES}
SELECT zone_id, delivery_start_utc, if(pulled_at IS NULL, stored.value, winners.value) AS value,
    pulled_at, request_id
FROM stored FULL JOIN winners USING (zone_id, series, delivery_start_utc)
WHERE series = 'da_prices'
"""

HOURLY_MEANS = f"{SHARED_CTES}{RESAMPLED} SELECT * FROM feed_hours"

_ARRIVAL_BATCH_CTES = f"""{SHARED_CTES},
arrived AS (
    SELECT *, date_trunc('month', pulled_at) AS pull_month,
        date_trunc('hour', delivery_start_utc) + INTERVAL 1 HOUR AS hour_end
    FROM points WHERE series IN {FUNDAMENTALS}
), watermarks AS (
    SELECT pull_month, max(max(delivery_start_utc)) OVER (
        ORDER BY pull_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 2 HOUR AS before_round
    FROM arrived GROUP BY pull_month
)"""

FEED_LATENESS = f"""{_ARRIVAL_BATCH_CTES}
SELECT zone_id, series, count(*) AS points,
    count(*) FILTER (hour_end <= before_round) AS late_points,
    greatest(max(date_diff('hour', hour_end, before_round)) + 3, 0) AS needed_lateness_hours,
    0 AS premature_points,
    greatest(max(date_diff('hour', date_trunc('hour', pulled_at), hour_end)) - 1, 0)
        AS needed_lead_hours
FROM arrived JOIN watermarks USING (pull_month) GROUP BY ALL
"""

CLOSED_HOURS = f"""{_ARRIVAL_BATCH_CTES},
judged AS (
    SELECT *, coalesce(hour_end <= before_round, false) AS is_late,
        NOT is_late AND row_number() OVER (
            PARTITION BY zone_id, series, delivery_start_utc, is_late
            ORDER BY pulled_at DESC, request_id, point_no) = 1 AS wins
    FROM arrived JOIN watermarks USING (pull_month)
)
SELECT zone_id, series, hour_end - INTERVAL 1 HOUR AS delivery_start_utc,
    avg(value) FILTER (wins) AS value, count(value) FILTER (wins) AS points,
    count(*) FILTER (is_late) AS late_points
FROM judged WHERE hour_end <= (SELECT max(delivery_start_utc) - INTERVAL 2 HOUR FROM arrived)
GROUP BY zone_id, series, hour_end
"""

CORRECTED_HOURS = f"""{SHARED_CTES},
corrected AS (
    SELECT zone_id, series, date_trunc('hour', delivery_start_utc) AS delivery_start_utc,
        avg(value) AS corrected_value, count(value) AS corrected_points
    FROM winners GROUP BY ALL
)
SELECT zone_id, series, delivery_start_utc, late_points, value AS published_value,
    corrected_value, corrected_points,
    CASE WHEN points = 0 AND corrected_points > 0 THEN 'ADDED'
        WHEN points > 0 AND corrected_points = 0 THEN 'WITHDRAWN'
        WHEN abs(corrected_value - value) > 1e-6 THEN 'REVISED' ELSE 'CONFIRMED' END AS correction
FROM ({CLOSED_HOURS}) JOIN corrected USING (zone_id, series, delivery_start_utc)
WHERE late_points > 0
"""

OPEN_GAPS = """
SELECT zone_id, series,
    lag(seen) OVER (PARTITION BY zone_id, series ORDER BY seen) + INTERVAL 1 HOUR AS gap_start,
    seen - INTERVAL 1 HOUR AS gap_end, date_diff('hour', gap_start, seen) AS hours,
    hours > 2 AS is_long
FROM (
    SELECT DISTINCT zone_id, series, date_trunc('hour', delivery_start_utc) AS seen
    FROM feed_points)
QUALIFY hours > 0
"""

LOAD_ALERTS = f"""{SHARED_CTES}
SELECT zone_id, delivery_start_utc, value,
    if(count(value) OVER recent >= 24, avg(value) OVER recent, NULL) AS rolling_mean,
    if(count(value) OVER recent >= 24, stddev_samp(value) OVER recent, NULL) AS rolling_std,
    if(value < 0, 'NEGATIVE', 'SIGMA') AS reason
FROM stored WHERE series = 'load'
WINDOW recent AS (PARTITION BY zone_id ORDER BY delivery_start_utc ROWS 671 PRECEDING)
QUALIFY value < 0
    OR abs(value - rolling_mean) > 3 * rolling_std
        AND min(value) OVER recent < max(value) OVER recent
"""

DAILY_ERRORS = f"""{SHARED_CTES}
SELECT zone_id, model, delivery_date_local, count(*) AS n_samples, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse
FROM pairs GROUP BY ALL
"""

SIGNAL_BOARD = f"""{SHARED_CTES}{SIGNALLED_QUOTES}
SELECT zone_id, delivery_date, quote_id, quoted_at, price_eur_mwh, edge_eur_mwh, signal,
    count(*) OVER same_day AS quotes_seen
FROM signalled WHERE price_eur_mwh IS NOT NULL
WINDOW same_day AS (PARTITION BY zone_id, delivery_date)
QUALIFY row_number() OVER (same_day ORDER BY quoted_at DESC, quote_id DESC) = 1
"""

COMMENTARY_VERDICTS = f"""{CHECKED_CALLS}
SELECT call_id, zone_id, forecast_date,
    CASE WHEN passed THEN 'ACCEPTED' WHEN NOT passed THEN 'REJECTED' ELSE 'UNAVAILABLE' END
        AS verdict,
    if(passed, stripped, NULL) AS published_text
FROM checked
"""
