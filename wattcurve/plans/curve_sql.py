"""DuckDB SQL equivalents of the curve and signal jobs."""

from wattcurve.plans.evaluation_sql import BANDS
from wattcurve.plans.quality_sql import QUALITY
from wattcurve.plans.shared_sql import SHARED_CTES, nan_to_null_sql, forecast_origin_sql

SIGNAL = """CASE
    WHEN price_eur_mwh IS NULL THEN 'NO_QUOTE_PROVIDED'
    WHEN qa_failed OR wide_confidence_band THEN 'MANUAL_REVIEW'
    WHEN product IS DISTINCT FROM 'DA_BASELOAD' THEN 'PRODUCT_MISMATCH'
    WHEN fair_value - price_eur_mwh > threshold_eur_mwh THEN 'BUY'
    WHEN price_eur_mwh - fair_value > threshold_eur_mwh THEN 'SELL'
    ELSE 'NEUTRAL' END"""
EDGE = f"CASE WHEN {SIGNAL} IN ('BUY', 'SELL', 'NEUTRAL') THEN fair_value - price_eur_mwh END"


def _product_aggregates(baseload_expr: str, price_col: str) -> str:
    return f"""{baseload_expr} AS da_baseload_eur_mwh,
    avg({price_col}) FILTER (hour_of_day BETWEEN 9 AND 19) AS da_peak_eur_mwh,
    avg({price_col}) FILTER (hour_of_day NOT BETWEEN 9 AND 19) AS da_offpeak_eur_mwh,
    da_peak_eur_mwh - da_baseload_eur_mwh AS peak_base_spread_eur_mwh"""


SIGNALLED_QUOTES = f"""{QUALITY}{BANDS},
quotes AS (
    SELECT DISTINCT * REPLACE ({nan_to_null_sql("price_eur_mwh")} AS price_eur_mwh) FROM market_quotes
), standing AS (
    SELECT zone_id, common_end, NOT all_checks_passed AS qa_failed,
        coalesce(rmse, 10) / 2 AS threshold_eur_mwh
    FROM verdicts LEFT JOIN (
        SELECT zone_id, sqrt(avg(miss * miss)) AS rmse FROM pairs
        WHERE model = 'incumbent' AND split = 'validation' GROUP BY ALL) USING (zone_id)
), signalled AS (
    SELECT quotes.*, fair_value, threshold_eur_mwh, {EDGE} AS edge_eur_mwh, {SIGNAL} AS signal
    FROM quotes JOIN standing USING (zone_id)
    JOIN (
        SELECT zone_id, delivery_date_local AS delivery_date, avg(y_pred) AS fair_value
        FROM banded WHERE model = 'incumbent' GROUP BY ALL) USING (zone_id, delivery_date)
    JOIN (
        SELECT zone_id, coalesce(avg(p90_band - p10_band) > 30, false) AS wide_confidence_band
        FROM banded WHERE model = 'incumbent' GROUP BY ALL) USING (zone_id)
)"""

QUOTE_SIGNALS = f"""{SHARED_CTES}{SIGNALLED_QUOTES}
SELECT quote_id, zone_id, delivery_date, fair_value, threshold_eur_mwh, edge_eur_mwh, signal
FROM signalled
"""

SIGNAL_BACKTEST = f"""{SHARED_CTES}{SIGNALLED_QUOTES},
gains AS (
    SELECT zone_id, signal,
        (realised - price_eur_mwh) * CASE signal WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 END AS gain
    FROM signalled LEFT JOIN (
        SELECT zone_id, delivery_date_local AS delivery_date, avg(target) AS realised
        FROM prices GROUP BY ALL) USING (zone_id, delivery_date)
)
SELECT zone_id, signal, count(*) AS quotes, count(gain) AS settled,
    count(*) FILTER (gain > 1e-9) AS wins, avg(gain) AS mean_gain_eur_mwh,
    min(gain) AS worst_gain_eur_mwh
FROM gains GROUP BY ALL
"""

INCUMBENT_CURVE_VIEW = f"""{SHARED_CTES}{SIGNALLED_QUOTES},
counted AS (
    SELECT banded.*, min(delivery_date_local) OVER own AS forecast_date,
        avg(p10_band) OVER own AS low, avg(p90_band) OVER own AS high
    FROM banded JOIN standing USING (zone_id)
    WHERE model = 'incumbent' AND coalesce(delivery_start_utc <= common_end, true)
    WINDOW own AS (PARTITION BY zone_id)
), days AS (
    SELECT zone_id, forecast_date, count(*) AS hours, {_product_aggregates("avg(y_pred)", "y_pred")},
        max(low) AS confidence_p10_eur_mwh, max(high) AS confidence_p90_eur_mwh
    FROM counted WHERE delivery_date_local = forecast_date GROUP BY zone_id, forecast_date
), last_quotes AS (
    SELECT *, delivery_date AS forecast_date FROM quotes WHERE price_eur_mwh IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY zone_id, delivery_date ORDER BY quoted_at DESC, quote_id DESC) = 1
)
SELECT * EXCLUDE (fair_value) FROM (
    SELECT days.*, da_baseload_eur_mwh AS fair_value, qa_failed,
        coalesce(confidence_p90_eur_mwh - confidence_p10_eur_mwh > 30, false)
            AS wide_confidence_band,
        quote_id, {EDGE} AS edge_eur_mwh, {SIGNAL} AS signal
    FROM days JOIN standing USING (zone_id) LEFT JOIN last_quotes USING (zone_id, forecast_date))
"""

DAILY_PRODUCTS = f"""{SHARED_CTES}
SELECT zone_id, model, delivery_date_local, count(*) AS hours, {_product_aggregates("avg(y_pred)", "y_pred")},
    {forecast_origin_sql("delivery_date_local")} AS forecast_origin_utc
FROM forecasts JOIN zones USING (zone_id) GROUP BY zone_id, model, delivery_date_local, tz_name
"""

PERIOD_PRODUCTS = f"""{SHARED_CTES},
weighted AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY zone_id, delivery_date_local) AS weight FROM prices
), periods AS (
    SELECT *, 'WEEK' AS period_type, date_trunc('week', delivery_date_local)::DATE AS period_start
    FROM weighted
    UNION ALL SELECT *, 'MONTH', date_trunc('month', delivery_date_local)::DATE FROM weighted
)
SELECT zone_id, period_type, period_start, count(DISTINCT delivery_date_local) AS days,
    count(*) AS prices, {_product_aggregates("sum(target * weight) / sum(weight)", "target")}
FROM periods GROUP BY zone_id, period_type, period_start
"""
