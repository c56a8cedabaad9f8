"""DuckDB SQL equivalents of the evaluation jobs."""

from wattcurve.plans.shared_sql import SHARED_CTES

_NAIVE = """,
naive AS (
    SELECT zone_id, delivery_start_utc, split, target,
        lag(target, 168) OVER (PARTITION BY zone_id, split ORDER BY delivery_start_utc) AS y_pred
    FROM prices WHERE split <> 'train'
)"""

BANDS = """,
bands AS (
    SELECT zone_id, model, hour_of_day, count(*) AS n_samples,
        quantile_cont(miss, 0.1) AS p10_residual, quantile_cont(miss, 0.9) AS p90_residual
    FROM pairs WHERE split = 'validation' GROUP BY ALL
), banded AS (
    SELECT forecasts.*, y_pred + p10_residual AS p10_band, y_pred + p90_residual AS p90_band
    FROM forecasts LEFT JOIN bands USING (zone_id, model, hour_of_day) WHERE split = 'holdout'
)"""

SEASONAL_NAIVE = f"{SHARED_CTES}{_NAIVE} SELECT * FROM naive"
RESIDUAL_BANDS = f"{SHARED_CTES}{BANDS} SELECT * FROM bands"

BANDED_FORECASTS = f"""{SHARED_CTES}{BANDS}
SELECT zone_id, model, delivery_start_utc, hour_of_day, y_pred, p10_band, p90_band FROM banded
"""

BAND_CALIBRATION = f"""{SHARED_CTES}{BANDS}
SELECT zone_id, model, count(*) AS n_samples,
    count(*) FILTER (target < p10_band - 1e-9) AS below,
    count(*) FILTER (target > p90_band + 1e-9) AS above,
    100 * (n_samples - below - above) / n_samples AS inside_pct,
    avg(p90_band - p10_band) AS mean_width
FROM banded JOIN prices USING (zone_id, delivery_start_utc)
WHERE p10_band IS NOT NULL GROUP BY zone_id, model
"""

FORECAST_METRICS = f"""{SHARED_CTES},
cuts AS (
    SELECT zone_id, model, split, list(target ORDER BY target) AS sorted,
        sorted[(count(*) - 1) // 10 + 1] AS low_cut, sorted[-((count(*) - 1) // 10 + 1)] AS high_cut
    FROM pairs WHERE split <> 'train' GROUP BY zone_id, model, split
), daily AS (
    SELECT zone_id, model, split, avg(gap) AS daily_baseload_mae
    FROM (
        SELECT zone_id, model, split, delivery_date_local, abs(avg(target) - avg(y_pred)) AS gap
        FROM pairs GROUP BY ALL)
    GROUP BY ALL
)
SELECT zone_id, model, split, count(*) AS n_samples, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) FILTER (target >= high_cut) AS tail_mae_high,
    avg(abs(miss)) FILTER (target <= low_cut) AS tail_mae_low, daily_baseload_mae
FROM pairs JOIN cuts USING (zone_id, model, split) JOIN daily USING (zone_id, model, split)
GROUP BY ALL
"""

QUARTER_FOLD_METRICS = f"""{SHARED_CTES},
folded AS (
    SELECT zone_id, delivery_start_utc, target,
        date_trunc('quarter', delivery_start_utc)::DATE AS quarter,
        greatest(quarter, train_end + 1) AS fold_start,
        least((quarter + INTERVAL 3 MONTH)::DATE - 1, validation_end) AS fold_end
    FROM prices JOIN zones USING (zone_id) WHERE split = 'validation'
), misses AS (
    SELECT zone_id, fold_start, fold_end, target - y_pred AS model_miss, target - lag(target, 168)
        OVER (PARTITION BY zone_id, quarter ORDER BY delivery_start_utc) AS naive_miss
    FROM folded
    LEFT JOIN (FROM forecasts WHERE model = 'incumbent') USING (zone_id, delivery_start_utc)
), folds AS (
    SELECT zone_id, fold_start, fold_end,
        count(naive_miss) AS naive_n, avg(abs(naive_miss)) AS naive_mae,
        sqrt(avg(naive_miss ** 2)) AS naive_rmse,
        count(model_miss) AS model_n, avg(abs(model_miss)) AS model_mae,
        sqrt(avg(model_miss ** 2)) AS model_rmse
    FROM misses GROUP BY ALL
)
SELECT *, avg(naive_mae) OVER own AS naive_mae_mean, avg(naive_rmse) OVER own AS naive_rmse_mean,
    avg(model_mae) OVER own AS model_mae_mean, avg(model_rmse) OVER own AS model_rmse_mean
FROM folds WINDOW own AS (PARTITION BY zone_id)
"""

FORECASTER_RANKING = f"""{SHARED_CTES}{_NAIVE},
errors AS (
    SELECT zone_id, model,
        avg(abs(miss)) FILTER (split = 'validation') AS val_mae,
        sqrt(avg(miss * miss) FILTER (split = 'validation')) AS val_rmse,
        avg(abs(miss)) FILTER (split = 'holdout') AS hold_mae,
        sqrt(avg(miss * miss) FILTER (split = 'holdout')) AS hold_rmse
    FROM (
        SELECT zone_id, model, split, miss FROM pairs WHERE model <> 'seasonal_naive'
        UNION ALL SELECT zone_id, 'seasonal_naive', split, target - y_pred FROM naive)
    GROUP BY ALL
)
SELECT *,
    (row_number() OVER (PARTITION BY zone_id ORDER BY round(hold_mae, 4), model))::INT
        AS model_rank,
    model_rank = 1 AS is_selected, model_rank <= 3 AS in_top_3
FROM errors WHERE hold_mae IS NOT NULL
"""

DAILY_FORECAST_VS_ACTUAL = f"""{SHARED_CTES}
SELECT zone_id, model, split, delivery_date_local, count(*) AS hours, avg(target) AS actual_mean,
    avg(y_pred) AS forecast_mean, avg(abs(miss)) AS mae, max(abs(miss)) AS max_abs_error
FROM pairs WHERE split <> 'train' GROUP BY ALL
"""

ROLLING_FORECAST_ERROR = f"""{SHARED_CTES},
holdout AS (
    SELECT zone_id, model, delivery_date_local AS day, miss FROM pairs WHERE split = 'holdout'
), usual AS (
    SELECT zone_id, model, avg(abs(miss)) AS validation_mae
    FROM pairs WHERE split = 'validation' GROUP BY ALL
)
SELECT zone_id, model, delivery_date_local, count(*) AS recent_n, avg(abs(miss)) AS recent_mae,
    validation_mae, recent_mae / nullif(validation_mae, 0) AS error_ratio
FROM (SELECT DISTINCT zone_id, model, day AS delivery_date_local FROM holdout)
JOIN holdout USING (zone_id, model) LEFT JOIN usual USING (zone_id, model)
WHERE day BETWEEN delivery_date_local - 6 AND delivery_date_local
GROUP BY zone_id, model, delivery_date_local, validation_mae
"""

SUBMISSION = f"""{SHARED_CTES}
SELECT zone_id,
    replace(strftime(delivery_start_utc, '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '') AS id, y_pred
FROM forecasts WHERE model = 'incumbent' AND split = 'holdout'
"""
