"""DuckDB SQL equivalents of the commentary jobs."""

from wattcurve.plans.archive_sql import DOCUMENTS
from wattcurve.plans.features_sql import FEATURES
from wattcurve.plans.shared_sql import SHARED_CTES

_SPACE = r"[\pZ\t-\r\x1c-\x1f\x85]"


def _number_tokens(column: str) -> str:
    """Build a SQL expression that extracts numeric tokens from a text column.

    DuckDB's regex word and whitespace classes are ASCII-only, so the text is normalized first.
    """
    normalized_spaces = f"regexp_replace({column}, '{_SPACE}', ' ', 'g')"
    normalized_text = rf"regexp_replace({normalized_spaces}, '[^\PL[:ascii:]]|[^\PN[:ascii:]]', 'x', 'g')"
    return rf"""list_filter(
        regexp_extract_all(regexp_replace({normalized_text}, '\b\d+\s*-\s*day\b', '', 'gi'), '\b\d+\.?\d*\b'),
        lambda token: token NOT LIKE '20__')"""


CHECKED_CALLS = f"""
WITH calls AS (
    SELECT DISTINCT *, regexp_replace(response_text, '^{_SPACE}+|{_SPACE}+$', '', 'g') AS stripped
    FROM commentary_calls
), tokenized AS (
    SELECT *, {_number_tokens("response_text")} AS tokens, {_number_tokens("context_json")}::DOUBLE[] AS figures
    FROM calls
), traced AS (
    SELECT *, list_filter(tokens::DOUBLE[], lambda written:
        len(list_filter(figures, lambda figure: abs(written - figure) <= 0.05)) = 0) AS untraced
    FROM tokenized
), checked AS (
    SELECT *, CASE WHEN success AND stripped <> '' THEN len(untraced) = 0 END AS passed FROM traced
)"""

_LATEST_OF_DAY = """row_number() OVER (
    PARTITION BY zone_id, forecast_date ORDER BY timestamp_utc DESC, call_id DESC) = 1"""

EXTRACTED_NUMBERS = f"""{CHECKED_CALLS}
SELECT call_id, generate_subscripts(tokens, 1)::INT AS token_no, unnest(tokens) AS token,
    unnest(tokens)::DOUBLE AS number_value
FROM tokenized
"""

VERIFIED_NUMBERS = f"""{CHECKED_CALLS}
SELECT call_id, zone_id, len(tokens) AS numbers_found, untraced,
    passed AS number_verification_passed
FROM checked WHERE passed IS NOT NULL
"""

PUBLISHED_COMMENTARY = f"""{CHECKED_CALLS}
SELECT zone_id, forecast_date, call_id, passed AS number_verification_passed,
    CASE WHEN passed THEN stripped
        WHEN NOT passed THEN '[LLM_RESPONSE_REJECTED: unverifiable number in response]'
        ELSE '[LLM_UNAVAILABLE]' END AS commentary
FROM checked QUALIFY {_LATEST_OF_DAY}
"""

CALL_LOG_RECORDS = f"""{CHECKED_CALLS}, logged AS (
    SELECT *, 'DATED' AS log_kind FROM calls QUALIFY {_LATEST_OF_DAY}
    UNION ALL
    SELECT *, 'SAMPLE' FROM calls
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY timestamp_utc, call_id) = 1
)
SELECT zone_id, log_kind, forecast_date, call_id, timestamp_utc, model, temperature,
    if(success, coalesce(stripped, ''), NULL) AS response_text,
    if(success, prompt_tokens, NULL) AS prompt_tokens,
    if(success, completion_tokens, NULL) AS completion_tokens,
    if(success, total_tokens, NULL) AS total_tokens, if(success, latency_ms, NULL) AS latency_ms,
    success, if(success, NULL, error_text) AS error_text
FROM logged
"""

MONTHLY_USAGE = f"""{CHECKED_CALLS}
SELECT model, date_trunc('month', timestamp_utc)::DATE AS month_start, count(*) AS calls,
    count(*) FILTER (NOT success) AS failed, count(*) FILTER (success AND passed IS NULL) AS blank,
    count(*) FILTER (passed) AS accepted, count(*) FILTER (NOT passed) AS rejected,
    coalesce(sum(prompt_tokens) FILTER (success), 0)::BIGINT AS prompt_tokens,
    coalesce(sum(completion_tokens) FILTER (success), 0)::BIGINT AS completion_tokens,
    coalesce(sum(total_tokens) FILTER (success), 0)::BIGINT AS total_tokens,
    avg(latency_ms) FILTER (success) AS mean_latency_ms,
    max(latency_ms) FILTER (success) AS max_latency_ms
FROM checked GROUP BY ALL
"""

_LEVELS = f"""{FEATURES},
levels AS (
    SELECT zone_id, delivery_date_local, delivery_start_utc AS as_of_utc,
        avg(residual_load_mw) OVER last_day / 1000 AS residual_load_gw,
        avg(residual_load_mw) OVER last_week / 1000 AS residual_load_7d_avg_gw,
        avg(wind_forecast_mw) OVER last_day / 1000 AS wind_forecast_gw,
        avg(wind_forecast_mw) OVER last_week / 1000 AS wind_7d_avg_gw,
        avg(solar_forecast_mw) OVER last_day / 1000 AS solar_forecast_gw,
        avg(load_forecast_mw) OVER last_day / 1000 AS load_forecast_gw
    FROM features
    WINDOW last_day AS (PARTITION BY zone_id ORDER BY delivery_start_utc ROWS 23 PRECEDING),
        last_week AS (PARTITION BY zone_id ORDER BY delivery_start_utc ROWS 174 PRECEDING)
    QUALIFY as_of_utc = max(delivery_start_utc) OVER (PARTITION BY zone_id, delivery_date_local)
)"""

DAILY_LEVELS = f"{SHARED_CTES}{_LEVELS} SELECT * FROM levels"

# Excludes the prompt column.
CONTEXT_METRICS = f"""{SHARED_CTES}{_LEVELS}, {DOCUMENTS}
SELECT run_id, zone_id, (curve ->> 'forecast_date') AS forecast_date,
    (curve ->> '$.production.da_baseload_eur_mwh')::DOUBLE AS da_baseload_forecast_eur_mwh,
    (curve ->> '$.production.da_peak_eur_mwh')::DOUBLE AS da_peak_forecast_eur_mwh,
    (curve ->> '$.production.confidence_p10_eur_mwh')::DOUBLE AS confidence_p10,
    (curve ->> '$.production.confidence_p90_eur_mwh')::DOUBLE AS confidence_p90,
    residual_load_gw, residual_load_7d_avg_gw, wind_forecast_gw, wind_7d_avg_gw,
    solar_forecast_gw, load_forecast_gw,
    (scores ->> '$.extra_trees_validation.mae')::DOUBLE AS recent_mae_eur_mwh,
    coalesce((quality ->> 'all_checks_passed')::BOOLEAN, true) AS qa_all_passed,
    coalesce(total, 0)::BIGINT AS outliers_flagged
FROM documents
LEFT JOIN (FROM levels QUALIFY as_of_utc = max(as_of_utc) OVER (PARTITION BY zone_id))
    USING (zone_id)
LEFT JOIN (SELECT run_id, sum(outliers) AS total FROM entries GROUP BY ALL) USING (run_id)
WHERE (curve ->> 'forecast_date') IS NOT NULL
"""
