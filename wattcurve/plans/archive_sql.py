"""DuckDB SQL equivalents of the archive jobs."""

from wattcurve.plans.curve_sql import EDGE, SIGNAL


def _parse_json_object(column: str) -> str:
    return f"CASE WHEN json_type(try_cast({column} AS JSON)) = 'OBJECT' THEN {column}::JSON END"


DOCUMENTS = f"""documents AS (
    SELECT run_id, zone_id, {_parse_json_object("qa_summary")} AS quality, {_parse_json_object("metrics")} AS scores,
        {_parse_json_object("curve_doc")} AS curve
    FROM run_archive
), entries AS (
    SELECT *, coalesce((entry.value ->> 'outliers')::BIGINT, 0) AS outliers
    FROM (
        SELECT *, unnest(map_entries((quality -> 'series')::MAP(VARCHAR, JSON))) AS entry
        FROM documents)
)"""

ARCHIVED_RUN_SIGNALS = f"""
WITH {DOCUMENTS}, figures AS (
    SELECT run_id, zone_id, (curve ->> '$.production.da_baseload_eur_mwh')::DOUBLE AS fair_value,
        (curve ->> '$.market_forward_quote.price_eur_mwh')::DOUBLE AS price_eur_mwh,
        (curve ->> '$.market_forward_quote.product') AS product,
        coalesce((quality ->> 'all_checks_passed') = 'false', false) AS qa_failed,
        coalesce((curve ->> '$.production.confidence_p90_eur_mwh')::DOUBLE
            - (curve ->> '$.production.confidence_p10_eur_mwh')::DOUBLE > 30, false)
            AS wide_confidence_band,
        coalesce((scores ->> '$.extra_trees_validation.rmse')::DOUBLE, 10) / 2 AS threshold_eur_mwh
    FROM documents
)
SELECT run_id, zone_id, qa_failed, wide_confidence_band, false AS recent_model_deterioration,
    {SIGNAL} = 'PRODUCT_MISMATCH' AS product_mismatch,
    qa_failed OR wide_confidence_band OR product_mismatch AS manual_review_required,
    threshold_eur_mwh, {EDGE} AS edge_eur_mwh, {SIGNAL} AS signal
FROM figures WHERE fair_value IS NOT NULL
"""

QUALITY_HISTORY = f"""
WITH {DOCUMENTS}
SELECT run_id, entry.key AS series, zone_id, (quality ->> 'run_date')::DATE AS run_date,
    (entry.value ->> 'coverage_pct')::DOUBLE AS coverage_pct,
    (entry.value ->> 'gaps_gt2h')::BIGINT AS gaps_gt2h, outliers,
    (entry.value ->> 'duplicate_utc')::BOOLEAN AS duplicate_utc,
    (sum(outliers) OVER (PARTITION BY run_id))::BIGINT AS outliers_flagged,
    left(quality ->> 'common_end', 19)::TIMESTAMP AS common_end,
    coalesce((quality ->> 'all_checks_passed')::BOOLEAN, true) AS all_checks_passed
FROM entries
"""

DOCUMENT_MANIFEST = f"""
WITH texts AS (
    SELECT run_id, zone_id, unnest(['qa_summary', 'metrics', 'curve_doc']) AS document,
        unnest([qa_summary, metrics, curve_doc]) AS text
    FROM run_archive
), required (document, key, demanded) AS (
    VALUES ('qa_summary', 'series', NULL), ('qa_summary', 'all_checks_passed', NULL),
        ('metrics', 'naive_validation', NULL), ('metrics', 'extra_trees_validation', NULL),
        ('metrics', 'naive_holdout', NULL), ('metrics', 'extra_trees_holdout', NULL),
        ('metrics', 'rolling_validation_summary', NULL),
        ('curve_doc', 'production.output_type', 'PRODUCTION'),
        ('curve_doc', 'scenario.output_type', 'SCENARIO_FAIR_VALUE')
), examined AS (
    SELECT *, {_parse_json_object("text")} AS parsed, (parsed ->> ('$.' || key)) AS found,
        parsed IS NOT NULL AND coalesce(found <> coalesce(demanded, found), true) AS fails
    FROM texts JOIN required USING (document)
)
SELECT run_id, document, zone_id, strlen(text) AS size_bytes,
    CASE WHEN text IS NULL THEN 'MISSING' WHEN text = '' THEN 'EMPTY'
        WHEN count(parsed) = 0 THEN 'INVALID' WHEN bool_or(fails) THEN 'INCOMPLETE' ELSE 'OK'
    END AS status,
    coalesce(list(key ORDER BY key) FILTER (fails), []) AS failed_keys
FROM examined GROUP BY run_id, document, zone_id, text
"""
