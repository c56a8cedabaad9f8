"""Audit trail for the LLM commentary service: normalized log records and monthly usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.functions import numbers
from wattcurve.names import MODEL, ZONE
from wattcurve.operators.briefing import user_prompt
from wattcurve.operators.grounding import (
    CALL,
    COMMENTED_DAY,
    PASSED,
    RESPONSE,
    distinct_calls,
    verified,
)
from wattcurve.operators.ranking import first_per_key

TOKEN_COUNTS = ["prompt_tokens", "completion_tokens", "total_tokens"]

RECORD_SCHEMA = """
    zone_id bigint, forecast_date string, call_id bigint, timestamp_utc timestamp_ntz,
    model string, temperature double, system_prompt string, user_prompt string,
    response_text string, number_verification_passed boolean,
    prompt_tokens int, completion_tokens int, total_tokens int, latency_ms int,
    success boolean, error_text string"""
RECORD_COLUMNS = [field.split()[0] for field in RECORD_SCHEMA.split(",")]


def _if_successful(column: str) -> Column:
    return F.when(F.col("success"), F.col(column))


def earliest_calls(calls: DataFrame) -> DataFrame:
    """Return the earliest call for each zone."""
    return first_per_key(calls, [ZONE], ["timestamp_utc", CALL])


def log_records(verified_calls: DataFrame) -> DataFrame:
    """Conform calls to the log schema, nulling the error on success and response fields on failure."""
    response_text = F.coalesce(numbers.strip(RESPONSE), F.lit(""))
    return verified_calls.withColumns(
        {
            "user_prompt": user_prompt("context_json"),
            RESPONSE: F.when(F.col("success"), response_text),
            **{name: _if_successful(name) for name in [*TOKEN_COUNTS, "latency_ms"]},
            "error_text": F.when(~F.col("success"), F.col("error_text")),
        }
    ).select(RECORD_COLUMNS)


def superseding_records(records: DataFrame, existing_records: DataFrame) -> DataFrame:
    """Return the records to upsert: a new date, a later call or a changed verification result."""
    called_at = F.struct("timestamp_utc", CALL)
    logged_at = F.col("logged_at")
    existing = existing_records.select(
        *COMMENTED_DAY, called_at.alias("logged_at"), F.col(PASSED).alias("verdict")
    )
    verification_changed = (called_at == logged_at) & ~F.col("verdict").eqNullSafe(
        F.col(PASSED)
    )
    should_upsert = logged_at.isNull() | (called_at > logged_at) | verification_changed
    return (
        records.join(existing, COMMENTED_DAY, "left")
        .filter(should_upsert)
        .select(RECORD_COLUMNS)
    )


def monthly_usage(calls: DataFrame) -> DataFrame:
    """Aggregate call outcomes, token usage and latency per model and month."""
    passed = F.col(PASSED)
    return (
        verified(distinct_calls(calls))
        .groupBy(
            MODEL, F.trunc(F.to_date("timestamp_utc"), "month").alias("month_start")
        )
        .agg(
            F.count("*").alias("calls"),
            F.count_if(~F.col("success")).alias("failed"),
            F.count_if(F.col("success") & passed.isNull()).alias("blank"),
            F.count_if(passed).alias("accepted"),
            F.count_if(~passed).alias("rejected"),
            *(
                F.zeroifnull(F.sum(_if_successful(name))).alias(name)
                for name in TOKEN_COUNTS
            ),
            F.avg(_if_successful("latency_ms")).alias("mean_latency_ms"),
            F.max(_if_successful("latency_ms")).alias("max_latency_ms"),
        )
    )
