"""Build the daily context metrics and prompts for the LLM commentary service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.functions.basic import ColumnOrName, round_columns
from wattcurve.functions.documents import to_pretty_json
from wattcurve.names import LOCAL_DATE, TIMESTAMP, ZONE
from wattcurve.operators.curve import FORECAST_DATE
from wattcurve.operators.lookup import lookup_join
from wattcurve.operators.quality import count_flagged_outliers
from wattcurve.operators.ranking import PLACE, first_per_key, latest_per_zone
from wattcurve.operators.rolling import trailing_means
from wattcurve.operators.skew import Skew
from wattcurve.operators.timeline import Timeline

SYSTEM_PROMPT = (
    "You write the morning note for a power trading desk. In at most five sentences and 120 "
    "words, say where day-ahead prices are expected, what mainly moves them, how wide the "
    "confidence band is and how sound the data are. Every number you write must appear in the "
    "JSON that you are given: never invent, derive or extrapolate one. If qa_all_passed is "
    "false, open with [DATA QUALITY WARNING]."
)

DAY_ROWS = 24
# Seven days of up to 25 hours.
WEEK_ROWS = 175
MW_PER_GW = 1_000
GW_DECIMALS = 2

# Each metric is a trailing mean, defined as (feature column, window size in rows).
GW_METRICS = {
    "residual_load_gw": ("residual_load_mw", DAY_ROWS),
    "residual_load_7d_avg_gw": ("residual_load_mw", WEEK_ROWS),
    "wind_forecast_gw": ("wind_forecast_mw", DAY_ROWS),
    "wind_7d_avg_gw": ("wind_forecast_mw", WEEK_ROWS),
    "solar_forecast_gw": ("solar_forecast_mw", DAY_ROWS),
    "load_forecast_gw": ("load_forecast_mw", DAY_ROWS),
}


def latest_levels(features: DataFrame) -> DataFrame:
    """Compute ``GW_METRICS`` for each zone as of its latest feature row."""
    means = [
        (F.avg(F.when(F.col(PLACE) <= n_rows, F.col(column))) / MW_PER_GW).alias(name)
        for name, (column, n_rows) in GW_METRICS.items()
    ]
    return latest_per_zone(features, WEEK_ROWS).groupBy(ZONE).agg(*means)


def daily_levels(features: DataFrame, skew: Skew) -> DataFrame:
    """Compute ``GW_METRICS`` for each zone as of the last feature row of each local day."""
    columns = dict.fromkeys(column for column, _ in GW_METRICS.values())
    inputs = features.select(ZONE, TIMESTAMP, LOCAL_DATE, *columns)
    timeline = Timeline.of(inputs, [ZONE], skew, rows_back=WEEK_ROWS)
    for window_size in (DAY_ROWS, WEEK_ROWS):
        means = {
            name: column
            for name, (column, n_rows) in GW_METRICS.items()
            if n_rows == window_size
        }
        timeline = trailing_means(timeline, window_size, means)
    end_of_day_rows = first_per_key(
        timeline.result(), [ZONE, LOCAL_DATE], [F.desc(TIMESTAMP)]
    )
    metric_cols = [(F.col(name) / MW_PER_GW).alias(name) for name in GW_METRICS]
    return end_of_day_rows.select(
        ZONE, LOCAL_DATE, F.col(TIMESTAMP).alias("as_of_utc"), *metric_cols
    )


def user_prompt(context_json: ColumnOrName) -> Column:
    template = "Write the note for delivery day %s from:\n%s"
    return F.format_string(template, FORECAST_DATE, context_json)


def has_forecast_date() -> Column:
    return F.col("curve.forecast_date").isNotNull()


def commentary_requests(
    documents: DataFrame, features: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Build the context fields, their serialized ``context_json`` and both prompts for each key.

    ``documents`` must have the nullable struct columns ``curve``, ``quality`` and ``validation``.
    """
    production = F.col("curve.production")
    context_fields = {
        FORECAST_DATE: F.col("curve.forecast_date"),
        "da_baseload_forecast_eur_mwh": production["da_baseload_eur_mwh"],
        "da_peak_forecast_eur_mwh": production["da_peak_eur_mwh"],
        "confidence_p10": production["confidence_p10_eur_mwh"],
        "confidence_p90": production["confidence_p90_eur_mwh"],
        **{name: F.col(name) for name in GW_METRICS},
        "recent_mae_eur_mwh": F.col("validation.mae"),
        "qa_all_passed": F.coalesce("quality.all_checks_passed", F.lit(True)),
        "outliers_flagged": count_flagged_outliers(F.col("quality.series")),
    }
    rounded_metrics = dict(zip(GW_METRICS, round_columns(GW_METRICS, GW_DECIMALS)))
    payload_cols = [rounded_metrics.get(name, name) for name in context_fields]
    dated_documents = documents.filter(has_forecast_date())
    return (
        lookup_join(dated_documents, latest_levels(features), [ZONE], "left")
        .select(*key_cols, *(expr.alias(name) for name, expr in context_fields.items()))
        .withColumn("context_json", to_pretty_json(F.struct(*payload_cols)))
        .withColumn("system_prompt", F.lit(SYSTEM_PROMPT))
        .withColumn("user_prompt", user_prompt("context_json"))
    )
