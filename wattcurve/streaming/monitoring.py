"""Streaming jobs that monitor incoming data for load outliers and forecast errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattcurve.names import (
    LOAD,
    LOCAL_DATE,
    MODEL,
    MONTH,
    PREDICTION,
    PRICES,
    TIMESTAMP,
    TARGET,
    VALUE,
    ZONE,
)
from wattcurve.operators import outliers
from wattcurve.operators.metrics import basic_error_aggregates
from wattcurve.operators.panel import filter_series, with_local_time, with_month
from wattcurve.operators.skew import Skew
from wattcurve.run import RunContext
from wattcurve.session import dealt
from wattcurve.streaming.upkeep import Upkeep, absorb, stored_groups

_ZONE_MONTH = [MONTH, ZONE]
_ZONE_DAY = [ZONE, LOCAL_DATE]
_SIZE_SCHEMA = f"{MONTH} date, zone_id bigint, row_count bigint"
_LOAD_SCHEMA = (
    f"{MONTH} date, zone_id bigint, delivery_start_utc timestamp_ntz, value double"
)
_ALERT_SCHEMA = (
    f"{_LOAD_SCHEMA}, rolling_mean double, rolling_std double, reason string"
)
_JOIN_STATE_SCHEMA = f"""
    {MONTH} date, zone_id bigint, delivery_date_local date, delivery_start_utc timestamp_ntz,
    is_actual boolean, model string, value double"""
_ERROR_SCHEMA = """
    zone_id bigint, model string, delivery_date_local date,
    n_samples bigint, mae double, rmse double"""


def months_to_redo(row_counts: DataFrame, updated_months: DataFrame) -> DataFrame:
    """Return months whose rolling windows overlap an update (``is_affected``), plus their lookback."""
    asc_window = Window.partitionBy(ZONE).orderBy(MONTH)
    desc_window = Window.partitionBy(ZONE).orderBy(F.desc(MONTH))
    first_row = F.col("last_row") - F.col("row_count") + 1
    last_row = F.col("last_row")
    last_updated_row = F.max(F.when(F.col("is_touched"), last_row)).over(asc_window)
    next_affected_row = F.min(F.when(F.col("is_affected"), first_row)).over(desc_window)
    return (
        row_counts.join(updated_months, ZONE, "left_semi")
        .join(
            updated_months.select(*_ZONE_MONTH, F.lit(True).alias("is_touched")),
            _ZONE_MONTH,
            "left",
        )
        .withColumn("last_row", F.sum("row_count").over(asc_window))
        .withColumn("is_affected", first_row - last_updated_row < outliers.ROLLING_ROWS)
        .withColumn("is_needed", next_affected_row - last_row < outliers.ROLLING_ROWS)
        .filter("is_needed")
        .select(
            *_ZONE_MONTH, F.coalesce("is_affected", F.lit(False)).alias("is_affected")
        )
    )


def _detect_load_alerts(load: DataFrame) -> DataFrame:
    return with_month(outliers.load_alerts(load, Skew.of(load)), TIMESTAMP)


def stream_load_outliers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Maintain alerts for negative or outlying load, recomputing those that follow a late row."""
    run = RunContext(spark, data_dir, **options)
    upkeep = Upkeep(run, "load_alerts")
    history = upkeep.table("load_history", _LOAD_SCHEMA, [*_ZONE_MONTH, TIMESTAMP])
    row_counts = upkeep.table("load_months", _SIZE_SCHEMA, _ZONE_MONTH)
    alerts = upkeep.table("current", _ALERT_SCHEMA, history.key)

    def process_batch(load: DataFrame) -> None:
        updated_month_rows = absorb(history, load.distinct(), _ZONE_MONTH)
        new_counts = updated_month_rows.groupBy(_ZONE_MONTH).agg(
            F.count("*").alias("row_count")
        )
        updated_months = row_counts.merge(new_counts)
        if not alerts.version:
            alerts.replace(_detect_load_alerts(history.read()))
            return
        required_months = upkeep.folder.save(
            "months_to_redo", months_to_redo(row_counts.read(), updated_months)
        )
        affected_months = required_months.filter("is_affected").select(_ZONE_MONTH)
        new_alerts = _detect_load_alerts(
            stored_groups(history, required_months, _ZONE_MONTH)
        )
        existing_alerts = stored_groups(alerts, affected_months, _ZONE_MONTH)
        upkeep.replace_part(
            alerts, existing_alerts, new_alerts.join(affected_months, _ZONE_MONTH)
        )

    load = filter_series(run.stream("hourly_series"), [LOAD]).select(
        ZONE, TIMESTAMP, VALUE
    )
    upkeep.follow(with_month(load, TIMESTAMP), process_batch)
    return alerts.read().drop(MONTH)


def _join_forecasts_to_actuals(forecasts_and_actuals: DataFrame) -> DataFrame:
    """Return forecasts with an actual price; needs no shuffle if partitioned by zone and day."""
    actual_price = F.max(F.when(F.col("is_actual"), F.col(VALUE)))
    return (
        forecasts_and_actuals.withColumn(
            TARGET, actual_price.over(Window.partitionBy(*_ZONE_DAY, TIMESTAMP))
        )
        .filter(~F.col("is_actual") & F.col(TARGET).isNotNull())
        .withColumnRenamed(VALUE, PREDICTION)
        .dropna(subset=[TIMESTAMP])
    )


def stream_forecast_errors(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Maintain daily error metrics per model, whether the forecast or the price arrives first."""
    run = RunContext(spark, data_dir, **options)
    upkeep = Upkeep(run, "daily_errors")
    state_key = [MONTH, ZONE, TIMESTAMP, "is_actual", MODEL]
    join_state = upkeep.table("forecasts_and_prices", _JOIN_STATE_SCHEMA, state_key)
    errors = upkeep.table("current", _ERROR_SCHEMA, [ZONE, MODEL, LOCAL_DATE])

    def process_batch(batch_df: DataFrame) -> None:
        dated = with_month(with_local_time(batch_df, run.zones), LOCAL_DATE)
        affected_rows = absorb(
            join_state, Skew.of(batch_df).deal(dated, _ZONE_MONTH).distinct(), _ZONE_DAY
        )
        pairs = _join_forecasts_to_actuals(
            dealt(affected_rows, _ZONE_DAY, affected_rows.count())
        )
        errors.merge(pairs.groupBy(errors.key).agg(*basic_error_aggregates()))

    forecasts = run.stream("price_forecasts").select(
        ZONE,
        TIMESTAMP,
        F.lit(False).alias("is_actual"),
        MODEL,
        F.col(PREDICTION).alias(VALUE),
    )
    prices = filter_series(run.stream("hourly_series"), [PRICES]).select(
        ZONE, TIMESTAMP, F.lit(True).alias("is_actual"), F.lit("").alias(MODEL), VALUE
    )
    upkeep.follow(forecasts.union(prices).dropna(subset=[VALUE]), process_batch)
    return errors.read()
