"""Compare market quotes with fair value and backtest the resulting signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcurve.functions.signals import BUY, SELL, signal_columns, confidence_columns
from wattcurve.names import LOCAL_DATE, PREDICTION, TARGET, ZONE
from wattcurve.operators.bands import PRICE_TOLERANCE
from wattcurve.operators.lookup import lookup_join
from wattcurve.operators.outlook import Outlook
from wattcurve.operators.panel import Panel, with_local_time
from wattcurve.settings import SignalSettings

QUOTE_DAY_KEY = [ZONE, "delivery_date"]
PRICE = "price_eur_mwh"


def filter_priced_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.filter(F.col(PRICE).isNotNull())


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest priced quote and the count of priced rows per zone and delivery day."""
    latest_quote = F.max(F.struct("quoted_at", "quote_id", "product", PRICE))
    quotes_by_day = filter_priced_quotes(quotes).groupBy(QUOTE_DAY_KEY)
    latest_df = quotes_by_day.agg(
        latest_quote.alias("latest"), F.count("*").alias("quotes_seen")
    )
    return latest_df.select(*QUOTE_DAY_KEY, "latest.*", "quotes_seen")


def fair_values(outlook: Outlook, settings: SignalSettings) -> DataFrame:
    """Compute each forecast day's baseload ``fair_value`` and its zone's confidence columns."""
    band_width = F.col("p90_band") - F.col("p10_band")
    zone_window = Window.partitionBy(ZONE)
    mean_width = F.try_divide(
        F.sum("width_sum").over(zone_window), F.sum("width_count").over(zone_window)
    )
    confidence = confidence_columns(
        "all_checks_passed", mean_width, "validation_rmse", settings
    )
    return (
        outlook.hours.groupBy(ZONE, F.col(LOCAL_DATE).alias("delivery_date"))
        .agg(
            F.avg(PREDICTION).alias("fair_value"),
            F.sum(band_width).alias("width_sum"),
            F.count(band_width).alias("width_count"),
        )
        .join(outlook.standing, ZONE)
        .withColumns(confidence)
        .select(*QUOTE_DAY_KEY, "fair_value", *confidence)
    )


def with_signals(quotes: DataFrame, fair_values_df: DataFrame) -> DataFrame:
    """Inner join quotes to their delivery day's fair value and add the edge and signal."""
    return lookup_join(quotes, fair_values_df, QUOTE_DAY_KEY).withColumns(
        signal_columns("fair_value")
    )


def with_realised(fair_values_df: DataFrame, panel: Panel) -> DataFrame:
    """Add the ``realised`` baseload price to each day's fair value, or null if not yet available."""
    realised_df = (
        with_local_time(panel.prices().distinct(), panel.zones)
        .groupBy(ZONE, F.col(LOCAL_DATE).alias("delivery_date"))
        .agg(F.avg(TARGET).alias("realised"))
    )
    return fair_values_df.join(realised_df, QUOTE_DAY_KEY, "left")


def backtest(signals: DataFrame) -> DataFrame:
    """Compute quote counts and hypothetical P&L per MWh for each zone and signal."""
    price_change = F.col("realised") - F.col(PRICE)
    signal = F.col("signal")
    pnl = F.when(signal == BUY, price_change).when(signal == SELL, -price_change)
    return signals.groupBy(ZONE, "signal").agg(
        F.count("*").alias("quotes"),
        F.count(pnl).alias("settled"),
        F.count_if(pnl > PRICE_TOLERANCE).alias("wins"),
        F.avg(pnl).alias("mean_gain_eur_mwh"),
        F.min(pnl).alias("worst_gain_eur_mwh"),
    )
