"""Trading signals based on a quote's edge against fair value, and the flags that invalidate them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattcurve.functions.basic import ColumnOrName, as_column
from wattcurve.settings import SignalSettings

# The only product that a daily baseload fair value can be compared with.
BASELOAD_PRODUCT = "DA_BASELOAD"

# Signals, in order of precedence.
NO_QUOTE_PROVIDED = "NO_QUOTE_PROVIDED"
MANUAL_REVIEW = "MANUAL_REVIEW"
PRODUCT_MISMATCH = "PRODUCT_MISMATCH"
BUY = "BUY"
SELL = "SELL"
NEUTRAL = "NEUTRAL"

INVALIDATION_FLAGS = (
    "qa_failed",
    "wide_confidence_band",
    "recent_model_deterioration",
    "product_mismatch",
    "manual_review_required",
)


def confidence_columns(
    checks_passed: ColumnOrName,
    band_width: ColumnOrName,
    validation_rmse: ColumnOrName,
    settings: SignalSettings,
) -> dict[str, Column]:
    """Build the confidence flags and edge threshold for a fair value. Null inputs set no flag."""
    too_wide = as_column(band_width) > settings.max_band_width_eur_mwh
    rmse = F.coalesce(validation_rmse, F.lit(settings.default_rmse))
    return {
        "qa_failed": ~F.coalesce(checks_passed, F.lit(True)),
        "wide_confidence_band": F.coalesce(too_wide, F.lit(False)),
        "threshold_eur_mwh": rmse * settings.edge_rmse_factor,
    }


def signal_columns(fair_value: ColumnOrName) -> dict[str, Column]:
    """Build the signal, edge and remaining invalidation flags.

    Rows must have the :func:`confidence_columns` and a quote in ``product`` and ``price_eur_mwh``.
    """
    price = F.col("price_eur_mwh")
    low_confidence = F.col("qa_failed") | F.col("wide_confidence_band")
    override_signal = (
        F.when(price.isNull(), NO_QUOTE_PROVIDED)
        .when(low_confidence, MANUAL_REVIEW)
        .when(~F.col("product").eqNullSafe(BASELOAD_PRODUCT), PRODUCT_MISMATCH)
    )
    edge = as_column(fair_value) - price
    threshold = F.col("threshold_eur_mwh")
    direction = (
        F.when(edge > threshold, BUY).when(-edge > threshold, SELL).otherwise(NEUTRAL)
    )
    mismatch = override_signal.eqNullSafe(PRODUCT_MISMATCH)
    return {
        "edge_eur_mwh": F.when(override_signal.isNull(), edge),
        "signal": F.coalesce(override_signal, direction),
        # Required by the document schema; a separate job monitors model deterioration.
        "recent_model_deterioration": F.lit(False),
        "product_mismatch": mismatch,
        "manual_review_required": low_confidence | mismatch,
    }
