"""Exact distribution statistics of the stored series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcurve.names import SERIES_KEY, VALUE
from wattcurve.operators.panel import Panel
from wattcurve.operators.percentiles import exact_percentiles
from wattcurve.operators.skew import Skew

REPORTED_PERCENTILES = {"p5": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
STATISTICS = ["mean", "std", "min_value", *REPORTED_PERCENTILES, "max_value"]


def value_distribution(panel: Panel) -> DataFrame:
    """Compute the count and ``STATISTICS`` of on-grid values for each expected series."""
    values = panel.skew.gather(
        panel.on_grid().filter(F.col(VALUE).isNotNull())
    ).distinct()
    return series_statistics(values, panel.expected_series(), panel.skew)


def series_statistics(
    values: DataFrame, expected_series: DataFrame, skew: Skew
) -> DataFrame:
    """Compute the count and ``STATISTICS`` for each expected series from deduplicated rows."""
    aggs = [
        F.count(VALUE).alias("n_values"),
        F.avg(VALUE).alias("mean"),
        F.stddev_samp(VALUE).alias("std"),
        F.min(VALUE).alias("min_value"),
        F.max(VALUE).alias("max_value"),
    ]
    stats = exact_percentiles(
        values, SERIES_KEY, VALUE, REPORTED_PERCENTILES, skew, aggs
    )
    all_series_stats = expected_series.join(stats, SERIES_KEY, "left")
    return all_series_stats.fillna({"n_values": 0}).select(
        *SERIES_KEY, "n_values", *STATISTICS
    )
