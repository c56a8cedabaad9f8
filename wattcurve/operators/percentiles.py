"""Exact, linearly interpolated percentiles for groups of any size.

Groups in non-skewed zones are known to fit in one task and are sorted there. For skewed zones, a
quantile sketch first finds a narrow bracket guaranteed to contain each requested rank. Clamping
values to that bracket preserves the ranks inside it, so the percentile stays exact while the
aggregation buffer holds only the bracket's distinct values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcurve.operators.lookup import lookup_join
from wattcurve.operators.skew import Skew

# Accuracy for jobs that use approximate percentiles: a rank error of at most 0.1%.
APPROXIMATE_ACCURACY = 1_000

# The sketch's rank error is at most 1/10,000. The bracket margin is ten times that, which also
# covers both neighbours of an interpolated rank in groups of at least 4,000 values.
_SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 0.001
_MIN_BRACKETED_GROUP_SIZE = 4_000


def unpack_array(array_col: str, names: Sequence[str]) -> dict[str, Column]:
    """Map each name to the array element at the same position."""
    return {name: F.col(array_col)[index] for index, name in enumerate(names)}


def _interpolate_percentile(sorted_col: str, quantile: float) -> Column:
    position = (F.array_size(sorted_col) - 1) * quantile
    lower, upper = (
        F.get(sorted_col, round_fn(position).cast("int"))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (position - F.floor(position))


def exact_percentiles(
    df: DataFrame,
    group_keys: list[str],
    column: str,
    quantiles: Mapping[str, float],
    skew: Skew,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group with the named percentiles of ``column`` and any ``extra_aggs``."""

    def compute_by_sorting(unskewed_df: DataFrame) -> DataFrame:
        grouped_df = unskewed_df.groupBy(group_keys).agg(
            F.sort_array(F.collect_list(column)).alias("sorted"), *extra_aggs
        )
        percentiles = {
            name: _interpolate_percentile("sorted", quantile)
            for name, quantile in quantiles.items()
        }
        return grouped_df.withColumns(percentiles).drop("sorted")

    return skew.route(
        df,
        compute_by_sorting,
        lambda skewed_df: _bracketed_percentiles(
            skewed_df, group_keys, column, quantiles, extra_aggs
        ),
    )


def with_percentiles(
    df: DataFrame,
    group_keys: list[str],
    column: str,
    quantiles: Mapping[str, float],
    skew: Skew,
) -> DataFrame:
    """Add the named percentiles of ``column``, computed per group, to every row."""

    def add_by_window(unskewed_df: DataFrame) -> DataFrame:
        percentiles = F.percentile(column, list(quantiles.values())).over(
            Window.partitionBy(group_keys)
        )
        unpacked_df = unskewed_df.withColumn("found", percentiles).withColumns(
            unpack_array("found", quantiles)
        )
        return unpacked_df.drop("found")

    def add_by_join(skewed_df: DataFrame) -> DataFrame:
        return lookup_join(
            skewed_df,
            _bracketed_percentiles(skewed_df, group_keys, column, quantiles),
            group_keys,
        )

    return skew.route(df, add_by_window, add_by_join)


def _bracketed_percentiles(
    df: DataFrame,
    group_keys: list[str],
    column: str,
    quantiles: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    bracket_ranks = [
        rank
        for quantile in quantiles.values()
        for rank in (
            max(quantile - _BRACKET_MARGIN, 0.0),
            min(quantile + _BRACKET_MARGIN, 1.0),
        )
    ]
    bounds = F.percentile_approx(column, bracket_ranks, _SKETCH_ACCURACY)
    brackets = (
        df.groupBy(group_keys)
        .agg(bounds.alias("edges"), F.count(column).alias("group_size"))
        .filter(F.col("group_size") >= _MIN_BRACKETED_GROUP_SIZE)
    )

    def clamp_to_bracket(index: int) -> Column:
        lower = F.col("edges")[2 * index]
        upper = F.col("edges")[2 * index + 1]
        return F.when(
            F.col(column).isNotNull(), F.least(F.greatest(column, lower), upper)
        )

    percentile_aggs = [
        F.percentile(clamp_to_bracket(index), quantile).alias(name)
        for index, (name, quantile) in enumerate(quantiles.items())
    ]
    return (
        lookup_join(df, brackets, group_keys, "left")
        .groupBy(group_keys)
        .agg(*extra_aggs, *percentile_aggs)
    )
