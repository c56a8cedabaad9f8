"""Rolling statistics over a trailing row window, in constant time per row.

A sliding frame would re-aggregate the whole window for every row, and differences of cumulative
sums lose all precision after one extreme outlier. Instead, the series is split into blocks of the
window size. Each window is then a prefix (head) of the current block plus a suffix (tail) of the
previous block, and the two partial aggregates are merged. Windows include the current row; nulls
count toward the window size but are excluded from the aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from wattcurve.names import TIMESTAMP
from wattcurve.operators.timeline import POSITION, Timeline


def _trailing_aggregate(
    timeline: Timeline,
    window_size: int,
    partial_aggs: Mapping[str, Column],
    merged_aggs: Mapping[str, Column],
) -> Timeline:
    """Compute ``merged_aggs`` from the ``partial_aggs`` of each window's ``head`` and ``tail``."""
    block_window = Window.partitionBy(*timeline.partition, "block")
    cross_block_window = Window.partitionBy(*timeline.partition).orderBy(
        "block", TIMESTAMP
    )
    is_block_end = F.col(POSITION) % window_size == window_size - 1

    def build_cumulative_aggs(window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.struct(
            *(agg.over(frame).alias(name) for name, agg in partial_aggs.items())
        )

    return (
        timeline.derive(block=F.floor(F.col(POSITION) / window_size))
        .derive(onwards=build_cumulative_aggs(block_window.orderBy(F.desc(TIMESTAMP))))
        .derive(head=build_cumulative_aggs(block_window.orderBy(TIMESTAMP)))
        .derive(
            tail=F.when(
                ~is_block_end,
                F.lag("onwards", window_size - 1).over(cross_block_window),
            )
        )
        .derive(**merged_aggs)
        .without("block", "onwards", "head", "tail")
    )


def _sum_head_and_tail(term: Callable[[Column], Column]) -> Column:
    return F.zeroifnull(term(F.col("head"))) + F.zeroifnull(term(F.col("tail")))


def _sum_field(name: str) -> Column:
    return _sum_head_and_tail(lambda stats: stats[name])


def trailing_means(
    timeline: Timeline, window_size: int, columns: Mapping[str, str]
) -> Timeline:
    """Add rolling means over ``window_size`` rows; ``columns`` maps output to input names."""
    partial_aggs, means = {}, {}
    for name, column in columns.items():
        partial_aggs |= {f"{name}_sum": F.sum(column), f"{name}_n": F.count(column)}
        means[name] = F.try_divide(_sum_field(f"{name}_sum"), _sum_field(f"{name}_n"))
    return _trailing_aggregate(timeline, window_size, partial_aggs, means)


def trailing_moments(timeline: Timeline, window_size: int, column: str) -> Timeline:
    """Add a column's rolling count, mean and sample standard deviation over ``window_size`` rows.

    Variances are merged as in Chan, Golub and LeVeque (1983).
    """
    agg_funcs = {
        "n": F.count,
        "sum": F.sum,
        "variance": F.var_pop,
        "low": F.min,
        "high": F.max,
    }
    head = F.col("head")
    tail = F.col("tail")
    n = _sum_field("n")
    mean_delta = F.try_divide(head["sum"], head["n"]) - F.try_divide(
        tail["sum"], tail["n"]
    )
    between_sum_sq = F.try_divide(mean_delta * mean_delta * head["n"] * tail["n"], n)
    total_sum_sq = _sum_head_and_tail(
        lambda stats: stats["variance"] * stats["n"]
    ) + F.zeroifnull(between_sum_sq)
    # Special-case constant windows so rounding error cannot shift the mean or add variance.
    min_value = F.least(head["low"], tail["low"])
    is_constant = min_value == F.greatest(head["high"], tail["high"])
    merged_aggs = {
        "rolling_n": n,
        "rolling_mean": F.when(is_constant, min_value).otherwise(
            F.try_divide(_sum_field("sum"), n)
        ),
        "rolling_std": F.when(
            n > 1, F.when(is_constant, 0.0).otherwise(F.sqrt(total_sum_sq / (n - 1)))
        ),
    }
    return _trailing_aggregate(
        timeline,
        window_size,
        {name: func(column) for name, func in agg_funcs.items()},
        merged_aggs,
    )
