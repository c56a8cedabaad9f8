"""Model selection by holdout error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcurve.functions.basic import round_columns
from wattcurve.names import MODEL, PREDICTION, SEASONAL_NAIVE, SPLIT, TARGET, ZONE
from wattcurve.operators.metrics import PRICE_DECIMALS, split_error_aggregates
from wattcurve.operators.pairs import SCORED_SPLITS, forecast_pairs, naive_forecasts
from wattcurve.operators.panel import Panel

CRITERION = "lowest holdout MAE"
SHORTLIST_SIZE = 3
RANK = "model_rank"
RANKED_ERRORS = ["val_mae", "val_rmse", "hold_mae", "hold_rmse"]


def rank_forecasters(panel: Panel, forecasts: DataFrame) -> DataFrame:
    """Rank each zone's external models and the baseline by holdout MAE, breaking ties by name."""
    columns = [ZONE, MODEL, SPLIT, TARGET, PREDICTION]
    external = forecast_pairs(
        panel, forecasts.filter(F.col(MODEL) != SEASONAL_NAIVE), *SCORED_SPLITS
    )
    baseline = naive_forecasts(panel).withColumn(MODEL, F.lit(SEASONAL_NAIVE))
    rank_window = Window.partitionBy(ZONE).orderBy(
        F.bround("hold_mae", PRICE_DECIMALS), MODEL
    )
    return (
        external.select(columns)
        .union(baseline.select(columns))
        .groupBy(ZONE, MODEL)
        .agg(*split_error_aggregates())
        .filter(F.col("hold_mae").isNotNull())
        .withColumn(RANK, F.row_number().over(rank_window))
        .withColumns(
            {"is_selected": F.col(RANK) == 1, "in_top_3": F.col(RANK) <= SHORTLIST_SIZE}
        )
    )


def candidate_list(condition: Column) -> Column:
    """Collect the group's candidates matching ``condition`` as summary entries, sorted by rank."""
    entry = F.struct(RANK, MODEL, *round_columns(RANKED_ERRORS, PRICE_DECIMALS))
    return F.sort_array(F.collect_list(F.when(condition, entry)))


def selection_summaries(
    ranked: DataFrame, key: list[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Summarize the selected model, criterion, candidate count and top three per ``key``."""
    return ranked.groupBy(key).agg(
        F.min_by(MODEL, RANK).alias("selected_model"),
        F.lit(CRITERION).alias("selection_criterion"),
        F.count("*").alias("n_candidates"),
        candidate_list(F.col(RANK) <= SHORTLIST_SIZE).alias("top_3"),
        *extra_aggs,
    )
