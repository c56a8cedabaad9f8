"""Jobs that evaluate forecasts from external models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattcurve.names import (
    HOLDOUT,
    HOUR_OF_DAY,
    MODEL,
    PREDICTION,
    SPLIT,
    TIMESTAMP,
    VALIDATION,
    ZONE,
)
from wattcurve.operators import bands, folds, metrics, pairs, selection
from wattcurve.run import RunContext
from wattcurve.session import run_concurrently, materialize
from wattcurve.sources.submission import read_submission, write_submission

FORECASTS = "price_forecasts"


def _pairs(run: RunContext, *splits: str) -> DataFrame:
    return pairs.forecast_pairs(run.panel, run.table(FORECASTS), *splits)


def seasonal_naive(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the validation and holdout baseline forecast: the price lagged by one week of rows."""
    return pairs.naive_forecasts(RunContext(spark, data_dir, **options).panel)


def forecast_metrics(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each model's overall, price-tail and daily baseload errors, and write JSON."""
    run = RunContext(spark, data_dir, **options)
    pairs_df = _pairs(run, *pairs.SCORED_SPLITS)
    metrics_df = metrics.error_metrics(pairs_df, [ZONE, MODEL, SPLIT], run.panel.skew)
    metrics_df = run.workspace.save("evaluation/metrics_table", metrics_df)
    run.workspace.save(
        "evaluation/metrics", metrics.build_metrics_documents(metrics_df), "json"
    )
    return metrics_df


def quarter_fold_metrics(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare incumbent and baseline errors per validation quarter and averaged over quarters."""
    run = RunContext(spark, data_dir, **options)
    return folds.incumbent_fold_errors(run.panel, run.table(FORECASTS))


def residual_bands(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute and save each model's 10th and 90th percentile residuals per local hour."""
    run = RunContext(spark, data_dir, **options)
    bands_df = bands.forecaster_bands(run.panel, run.table(FORECASTS))
    return run.workspace.save("evaluation/residual_bands", bands_df)


def approx_residual_bands(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute approximate bands pooled over all zones, for zones with limited history."""
    return bands.pooled_bands(
        _pairs(RunContext(spark, data_dir, **options), VALIDATION)
    )


def banded_forecasts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return every holdout forecast with lower and upper confidence bounds."""
    run = RunContext(spark, data_dir, **options)
    forecasts = run.table(FORECASTS)
    bands_df = materialize(bands.forecaster_bands(run.panel, forecasts), "bands")
    banded_holdout = bands.holdout_with_bands(forecasts, bands_df, run.zones)
    return banded_holdout.select(
        ZONE, MODEL, TIMESTAMP, HOUR_OF_DAY, PREDICTION, "p10_band", "p90_band"
    )


def band_calibration(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Measure the bands' coverage of holdout prices; well-calibrated bands cover about 80%."""
    run = RunContext(spark, data_dir, **options)
    return bands.calibration(run.panel, run.table(FORECASTS))


def rank_forecast_models(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank each zone's models by holdout MAE, and write the ranking and a summary."""
    run = RunContext(spark, data_dir, **options)
    save = run.workspace.save
    ranked = selection.rank_forecasters(run.panel, run.table(FORECASTS))
    ranked = save("evaluation/ranking_table", ranked)
    summaries = selection.selection_summaries(ranked, [ZONE])
    run_concurrently(
        spark,
        lambda: save("evaluation/ranking", ranked.orderBy(ZONE, selection.RANK), "csv"),
        lambda: save("evaluation/ranking_summary", summaries, "json"),
    )
    return ranked


def daily_forecast_vs_actual(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute daily mean forecast and actual prices, with daily errors, for charting."""
    pairs_df = _pairs(RunContext(spark, data_dir, **options), *pairs.SCORED_SPLITS)
    return metrics.daily_comparison(pairs_df, [ZONE, MODEL, SPLIT])


def rolling_forecast_error(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare the rolling seven-day holdout MAE with validation MAE to detect model drift."""
    return metrics.compute_rolling_errors(
        _pairs(RunContext(spark, data_dir, **options), *pairs.SCORED_SPLITS)
    )


def export_submission(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Export the incumbent's holdout forecasts as CSV per zone, and verify them by reading back."""
    run = RunContext(spark, data_dir, **options)
    output_name = "evaluation/submission"
    forecasts = pairs.non_null_forecasts(
        pairs.filter_incumbent(run.table(FORECASTS)), run.zones, HOLDOUT
    )
    workspace = run.workspace
    _, expected_count = run_concurrently(
        spark,
        lambda: write_submission(workspace, output_name, forecasts),
        forecasts.count,
    )
    submission_df = read_submission(workspace, output_name)
    if (actual_count := submission_df.dropna().count()) != expected_count:
        raise RuntimeError(
            f"The export holds {actual_count} complete rows instead of {expected_count}."
        )
    return submission_df
