"""Jobs that train, score and compare price models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcurve.models import assessment, boosting, comparison, linear
from wattcurve.models.forest import PARTS_SCHEMA, Forest, ZoneSizes, fit_forest
from wattcurve.names import (
    FUNDAMENTALS,
    HOLDOUT,
    HOUR_OF_DAY,
    LOCAL_DATE,
    PREDICTION,
    SPLIT,
    SPLITS,
    TIMESTAMP,
    TARGET,
    TRAIN,
    VALIDATION,
    ZONE,
)
from wattcurve.operators import (
    bands,
    features,
    feed,
    folds,
    metrics,
    scenario,
    selection,
)
from wattcurve.operators.features import MODEL_INPUTS, WEEK_LAG
from wattcurve.operators.pairs import SCORED_SPLITS
from wattcurve.operators.panel import filter_splits, filter_series
from wattcurve.operators.point_in_time import VIEW, hindsight_gains, views_to_score
from wattcurve.operators.skew import Skew
from wattcurve.plans.features import (
    feature_table,
    load_feature_table,
    without_hindsight,
)
from wattcurve.run import RunContext
from wattcurve.session import run_concurrently, materialize
from wattcurve.sources.submission import write_submission

logger = logging.getLogger(__name__)

FOREST = "model/forest"
TRAINING_METADATA = "model/trained_on"
SCORED_HOURS = "model/scored_hours"
BANDS = "model/residual_bands"
METRICS = "model/metrics"
METRICS_TABLE = "model/metrics_table"
SUBMISSION = "model/submission"
FORECAST_VS_ACTUAL = "model/forecast_vs_actual"
IMPORTANCE = "model/feature_importance"

BAND_KEY = [ZONE, HOUR_OF_DAY]
FORECAST_COLUMNS = [ZONE, TIMESTAMP, TARGET, WEEK_LAG]


def load_usable_rows(run: RunContext) -> DataFrame:
    return features.usable_rows(load_feature_table(run).read(), run.zones)


def _load_experiment_data(run: RunContext) -> DataFrame:
    """Load usable rows from the feature table, or compute only the model columns if it is absent."""
    if not run.workspace.is_unused and feature_table(run).version:
        return load_usable_rows(run)
    dataset = features.usable_rows(features.feature_rows(run.panel), run.zones)
    return materialize(
        dataset.select(ZONE, TIMESTAMP, SPLIT, TARGET, *MODEL_INPUTS), "usable-rows"
    )


def zone_sizes(dataset: DataFrame) -> ZoneSizes:
    return ZoneSizes.of(dataset, F.col(SPLIT) == TRAIN)


def _train_forest(
    run: RunContext, dataset: DataFrame, sizes: ZoneSizes | None
) -> Forest:
    forest = fit_forest(filter_splits(dataset, TRAIN), run.settings.forest, sizes)
    saved_forest = Forest(run.workspace.save_bulky(FOREST, forest.parts))
    run.workspace.save_note(
        TRAINING_METADATA, feature_version=feature_table(run).version
    )
    return saved_forest


def load_forest(run: RunContext, sizes: ZoneSizes | None = None) -> Forest:
    """Load the saved price model, training and saving it first if it does not exist."""
    if not run.workspace.has(FOREST):
        return _train_forest(run, load_usable_rows(run), sizes)
    if (
        run.workspace.note(TRAINING_METADATA).get("feature_version")
        != feature_table(run).version
    ):
        logger.warning("The features have changed since the saved model was trained.")
    return Forest(run.workspace.load(FOREST, f"{ZONE} bigint, {PARTS_SCHEMA}"))


def _save_residual_bands(
    run: RunContext, predictions: DataFrame, skew: Skew
) -> DataFrame:
    residual_bands = bands.residual_bands(
        filter_splits(predictions, VALIDATION), BAND_KEY, skew
    )
    return run.workspace.save(BANDS, residual_bands)


def load_residual_bands(run: RunContext) -> DataFrame:
    """Load the saved model's residual bands, computing and saving them first if missing."""
    if run.workspace.has(BANDS):
        return run.workspace.load(BANDS)
    sizes = zone_sizes(dataset := load_usable_rows(run))
    validation = filter_splits(dataset, VALIDATION)
    predictions = load_forest(run, sizes).predict(
        validation, [*BAND_KEY, SPLIT, TARGET], sizes
    )
    return _save_residual_bands(
        run, predictions, Skew.of(validation, most_rows=sizes.most_rows)
    )


def _save_metrics(
    run: RunContext, forest: Forest, predictions: DataFrame, skew: Skew
) -> DataFrame:
    metrics_table = assessment.model_metrics(
        predictions, forest.parts.select(ZONE).distinct(), skew
    )
    metrics_table = run.workspace.save(METRICS_TABLE, metrics_table)
    fold_errors = folds.fold_errors(folds.with_fold(predictions, run.zones), skew)
    run.workspace.save(
        METRICS, assessment.metrics_documents(metrics_table, fold_errors), "json"
    )
    return metrics_table


def _save_daily_comparison(run: RunContext, predictions: DataFrame) -> DataFrame:
    return run.workspace.save(
        FORECAST_VS_ACTUAL, metrics.daily_comparison(predictions, [ZONE, SPLIT])
    )


def _score_and_save(
    run: RunContext, forest: Forest, dataset: DataFrame, sizes: ZoneSizes
) -> DataFrame:
    passthrough_columns = [ZONE, TIMESTAMP, LOCAL_DATE, HOUR_OF_DAY, SPLIT, TARGET]
    predictions = forest.predict(
        filter_splits(dataset, *SCORED_SPLITS), passthrough_columns, sizes
    )
    return run.workspace.save(SCORED_HOURS, predictions)


def load_validation_scores(run: RunContext) -> DataFrame:
    """Load the saved ``validation`` MAE and RMSE per zone, evaluating the model first if needed."""
    if not run.workspace.has(METRICS):
        sizes = zone_sizes(dataset := load_usable_rows(run))
        forest = load_forest(run, sizes)
        predictions = _score_and_save(run, forest, dataset, sizes)
        skew = Skew.of(predictions, most_rows=sizes.most_rows)
        run_concurrently(
            run.spark,
            lambda: _save_metrics(run, forest, predictions, skew),
            lambda: _save_residual_bands(run, predictions, skew),
        )
    validation_key = assessment.DOCUMENT_KEYS["model_validation"]
    schema = f"{ZONE} bigint, {validation_key} struct<mae double, rmse double>"
    return run.workspace.load(METRICS, schema, "json").toDF(ZONE, "validation")


def run_model_stage(run: RunContext) -> DataFrame:
    """Train and save the model, score validation and holdout once, and write all derived outputs."""
    sizes = zone_sizes(dataset := load_usable_rows(run))
    forest = _train_forest(run, dataset, sizes)
    predictions = _score_and_save(run, forest, dataset, sizes)
    skew = Skew.of(predictions, most_rows=sizes.most_rows)
    metrics_table, *_ = run_concurrently(
        run.spark,
        lambda: _save_metrics(run, forest, predictions, skew),
        lambda: _save_residual_bands(run, predictions, skew),
        lambda: write_submission(
            run.workspace, SUBMISSION, filter_splits(predictions, HOLDOUT)
        ),
        lambda: _save_daily_comparison(run, predictions),
        lambda: run.workspace.save(IMPORTANCE, forest.importances()),
    )
    return metrics_table


def train_and_evaluate(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Train each zone's price model, evaluate it against the baseline, and save all outputs."""
    return run_model_stage(RunContext(spark, data_dir, **options))


def predict_holdout(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forecast every usable holdout hour with the saved model, and write the predictions."""
    run = RunContext(spark, data_dir, **options)
    sizes = zone_sizes(dataset := load_usable_rows(run))
    predictions = load_forest(run, sizes).predict(
        filter_splits(dataset, HOLDOUT), FORECAST_COLUMNS, sizes
    )
    return run.workspace.save(
        "model/holdout_predictions", predictions.drop("train_rows")
    )


def _build_next_day_features(run: RunContext) -> DataFrame:
    last_timestamps = features.series_last_timestamps(run.panel)
    hourly_feed = feed.resample_to_hours(
        filter_series(run.landed("feed_points"), FUNDAMENTALS), after=last_timestamps
    )
    feature_rows = features.next_day_rows(
        run.panel, last_timestamps, materialize(hourly_feed, "landed-hours")
    )
    return materialize(feature_rows, "next-day-features")


def forecast_next_day(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write forecasts and prediction intervals for the 24 hours after each zone's latest price.

    Load, wind and solar come from the store, then from the landed feed after the last stored
    timestamp. Landed prices are never used. Hours with a missing feature get a null prediction.
    """
    run = RunContext(spark, data_dir, **options)
    (forest, residual_bands), feature_rows = run_concurrently(
        spark,
        lambda: (load_forest(run), load_residual_bands(run)),
        lambda: _build_next_day_features(run),
    )
    feature_rows = feature_rows.join(forest.parts.select(ZONE), ZONE, "left_semi")
    feature_rows = feature_rows.withColumn("inputs_complete", features.has_all_inputs())
    predictions = forest.predict_few(
        feature_rows.filter("inputs_complete"), [ZONE, TIMESTAMP]
    )
    predictions_with_bands = bands.with_bands(
        feature_rows.join(predictions, [ZONE, TIMESTAMP], "left"),
        residual_bands,
        BAND_KEY,
    )
    input_columns = [
        *features.FORECAST_COLUMNS.values(),
        *features.LAG_ROWS,
        "inputs_complete",
    ]
    output = predictions_with_bands.select(
        ZONE, TIMESTAMP, LOCAL_DATE, *input_columns, PREDICTION, "p10_band", "p90_band"
    )
    return run.workspace.save("model/next_day", output)


def extra_trees_per_zone(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Train a tree ensemble for every zone, and forecast its validation and holdout hours."""
    run = RunContext(spark, data_dir, **options)
    sizes = zone_sizes(dataset := _load_experiment_data(run))
    forest = fit_forest(filter_splits(dataset, TRAIN), run.settings.forest, sizes)
    predictions = forest.predict(
        filter_splits(dataset, *SCORED_SPLITS), [*FORECAST_COLUMNS, SPLIT], sizes
    )
    return predictions.select(
        ZONE, TIMESTAMP, SPLIT, "train_rows", TARGET, WEEK_LAG, PREDICTION
    )


def feature_importance(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank features by the error reduction from their tree splits, and write the table."""
    run = RunContext(spark, data_dir, **options)
    return run.workspace.save(IMPORTANCE, load_forest(run).importances())


def model_forecast_vs_actual(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Write daily means of the saved model's forecasts and of actual prices for charting."""
    run = RunContext(spark, data_dir, **options)
    sizes = zone_sizes(dataset := load_usable_rows(run))
    return _save_daily_comparison(
        run, _score_and_save(run, load_forest(run, sizes), dataset, sizes)
    )


def rolling_refit_backtest(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run a walk-forward backtest against the baseline, refitting before each validation quarter."""
    run = RunContext(spark, data_dir, **options)
    dataset = _load_experiment_data(run)
    predictions = assessment.refit_predictions(dataset, run.zones, run.settings.forest)
    fold_errors = assessment.refit_errors(predictions, Skew.of(dataset))
    fold_errors = run.workspace.save("experiments/refit_folds", fold_errors)
    run.workspace.save(
        "experiments/refit_summary", folds.fold_summaries(fold_errors), "json"
    )
    return fold_errors


def leakage_impact(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Measure data leakage by rescoring validation and holdout with point-in-time features.

    ``hindsight_gain`` is how much lower the saved model's MAE is than it would have been in a live
    run. ``unserved_hours`` had a missing feature at the forecast origin and are excluded from
    both MAEs.
    """
    run = RunContext(spark, data_dir, **options)
    evaluation_rows = filter_splits(load_usable_rows(run), *SCORED_SPLITS)
    forest, feature_views = run_concurrently(
        spark,
        lambda: load_forest(run),
        lambda: materialize(
            views_to_score(without_hindsight(run, evaluation_rows)), "input-views"
        ),
    )
    predictions = forest.predict(feature_views, [ZONE, SPLIT, VIEW, TARGET])
    return run.workspace.save(
        "experiments/leakage_impact", hindsight_gains(predictions)
    )


def scenario_fair_values(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate directional week and month baseload values by rescoring the latest day's features."""
    run = RunContext(spark, data_dir, **options)
    holdout = filter_splits(load_usable_rows(run), HOLDOUT)
    return scenario.scenario_values(holdout, load_forest(run).predict_few)


def ridge_per_zone(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Fit a ridge regression per zone and return its coefficients and errors."""
    run = RunContext(spark, data_dir, **options)
    dataset = _load_experiment_data(run)
    ridge_models = linear.fit_ridge_per_zone(filter_splits(dataset, TRAIN))
    ridge_models = run.workspace.save("experiments/ridge_fits", ridge_models)
    return linear.terms_with_mae(ridge_models, filter_splits(dataset, *SCORED_SPLITS))


def lasso_elastic_net_pooled(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return lasso and elastic-net coefficients pooled over all zones, showing selected features."""
    return linear.fit_sparse_models(
        filter_splits(
            _load_experiment_data(RunContext(spark, data_dir, **options)), TRAIN
        )
    )


def boosted_early_stopping(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Fit boosted trees on all zones with validation early stopping, and report errors per zone."""
    run = RunContext(spark, data_dir, **options)
    dataset = _load_experiment_data(run)
    return assessment.boosted_errors(
        dataset, boosting.fit_boosted(dataset, run.settings.boosting)
    )


def compare_models(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Fit baseline, linear, forest and boosted candidates, and rank them by holdout error."""
    run = RunContext(spark, data_dir, **options)
    dataset = _load_experiment_data(run)
    save = run.workspace.save
    split_sizes = dataset.agg(
        *(F.count_if(F.col(SPLIT) == split).alias(f"{split}_rows") for split in SPLITS)
    )
    run.workspace.report("experiment_split_sizes", split_sizes, logging.INFO)

    candidates = comparison.default_candidates(run.settings)
    ranking = comparison.compare(dataset, candidates, run.settings.candidates_at_once)
    all_candidates_expr = selection.candidate_list(F.lit(True)).alias("candidates")
    summary = selection.selection_summaries(ranking, [], [all_candidates_expr])
    save("experiments/comparison", ranking.coalesce(1), "csv")
    save("experiments/comparison_summary", summary, "json")
    return ranking
